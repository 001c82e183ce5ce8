"""Entry point for ``python -m dwellmark`` and ``spark-submit``."""

from dwellmark.cli import main

if __name__ == "__main__":
    main()
