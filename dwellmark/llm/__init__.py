"""Operators that prepare text corpora for training language models.

All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators that add columns preserve the other input columns. An existing column with the same name
  as an added one (case-insensitive) is replaced.
- Results are independent of partitioning and row order, so task retries are deterministic.
"""
