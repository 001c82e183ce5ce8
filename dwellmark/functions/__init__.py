"""Scalar expression helpers.

Most helpers take and return Spark SQL strings, for use in ``selectExpr``, ``where`` and ``named_columns``.
The jobs apply them to every column of wide tables, and Spark parses a whole expression in one call,
whereas the ``Column`` API needs several JVM round trips per operator.
"""
