"""Scalar and aggregate expressions, built as Spark SQL strings.

Each function takes a SQL expression, usually a column name, and returns a SQL expression. The same
definition therefore works in `selectExpr`, `F.expr` and registered SQL functions, without needing a
Python worker.
"""
