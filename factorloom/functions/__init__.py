"""Scalar, window and aggregate expression builders.

Each builder takes column names or Spark SQL expressions and returns a Spark SQL string, so it can be
nested in another expression or passed to ``selectExpr``, ``where``, ``expr`` or ``spark.sql``.
"""
