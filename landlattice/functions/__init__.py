"""Spatial expressions composed of Spark built-in functions, so that they run inside the JVM.

Each function takes SQL expressions, usually column names, and returns a SQL expression. The results can be
nested and used in ``selectExpr``, ``where``, ``F.expr`` or SQL queries. Names that start with an
underscore are reserved for lambda variables in the generated SQL.
"""
