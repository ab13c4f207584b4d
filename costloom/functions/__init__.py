"""Data cleaning rules as Spark SQL expressions.

Each function takes a SQL expression string, usually a column name, and returns a SQL expression string for
`selectExpr`, `where`, `expr` or `spark.sql`. The rules use only built-in functions, never fail on malformed
input, and don't depend on the session's time zone or ANSI mode.
"""
