"""Row-level rules as Spark SQL expressions.

Each function takes SQL expressions (including plain column names) and returns a SQL expression, so
the rules can be composed and used in ``selectExpr``, ``where``, ``expr`` and ``spark.sql``. They
use only built-in functions and run inside the JVM.
"""
