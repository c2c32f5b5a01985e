"""Scalar functions for telemetry values, timestamps, topics and messages.

Each takes and returns Spark SQL expression strings that use only built-in functions, so they run in the JVM and
work in `selectExpr`, `where`, `F.expr` and SQL statements. None depends on the session time zone.
"""
