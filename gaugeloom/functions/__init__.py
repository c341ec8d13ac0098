"""Scalar and array functions.

Each takes Spark SQL expression strings and returns one, for use in selectExpr, where or F.expr.
This sends a large expression to the JVM in one call instead of one call per node. Only column names and
the package's own constants are ever interpolated into the SQL; values from data or users go through Column objects.
"""
