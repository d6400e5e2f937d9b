"""Spark SQL expression builders.

Every function takes and returns SQL strings, so results can be passed to ``selectExpr``, ``where``,
``functions.expr`` or ``spark.sql``. Each expression is sent to the JVM in a single call, which
keeps plan construction fast, and is evaluated there without a Python worker.
"""
