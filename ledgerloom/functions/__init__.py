"""Scalar expression helpers.

Every helper takes and returns Spark SQL expression strings, so it works in ``selectExpr``, ``where``,
``expr`` and ``spark.sql`` alike. An eighty-column projection written this way needs a single JVM
call, whereas the equivalent tree of ``Column`` objects needs thousands.
"""
