"""Built-in queries: functions that take ``(spark, data_dir)`` and apply the library to the input tables.

Each subpackage contains its queries and the DuckDB SQL that independently computes their expected results.
"""
