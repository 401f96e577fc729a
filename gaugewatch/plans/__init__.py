"""Predefined jobs over a folder of sensor tables.

Each subpackage's ``jobs`` module contains functions that take ``(spark, data_dir)`` and return a DataFrame. Jobs that
persist output write it to a new folder under ``spark.checkpoint.dir``, then read it back and return it; those that take
a ``folder`` can be rerun on their previous output. Streaming jobs process all available input before returning. The
``.sql`` files next to the jobs are reference queries that define the expected results for the tests.
"""
