"""Named jobs: each reads the tables of a folder and returns its result DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds the input tables
as ``<name>.parquet``.  Batch jobs return lazy DataFrames; streaming jobs run
their stream to completion (``availableNow``) into a table under the session's
checkpoint folder and return that table.
"""
