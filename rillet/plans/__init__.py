"""Named end-to-end queries.

Each query is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` (Parquet, one per table) and returns its
result lazily; nothing is collected.
"""
