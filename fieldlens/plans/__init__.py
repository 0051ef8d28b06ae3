"""Ready-made jobs over the weather report tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
Parquet tables it needs from ``tables_dir`` (``<tables_dir>/<name>.parquet``)
and returns its result lazily.
"""
