"""Ready-made jobs over a folder holding the four landing tables.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds ``landing_objects``,
``activity_records``, ``catalog_records`` and ``landing_text`` as Parquet, and
returns a DataFrame. Jobs that need files first stage the landing root from those
tables (once per folder and session); jobs over the raw tables first run the whole
history load (also once per folder and session). Written files go under the
session's shared ``spark.checkpoint.dir``.
"""
