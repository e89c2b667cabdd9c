"""Batch jobs that apply operators to a directory of raw tables.

Every job has the signature `job(spark, data_dir, **options)` and returns a DataFrame. Jobs that
write take an output location; without one they write under `spark.checkpoint.dir`, where the output
lasts for the lifetime of the application. Each module's companion `<module>_sql.py` holds DuckDB
reference queries for its deterministic jobs, which the tests compare the job results against.
"""
