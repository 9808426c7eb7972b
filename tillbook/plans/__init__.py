"""Runnable jobs.

Each job is a function ``(spark, data_dir) -> DataFrame``: it reads the source
tables it needs from ``data_dir`` with their declared schemas, runs one
operator over the whole tables and returns the result without collecting it.
Jobs that change tables also write the new versions to a fresh folder under
the shared ``spark.checkpoint.dir`` (or to an ``out_dir`` given by the caller).

Where a query's result can be stated in SQL, the SQL sits beside the job as a
``*_SQL`` constant, written for DuckDB over the same tables registered as views
under their table names; the tests compare the two.
"""
