"""tillbook: point-of-sale sales and inventory analytics on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``tillbook.sources``   typed reads, schema checks and table writers
* ``tillbook.functions`` column expressions shared by the operators
* ``tillbook.operators`` the analytics, reports, order posting, day close,
  master-data change sets and integrity audits
* ``tillbook.plans``     runnable jobs ``(spark, data_dir) -> DataFrame`` that
  read the source tables from a folder and run one operator over them
* ``tillbook.streaming`` Structured Streaming forms of the live reports
"""

__version__ = "0.1.0"
