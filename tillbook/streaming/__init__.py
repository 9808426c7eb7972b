"""Structured Streaming forms of the live reports and of order posting.

* ``feeds``   streaming reads of the point-of-sale feeds
* ``sinks``   an idempotent per-micro-batch update log and its current view
* ``live``    the streaming operators (register ingest, hourly totals,
              stock alerts, continuous posting)
* ``jobs``    runnable ``(spark, data_dir) -> DataFrame`` forms that stream a
              whole feed to completion and return the sink's final contents
"""
