"""daypulse: app activity and order revenue metrics on Spark.

The library turns landed app logs, collector form bodies, database change
entries and order messages into daily-active-device (DAU) tables, order
tables and dashboard metrics, in batch and as Structured Streaming jobs.

Layout:

* ``sources``   -- explicit schemas, table scans, table and topic sinks.
* ``functions`` -- column expressions: JSON fields, time parts, form decoding,
  key renaming.
* ``operators`` -- DataFrame -> DataFrame building blocks (parsing, dedup,
  seen-device sets, order capture, metric aggregates).
* ``plans``     -- named batch jobs ``(spark, tables_dir) -> DataFrame``.
* ``streaming`` -- checkpointed streaming jobs built from the same operators.
"""

__version__ = "0.1.0"
