"""stardeck: warehouse loading and maintenance jobs on Spark.

The package turns landed delimited files and JSON documents into typed staging
tables, builds a ticket-sales star schema with hashed surrogate keys and audit
columns, keeps slowly changing dimensions, captures and applies table changes
in batch or with Structured Streaming, and answers monitoring questions over
metering and run history.

Subpackages:

* ``functions``  column expressions (keys, parsing, time, JSON text)
* ``sources``    landed files, delimited and JSON readers and writers
* ``operators``  merge, SCD, change capture, sequences, audits, star loaders
* ``plans``      complete jobs over a folder of tables, ``(spark, root)``
* ``streaming``  Structured Streaming jobs with checkpoints
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
