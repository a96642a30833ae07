"""keyline: Spark-native operators for keyed event logs and changelog tables.

The package turns keyed logs (users, companies, sensor readings) into
changelog tables, joins, running statistics and event-time windows, in
batch and in Structured Streaming.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own relational
operators, so Catalyst plans, prunes and pushes down as usual.

Layout:

* ``keyline.sources``   - reading logs, request bodies, name lists, message
  logs, Avro files; writing sinks that are atomic per batch.
* ``keyline.functions`` - column expressions: blank tests, name splitting,
  MurmurHash2 partitioning, formatted output lines.
* ``keyline.operators`` - changelog tables, routing, validation and dead
  letters, joins (interval, as-of, foreign-key, broadcast), aggregates,
  windows and lateness.
* ``keyline.plans``     - the worked jobs over the user, company and
  reading logs; each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``keyline.streaming`` - restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
