"""changelens: Spark-native analytics over database change-data-capture streams.

The package reads change envelopes (Debezium-style JSON written to a message log),
normalises them into one record shape, and answers operational questions about the
captured databases: how many rows were inserted per 10 seconds, hour and day, how large
the initial-snapshot bursts were, how healthy the message log is, and what the current
state of every keyed source row looks like.

Every job is a chain of DataFrame transformations built from Spark's own functions, so
one definition serves batch backfills and checkpointed Structured Streaming jobs.

Layout:

* ``sources``   -- reading and parsing the message log, snapshot scans of source tables
* ``functions`` -- column expressions (time formatting, operation names, scope regexes,
  payload JSON)
* ``operators`` -- reusable DataFrame operators (tumbling counts, sessions, ordered
  prefix aggregates, top-k, exact percentiles, time-series helpers)
* ``plans``     -- the batch jobs, each a function ``(spark, tables_dir) -> DataFrame``
* ``streaming`` -- the same jobs as checkpointed streaming queries
* ``sinks``     -- report-table writers (append, merge) for JDBC and file tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
