"""rillet: table and event-stream analytics on Spark DataFrames, Spark SQL and Structured Streaming.

Subpackages:

* ``sources``   -- readers and writers: message-topic dumps, CSV text, literal rows,
  a user-defined data source, a range generator.
* ``functions`` -- column functions and user aggregates (string hash, word split,
  weighted average, mergeable mean).
* ``operators`` -- relational building blocks that work on batch and streaming
  DataFrames alike (column edits, joins, set operations, windows, change logs).
* ``streaming`` -- Structured Streaming jobs: running a query to completion,
  keyed-state operators (count windows, OVER frames, outer joins with
  retractions) and idempotent sinks.
* ``plans``     -- the ready-made jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
