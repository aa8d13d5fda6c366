"""tableflow: DataFrame jobs for retail point-of-sale and event-stream data on Spark.

The package is organised by role:

- ``sources``: readers and writers for files, catalog tables, databases and
  archived message logs (the Kafka envelope schema kept as Parquet).
- ``functions``: column-level helpers (text decoding, time parsing, words).
- ``operators``: reusable DataFrame -> DataFrame building blocks that keep work
  distributed: global ordering without a single-partition window, skew-safe
  ranking, stratified sampling, array-membership joins, cogroups.
- ``plans``: the named jobs, one function ``(spark, base_dir) -> DataFrame`` each,
  reading the tables under ``base_dir``.
- ``streaming``: Structured Streaming sources, sinks and the runner that drives a
  stream over a bounded archive to completion.
"""

__version__ = "0.1.0"
