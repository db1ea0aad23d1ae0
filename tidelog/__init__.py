"""tidelog: keyed event logs and changelog tables on Spark.

Logs are plain DataFrames in the record envelope
``topic, partition, offset, timestamp, key, value``. The subpackages hold:

* ``sources``   – reading log exports, the schema registry, and log streams;
* ``functions`` – column expressions: primitive and Avro wire codecs, text;
* ``operators`` – DataFrame -> DataFrame building blocks (tables, counts,
  windows, publishing, profiling);
* ``plans``     – the named jobs, each a function of ``(spark, data_dir)``;
* ``streaming`` – Structured Streaming forms of the jobs, with checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
