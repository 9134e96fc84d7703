"""Reading the tweet topic as a stream.

In production the topic is read from the message log with Spark's Kafka
source (``read_kafka_topic``); its rows carry the same envelope columns as
the stored table. Stored history is replayed through the file source
(``read_topic_files``), which takes a folder of Parquet files, or one file
through a name filter on its folder. Either way the schema is fixed, never
inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtally.sources import tables


def read_topic_files(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the envelope rows of a stored topic (a Parquet folder or file).

    The path is looked up where Spark will read it, which need not be the
    driver's disk. A missing topic is an error, not an empty stream.
    """
    reader = spark.readStream.schema(tables.ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(location):
        raise FileNotFoundError(f"no topic at {path}")
    if files.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())


def read_table_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ``tweet_log`` table of a table folder."""
    return read_topic_files(spark, tables.table_path(root, tables.TWEET_LOG))


def read_kafka_topic(spark: SparkSession, servers: str, topic: str = "twitter_json",
                     starting: str = "earliest") -> DataFrame:
    """Stream the topic from the message log (needs the Kafka connector jar)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .load()
            .select("key", "value", "topic", "partition", "offset", "timestamp"))
