"""Reading the input tables.

The jobs read three tables kept side by side in one folder:

* ``tweet_log``: raw records of the tweet topic as a message-log reader
  returns them (key, value, topic, partition, offset, timestamp);
* ``clip_files``: a listing of the clip directory tree;
* ``category_order``: the match priority of the categories.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Only the
columns a job uses are read, because every job selects before it acts and
the Parquet scan receives the pruned schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TWEET_LOG = "tweet_log"
CLIP_FILES = "clip_files"
CATEGORY_ORDER = "category_order"

# The message-log envelope, as the log reader delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

CLIP_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified", T.TimestampType()),
])

CATEGORY_ORDER_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

SCHEMAS = {
    TWEET_LOG: ENVELOPE_SCHEMA,
    CLIP_FILES: CLIP_FILES_SCHEMA,
    CATEGORY_ORDER: CATEGORY_ORDER_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema (never inferred)."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than cores over all cores.

    A large log arrives in many splits and is left as it is; a small one
    stored as a file with one or two row groups would otherwise parse its
    payloads on one or two cores.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as read.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df


def tweet_log(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, TWEET_LOG))


def clip_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CLIP_FILES)


def category_order(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATEGORY_ORDER)
