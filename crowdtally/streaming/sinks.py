"""Publishing keyed records and keeping named tables.

A published record has a string ``key`` and a JSON ``value``. Batch jobs
publish to a folder of their own per run, beside the rows the records were
made of; a stream can publish to the message log, which needs the Kafka
connector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtally.session import job_folder

SOURCE = "made_of"
JSON_OPTIONS = {"ignoreNullFields": "false"}


def publish_to_topic(records: DataFrame, servers: str, topic: str, checkpoint: str,
                     output_mode: str = "append") -> StreamingQuery:
    return (records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .writeStream.format("kafka").outputMode(output_mode)
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def with_records(rows: DataFrame, key: Column, fields: list[str]) -> DataFrame:
    """The rows with their keyed JSON record; null fields are written as null."""
    return rows.select("*", key.alias("key"), F.to_json(F.struct(*fields), JSON_OPTIONS).alias("value"))


def publish_rows(rows: DataFrame, key: Column, fields: list[str], output: str,
                 run_id: str | None = None) -> DataFrame:
    """Publish one keyed JSON record per row to an output, and return the rows as published.

    The records are the columns ``key`` and ``value`` of the Parquet folder
    ``job_folder(spark, output, run_id)``. A run publishes once: a folder that
    exists already is an error.
    """
    spark = rows.sparkSession
    path = job_folder(spark, output, run_id)
    records = with_records(rows, key, fields)
    records.write.parquet(path)
    return spark.read.schema(records.schema).parquet(path).select(*rows.columns)


def keep_table(rows: DataFrame, name: str, source: str = "") -> DataFrame:
    """Store rows as a named table of the session's catalog, and return them as stored.

    Every call writes a folder of its own and then points the name at it, so
    readers of the earlier content are not disturbed and nothing is deleted.
    With a lasting catalog (a metastore), the table outlives the session.
    ``source`` tells what the rows were made of, see ``kept_table``.
    """
    spark = rows.sparkSession
    path = job_folder(spark, name)
    rows.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(name, path, "parquet", rows.schema)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SOURCE}' = '{source}')")
    return spark.read.schema(rows.schema).parquet(path)


def kept_table(spark: SparkSession, name: str, source: str) -> DataFrame | None:
    """A named table, if there is one that was made of just this source."""
    if not spark.catalog.tableExists(name):
        return None
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").filter(F.col("key") == SOURCE).first()
    return spark.table(name) if found and found.value == source else None


def source_mark(spark: SparkSession, path: str) -> str:
    """A mark that changes when files are added to a table: its path, size, number of files and time of change."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = files.getContentSummary(location)
    return f"{path} {content.getLength()} {content.getFileCount()} {files.getFileStatus(location).getModificationTime()}"
