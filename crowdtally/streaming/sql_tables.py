"""The SQL analytics as persisted, continuously updated tables.

The clean stream and the keyword flags are appended to tables as records
arrive (the flags keyed by screen name for later joins); the per-user tweet
count is maintained in update mode and upserted by screen name. Each table
is also registered as a named view, so later SQL reads the live tables; that of
the counts, ``user_tweet_count``, moves on with every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtally.plans import sql_analytics as sqla
from crowdtally.session import job_folder
from crowdtally.streaming.current import CurrentTable
from crowdtally.streaming.source import read_table_stream

CLEAN_SCHEMA = ("partition int, offset long, record_ts timestamp, created_at_ms long, "
                "tweet_id long, CreatedAt string, Name string, ScreenName string, "
                "Image string, Text string")
COUNT_SCHEMA = "ScreenName string, Count long"


def clean_stream(stream: DataFrame) -> DataFrame:
    kept = sqla.raw_rows(stream).filter(F.col("status") == "ok").dropDuplicates(["partition", "offset"])
    return sqla.clean_stream_internal(kept.drop("status"))


def current_counts(spark: SparkSession, base: str) -> CurrentTable:
    return CurrentTable(spark, f"{base}/counts", "ScreenName", COUNT_SCHEMA)


def start_counts(spark: SparkSession, clean: DataFrame, base: str, name: str, **trigger) -> StreamingQuery:
    """Keep the tweets per screen name of a clean stream, and let the view ``name`` show them while it runs."""
    table = current_counts(spark, base)

    def batch(updates: DataFrame, batch_id: int) -> None:
        table.publish(updates, batch_id)
        table.name_view(name)

    return (sqla.user_tweet_count(clean).writeStream.outputMode("update").foreachBatch(batch)
            .option("checkpointLocation", f"{base}/checkpoint_counts").trigger(**trigger).start())


def run_user_tweet_count(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Bring the table of tweets per screen name up to date and return it.

    The table goes by the name ``user_tweet_count`` in the session's catalog.
    Called again with the same ``run_id``, only new records are read.
    """
    base = job_folder(spark, "user_tweet_count", run_id)
    start_counts(spark, clean_stream(read_table_stream(spark, root)), base, sqla.TABLE_COUNTS, availableNow=True).awaitTermination()
    return current_counts(spark, base).read()


def run_sql_tables(spark: SparkSession, root: str, run_id: str | None = None
                   ) -> dict[str, DataFrame]:
    """Run the clean, flag and count tables to the end of the input."""
    base = job_folder(spark, "sql_tables", run_id)
    clean = clean_stream(read_table_stream(spark, root))
    flags = sqla.category_flags_internal(clean).withColumn("key", F.col("ScreenName"))
    queries = [
        clean.writeStream.format("parquet").option("path", f"{base}/clean")
        .option("checkpointLocation", f"{base}/checkpoint_clean")
        .trigger(availableNow=True).start(),
        flags.writeStream.format("parquet").option("path", f"{base}/flags")
        .option("checkpointLocation", f"{base}/checkpoint_flags")
        .trigger(availableNow=True).start(),
        start_counts(spark, clean, base, sqla.TABLE_COUNTS, availableNow=True),
    ]
    for q in queries:
        q.awaitTermination()
    tables = {
        sqla.VIEW_CLEAN: spark.read.schema(CLEAN_SCHEMA).parquet(f"{base}/clean"),
        sqla.VIEW_FLAGS: spark.read.parquet(f"{base}/flags"),
        sqla.VIEW_COUNTS: current_counts(spark, base).read(),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def user_tweet_count_job(spark: SparkSession, root: str) -> DataFrame:
    return run_user_tweet_count(spark, root)
