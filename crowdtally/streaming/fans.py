"""The fan and drum statements of the SQL analytics on the live topic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtally.functions import timecols
from crowdtally.plans import sql_analytics as sqla
from crowdtally.session import job_folder, stored
from crowdtally.sources import decode
from crowdtally.streaming import jobs
from crowdtally.streaming.current import CurrentTable
from crowdtally.streaming.sinks import with_records
from crowdtally.streaming.source import read_table_stream
from crowdtally.streaming.sql_tables import clean_stream

LATENESS_MS = 2 * 60 * 60 * 1000
THRESHOLD = 5

TWEET_SCHEMA = "partition int, offset long, created_at_ms long, tweet_id long, ScreenName string, flagged boolean"
FANS = ["ScreenName", "TotalCount", "MelodyCount"]


def authors(spark: SparkSession, base: str) -> CurrentTable:
    """Per author: closed tweets so far, the newest place of a fan's flagged tweet, and how many such tweets there are."""
    return CurrentTable(spark, f"{base}/authors", "ScreenName", "ScreenName string, seen long, TotalCount long, MelodyCount long")


def judge_closed(spark: SparkSession, tweets: DataFrame, batch_id: int, base: str, threshold: int = THRESHOLD) -> None:
    """Judge the tweets that one micro-batch closes, and keep the others for the next.

    A tweet is closed once a tweet two hours younger was read: by then all older
    ones of its author are there, however late they came, and its place among them
    is final. The tweets kept are those of two hours, whatever the length of the
    stream. A micro-batch that is run again starts from what the one before it kept.
    """
    waiting = f"{base}/waiting/batch_id="
    read = [tweets] + ([spark.read.schema(TWEET_SCHEMA).parquet(f"{waiting}{batch_id - 1}")] if batch_id else [])
    known = stored(read[0] if len(read) == 1 else read[0].unionByName(read[1]), "known_tweets")
    newest = known.agg(F.max("created_at_ms")).first()[0]
    closes = F.col("created_at_ms") <= F.lit(newest).cast("long") - LATENESS_MS
    jobs.write_batch(known.filter(~F.coalesce(closes, F.lit(False))), f"{base}/waiting", batch_id)
    closed = known.filter(closes)
    if closed.isEmpty():
        return
    earlier = authors(spark, base).read()
    placed = sqla.running_positions(closed).join(earlier.select("ScreenName", "seen"), "ScreenName", "left").withColumn(
        "place", F.col("position") + F.coalesce("seen", F.lit(0)))
    fan = F.col("flagged") & (F.col("place") > threshold)
    new = placed.groupBy("ScreenName").agg(F.max("place").alias("new_seen"), F.max(F.when(fan, F.col("place"))).alias("new_total"),
                                           F.count_if(fan).alias("new_count"))
    updates = stored(new.join(earlier, "ScreenName", "left").select(
        "ScreenName", F.col("new_seen").alias("seen"), F.greatest("TotalCount", "new_total").alias("TotalCount"),
        (F.coalesce("MelodyCount", F.lit(0)) + F.col("new_count")).alias("MelodyCount"), "new_count"), "author_updates")
    fans = updates.filter("new_count > 0").select(*FANS)
    jobs.write_batch(with_records(fans, F.col("ScreenName"), FANS), f"{base}/updates", batch_id)
    authors(spark, base).publish(updates.drop("new_count"), batch_id)


def start_melody_fans(spark: SparkSession, root: str, run_id: str, stream: DataFrame | None = None, **trigger) -> StreamingQuery:
    """Start finding melody fans; every update is published under the screen name. The caller stops it."""
    base = job_folder(spark, "melody_fans", run_id)
    clean = clean_stream(stream if stream is not None else read_table_stream(spark, root))
    tweets = decode.barrier(sqla.category_flags_internal(clean)).filter("ScreenName is not null and created_at_ms is not null").select(
        "partition", "offset", "created_at_ms", "tweet_id", "ScreenName", F.coalesce("IsMelody", F.lit(False)).alias("flagged"))
    return (tweets.writeStream.foreachBatch(lambda df, bid: judge_closed(spark, df, bid, base))
            .option("checkpointLocation", f"{base}/checkpoint").trigger(**trigger).start())


def melody_fans(spark: SparkSession, run_id: str) -> DataFrame:
    """The fans found so far, also while the job runs."""
    return authors(spark, job_folder(spark, "melody_fans", run_id)).read().filter("MelodyCount > 0").select(*FANS)


def melody_fans_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Find melody fans on the stream, each melody tweet judged by its author's tweet count at that moment."""
    run_id = uuid.uuid4().hex
    start_melody_fans(spark, root, run_id, availableNow=True).awaitTermination()
    return melody_fans(spark, run_id)


def keyword_count_stream(clean: DataFrame, word: str = "drum") -> DataFrame:
    """Tweets containing ``word`` per user and 30-second window of record time, each window once when it closes.

    Every tweet moves the watermark, so a window also closes when the word is
    no longer used. That is why tweets without it are counted too, as zero.
    """
    timed = clean.withColumn("_time", timecols.normalized_record_time(F.col("record_ts")))
    return (timed.withWatermark("_time", jobs.LATENESS)
            .groupBy(F.window("_time", f"{timecols.ROUND_MS // 1000} seconds"), "ScreenName")
            .agg(F.count_if(F.col("Text").contains(word)).alias("count"))
            .filter("count > 0 and ScreenName is not null")
            .select(timecols.utc_text(timecols.ts_to_ms(F.col("window.start"))).alias("WINDOW_START"), "ScreenName", "count"))


def run_drum_counts(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """All windows closed by the available input."""
    base = job_folder(spark, "drum_counts", run_id)
    counts = keyword_count_stream(clean_stream(read_table_stream(spark, root)))
    (counts.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out")
     .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema("WINDOW_START string, ScreenName string, count long").parquet(f"{base}/out")


def drum_counts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return run_drum_counts(spark, root)
