"""Running the playlist, chart and user jobs together, printing and relaying.

``start_all`` feeds one topic to the three jobs and their five outputs
(playlists, charts, user messages, user profiles, users). An ingest reads and
decodes the topic once, and the jobs follow the tweets that it stores. They run side by
side, each in a scheduler pool of its own, so that none waits for another's
micro-batch where the session schedules fairly. ``stop_between_batches`` ends them
when each has just finished a micro-batch. Started again with the same ``run_id``,
every job goes on from its checkpoint.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from crowdtally.operators import charts, rounds, users
from crowdtally.session import job_folder
from crowdtally.sources import decode
from crowdtally.streaming import jobs
from crowdtally.streaming.source import read_table_stream

MESSAGE_SCHEMA = "partition int, offset long, key string, value string"


def write_feeds(tweets: DataFrame, batch_id: int, base: str) -> None:
    jobs.write_batch(users.keyed_json(users.user_messages(tweets), "name",
                                      ["name", "message"]), f"{base}/user_message", batch_id)
    jobs.write_batch(users.keyed_json(users.user_profiles(tweets), "name",
                                      ["name", "imgUri", "tweetCount"]),
                     f"{base}/user_feed", batch_id)


def feeds_batch(spark: SparkSession, df: DataFrame, batch_id: int, base: str) -> None:
    with jobs.fresh_records(
            spark, df.filter((F.col("status") == "ok") & F.col("screen_name").isNotNull()).drop("value"),
            batch_id, [(f"{base}/user_message", MESSAGE_SCHEMA)]) as tweets:
        write_feeds(tweets, batch_id, base)


def start_feeds(spark: SparkSession, root: str, run_id: str, tweets: DataFrame | None = None, **trigger) -> StreamingQuery:
    """Start the per-tweet user-message and user-profile outputs, as keyed JSON records; the caller stops it.

    Both are written one folder per micro-batch, from a stream of stored tweets or
    else from one read of the topic, with repeated records removed exactly.
    """
    base = job_folder(spark, "feeds", run_id)
    if tweets is not None:
        out = tweets.writeStream.foreachBatch(lambda df, bid: write_feeds(df, bid, base))
    else:
        out = decode.classify_rows(read_table_stream(spark, root)).writeStream.foreachBatch(
            lambda df, bid: feeds_batch(spark, df, bid, base))
    return out.option("checkpointLocation", f"{base}/checkpoint").trigger(**trigger).start()


def run_feeds(spark: SparkSession, root: str, run_id: str | None = None) -> str:
    """Write both outputs to the end of the available input; returns the job folder."""
    run_id = run_id or uuid.uuid4().hex
    start_feeds(spark, root, run_id, availableNow=True).awaitTermination()
    return job_folder(spark, "feeds", run_id)


STARTS = {"playlists": jobs.start_round_winners, "charts": jobs.start_charts, "users": jobs.start_users, "feeds": start_feeds}


class BatchEnds(StreamingQueryListener):
    """Tells when a query finishes its next micro-batch, finds nothing to do, or ends."""

    def __init__(self) -> None:
        self.seen: dict[str, Event] = defaultdict(Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.seen[str(event.progress.id)].set()

    def onQueryIdle(self, event) -> None:
        self.seen[str(event.id)].set()

    def onQueryTerminated(self, event) -> None:
        self.seen[str(event.id)].set()


@contextmanager
def batch_ends(spark: SparkSession) -> Iterator[Callable[[StreamingQuery], None]]:
    """Gives a function that waits until a query has finished a micro-batch from now on, or has nothing to do."""
    ends = BatchEnds()
    spark.streams.addListener(ends)

    def wait(query: StreamingQuery) -> None:
        while query.isActive and not ends.seen[query.id].wait(0.5):
            pass

    try:
        yield wait
    finally:
        spark.streams.removeListener(ends)


def start_all(spark: SparkSession, root: str, run_id: str, files_per_batch: int | None = None, **trigger) -> list[StreamingQuery]:
    """Start the ingest of one topic, and all jobs side by side on the tweets that it stores.

    The jobs start after the first micro-batch of the ingest; where only the available
    input is wanted, after its last.
    """
    queries = []
    try:
        with batch_ends(spark) as wait:
            queries.append(jobs.start_ingest(spark, root, run_id, files_per_batch, **trigger))
            if "availableNow" in trigger:
                queries[0].awaitTermination()
            else:
                wait(queries[0])
        for name, start in STARTS.items():
            # A query keeps the pool that was set when it was started.
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
            queries.append(start(spark, root, run_id, tweets=jobs.stored_tweets(spark, run_id, files_per_batch), **trigger))
    except Exception:
        for query in queries:
            query.stop()
        raise
    finally:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)
    return queries


def stop_between_batches(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Stop each query as soon as it has finished a micro-batch."""
    with batch_ends(spark) as wait, ThreadPoolExecutor(len(queries)) as pool:
        def stop(query: StreamingQuery) -> None:
            wait(query)
            query.stop()

        list(pool.map(stop, queries))


def outputs(spark: SparkSession, run_id: str) -> dict[str, DataFrame]:
    """The five outputs as of now, also while the jobs run."""
    feeds = job_folder(spark, "feeds", run_id)
    return {
        "sounds": jobs.published_playlists(spark, run_id).select("key", "value"),
        "charts": jobs.published_charts(spark, run_id).select("key", "value"),
        "user-message": jobs.read_batches(spark, f"{feeds}/user_message", MESSAGE_SCHEMA).drop("batch_id"),
        "user-feed": jobs.read_batches(spark, f"{feeds}/user_feed", MESSAGE_SCHEMA).drop("batch_id"),
        "users": jobs.users_table(spark, job_folder(spark, "user_activity", run_id)).select(
            F.col("name").alias("key"),
            F.to_json(F.struct("name", "imgUri", "tweetCount"), users.JSON_OPTIONS).alias("value")),
    }


def run_all(spark: SparkSession, root: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """Run every job to the end of the input, side by side; returns the five outputs."""
    run_id = run_id or uuid.uuid4().hex
    queries = start_all(spark, root, run_id, availableNow=True)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        # If one fails, the others are not left running.
        for query in queries:
            query.stop()
    return outputs(spark, run_id)


def all_topologies_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Run all jobs live, stop them, go on from the checkpoints to the end, and once more.

    The last start finds no new input, so every output keeps its row count;
    the summary lists both counts per output.
    """
    run_id = uuid.uuid4().hex
    stop_between_batches(spark, start_all(spark, root, run_id, processingTime="1 second"))
    first = {k: v.count() for k, v in run_all(spark, root, run_id).items()}
    again = run_all(spark, root, run_id)
    parts = [again[k].agg(F.count(F.lit(1)).alias("rows_after_restart"))
             .select(F.lit(k).alias("output"), F.lit(first[k]).cast("long").alias("rows"),
                     "rows_after_restart") for k in again]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Relay -----------------------------------------------------------------------

PLAYLIST_JSON = "sounds ARRAY<STRING>"
CHART_JSON = "charts ARRAY<STRUCT<sound: STRING, count: BIGINT>>"
MESSAGE_JSON = "name STRING, message STRING"
EVENT_COLUMNS = ["event", "key", "sounds", "charts", "name", "message"]


def relay_decode(records: DataFrame, event: str) -> DataFrame:
    """Decode one output's keyed JSON records, substituting a default when unreadable.

    Playlists default to an empty list, charts to an empty chart, and user
    messages to ('', ''), as the relay does before pushing to clients.
    """
    empty_sounds = F.array().cast("array<string>")
    empty_chart = F.array().cast("array<struct<sound:string,count:bigint>>")
    if event == "sounds":
        p = F.from_json("value", PLAYLIST_JSON)
        sounds = F.when(p["sounds"].isNotNull(), p["sounds"]).otherwise(empty_sounds)
        return records.select(F.lit(event).alias("event"), "key", sounds.alias("sounds"),
                              F.lit(None).cast("array<struct<sound:string,count:bigint>>")
                              .alias("charts"), F.lit(None).cast("string").alias("name"),
                              F.lit(None).cast("string").alias("message"))
    if event == "charts":
        p = F.from_json("value", CHART_JSON)
        chart = F.when(p["charts"].isNotNull(), p["charts"]).otherwise(empty_chart)
        return records.select(F.lit(event).alias("event"), "key",
                              F.lit(None).cast("array<string>").alias("sounds"),
                              chart.alias("charts"), F.lit(None).cast("string").alias("name"),
                              F.lit(None).cast("string").alias("message"))
    p = F.from_json("value", MESSAGE_JSON)
    usable = p["name"].isNotNull() & p["message"].isNotNull()
    return records.select(F.lit(event).alias("event"), "key",
                          F.lit(None).cast("array<string>").alias("sounds"),
                          F.lit(None).cast("array<struct<sound:string,count:bigint>>")
                          .alias("charts"),
                          F.when(usable, p["name"]).otherwise(F.lit("")).alias("name"),
                          F.when(usable, p["message"]).otherwise(F.lit("")).alias("message"))


def relay_events_job(spark: SparkSession, root: str) -> DataFrame:
    """The playlist, chart and user-message outputs as the relay forwards them."""
    playlists = rounds.publish_playlists(rounds.playlist_rounds_job(spark, root))
    chart_feed = charts.publish_charts(charts.chart_feed_job(spark, root))
    messages = users.keyed_json(
        users.user_messages(users._tweets(spark, root)), "name", ["name", "message"])
    return (relay_decode(playlists, "sounds")
            .unionByName(relay_decode(chart_feed, "charts"))
            .unionByName(relay_decode(messages, "user-message")))


# Console -------------------------------------------------------------------

PRINTED_SCHEMA = "printed long"


def print_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Print rows to the task's console, and give their number."""
    printed = 0
    for batch in batches:
        for row in batch.to_pylist():
            print(" | ".join(map(str, row.values())), flush=True)
        printed += batch.num_rows
    yield pa.RecordBatch.from_pydict({"printed": [printed]})


def print_stream(stream: DataFrame, base: str) -> DataFrame:
    """Print every record of a stream where it is processed; returns the number printed per micro-batch.

    Records appear on the executors' consoles and never pass through the
    driver. A task that is run again prints its records again, but they count once.
    """
    def batch(rows: DataFrame, batch_id: int) -> None:
        jobs.write_batch(rows.mapInArrow(print_rows, PRINTED_SCHEMA), f"{base}/printed", batch_id)

    (stream.writeStream.foreachBatch(batch).option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return jobs.read_batches(stream.sparkSession, f"{base}/printed", PRINTED_SCHEMA).groupBy("batch_id").agg(
        F.sum("printed").alias("printed"))


def print_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Print every user message of the topic as the stream runs."""
    tweets = jobs.decoded_stream(read_table_stream(spark, root))
    return print_stream(users.user_messages(tweets), job_folder(spark, "print_stream"))
