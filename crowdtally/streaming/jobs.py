"""Structured Streaming jobs over the tweet topic.

Every job reads the topic as a stream with the fixed envelope schema and
keeps its progress in a checkpoint under ``spark.checkpoint.dir``, so a
stopped job resumes where it left off without loss or repeats:

* rounds: votes are counted per 30-second round of payload time with a
  two-hour watermark and emitted in append mode, once per closed round;
* winners and playlists: each micro-batch of closed rounds is ranked and
  given clips inside ``foreachBatch``; the rotation state (earlier wins per
  category) is handed on from batch to batch, and every batch is written to
  its own ``batch_id`` folder with overwrite, so a replayed batch replaces its
  earlier attempt;
* charts: vote counts per (5-second window, reset period, category) are
  stored once the watermark passes; a tick's chart is published by the
  micro-batch whose watermark reaches it, exactly once;
* ingest: decodable tweets and quarantined bad records go to two tables;
* users: per-user counts and latest profile in update mode, upserted by
  name into a table that stays current.

``run_*`` functions run a job to the end of the available input
(``availableNow``) and return the job's output table as a batch DataFrame.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdtally.functions import timecols
from crowdtally.functions.rotation import DEFAULT_SEED, clip_number
from crowdtally.functions.text import classify_expr, UNKNOWN
from crowdtally.operators import charts, rounds, users
from crowdtally.sources import decode, tables
from crowdtally.sources.catalog import MAX_INLINE_CATEGORIES, category_catalog, load_catalog
from crowdtally.session import job_folder, stored
from crowdtally.sources.copies import KEY, keep_one, noted
from crowdtally.streaming.current import CurrentTable
from crowdtally.streaming.sinks import with_records
from crowdtally.streaming.source import read_table_stream, read_topic_files

LATENESS = "2 hours"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written one ``batch_id=N`` folder per micro-batch (empty if none yet)."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.schema(schema + ", batch_id long").parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows for other streams to follow: the folder appears as a whole and never changes.

    A batch that is run again finds its rows written and leaves them.
    """
    spark, folder = df.sparkSession, os.path.join(path, f"batch_id={batch_id}")
    if _path_exists(spark, folder):
        return
    written = os.path.join(path, f"_{uuid.uuid4().hex}")
    df.write.parquet(written)
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (written, folder))
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not name {folder}")


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Decoded tweets of a topic stream, bad records skipped.

    Repeated rows are removed exactly, by their place in the log. No time
    limit applies: after a restart one log partition may be read hours
    ahead of another, and none of its records may be lost. The places seen
    are kept in the state store, on disk.
    """
    rows = decode.barrier(decode.classify_rows(stream).drop("value"))
    return rows.filter(F.col("status") == "ok").dropDuplicates(["partition", "offset"])


def vote_stream(spark: SparkSession, root: str, tweets: DataFrame | None = None) -> DataFrame:
    """Votes with a payload time, watermarked two hours behind the newest vote.

    They are made of a stream of stored tweets, one row a record, or else of the topic.
    """
    catalog = category_catalog(tables.clip_files(spark, root), tables.category_order(spark, root))
    categories = load_catalog(catalog)
    if isinstance(categories, DataFrame):
        raise ValueError(f"live jobs take at most {MAX_INLINE_CATEGORIES} categories")
    rows = tweets
    if rows is None:
        rows = decode.barrier(decode.classify_rows(read_table_stream(spark, root)).drop("value")).filter(F.col("status") == "ok")
    voted = (rows.filter(F.col("created_at_ms").isNotNull()).withColumn("category", classify_expr(F.col("text"), categories))
             .filter(F.lower(F.col("category")) != UNKNOWN)
             .withColumn("event_ts", timecols.ms_to_ts(F.col("created_at_ms"))))
    voted = voted.withWatermark("event_ts", LATENESS)
    return voted if tweets is not None else voted.dropDuplicatesWithinWatermark(["partition", "offset"])


def round_count_stream(votes: DataFrame) -> DataFrame:
    """Closed rounds: (round_start, category, votes), each emitted once in append mode."""
    return (votes.groupBy(F.window("event_ts", f"{timecols.ROUND_MS // 1000} seconds"), "category")
            .agg(F.count(F.lit(1)).alias("votes"))
            .select(F.col("window.start").alias("round_start"), "category", "votes"))


def _run(query) -> dict:
    query.awaitTermination()
    return query.lastProgress or {}


def run_round_counts(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    base = job_folder(spark, "round_counts", run_id)
    q = (round_count_stream(vote_stream(spark, root)).writeStream.outputMode("append")
         .format("parquet").option("path", f"{base}/out")
         .option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema("round_start timestamp, category string, votes long") \
        .parquet(f"{base}/out")


WINNER_SCHEMA = "round_start timestamp, rank int, category string, votes long, clip int"
WIN_SCHEMA = "category string, wins long"
PLAYLIST_SCHEMA = "round_start timestamp, sounds array<string>, key string, value string"


def playlist_batch(spark: SparkSession, closed: DataFrame, batch_id: int, base: str,
                   catalog: DataFrame, seed: str = DEFAULT_SEED) -> None:
    """Rank one batch of closed rounds, draw clips, write winners and playlists.

    Rounds close in time order, so a category's rotation goes on from its number
    of earlier wins. These counters are the job's state: one row a category,
    which each batch takes from the one before and hands on to the next. A batch
    that is run again starts from the same counters.
    """
    winners = rounds.round_winners(closed)
    counters = (spark.read.schema(WIN_SCHEMA).parquet(f"{base}/wins/batch_id={batch_id - 1}") if batch_id
                else spark.createDataFrame([], WIN_SCHEMA))
    w = Window.partitionBy("category").orderBy("round_start")
    drawn = (winners.join(counters, "category", "left")
             .join(catalog.select("category", "n_clips"), "category", "left")
             .withColumn("d", F.coalesce("wins", F.lit(0)) + F.row_number().over(w) - 1)
             .withColumn("clip", clip_number(F.col("category"), F.col("d"), F.col("n_clips"), seed)))
    drawn = drawn.select("round_start", "rank", "category", "votes", "clip").persist()
    write_batch(drawn, f"{base}/winners", batch_id)
    new = drawn.groupBy("category").agg(F.count("*").alias("wins"))
    write_batch(counters.unionByName(new).groupBy("category").agg(F.sum("wins").alias("wins")), f"{base}/wins", batch_id)
    lists = rounds.playlists(drawn)
    write_batch(rounds.publish_playlists(lists).select("round_start", "key", "value")
                .join(lists, "round_start"), f"{base}/playlists", batch_id)
    drawn.unpersist()


def start_round_winners(spark: SparkSession, root: str, run_id: str, seed: str = DEFAULT_SEED,
                        tweets: DataFrame | None = None, **trigger) -> StreamingQuery:
    """Start appending each closed round's winners (with clips) and playlist once; the caller stops it."""
    base = job_folder(spark, "round_winners", run_id)
    catalog = category_catalog(tables.clip_files(spark, root), tables.category_order(spark, root))
    return (round_count_stream(vote_stream(spark, root, tweets)).writeStream
            .foreachBatch(lambda df, bid: playlist_batch(spark, df, bid, base, catalog, seed))
            .option("checkpointLocation", f"{base}/checkpoint").trigger(**trigger).start())


def run_round_winners(spark: SparkSession, root: str, run_id: str | None = None,
                      seed: str = DEFAULT_SEED) -> DataFrame:
    """The winners of all rounds closed by the available input."""
    run_id = run_id or uuid.uuid4().hex
    _run(start_round_winners(spark, root, run_id, seed, availableNow=True))
    return read_batches(spark, f"{job_folder(spark, 'round_winners', run_id)}/winners", WINNER_SCHEMA).drop("batch_id")


def run_round_winners_only(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    return run_round_winners(spark, root, run_id).select("round_start", "rank", "category", "votes")


def run_playlists(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or uuid.uuid4().hex
    run_round_winners(spark, root, run_id)
    return published_playlists(spark, run_id)


def published_playlists(spark: SparkSession, run_id: str) -> DataFrame:
    """The playlists published so far, also while the job runs."""
    return read_batches(spark, f"{job_folder(spark, 'round_winners', run_id)}/playlists", PLAYLIST_SCHEMA).drop("batch_id")


def playlist_rounds_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return run_playlists(spark, root).select("round_start", "sounds")


# Charts --------------------------------------------------------------------

PART_SCHEMA = "window_end timestamp, period_start long, category string, n long"
CHART_SCHEMA = ("tick timestamp, charts array<struct<sound: string, count: bigint>>, "
                "key string, value string")


def chart_part_stream(votes: DataFrame) -> DataFrame:
    """Votes per (5-second window, reset period, category), appended when closed.

    A window [s, s+5 s) closes when the watermark passes s+5 s, its votes'
    first tick.
    """
    period = timecols.span_start_ms(F.col("created_at_ms"), timecols.RESET_MS)
    return (votes.groupBy(F.window("event_ts", f"{timecols.TICK_MS // 1000} seconds"),
                          period.alias("period_start"), "category")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.end").alias("window_end"), "period_start", "category", "n"))


def final_charts(parts: DataFrame, after_ms: int | None, upto_ms: int) -> DataFrame:
    """Charts of the ticks in (after_ms, upto_ms] from the closed parts."""
    ms = timecols.ts_to_ms(F.col("window_end"))
    end = F.col("period_start") + timecols.RESET_MS
    last = end - F.pmod(end, F.lit(timecols.TICK_MS))
    lo = ms if after_ms is None else F.greatest(ms, F.lit(after_ms + timecols.TICK_MS)
                                                - F.pmod(F.lit(after_ms), F.lit(timecols.TICK_MS)))
    hi = F.least(last, F.lit(upto_ms) - F.pmod(F.lit(upto_ms), F.lit(timecols.TICK_MS)))
    ticks = (parts.filter(lo <= hi)
             .select("category", "n", F.explode(F.sequence(lo, hi, F.lit(timecols.TICK_MS)
                                                           .cast("long"))).alias("t")))
    return (ticks.groupBy("t", "category").agg(F.sum("n").alias("count"))
            .select(timecols.ms_to_ts(F.col("t")).alias("tick"),
                    F.col("category").alias("sound"), F.col("count").cast("long")))


def batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> int | None:
    """The watermark of one micro-batch in epoch milliseconds, from the stream's checkpoint; none before the first vote."""
    if batch_id < 0:
        return None
    return newest_watermark(spark, checkpoint, str(batch_id))


def newest_watermark(spark: SparkSession, checkpoint: str, batch: str = "") -> int | None:
    """The watermark that a stream has reached, in epoch milliseconds; that of one batch if it is named."""
    log = spark.read.text(f"{checkpoint}/offsets/{batch}")
    return log.agg(F.max(F.get_json_object("value", "$.batchWatermarkMs").cast("long"))).first()[0] or None


def chart_batch(spark: SparkSession, closed: DataFrame, batch_id: int, base: str) -> None:
    """Store one batch of closed parts, then write and publish the charts that it makes final.

    These are the ticks between the watermarks of the batch before and this
    one. A batch that was stopped midway is run again and replaces its own output.
    """
    write_batch(closed, f"{base}/parts", batch_id)
    upto = batch_watermark(spark, f"{base}/checkpoint", batch_id)
    if upto is None:
        return
    after = batch_watermark(spark, f"{base}/checkpoint", batch_id - 1)
    parts = read_batches(spark, f"{base}/parts", PART_SCHEMA).filter(F.col("batch_id") <= batch_id)
    if after is not None:
        # Only parts of a period that can still reach a new tick.
        parts = parts.filter(F.col("window_end") > timecols.ms_to_ts(F.lit(after - timecols.RESET_MS)))
    messages = charts.chart_messages(final_charts(parts, after, upto))
    write_batch(with_records(messages, F.lit(charts.CHART_KEY), ["charts"]), f"{base}/charts", batch_id)


def start_charts(spark: SparkSession, root: str, run_id: str, tweets: DataFrame | None = None, **trigger) -> StreamingQuery:
    """Start publishing each tick's chart once, when no later vote can change it; the caller stops it."""
    base = job_folder(spark, "chart_snapshots", run_id)
    return (chart_part_stream(vote_stream(spark, root, tweets)).writeStream.outputMode("append")
            .foreachBatch(lambda df, bid: chart_batch(spark, df, bid, base))
            .option("checkpointLocation", f"{base}/checkpoint").trigger(**trigger).start())


def published_charts(spark: SparkSession, run_id: str) -> DataFrame:
    """The charts published so far with their records, also while the job runs."""
    return read_batches(spark, f"{job_folder(spark, 'chart_snapshots', run_id)}/charts", CHART_SCHEMA).drop("batch_id")


def run_charts(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Publish the charts that the available input makes final; returns all charts."""
    run_id = run_id or uuid.uuid4().hex
    _run(start_charts(spark, root, run_id, availableNow=True))
    return published_charts(spark, run_id)


def run_chart_snapshots(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The published charts, one row per tick and category."""
    return run_charts(spark, root, run_id).select("tick", F.inline("charts"))


def chart_feed_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return run_charts(spark, root).select("tick", "charts")


# Ingest and users ----------------------------------------------------------

@contextmanager
def fresh_records(spark: SparkSession, rows: DataFrame, batch_id: int,
                  stored: list[tuple[str, str]]) -> Iterator[DataFrame]:
    """The records of one micro-batch not yet written by an earlier batch, cached while in use.

    Repeated rows are removed exactly, with no lateness rule: inside the
    batch by (partition, offset), and against the keys already stored in
    the given batch tables. Only stored keys in the batch's offset range
    are read, which Parquet statistics prune to a few row groups. A
    replayed batch ignores its own earlier attempt. Only keys are shuffled;
    texts and payloads stay where they are read.
    """
    place = F.struct(F.lit(0).alias("file"), F.monotonically_increasing_id().alias("row"))
    placed = rows.withColumn("_place", place).persist()
    try:
        fresh = keep_one(placed)
        if batch_id:
            low, high = placed.agg(F.min("offset"), F.max("offset")).first()
            for path, schema in stored if low is not None else []:
                keys = (read_batches(spark, path, schema)
                        .filter((F.col("batch_id") < batch_id) & F.col("offset").between(low, high))
                        .select(*KEY))
                known = noted(placed.select(*KEY).join(keys, KEY, "left_semi").distinct(), "known_records")
                fresh = fresh if known is None else fresh.join(known, KEY, "left_anti")
        yield fresh.drop("_place")
    finally:
        placed.unpersist()


def ingest_batch(spark: SparkSession, df: DataFrame, batch_id: int, base: str) -> None:
    """Store one micro-batch: decodable tweets and quarantined records."""
    rows = df.filter(F.col("status") != "none").select(
        "status", *decode.DECODED_COLUMNS, F.when(F.col("status") == "bad", F.col("value")).alias("raw_value"))
    with fresh_records(spark, rows, batch_id,
                       [(f"{base}/tweets", TWEET_SCHEMA),
                        (f"{base}/quarantine", QUARANTINE_SCHEMA)]) as fresh:
        write_batch_once(fresh.filter(F.col("status") == "ok").select(*decode.DECODED_COLUMNS),
                         f"{base}/tweets", batch_id)
        write_batch(fresh.filter(F.col("status") == "bad").select(
            "partition", "offset", "record_ts", "raw_value"), f"{base}/quarantine", batch_id)


TWEET_SCHEMA = ("partition int, offset long, record_ts timestamp, created_at_ms long, "
                "tweet_id long, text string, source string, screen_name string, "
                "user_name string, image_url string, hashtags array<string>")
QUARANTINE_SCHEMA = "partition int, offset long, record_ts timestamp, raw_value binary"


def start_ingest(spark: SparkSession, root: str, run_id: str, files_per_batch: int | None = None, **trigger) -> StreamingQuery:
    """Start storing decodable tweets and quarantining bad records; the caller stops it."""
    base = job_folder(spark, "tweet_topic_ingest", run_id)
    rows = decode.classify_rows(read_topic_files(spark, tables.table_path(root, tables.TWEET_LOG), files_per_batch))
    return (rows.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, base))
            .option("checkpointLocation", f"{base}/checkpoint").trigger(**trigger).start())


def run_ingest(spark: SparkSession, root: str, run_id: str | None = None) -> str:
    """Store decodable tweets and quarantine bad records; returns the job folder."""
    run_id = run_id or uuid.uuid4().hex
    _run(start_ingest(spark, root, run_id, availableNow=True))
    return job_folder(spark, "tweet_topic_ingest", run_id)


def stored_tweets(spark: SparkSession, run_id: str, files_per_batch: int | None = None) -> DataFrame:
    """Follow the tweets that an ingest stores, as a stream with one row a record."""
    reader = spark.readStream.schema(TWEET_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{job_folder(spark, 'tweet_topic_ingest', run_id)}/tweets/batch_id=*")


def tweet_topic_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_ingest(spark, root)
    return read_batches(spark, f"{base}/tweets", TWEET_SCHEMA).drop("batch_id")


def reconcile(log: DataFrame, stored: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per log partition, where its records went: stored, quarantined, without a tweet, missing or lost.

    Places in the log are kept as bitmaps of 64 offsets. So tasks hold and
    shuffle one short row for 64 records, however large the log is. The tables
    tell what became of a payload, so none is parsed here.
    """
    bit, zero = F.expr("shiftleft(1L, cast(offset & 63 as int))"), F.lit(0).cast("long")
    marks = ["logged", "stored", "quarantined", "seen", "no_tweet", "kept"]

    def marked(rows: DataFrame, place: Column, **values) -> DataFrame:
        return rows.select("partition", F.expr("shiftright(offset, 6)").alias("block"), place.alias("place"),
                           *(values.get(m, zero).cast("long").alias(m) for m in marks))

    nowhere = F.lit(None).cast("long")
    blocks = (marked(decode.classify_rows(log), F.col("offset"), logged=F.lit(1), seen=bit,
                     no_tweet=F.when(F.col("no_tweet"), bit).otherwise(zero))
              .unionByName(marked(stored, nowhere, stored=F.lit(1), kept=bit))
              .unionByName(marked(quarantined, nowhere, quarantined=F.lit(1), kept=bit))
              .groupBy("partition", "block").agg(
                  F.min("place").alias("first"), F.max("place").alias("last"),
                  *(F.sum(m).alias(m) for m in marks[:3]), *(F.bit_or(m).alias(m) for m in marks[3:])))
    records = F.sum(F.bit_count("seen"))
    return blocks.groupBy("partition").agg(
        records.alias("records"), (F.sum("logged") - records).alias("copies"),
        (F.max("last") - F.min("first") + 1 - records).alias("missing"),
        F.sum(F.bit_count("no_tweet")).alias("no_tweet"), F.sum("stored").alias("stored"),
        F.sum("quarantined").alias("quarantined"),
        F.sum(F.expr("bit_count(seen & ~(no_tweet | kept))")).alias("lost")).filter("records > 0")


def ingest_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the topic, then account for every record of the log."""
    base = run_ingest(spark, root)
    return reconcile(tables.tweet_log(spark, root), read_batches(spark, f"{base}/tweets", TWEET_SCHEMA),
                     read_batches(spark, f"{base}/quarantine", QUARANTINE_SCHEMA))


USER_SCHEMA = "name string, imgUri string, tweetCount long, key string, value string"


def user_update_stream(tweets: DataFrame) -> DataFrame:
    """Per-user count and latest image, emitted as updates."""
    return users.user_activity(tweets)


def current_users(spark: SparkSession, base: str) -> CurrentTable:
    return CurrentTable(spark, f"{base}/current", "name", "name string, imgUri string, tweetCount long")


def users_batch(spark: SparkSession, df: DataFrame, batch_id: int, base: str) -> None:
    """Publish one batch of updates and put them into the users table."""
    published = df.select("name", "imgUri", "tweetCount",
                          F.col("name").alias("key"),
                          F.to_json(F.struct("name", "imgUri", "tweetCount"),
                                    users.JSON_OPTIONS).alias("value"))
    write_batch(published, f"{base}/updates", batch_id)
    written = spark.read.schema(USER_SCHEMA).parquet(f"{base}/updates/batch_id={batch_id}")
    current_users(spark, base).publish(written.select("name", "imgUri", "tweetCount"), batch_id)


def start_users(spark: SparkSession, root: str, run_id: str, tweets: DataFrame | None = None, **trigger) -> StreamingQuery:
    """Start keeping the users table; the caller stops it."""
    base = job_folder(spark, "user_activity", run_id)
    return (user_update_stream(tweets if tweets is not None else decoded_stream(read_table_stream(spark, root)))
            .writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: users_batch(spark, df, bid, base))
            .option("checkpointLocation", f"{base}/checkpoint").trigger(**trigger).start())


def run_users(spark: SparkSession, root: str, run_id: str | None = None) -> str:
    run_id = run_id or uuid.uuid4().hex
    _run(start_users(spark, root, run_id, availableNow=True))
    return job_folder(spark, "user_activity", run_id)


def users_table(spark: SparkSession, base: str) -> DataFrame:
    """The users table as of now."""
    return current_users(spark, base).read()


def user_activity_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return users_table(spark, run_users(spark, root))


def start_category_counts(spark: SparkSession, root: str, run_id: str, tweets: DataFrame | None = None,
                          **trigger) -> StreamingQuery:
    """Start counting all votes per category; the counts live in the query's state. The caller stops it."""
    base = job_folder(spark, "category_counts", run_id)
    return (vote_stream(spark, root, tweets).groupBy("category").agg(F.count("*").alias("votes"))
            .writeStream.outputMode("update").format("noop")
            .option("checkpointLocation", f"{base}/checkpoint").trigger(**trigger).start())


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts or profiles that a query keeps, as of its last finished micro-batch.

    The query may be running. Of its stateful steps, the aggregation is read.
    """
    steps = spark.read.format("state-metadata").load(checkpoint).filter("operatorName = 'stateStoreSave'")
    operator = steps.agg(F.max("operatorId")).first()[0]
    return spark.read.format("statestore").option("operatorId", operator).load(checkpoint).select("key.*", "value.*")


def read_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the votes per category and the users' counts and images from two queries while they run."""
    run_id = uuid.uuid4().hex
    running = [start_category_counts(spark, root, run_id, processingTime="1 second"),
               start_users(spark, root, run_id, processingTime="1 second")]
    try:
        for query in running:
            query.processAllAvailable()
        votes, profiles = (read_state(spark, f"{job_folder(spark, job, run_id)}/checkpoint")
                           for job in ("category_counts", "user_activity"))
        found = stored(
            votes.select(F.lit("category").alias("kind"), F.col("category").alias("name"), "count",
                         F.lit(None).cast("string").alias("imgUri")).unionByName(
                profiles.select(F.lit("user").alias("kind"), F.col("screen_name").alias("name"), "count",
                                F.col("valueWithExtremumOrdering").alias("imgUri"))), "read_state")
        if not all(query.isActive for query in running):
            raise RuntimeError("a query stopped while its state was read")
        return found
    finally:
        for query in running:
            query.stop()


CHANGELOG_SCHEMA = "name string, count long, committed_at timestamp"


def start_count_changelog(spark: SparkSession, root: str, run_id: str, **trigger) -> StreamingQuery:
    """Start the per-user count table as its stream of updates; the caller stops it.

    The count is an update-mode aggregation; every trigger commits one
    update per user whose count changed since the last commit. ``trigger``
    is what Spark's ``trigger`` takes, for example ``processingTime="5 seconds"``.
    """
    base = job_folder(spark, "count_changelog", run_id)
    tweets = decoded_stream(read_table_stream(spark, root))
    counts = (users.authored(tweets).groupBy(F.col("screen_name").alias("name"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: write_batch(
                df.withColumn("committed_at", F.current_timestamp()),
                f"{base}/updates", bid))
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(**trigger).start())


def count_updates(spark: SparkSession, run_id: str) -> DataFrame:
    """The updates committed so far, also while the job runs; one folder per commit."""
    return read_batches(spark, f"{job_folder(spark, 'count_changelog', run_id)}/updates", CHANGELOG_SCHEMA)


def run_count_changelog(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Process the available input and return all updates."""
    run_id = run_id or uuid.uuid4().hex
    _run(start_count_changelog(spark, root, run_id, availableNow=True))
    return count_updates(spark, run_id)
