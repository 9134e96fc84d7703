"""Rounds, winners, clip rotation and playlists.

Votes are counted per category in epoch-aligned half-open 30-second rounds
of payload time (``CreatedAt``); each round starts from zero. The five
most-voted categories of a round win (votes descending, then name), each
winner gets the next clip of its category's rotation, and the winners'
clip paths form the round's playlist.

Plan shape: the count is a partial/final hash aggregate, so a hot category
costs one row per task before the shuffle. Ranking windows run over the
aggregated (round, category) rows only, never over raw votes, and the
rotation window runs over at most five winners per round.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.functions import timecols
from crowdtally.functions.rotation import DEFAULT_SEED, clip_number, clip_path
from crowdtally.functions.text import mentions_keyword
from crowdtally.operators import votes as V
from crowdtally.sources import tables
from crowdtally.streaming.sinks import publish_rows

TOP_K = 5
PLAYLIST_KEY = "TOPS"


def round_counts(vote_rows: DataFrame, size_ms: int = timecols.ROUND_MS) -> DataFrame:
    """Votes per (round, category); votes without a CreatedAt are left out."""
    ms = F.col("created_at_ms")
    return (vote_rows.filter(ms.isNotNull())
            .groupBy(timecols.ms_to_ts(timecols.span_start_ms(ms, size_ms)).alias("round_start"),
                     "category")
            .agg(F.count(F.lit(1)).alias("votes")))


def round_winners(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most-voted categories of each round, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial window-group limit, so
    at most k rows per round leave each task.
    """
    w = Window.partitionBy("round_start").orderBy(F.desc("votes"), F.asc("category"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("round_start", F.col("rank").cast("int"), "category", "votes"))


def clip_rotation(winners: DataFrame, catalog: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """Each winner with its clip number, rotating per category in round order."""
    w = Window.partitionBy("category").orderBy("round_start")
    counted = winners.withColumn("wins_before", F.row_number().over(w) - 1)
    joined = counted.join(catalog.select("category", "n_clips"), "category", "left")
    return joined.select(
        "round_start", "rank", "category",
        clip_number(F.col("category"), F.col("wins_before"), F.col("n_clips"), seed).alias("clip"))


def playlists(rotated: DataFrame) -> DataFrame:
    """One row per round: the winners' clip paths in rank order.

    Winners without a clip are left out, and a round whose list would be
    empty gives no row. Each group holds at most five winners.
    """
    playable = rotated.filter(F.col("clip").isNotNull())
    return (playable.groupBy("round_start")
            .agg(F.array_sort(F.collect_list(F.struct(
                "rank", clip_path(F.col("category"), F.col("clip")).alias("path")))).alias("_s"))
            .select("round_start", F.transform("_s", lambda e: e["path"]).alias("sounds")))


def publish_playlists(lists: DataFrame) -> DataFrame:
    """Playlists as keyed JSON records: key 'TOPS', value {"sounds": [...]}."""
    return lists.select(
        F.lit(PLAYLIST_KEY).alias("key"),
        F.to_json(F.struct("sounds"), {"ignoreNullFields": "false"}).alias("value"),
        "round_start")


def open_round_top(vote_rows: DataFrame, as_of: dt.datetime, k: int = TOP_K,
                   size_ms: int = timecols.ROUND_MS) -> DataFrame:
    """The leading categories of the round in progress at ``as_of``."""
    as_of_ms = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) \
        if as_of.tzinfo is None else int(as_of.timestamp() * 1000)
    start_ms = as_of_ms - as_of_ms % size_ms
    ms = F.col("created_at_ms")
    counts = (vote_rows.filter((ms >= start_ms) & (ms < as_of_ms))
              .groupBy(F.col("category").alias("name"))
              .agg(F.count(F.lit(1)).alias("count")))
    top = counts.orderBy(F.desc("count"), F.asc("name")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "count")


def category_history(counts: DataFrame, category: str, start: dt.datetime,
                     end: dt.datetime) -> DataFrame:
    """One category's votes per round whose start lies in [start, end)."""
    rows = counts.filter((F.col("category") == category)
                         & (F.col("round_start") >= F.lit(start))
                         & (F.col("round_start") < F.lit(end)))
    return rows.select(
        "round_start", F.col("votes").alias("count"),
        F.format_string("times = %d - count = %d",
                        timecols.ts_to_ms(F.col("round_start")), F.col("votes")).alias("line"))


# Jobs over the table folder ------------------------------------------------

def _votes(spark: SparkSession, root: str) -> DataFrame:
    return V.load_votes(spark, root, "created_at_ms")


def round_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return round_counts(_votes(spark, root))


def round_winners_job(spark: SparkSession, root: str) -> DataFrame:
    return round_winners(round_counts(_votes(spark, root)))


def tracked_round_winners_job(spark: SparkSession, root: str, keywords=None) -> DataFrame:
    """Winners counting only votes whose text carries a tracked word."""
    i = V.load_inputs(spark, root)
    tracked = i.tweets.filter(F.col("text").isNotNull()
                              & mentions_keyword(F.col("text"), keywords))
    return round_winners(round_counts(V.votes(V.classify(tracked, i.categories))))


def clip_rotation_job(spark: SparkSession, root: str, seed: str = DEFAULT_SEED) -> DataFrame:
    catalog, categories = V.voting_catalog(spark, root)
    v = V.log_votes(tables.tweet_log(spark, root), categories, "created_at_ms")
    # A catalog that was loaded as a list is small.
    sent = F.broadcast(catalog) if isinstance(categories, list) else catalog
    return clip_rotation(round_winners(round_counts(v)), sent, seed)


def playlist_rounds_job(spark: SparkSession, root: str, seed: str = DEFAULT_SEED) -> DataFrame:
    """Publish every round's playlist."""
    return publish_rows(playlists(clip_rotation_job(spark, root, seed)), F.lit(PLAYLIST_KEY), ["sounds"], "sounds")


def open_round_top_job(spark: SparkSession, root: str,
                       as_of: dt.datetime = dt.datetime(2026, 6, 12, 21, 7, 45,
                                                        tzinfo=dt.timezone.utc)) -> DataFrame:
    return open_round_top(_votes(spark, root), as_of)


def category_history_job(spark: SparkSession, root: str, category: str = "drum",
                         start: dt.datetime = dt.datetime(2026, 6, 12, 18, tzinfo=dt.timezone.utc),
                         end: dt.datetime = dt.datetime(2026, 6, 12, 20, tzinfo=dt.timezone.utc)
                         ) -> DataFrame:
    return category_history(round_counts(_votes(spark, root)), category, start, end)
