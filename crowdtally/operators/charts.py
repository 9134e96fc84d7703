"""The live chart: running vote counts per category, re-published every tick.

A vote at time t counts at every tick T (an epoch multiple of 5 s) with
t < T <= the end of t's reset period (epoch-aligned spans of 30.2 s). The
votes are first counted per (category, first tick, period) with a partial
aggregate, and only those few rows are expanded to the ticks they reach
(at most seven per period), so the expansion never touches raw votes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.functions import timecols
from crowdtally.operators import votes as V
from crowdtally.streaming.sinks import publish_rows

CHART_KEY = "CHARTS"
TOP_K = 5


def _first_tick(ms: Column, tick_ms: int) -> Column:
    """The first tick strictly after ``ms``."""
    return timecols.span_start_ms(ms, tick_ms) + tick_ms


def chart_snapshots(vote_rows: DataFrame, tick_ms: int = timecols.TICK_MS,
                    reset_ms: int = timecols.RESET_MS) -> DataFrame:
    """One row per (tick, category) with a positive running count."""
    ms = F.col("created_at_ms")
    period_end = timecols.span_start_ms(ms, reset_ms) + reset_ms
    grouped = (vote_rows.filter(ms.isNotNull())
               .groupBy("category",
                        _first_tick(ms, tick_ms).alias("first_tick"),
                        (period_end - F.pmod(period_end, F.lit(tick_ms))).alias("last_tick"))
               .agg(F.count(F.lit(1)).alias("n")))
    reach = grouped.filter(F.col("first_tick") <= F.col("last_tick"))
    ticks = reach.select(
        "category", "n",
        F.explode(F.sequence("first_tick", "last_tick", F.lit(tick_ms).cast("long"))).alias("tick_ms"))
    return (ticks.groupBy("tick_ms", "category").agg(F.sum("n").alias("count"))
            .select(timecols.ms_to_ts(F.col("tick_ms")).alias("tick"),
                    F.col("category").alias("sound"), F.col("count").cast("long")))


def chart_messages(snapshots: DataFrame) -> DataFrame:
    """One row per tick: the whole chart, highest count first, then name."""
    return (snapshots.groupBy("tick")
            .agg(F.array_sort(F.collect_list(F.struct(
                (-F.col("count")).alias("neg"), F.col("sound"), F.col("count")))).alias("_c"))
            .select("tick", F.transform("_c", lambda e: F.struct(
                e["sound"].alias("sound"), e["count"].alias("count"))).alias("charts")))


def publish_charts(messages: DataFrame) -> DataFrame:
    """Charts as keyed JSON records: key 'CHARTS', value {"charts": [...]}."""
    return messages.select(
        F.lit(CHART_KEY).alias("key"),
        F.to_json(F.struct("charts"), {"ignoreNullFields": "false"}).alias("value"), "tick")


def chart_ranks(snapshots: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each snapshot row with its rank inside its tick and a top-k mark."""
    w = Window.partitionBy("tick").orderBy(F.desc("count"), F.asc("sound"))
    ranked = snapshots.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("tick", "sound", "count", "rank", (F.col("rank") <= k).alias("is_top"))


def latest_chart(snapshots: DataFrame) -> DataFrame:
    """The chart at the greatest tick; an older chart stays until replaced."""
    newest = snapshots.select(F.max("tick")).scalar()
    return snapshots.filter(F.col("tick") == newest).select("tick", "sound", "count")


def category_counts_map(vote_rows: DataFrame, reset_ms: int = timecols.RESET_MS) -> DataFrame:
    """Counts of the current reset period (the one holding the newest vote) as one map."""
    ms = F.col("created_at_ms")
    dated = vote_rows.filter(ms.isNotNull())
    current = dated.select(timecols.span_start_ms(F.max(ms), reset_ms)).scalar()
    in_period = (dated.filter(timecols.span_start_ms(ms, reset_ms) == current)
                 .groupBy("category").agg(F.count(F.lit(1)).alias("n")))
    return in_period.agg(F.coalesce(
        F.map_from_entries(F.collect_list(F.struct("category", "n"))),
        F.create_map().cast("map<string,bigint>")).alias("counts"))


# Jobs over the table folder ------------------------------------------------

def _votes(spark: SparkSession, root: str) -> DataFrame:
    return V.load_votes(spark, root, "created_at_ms")


def chart_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return chart_snapshots(_votes(spark, root))


def chart_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every tick's chart."""
    return publish_rows(chart_messages(chart_snapshots(_votes(spark, root))), F.lit(CHART_KEY), ["charts"], "charts")


def chart_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    return chart_ranks(chart_snapshots(_votes(spark, root)))


def latest_chart_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_chart(chart_snapshots(_votes(spark, root)))


def category_counts_map_job(spark: SparkSession, root: str) -> DataFrame:
    return category_counts_map(_votes(spark, root))
