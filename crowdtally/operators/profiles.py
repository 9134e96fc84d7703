"""The history of user profiles: which name and image a user had, and when.

A version of a profile is a run of a user's records, in order, that agree in name and
image. One user may hold a large share of all records, so no user's records are
gathered: they are cut into ranges, runs are found within each range, and only the
runs, few against the records, are put together per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.functions import timecols
from crowdtally.operators.users import authored
from crowdtally.session import stored
from crowdtally.sources import decode, tables

PLACE = ["created_at_ms", "tweet_id", "partition", "offset"]


def _runs(rows: DataFrame, group: list[str], order: list) -> DataFrame:
    """Rows (``group``, ``profile``, ``n``, ``first``), with rows in a row that have equal profiles merged."""
    window = Window.partitionBy(*group).orderBy(*order)
    changes = F.when(F.row_number().over(window) == 1, 1).when(F.lag("profile").over(window).eqNullSafe(F.col("profile")), 0).otherwise(1)
    numbered = rows.withColumn("_new", changes).withColumn("run", F.sum("_new").over(window))
    return numbered.groupBy(*group, "run").agg(F.min_by("profile", "first").alias("profile"), F.sum("n").alias("n"), F.min("first").alias("first"))


def profile_history(tweets: DataFrame) -> DataFrame:
    """Every version of every user's profile, with the time from which and up to which it was in use.

    Records are ordered by creation time, then id (null first), partition and
    offset; those without a creation time or an author don't count. A profile that
    comes back after another one is a new version. The last version has no end.
    """
    rows = authored(tweets).filter("created_at_ms is not null").select(
        F.col("screen_name").alias("name"), F.struct("user_name", "image_url").alias("profile"),
        F.struct(*PLACE).alias("first"), F.lit(1).cast("long").alias("n"))
    # The range of a row is written down, as the same ranges need not be cut twice.
    ranged = stored(rows.repartitionByRange("name", "first").withColumn("range", F.spark_partition_id()), "profile_ranges")
    runs = _runs(ranged, ["range", "name"], ["first"])
    versions = _runs(runs.select("name", "profile", "first", "n"), ["name"], ["first"])
    start = timecols.ms_to_ts(F.col("first.created_at_ms"))
    return versions.select(
        "name", F.col("run").cast("int").alias("version"), "profile.user_name", F.col("profile.image_url").alias("imgUri"),
        start.alias("valid_from"), F.lead(start).over(Window.partitionBy("name").orderBy("run")).alias("valid_to"), F.col("n").alias("tweets"))


def user_profile_history_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_history(decode.decode_skip_corrupt(tables.tweet_log(spark, root)))
