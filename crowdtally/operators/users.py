"""User activity: message and profile feeds, counts, leaderboards.

Users are screen names compared exactly (case, trailing spaces and Unicode
all distinguish). The order of a user's records is (CreatedAt, Id,
partition, offset) ascending with a missing CreatedAt first.

Per-user results are single hash aggregates (``count``, ``max_by``,
``min_by``) with map-side partial aggregation, so the screen name that
holds a large share of all records adds one partial row per task to the
shuffle instead of all of its records. The count and the latest profile
come from one aggregation over the same stream, which is the deterministic
form of joining a count table to a profile table: a user whose profile is
missing keeps a null image.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.functions import timecols
from crowdtally.sources import decode, tables
from crowdtally.streaming.sinks import JSON_OPTIONS, publish_rows


def order_key() -> Column:
    """A record's place in its user's history; struct order puts null first."""
    return F.struct("created_at_ms", "tweet_id", "partition", "offset")


def authored(tweets: DataFrame) -> DataFrame:
    """Decoded tweets that have a screen name."""
    return tweets.filter(F.col("screen_name").isNotNull())


def user_messages(tweets: DataFrame) -> DataFrame:
    """One (name, message) row per tweet with an author."""
    return authored(tweets).select("partition", "offset", F.col("screen_name").alias("name"),
                                   F.col("text").alias("message"))


def user_profiles(tweets: DataFrame) -> DataFrame:
    """One profile row per tweet with an author; the count is always zero."""
    return authored(tweets).select("partition", "offset", F.col("screen_name").alias("name"),
                                   F.col("image_url").alias("imgUri"),
                                   F.lit(0).cast("long").alias("tweetCount"))


def keyed_json(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Rows as keyed JSON records with null fields written as null."""
    return df.select(F.col(key).alias("key"),
                     F.to_json(F.struct(*fields), JSON_OPTIONS).alias("value"),
                     *[c for c in df.columns if c in ("partition", "offset")])


def user_activity(tweets: DataFrame) -> DataFrame:
    """Per user: all-time record count and the image of the latest record."""
    return (authored(tweets).groupBy(F.col("screen_name").alias("name"))
            .agg(F.max_by("image_url", order_key()).alias("imgUri"),
                 F.count(F.lit(1)).alias("tweetCount"))
            .select("name", "imgUri", "tweetCount"))


def user_directory(tweets: DataFrame) -> DataFrame:
    """Every user's latest profile image, with the directory's zero count."""
    return (authored(tweets).groupBy(F.col("screen_name").alias("name"))
            .agg(F.max_by("image_url", order_key()).alias("imgUri"))
            .select("name", "imgUri", F.lit(0).cast("long").alias("tweetCount")))


def leaderboard_state(tweets: DataFrame) -> DataFrame:
    """The client's fold of user updates: first image seen, latest count."""
    return (authored(tweets).groupBy(F.col("screen_name").alias("name"))
            .agg(F.min_by("image_url", order_key()).alias("imgUri"),
                 F.count(F.lit(1)).alias("tweetCount"))
            .select("name", "imgUri", "tweetCount"))


def top_users(board: DataFrame, k: int = 5) -> DataFrame:
    """The k most active users; a per-task top-k then a k-row ranking."""
    top = board.orderBy(F.desc("tweetCount"), F.asc("name")).limit(k)
    w = Window.orderBy(F.desc("tweetCount"), F.asc("name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "name", "imgUri", "tweetCount")


def user_counts_page(activity: DataFrame, n: int = 20) -> DataFrame:
    """The first n users by screen name (byte order) with their counts."""
    return (activity.orderBy("name").limit(n)
            .select("name", F.col("tweetCount").alias("count")))


def user_counts_map(activity: DataFrame) -> DataFrame:
    """Every user's count as one map. The result is a single row by design,
    so its size grows with the user base."""
    return activity.agg(F.coalesce(
        F.map_from_entries(F.collect_list(F.struct("name", "tweetCount"))),
        F.create_map().cast("map<string,bigint>")).alias("counts"))


def recent_messages(tweets: DataFrame, n: int = 5) -> DataFrame:
    """The n newest messages (a per-task top-n merged on the driver side)."""
    rows = authored(tweets).select(
        "partition", "offset", F.col("screen_name").alias("name"),
        F.col("text").alias("message"), order_key().alias("_o"))
    return rows.orderBy(F.desc("_o")).limit(n).drop("_o")


def count_changelog(tweets: DataFrame, interval_ms: int = timecols.COMMIT_MS) -> DataFrame:
    """The count table as a stream of updates, one per user per active interval.

    Records are counted per (user, interval) first; the running total is a
    window over those aggregates, whose number per user is bounded by the
    time span, not by the user's activity.
    """
    ms = F.col("created_at_ms")
    buckets = (authored(tweets).filter(ms.isNotNull())
               .groupBy(F.col("screen_name").alias("name"),
                        (timecols.span_start_ms(ms, interval_ms) + interval_ms).alias("end_ms"))
               .agg(F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy("name").orderBy("end_ms")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return buckets.select(timecols.ms_to_ts(F.col("end_ms")).alias("bucket_end"), "name",
                          F.sum("n").over(w).cast("long").alias("count"))


MESSAGE_SCHEMA = "name STRING, message STRING"


def relay_decode(published: DataFrame) -> DataFrame:
    """Decode published user messages as the relay does.

    A value that cannot be read, or whose name or message is missing or
    null, becomes the default message ('', ''). Nothing is dropped.
    """
    parsed = F.from_json(F.col("value"), MESSAGE_SCHEMA, {"mode": "PERMISSIVE"})
    rows = published.select("partition", "offset", parsed.alias("_m"))
    usable = F.col("_m.name").isNotNull() & F.col("_m.message").isNotNull()
    return rows.select(
        "partition", "offset",
        F.when(usable, F.col("_m.name")).otherwise(F.lit("")).alias("name"),
        F.when(usable, F.col("_m.message")).otherwise(F.lit("")).alias("message"))


# Jobs over the table folder ------------------------------------------------

def _tweets(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_skip_corrupt(tables.tweet_log(spark, root))


def user_message_feed_job(spark, root):
    """Publish every tweet's author and text under the screen name."""
    return publish_rows(user_messages(_tweets(spark, root)), F.col("name"), ["name", "message"], "user-message")


def user_profile_feed_job(spark, root):
    """Publish every tweet's author profile under the screen name."""
    return publish_rows(user_profiles(_tweets(spark, root)), F.col("name"), ["name", "imgUri", "tweetCount"], "user-feed")


def user_activity_feed_job(spark, root):
    """Publish every user's count and latest image under the screen name."""
    return publish_rows(user_activity(_tweets(spark, root)), F.col("name"), ["name", "imgUri", "tweetCount"], "users")


def user_directory_job(spark, root):
    return user_directory(_tweets(spark, root))


def leaderboard_state_job(spark, root):
    return leaderboard_state(_tweets(spark, root))


def top_users_job(spark, root):
    return top_users(leaderboard_state(_tweets(spark, root)))


def user_counts_page_job(spark, root):
    return user_counts_page(user_activity(_tweets(spark, root)))


def user_counts_map_job(spark, root):
    return user_counts_map(user_activity(_tweets(spark, root)))


def recent_messages_job(spark, root):
    return recent_messages(_tweets(spark, root))


def count_changelog_job(spark, root):
    return count_changelog(_tweets(spark, root))


def encode_records_job(spark, root):
    """User activity rows as keyed JSON records ready for publishing."""
    activity = user_activity(_tweets(spark, root))
    return keyed_json(activity, "name", ["name", "imgUri", "tweetCount"])


def relay_message_decode_job(spark, root):
    """Publish the user-message feed as JSON, then decode it as the relay does."""
    published = keyed_json(user_messages(_tweets(spark, root)), "name", ["name", "message"])
    return relay_decode(published)
