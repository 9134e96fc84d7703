"""Reports on a whole show: results per category, fairness of the vote, unserved requests, and how late tweets arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtally.functions import timecols
from crowdtally.operators import rounds
from crowdtally.operators import votes as V
from crowdtally.operators.playback import play_intervals_job
from crowdtally.plans.sql_analytics import assign_time
from crowdtally.session import stored
from crowdtally.sources import tables

HOUR_MS = 3_600_000


def show_report(catalog: DataFrame, vote_rows: DataFrame, rotated: DataFrame) -> DataFrame:
    """Per category: votes, distinct voters, rounds won, first places and clips played.

    Votes are counted per voter first, so a category with a large share of all
    votes is spread over its voters.
    """
    voters = vote_rows.groupBy("category", "screen_name").agg(F.count("*").alias("n"))
    cast = voters.groupBy("category").agg(F.sum("n").alias("votes"), F.count("screen_name").alias("voters"))
    won = rotated.groupBy("category").agg(
        F.count("*").alias("rounds_won"), F.count_if(F.col("rank") == 1).alias("first_places"),
        F.count("clip").alias("clips_played"))
    return (catalog.select("category").join(cast, "category", "left").join(won, "category", "left")
            .na.fill(0, ["votes", "voters", "rounds_won", "first_places", "clips_played"]))


def arrival_delays(times: DataFrame) -> DataFrame:
    """Per hour of payload time: records, and the median, 99th percentile and longest delay.

    Equal delays are counted first. What is then ordered within an hour are
    distinct delays, whose number depends on their range and not on the traffic.
    """
    payload = timecols.ts_to_ms(F.col("payload_time"))
    counts = times.filter(payload.isNotNull()).groupBy(
        timecols.span_start_ms(payload, HOUR_MS).alias("hour_ms"),
        (timecols.ts_to_ms(F.col("record_time")) - payload).alias("delay")).agg(F.count("*").alias("n"))
    hour = Window.partitionBy("hour_ms").orderBy("delay")
    placed = counts.withColumn("upto", F.sum("n").over(hour)).withColumn(
        "total", F.sum("n").over(hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))

    def least(percent: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("delay")))

    return placed.groupBy("hour_ms").agg(
        F.sum("n").alias("records"), least(50).alias("median_ms"), least(99).alias("p99_ms"),
        F.max("delay").alias("max_ms")).select(timecols.ms_to_ts(F.col("hour_ms")).alias("hour"),
                                               "records", "median_ms", "p99_ms", "max_ms")


def vote_recount(vote_rows: DataFrame, winners: int = rounds.TOP_K) -> DataFrame:
    """Every round's votes beside a recount with one vote per user, and who would gain or lose a winner's place.

    Votes are counted per user first, so a user who votes very often, or a
    category that draws most votes, is one row a task in the shuffle.
    """
    start = timecols.ms_to_ts(timecols.span_start_ms(F.col("created_at_ms"), timecols.ROUND_MS))
    each = vote_rows.filter("created_at_ms is not null").groupBy(
        start.alias("round_start"), "category", "screen_name").agg(F.count("*").alias("n"))
    counts = each.groupBy("round_start", "category").agg(F.sum("n").alias("votes"), F.count("screen_name").alias("voters"))

    def place(count: str):
        return F.row_number().over(Window.partitionBy("round_start").orderBy(F.desc(count), "category"))

    return counts.withColumn("rank", place("votes")).withColumn("fair_rank", place("voters")).select(
        "round_start", "category", "votes", "rank", "voters", "fair_rank",
        ((F.col("rank") <= winners) != (F.col("fair_rank") <= winners)).alias("swing"))


WORD = r"[\p{L}\p{M}\p{N}]+"


def missed_requests(classified: DataFrame) -> DataFrame:
    """Words of tweets that name no category: in how many they occur, from how many users, and in how many others.

    A word counts once a tweet. Counts are taken per word and user first, so
    neither a common word nor a busy user is gathered in one task.
    """
    missed = F.lower("category") == V.UNKNOWN
    words = classified.select("screen_name", missed.alias("missed"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))
    each = words.groupBy("word", "screen_name").agg(F.count_if("missed").alias("missed"), F.count_if(~F.col("missed")).alias("served"))
    return each.groupBy("word").agg(
        F.sum("missed").alias("missed"), F.count(F.when(F.col("missed") > 0, F.col("screen_name"))).alias("users"),
        F.sum("served").alias("served")).filter("missed > 0")


def playback_response(catalog: DataFrame, intervals: DataFrame, vote_rows: DataFrame) -> DataFrame:
    """Per category: playback loops and votes while its clips play and while they don't, and how playing lifts its votes.

    Loops and votes after the last playlist's start don't count, as that one has
    no end yet. Votes meet playlists by the 30-second span that they fall in.
    """
    loops = ((F.col("stop") - F.col("start")) / timecols.PLAY_LOOP_US).cast("long")
    # A playlist has few clips, and there is one playlist a round.
    played = stored(intervals.filter("stop is not null").groupBy(
        F.unix_micros("start").alias("start"), F.unix_micros("stop").alias("stop")).agg(
        F.collect_set(F.substring_index("path", "/", 1)).alias("playing")).withColumn("loops", loops), "played")
    total = played.agg(F.coalesce(F.sum("loops"), F.lit(0))).first()[0]
    per_category = played.select("loops", F.explode("playing").alias("category")).groupBy("category").agg(F.sum("loops").alias("playing_loops"))
    size = timecols.ROUND_MS * 1000
    spans = played.withColumn("span", F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("stop") - 1) / size))))
    times = vote_rows.filter("created_at_ms is not null").groupBy("category", "created_at_ms").agg(F.count("*").alias("n")).withColumn(
        "at", F.col("created_at_ms") * 1000).withColumn("span", F.floor(F.col("at") / size))
    heard = times.join(spans, "span").filter("start <= at and at < stop").withColumn("hears", F.array_contains("playing", F.col("category")))
    cast = heard.groupBy("category").agg(F.sum(F.when(F.col("hears"), F.col("n"))).alias("playing_votes"),
                                         F.sum(F.when(~F.col("hears"), F.col("n"))).alias("silent_votes"))
    rows = catalog.select("category").join(per_category, "category", "left").join(cast, "category", "left").na.fill(
        0, ["playing_loops", "playing_votes", "silent_votes"]).withColumn("total", F.lit(total).cast("long"))
    return rows.select(
        "category", "playing_loops", (F.col("total") - F.col("playing_loops")).alias("silent_loops"), "playing_votes", "silent_votes",
        F.when(F.expr("playing_loops > 0 and total > playing_loops and silent_votes > 0"),
               (F.col("playing_votes") / F.col("playing_loops")) / (F.col("silent_votes") / (F.col("total") - F.col("playing_loops")))).alias("lift"))


# Jobs over the table folder ------------------------------------------------

def show_report_job(spark: SparkSession, root: str) -> DataFrame:
    catalog, categories = V.voting_catalog(spark, root)
    cast = V.log_votes(tables.tweet_log(spark, root), categories, "created_at_ms", "screen_name")
    return show_report(catalog, cast, rounds.clip_rotation(rounds.round_winners(rounds.round_counts(cast)), catalog))


def arrival_delays_job(spark: SparkSession, root: str) -> DataFrame:
    return arrival_delays(assign_time(tables.tweet_log(spark, root)))


def vote_recount_job(spark: SparkSession, root: str) -> DataFrame:
    return vote_recount(V.load_votes(spark, root, "created_at_ms", "screen_name"))


def missed_requests_job(spark: SparkSession, root: str) -> DataFrame:
    inputs = V.load_inputs(spark, root)
    return missed_requests(V.classify(inputs.tweets, inputs.categories))


def playback_response_job(spark: SparkSession, root: str) -> DataFrame:
    catalog, _ = V.voting_catalog(spark, root)
    return playback_response(catalog, play_intervals_job(spark, root), V.load_votes(spark, root, "created_at_ms"))
