"""Classification and votes.

A tweet votes for the first catalog category its lower-cased text names;
every classified tweet is exactly one vote. A catalog of usual size is
inlined into a single ``coalesce(when(...))`` expression, so classification
is a projection with no join and no shuffle; a large one is searched through
an index of its names (``matching``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.functions.text import UNKNOWN, classify_expr
from crowdtally.operators.matching import first_named
from crowdtally.sources import decode, tables
from crowdtally.sources.catalog import Category, category_catalog, load_catalog


@dataclass
class Inputs:
    """The decoded tweets and the catalog a voting job works on."""
    tweets: DataFrame
    catalog: DataFrame
    categories: list[Category] | DataFrame


def load_inputs(spark: SparkSession, root: str, tweets: DataFrame | None = None) -> Inputs:
    """Decoded tweets and the catalog of a table folder.

    ``tweets`` may be an already-decoded table with the decoded columns
    (for example the tweets table of the ingest job); jobs over it then
    read narrow columnar rows instead of parsing the payloads again.
    """
    if tweets is None:
        tweets = decode.decode_skip_corrupt(tables.tweet_log(spark, root))
    return Inputs(tweets, *voting_catalog(spark, root))


def voting_catalog(spark: SparkSession, root: str) -> tuple[DataFrame, list[Category] | DataFrame]:
    """The catalog of a table folder, as a table and as ``load_catalog`` gives it."""
    catalog = category_catalog(tables.clip_files(spark, root),
                               tables.category_order(spark, root))
    return catalog, load_catalog(catalog)


def classify(tweets: DataFrame, categories: list[Category] | DataFrame) -> DataFrame:
    """The decoded tweets, one row a record, with a ``category`` column."""
    if isinstance(categories, DataFrame):
        place = ["partition", "offset"]
        named = first_named(tweets, categories, place)
        return tweets.join(named, place, "left").withColumn("category", F.coalesce("category", F.lit(UNKNOWN)))
    return tweets.withColumn("category", classify_expr(F.col("text"), categories))


def votes(classified: DataFrame) -> DataFrame:
    """Classified tweets that name a category; each is one vote."""
    return (classified.filter(F.lower(F.col("category")) != F.lit(UNKNOWN))
            .select("partition", "offset", "created_at_ms", "screen_name", "category"))


def log_votes(log: DataFrame, categories: list[Category] | DataFrame, *columns: str) -> DataFrame:
    """The votes of a raw log, one per record: its place, category and the given columns.

    Each text is reduced to its category before repeated rows are removed, so
    no texts are shuffled. The barriers keep the filters above the parse and
    the classification, which then run once a row.
    """
    needed = ["partition", "offset", *columns]
    rows = decode.barrier(decode.classify_rows(log).select("status", "text", *needed))
    tweets = rows.filter(F.col("status") == "ok")
    if isinstance(categories, DataFrame):
        return first_named(tweets, categories, needed).filter(F.lower(F.col("category")) != F.lit(UNKNOWN))
    named = decode.barrier(classify(tweets, categories).select("category", *needed))
    return named.filter(F.lower(F.col("category")) != F.lit(UNKNOWN)).distinct()


def votes_per_category(vote_rows: DataFrame) -> DataFrame:
    """All-time votes per category (partial counts before the shuffle)."""
    return vote_rows.groupBy("category").agg(F.count(F.lit(1)).alias("votes"))


# Jobs over the table folder ------------------------------------------------

def load_votes(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The votes of a table folder, with the given columns of their tweets."""
    return log_votes(tables.tweet_log(spark, root), voting_catalog(spark, root)[1], *columns)


def classify_tweets_job(spark: SparkSession, root: str) -> DataFrame:
    i = load_inputs(spark, root)
    return classify(i.tweets, i.categories).select("partition", "offset", "category")


def votes_job(spark: SparkSession, root: str) -> DataFrame:
    return load_votes(spark, root, "created_at_ms", "screen_name").select(
        "partition", "offset", "created_at_ms", "screen_name", "category")


def votes_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    return votes_per_category(load_votes(spark, root))
