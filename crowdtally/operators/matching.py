"""Classification against catalogs too large to write into an expression.

Every category name is filed under one of its triples of characters, the one that
the fewest names share. A text can only contain a name whose triple it contains,
so the text's triples are looked up, and the few names found are then searched for.
The cost of a text depends on its own length and not on the number of categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtally.session import stored

GRAM = 3

# Index rows sent to all tasks, about 100 bytes each; a larger index is joined by a shuffle.
MOST_SENT = 1_000_000


def _grams(text: Column, size: Column) -> Column:
    """The distinct stretches of ``size`` characters of a text."""
    return F.when(F.length(text) >= size, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length(text) - size + 1), lambda at: F.substr(text, at, size))))


def name_index(catalog: DataFrame) -> DataFrame:
    """Per way to write a category's name: the stretch that it is filed under, and the category's place in the match order.

    Names under three characters are filed under themselves. The place is a
    struct that sorts as categories are tried: by priority, then those without one, by name.
    """
    place = F.struct(F.col("priority").isNull().alias("last"), "priority", "category").alias("place")
    names = catalog.select(place, F.explode(F.array_distinct(F.array(
        "category", F.translate("category", "-_", "  ")))).alias("name"))
    cut = names.select("place", "name", F.explode(_grams(F.col("name"), F.least(F.length("name"), F.lit(GRAM)))).alias("gram"))
    uses = cut.groupBy("gram").agg(F.count("*").alias("uses"))
    return cut.join(uses, "gram").groupBy("place", "name").agg(F.min_by("gram", F.struct("uses", "gram")).alias("gram"))


def first_named(tweets: DataFrame, catalog: DataFrame, keep: list[str]) -> DataFrame:
    """The tweets whose ``text`` names a category: the columns ``keep`` and the first such ``category``.

    Rows equal in ``keep`` count as one. The texts stay where they are if the
    index is sent to all tasks.
    """
    index = stored(name_index(catalog), "name_index")
    sizes = [row.size for row in index.select(F.length("gram").alias("size")).distinct().collect()]
    if not sizes:
        return tweets.select(*keep, F.lit("").alias("category")).limit(0)
    sent = F.broadcast(index) if index.count() <= MOST_SENT else index
    lowered = tweets.select(*keep, F.lower("text").alias("_text"))
    grams = F.concat(*(F.coalesce(_grams(F.col("_text"), F.lit(size)), F.array().cast("array<string>")) for size in sorted(sizes)))
    found = lowered.select("*", F.explode(grams).alias("gram")).join(sent, "gram").filter(F.col("_text").contains(F.col("name")))
    return found.groupBy(*keep).agg(F.min("place").alias("place")).select(*keep, F.col("place.category").alias("category"))
