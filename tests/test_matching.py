"""Classification through the index of names equals trying every category in turn."""

from __future__ import annotations

import random

from crowdtally.functions.text import UNKNOWN, classify_expr, spaced
from crowdtally.operators import votes
from crowdtally.sources.catalog import Category, load_catalog, match_order
from pyspark.sql import functions as F


def test_same_as_inlined(spark, table_dir):
    inputs = votes.load_inputs(spark, table_dir)
    inlined = votes.classify(inputs.tweets, inputs.categories).select("partition", "offset", "category")
    indexed = votes.classify(inputs.tweets, inputs.catalog).select("partition", "offset", "category")
    assert sorted(inlined.collect()) == sorted(indexed.collect())
    cast = votes.load_votes(spark, table_dir, "created_at_ms", "screen_name")
    log = votes.log_votes(votes.tables.tweet_log(spark, table_dir), inputs.catalog, "created_at_ms", "screen_name")
    assert sorted(map(str, cast.collect())) == sorted(map(str, log.select(*cast.columns).collect()))


def test_hundred_thousand_categories(spark):
    rng = random.Random(8)
    # Made-up names; some are short, hold capitals, or lie within others.
    names = {"".join(rng.choices("abcdefghij-_é", k=rng.choice([5, 6, 7, 9]))) for _ in range(102_000)} | {"q", "zz", "Loud", "solo"}
    catalog = [Category(name, 3, rng.choice([None, rng.randrange(1000)])) for name in names]
    ordered = match_order(catalog)
    texts = [None, "", "q", "ZZ top", "Loud", "nothing here"]
    texts += [" ".join([rng.choice(ordered).name.upper() if rng.random() < 0.4 else "wxyz" for _ in range(8)]) for _ in range(60)]
    texts += [spaced(rng.choice(ordered).name) for _ in range(10)]
    tweets = spark.createDataFrame([(0, n, t) for n, t in enumerate(texts)], "partition int, offset long, text string")
    table = spark.createDataFrame([(c.name, c.n_clips, c.priority) for c in catalog], "category string, n_clips int, priority int")
    loaded = load_catalog(table)
    assert not isinstance(loaded, list)
    got = {r.offset: r.category for r in votes.classify(tweets, loaded).collect()}
    for n, text in enumerate(texts):
        lowered = (text or "").lower()
        assert got[n] == next((c.name for c in ordered if c.name in lowered or spaced(c.name) in lowered), UNKNOWN)
    few = ordered[:50]
    assert tweets.select(classify_expr(F.col("text"), few)).count() == len(texts)
