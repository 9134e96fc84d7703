"""Catalog, votes, rounds, rotation, playlists and charts against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import read_rows
from crowdtally.operators import charts, playback, rounds, votes
from crowdtally.sources import catalog as cat_mod


def _ms(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if ts.tzinfo is None \
        else int(ts.timestamp() * 1000)


@pytest.fixture(scope="module")
def expected(table_dir):
    log = read_rows(table_dir, "tweet_log")
    cat = bf.catalog(read_rows(table_dir, "clip_files"), read_rows(table_dir, "category_order"))
    tweets = bf.decoded(log)
    v = bf.votes(tweets, cat)
    counts = bf.round_counts(v)
    return {"cat": cat, "tweets": tweets, "votes": v, "counts": counts,
            "winners": bf.round_winners(counts)}


def test_catalog(spark, table_dir, expected):
    got = {r["category"]: (r["n_clips"], r["priority"])
           for r in votes.load_inputs(spark, table_dir).catalog.collect()}
    assert got == expected["cat"]


def test_catalog_rules(spark):
    # A made-up directory listing.
    paths = ["drum/", "drum/drum0.ogg", "drum/drum1.ogg", "drum/notes.txt", "solo/",
             "solo/solo0.ogg", "empty/", "nest/", "nest/sub/", "nest/sub/a.ogg", "root.ogg"]
    clips = spark.createDataFrame([(p, p.endswith("/"), 0, None) for p in paths],
                                  "path string, is_dir boolean, size_bytes long, modified timestamp")
    order = spark.createDataFrame([("drum", 2), ("ghost", 1)], "category string, priority int")
    got = {r["category"]: (r["n_clips"], r["priority"])
           for r in cat_mod.category_catalog(clips, order).collect()}
    assert got == {"drum": (2, 2), "solo": (0, None), "empty": (-1, None), "nest": (0, None)}


def test_votes_and_counts(spark, table_dir, expected):
    i = votes.load_inputs(spark, table_dir)
    v = votes.votes(votes.classify(i.tweets, i.categories))
    got = {(r["partition"], r["offset"]): r["category"] for r in v.collect()}
    assert got == {(t["partition"], t["offset"]): t["category"] for t in expected["votes"]}
    per_cat = {r["category"]: r["votes"] for r in votes.votes_per_category(v).collect()}
    assert sum(per_cat.values()) == len(expected["votes"])
    rc = {(_ms(r["round_start"]), r["category"]): r["votes"]
          for r in rounds.round_counts(v).collect()}
    assert rc == dict(expected["counts"])


def test_votes_of_the_raw_log(spark, table_dir, expected):
    got = sorted((r["partition"], r["offset"], r["category"]) for r in votes.votes_job(spark, table_dir).collect())
    assert got == sorted((t["partition"], t["offset"], t["category"]) for t in expected["votes"])


def test_no_texts_are_shuffled_for_votes(spark, table_dir):
    plan = votes.votes_per_category_job(spark, table_dir)._jdf.queryExecution().executedPlan()
    above = plan.toString().split("Generate inline")[0]
    assert "Exchange" in above and "text" not in above


def test_winners_rotation_playlists(spark, table_dir, expected):
    win = rounds.round_winners_job(spark, table_dir).collect()
    assert sorted((_ms(r["round_start"]), r["rank"], r["category"], r["votes"]) for r in win) \
        == sorted(expected["winners"])
    rot = {(_ms(r["round_start"]), r["rank"]): (r["category"], r["clip"])
           for r in rounds.clip_rotation_job(spark, table_dir).collect()}
    exp_rot = bf.clip_rotation(expected["winners"], expected["cat"])
    assert rot == exp_rot
    lists = {_ms(r["round_start"]): r["sounds"]
             for r in rounds.playlist_rounds_job(spark, table_dir).collect()}
    exp_lists = {}
    for (r, rank), (c, clip) in sorted(exp_rot.items()):
        if clip is not None:
            exp_lists.setdefault(r, []).append(f"{c}/{c}{clip}.ogg")
    assert lists == exp_lists


def test_rotation_cycles_are_permutations(spark):
    # Seven made-up wins of one category with three clips, one of a category with one clip.
    winners = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 0, i), 1, "a", 1) for i in range(7)]
        + [(dt.datetime(2026, 1, 1, 0, 0, i), 2, "b", 1) for i in range(3)],
        "round_start timestamp, rank int, category string, votes long")
    catalog = spark.createDataFrame([("a", 3, 1), ("b", 1, 2)],
                                    "category string, n_clips int, priority int")
    got = [r["clip"] for r in rounds.clip_rotation(winners, catalog)
           .filter("category = 'a'").orderBy("round_start").collect()]
    assert sorted(got[0:3]) == [1, 2, 3] and sorted(got[3:6]) == [1, 2, 3]
    ones = [r["clip"] for r in rounds.clip_rotation(winners, catalog)
            .filter("category = 'b'").collect()]
    assert ones == [1, 1, 1]


def test_timeline_golden(spark):
    # Made-up votes as (milliseconds, category) on the default durations.
    vs = [(1000, "drum"), (2000, "drum"), (6000, "pad"), (7000, "synth"), (8000, "vocal"),
          (9000, "melody"), (12000, "lead_bass"), (30000, "vocal"), (30100, "vocal"),
          (31000, "pad"), (95000, "drum")]
    v = spark.createDataFrame([(0, i, ms, "u", c) for i, (ms, c) in enumerate(vs)],
                              "partition int, offset long, created_at_ms long, "
                              "screen_name string, category string")
    win = rounds.round_winners(rounds.round_counts(v)).orderBy("round_start", "rank").collect()
    assert [(_ms(r["round_start"]), r["category"], r["votes"]) for r in win] == [
        (0, "drum", 2), (0, "lead_bass", 1), (0, "melody", 1), (0, "pad", 1), (0, "synth", 1),
        (30000, "vocal", 2), (30000, "pad", 1), (90000, "drum", 1)]
    snaps = charts.chart_snapshots(v).collect()
    assert len(snaps) == 41
    by_tick = {}
    for r in snaps:
        by_tick.setdefault(_ms(r["tick"]), {})[r["sound"]] = r["count"]
    assert by_tick[5000] == {"drum": 2}
    assert by_tick[35000] == {"pad": 1}
    assert 65000 not in by_tick and by_tick[100000] == {"drum": 1}
    top = rounds.open_round_top(v, dt.datetime(1970, 1, 1, 0, 0, 30, 500000)).collect()
    assert [(r["rank"], r["name"], r["count"]) for r in top] == [(1, "vocal", 2)]
    stale = charts.latest_chart(charts.chart_snapshots(v.filter("created_at_ms < 60000")))
    assert [(r["sound"], r["count"]) for r in stale.collect()] == [("pad", 1)]


def test_chart_snapshots_match(spark, table_dir, expected):
    got = {(_ms(r["tick"]), r["sound"]): r["count"]
           for r in charts.chart_snapshots_job(spark, table_dir).collect()}
    assert got == dict(bf.chart_snapshots(expected["votes"]))
    feed = charts.chart_feed_job(spark, table_dir).collect()
    for r in feed:
        counts = [(c["count"], c["sound"]) for c in r["charts"]]
        assert counts == sorted(counts, key=lambda x: (-x[0], x[1].encode()))


def test_play_intervals(spark):
    lists = spark.createDataFrame(
        [(dt.datetime(1970, 1, 1, 0, 0, 0), [" drum/drum1.ogg", "pad/pad2.ogg"]),
         (dt.datetime(1970, 1, 1, 0, 0, 30), ["vocal/vocal3.ogg"]),
         (dt.datetime(1970, 1, 1, 0, 1, 30), ["drum/drum2.ogg"])],
        "round_start timestamp, sounds array<string>")
    rows = playback.play_intervals(lists).orderBy("start", "position").collect()
    starts = sorted({int(r["start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
                     if r["start"].tzinfo is None else 0 for r in rows})
    assert starts == [30_547_300, 61_094_600, 122_189_200]
    assert rows[0]["clip_name"] == " drum/drum1" and rows[0]["url"] == "audio/drum/drum1.ogg"
    assert rows[-1]["stop"] is None


def test_no_python_udf_in_flagship_plan(spark, table_dir):
    plan = rounds.playlist_rounds_job(spark, table_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_partition_count_does_not_change_winners(spark, table_dir):
    base = sorted(map(tuple, rounds.round_winners_job(spark, table_dir).collect()))
    i = votes.load_inputs(spark, table_dir)
    spread = i.tweets.repartition(7, F.col("offset"))
    again = rounds.round_winners(rounds.round_counts(
        votes.votes(votes.classify(spread, i.categories))))
    assert sorted(map(tuple, again.collect())) == base


def test_chart_counts_never_fall_within_a_period(spark, table_dir):
    snaps = charts.chart_snapshots_job(spark, table_dir).collect()
    series = {}
    for r in snaps:
        ms = _ms(r["tick"])
        period = (ms - 1) - (ms - 1) % 30_200
        series.setdefault((r["sound"], period), []).append((ms, r["count"]))
    for points in series.values():
        counts = [c for _, c in sorted(points)]
        assert counts == sorted(counts)


def test_round_counts_sum_to_dated_votes(spark, table_dir, expected):
    rc = rounds.round_counts_job(spark, table_dir)
    total = rc.agg(F.sum("votes")).first()[0]
    assert total == sum(1 for v in expected["votes"] if v["created_at_ms"] is not None)


def test_votes_from_a_decoded_table(spark, table_dir, scratch_dir):
    import os
    import uuid
    from crowdtally.sources import decode, tables
    path = os.path.join(scratch_dir, f"decoded-{uuid.uuid4().hex}")
    decode.decode_skip_corrupt(tables.tweet_log(spark, table_dir)).write.parquet(path)
    i = votes.load_inputs(spark, table_dir, tweets=spark.read.parquet(path))
    again = rounds.round_winners(rounds.round_counts(votes.votes(votes.classify(i.tweets,
                                                                              i.categories))))
    assert sorted(map(tuple, again.collect())) == \
        sorted(map(tuple, rounds.round_winners_job(spark, table_dir).collect()))
