"""Decoding: the Spark plans against the plain-Python rules, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import read_rows
from crowdtally.sources import decode, tables


def _log(spark, folder):
    return tables.tweet_log(spark, folder)


def test_status_matches_rules(spark, table_dir):
    rows = read_rows(table_dir, "tweet_log")
    expected = bf.statuses(rows)
    got = {(r["partition"], r["offset"]): r["status"]
           for r in decode.records(_log(spark, table_dir)).select(
               "partition", "offset", "status").collect()}
    assert got == expected


def test_decoded_columns_match(spark, table_dir):
    rows = read_rows(table_dir, "tweet_log")
    expected = bf.decoded(rows)
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in decode.decode_skip_corrupt(_log(spark, table_dir)).collect()}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        g = got[key]
        for col in ("created_at_ms", "tweet_id", "text", "source", "screen_name",
                    "user_name", "image_url", "hashtags"):
            assert g[col] == exp[col], (key, col)


def test_quarantine_and_raw_values(spark, table_dir):
    rows = read_rows(table_dir, "tweet_log")
    recs = bf.records(rows)
    bad = {k for k, s in bf.statuses(rows).items() if s == "bad"}
    q = decode.tweet_quarantine(_log(spark, table_dir)).collect()
    assert {(r["partition"], r["offset"]) for r in q} == bad
    for r in q:
        assert bytes(r["raw_value"]) == recs[(r["partition"], r["offset"])]["value"]
    raw = {(r["partition"], r["offset"]): r["value_text"]
           for r in decode.raw_values(_log(spark, table_dir)).collect()}
    for k, rec in recs.items():
        v = rec["value"]
        assert raw[k] == (None if v is None else v.decode("utf-8", errors="replace"))


def test_decode_or_default_keeps_every_record(spark, table_dir):
    rows = read_rows(table_dir, "tweet_log")
    dec = bf.decoded(rows)
    got = {(r["partition"], r["offset"]): (r["name"], r["message"])
           for r in decode.decode_or_default(_log(spark, table_dir)).collect()}
    assert set(got) == set(bf.records(rows))
    for k, pair in got.items():
        t = dec.get(k)
        if t and t["screen_name"] is not None and t["text"] is not None:
            assert pair == (t["screen_name"], t["text"])
        else:
            assert pair == ("", "")


def test_strict_decoding_fails_on_bad_records(spark, table_dir):
    with pytest.raises(Exception, match="undecodable tweet record"):
        decode.decode_tweets_strict(_log(spark, table_dir)).count()


def test_strict_decoding_passes_clean_input(spark):
    # Made-up payloads for the test: all valid, one JSON null.
    vals = [(b'{"Id":1,"Text":"a","User":{"ScreenName":"x"}}', 0, 0),
            (b'null', 0, 1), (None, 0, 2), (b'{"Id":"7"} trailing', 0, 3)]
    log = spark.createDataFrame(
        [(None, v, "t", p, o, None) for v, p, o in vals], tables.ENVELOPE_SCHEMA)
    got = decode.decode_tweets_strict(log).orderBy("offset").collect()
    assert [(r["offset"], r["tweet_id"]) for r in got] == [(0, 1), (3, 7)]


EDGE_CASES = [
    # (payload, expected status) -- made-up payloads for the test
    (b'{"Id":1} \x00junk', "ok"),
    (b'{"Id":"7","Text":"a"}', "ok"),
    (b'{"Id":1,"Text":{"a":1}}', "bad"),
    (b'{"Text":"{\\"a\\":1}"}', "ok"),
    (b'{"Id":1,"Text":', "bad"),
    (b'[{"Id":1}]', "bad"),
    (b'null', "none"),
    (b' null ', "none"),
    (b'', "bad"),
    (None, "none"),
    (b'{"Text":"\xff\xfeab"}', "bad"),
    (b'{"CreatedAt":"2026-06-12T20:00:00Z"}', "bad"),
    (b'{"User":"bob"}', "bad"),
    (b'{"User":null}', "ok"),
    (b'{"id":1,"text":"lower case names are unknown fields"}', "ok"),
    (b'{"HashtagEntities":{"Text":"a"}}', "bad"),
    (b'{"HashtagEntities":[1]}', "bad"),
    (b'{"HashtagEntities":[{"Text":"a","Start":"x"}]}', "bad"),
    (b'{"User":{"FollowersCount":"12"}}', "ok"),
    (b'{"User":{"Name":["x"]}}', "bad"),
    (b"{'Id':1}", "bad"),
]


def test_edge_cases(spark):
    log = spark.createDataFrame(
        [(None, v, "t", 0, i, None) for i, (v, _) in enumerate(EDGE_CASES)],
        tables.ENVELOPE_SCHEMA)
    got = {r["offset"]: r["status"] for r in decode.records(log).collect()}
    for i, (v, exp) in enumerate(EDGE_CASES):
        assert got[i] == exp, v
        assert bf.payload_status(v)[0] == exp, v


def test_decode_plan_parses_once(spark, table_dir):
    plan = decode.decode_skip_corrupt(_log(spark, table_dir)).filter(
        F.col("screen_name").isNotNull())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 2  # the typed parse and the suspect-only exact parse
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
