"""Published records, kept tables and reports hold what their jobs return."""

from __future__ import annotations

import collections
import json
import os
import re

from pyspark.sql import functions as F

from conftest import data_dir
from crowdtally.operators import charts, report, rounds, users, votes
from crowdtally.sources import decode, tables
from crowdtally.streaming import jobs


def _records(spark, returned):
    """The keyed records in the folder that a job's rows were read from."""
    return spark.read.parquet(os.path.dirname(returned.inputFiles()[0]))


def test_feeds_publish_their_rows(spark):
    root = data_dir("sf0.001")
    feeds = [(users.user_message_feed_job, "name", ["name", "message"]),
             (users.user_profile_feed_job, "name", ["name", "imgUri", "tweetCount"]),
             (users.user_activity_feed_job, "name", ["name", "imgUri", "tweetCount"]),
             (rounds.playlist_rounds_job, None, ["sounds"]), (charts.chart_feed_job, None, ["charts"])]
    for job, key, fields in feeds:
        returned = job(spark, root)
        published = _records(spark, returned).collect()
        assert len(published) == returned.count() > 0
        for row in published:
            value = json.loads(row["value"])
            assert list(value) == fields
            assert value == {name: row.asDict(recursive=True)[name] for name in fields}
            assert row["key"] == (row[key] if key else {"sounds": "TOPS", "charts": "CHARTS"}[fields[0]])


def test_playlists_and_charts_of_the_streams_are_those_of_closed_rounds(spark):
    root = data_dir("sf0.001")
    newest = votes.load_votes(spark, root, "created_at_ms").agg(F.max("created_at_ms")).first()[0]
    closed = F.timestamp_millis(F.lit(newest - 2 * 60 * 60 * 1000))
    lists = rounds.playlist_rounds_job(spark, root).filter(F.col("round_start") + F.expr("interval 30 seconds") <= closed)
    assert sorted(jobs.playlist_rounds_stream_job(spark, root).collect()) == sorted(lists.collect())
    ticks = charts.chart_feed_job(spark, root).filter(F.col("tick") <= closed)
    assert sorted(jobs.chart_feed_stream_job(spark, root).collect()) == sorted(ticks.collect())


def test_show_report_counts_every_category(spark, table_dir):
    cast = votes.votes_job(spark, table_dir).collect()
    clips = rounds.clip_rotation_job(spark, table_dir).collect()
    expected = set()
    for name in (r["category"] for r in votes.voting_catalog(spark, table_dir)[0].collect()):
        own, won = [v for v in cast if v["category"] == name], [c for c in clips if c["category"] == name]
        expected.add((name, len(own), len({v["screen_name"] for v in own} - {None}), len(won),
                      sum(c["rank"] == 1 for c in won), sum(c["clip"] is not None for c in won)))
    assert set(map(tuple, report.show_report_job(spark, table_dir).collect())) == expected


def test_reconciliation_finds_nothing_lost_and_tells_what_is(spark, table_dir):
    rows = jobs.ingest_reconciliation_job(spark, table_dir).collect()
    log = tables.tweet_log(spark, table_dir).groupBy("partition").agg(F.count("*").alias("n")).collect()
    assert {r["partition"]: r["records"] + r["copies"] for r in rows} == dict(map(tuple, log))
    assert all(r["lost"] == 0 and r["records"] == r["no_tweet"] + r["stored"] + r["quarantined"] for r in rows)
    nothing = spark.createDataFrame([], "partition int, offset long")
    for r in jobs.reconcile(tables.tweet_log(spark, table_dir), nothing, nothing).collect():
        assert r["lost"] == r["records"] - r["no_tweet"] > 0


def test_reconciliation_groups_by_blocks_of_records(spark, table_dir):
    nothing = spark.createDataFrame([], "partition int, offset long")
    plan = jobs.reconcile(tables.tweet_log(spark, table_dir), nothing, nothing)._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Aggregate \[partition#\d+, (\w+)#", plan) == ["block"]


def test_reconciliation_parses_no_payload(spark):
    # Made-up records: without a tweet in four forms, undecodable ones that look alike, a tweet, and a record that comes twice.
    values = [None, b"null", b" \t\r\nnull \n", b"null", b"nullx", b"null\xff", b"\xe2", b"", b"  ", b'{"Text":null}', b"null null"]
    log = spark.createDataFrame([(None, v, "t", 0, max(n, 1), None) for n, v in enumerate(values)], tables.ENVELOPE_SCHEMA)
    nothing = spark.createDataFrame([], "partition int, offset long")
    found = jobs.reconcile(log, nothing, nothing)
    by_status = decode.classify_rows(log).filter("status = 'none'").select("offset").distinct().count()
    assert [tuple(r) for r in found.collect()] == [(0, 10, 1, 0, by_status, 0, 0, 10 - by_status)] and by_status == 3
    assert "from_json" not in found._jdf.queryExecution().executedPlan().toString()
