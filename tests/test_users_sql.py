"""User operators and the SQL analytics against plain Python and hand goldens."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import bruteforce as bf
from conftest import read_rows
from crowdtally.operators import users
from crowdtally.sources import tables


def _ms(ts: dt.datetime) -> int:
    return int(ts.timestamp() * 1000)


@pytest.fixture(scope="module")
def tweets(table_dir):
    return bf.decoded(read_rows(table_dir, "tweet_log"))


def test_activity_directory_leaderboard(spark, table_dir, tweets):
    exp = bf.user_activity(tweets)
    act = {r["name"]: (r["imgUri"], r["tweetCount"])
           for r in users.user_activity_feed_job(spark, table_dir).collect()}
    assert act == {u: (e["last_img"], e["count"]) for u, e in exp.items()}
    board = {r["name"]: (r["imgUri"], r["tweetCount"])
             for r in users.leaderboard_state_job(spark, table_dir).collect()}
    assert board == {u: (e["first_img"], e["count"]) for u, e in exp.items()}
    dirs = {r["name"]: (r["imgUri"], r["tweetCount"])
            for r in users.user_directory_job(spark, table_dir).collect()}
    assert dirs == {u: (e["last_img"], 0) for u, e in exp.items()}
    top = users.top_users_job(spark, table_dir).collect()
    ranked = sorted(exp.items(), key=lambda kv: (-kv[1]["count"], kv[0].encode()))[:5]
    assert [(r["rank"], r["name"]) for r in top] == [(i + 1, u) for i, (u, _) in enumerate(ranked)]
    page = {r["name"] for r in users.user_counts_page_job(spark, table_dir).collect()}
    assert page == set(sorted(exp, key=lambda u: u.encode())[:20])
    cmap = users.user_counts_map_job(spark, table_dir).collect()[0]["counts"]
    assert cmap == {u: e["count"] for u, e in exp.items()}


def test_changelog_and_recent(spark, table_dir, tweets):
    got = {(_ms(r["bucket_end"]), r["name"]): r["count"]
           for r in users.count_changelog_job(spark, table_dir).collect()}
    assert got == bf.count_changelog(tweets)
    recent = users.recent_messages_job(spark, table_dir).collect()
    newest = sorted((t for t in tweets.values() if t["screen_name"] is not None),
                    key=bf.order_key)[-5:]
    assert {(r["partition"], r["offset"]) for r in recent} == \
        {(t["partition"], t["offset"]) for t in newest}


def test_encode_and_relay_round_trip(spark, table_dir, tweets):
    enc = users.encode_records_job(spark, table_dir).collect()
    act = {r["name"]: r for r in users.user_activity_feed_job(spark, table_dir).collect()}
    for r in enc:
        obj = json.loads(r["value"])
        assert set(obj) == {"name", "imgUri", "tweetCount"}
        src = act[r["key"]]
        assert (obj["name"], obj["imgUri"], obj["tweetCount"]) == \
            (src["name"], src["imgUri"], src["tweetCount"])
    relay = {(r["partition"], r["offset"]): (r["name"], r["message"])
             for r in users.relay_message_decode_job(spark, table_dir).collect()}
    for k, t in tweets.items():
        if t["screen_name"] is None:
            continue
        exp = (t["screen_name"], t["text"]) if t["text"] is not None else ("", "")
        assert relay[k] == exp


def test_user_golden(spark):
    # Made-up tweets in order, as (name, image); the first and third share an id.
    seq = [("zoe", "z1", 1), ("amy", "a1", 2), ("zoe", "z1", 1), ("bob", "b1", 4),
           ("amy", "a1", 5), ("zoe", "z2", 6)]
    df = spark.createDataFrame(
        [(0, i, None, 1000 + i, tid, "t", None, n, n, img, [])
         for i, (n, img, tid) in enumerate(seq)],
        "partition int, offset long, record_ts timestamp, created_at_ms long, tweet_id long, "
        "text string, source string, screen_name string, user_name string, image_url string, "
        "hashtags array<string>")
    act = sorted(map(tuple, users.user_activity(df).collect()))
    assert act == [("amy", "a1", 2), ("bob", "b1", 1), ("zoe", "z2", 3)]
    board = sorted(map(tuple, users.leaderboard_state(df).collect()))
    assert board == [("amy", "a1", 2), ("bob", "b1", 1), ("zoe", "z1", 3)]
    page = sorted(map(tuple, users.user_counts_page(users.user_activity(df), 2).collect()))
    assert page == [("amy", 2), ("bob", 1)]
