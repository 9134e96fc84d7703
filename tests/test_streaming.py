"""Streaming jobs: stream equals batch on closed windows, across a restart."""

from __future__ import annotations

import os
import shutil
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import data_dir
from crowdtally.operators import charts, rounds, users, votes
from crowdtally.sources import decode, tables
from crowdtally.streaming import audit, jobs, topologies

TWO_HOURS_MS = 2 * 60 * 60 * 1000


@pytest.fixture(scope="module")
def split_root(scratch_dir):
    """A copy of the small tables with the log cut into four files by offset."""
    src = data_dir("sf0.001")
    root = os.path.join(scratch_dir, f"tables-{uuid.uuid4().hex}")
    os.makedirs(os.path.join(root, "tweet_log.parquet"))
    for name in ("clip_files", "category_order"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), root)
    log = _by_arrival(pq.read_table(os.path.join(src, "tweet_log.parquet")))
    n = log.num_rows
    parts = [log.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    return root, parts


def _by_arrival(log):
    """The log in arrival order, as a reader consuming all partitions side by side sees it.

    Within a partition this is offset order; the older writer's record times
    are seconds stored as milliseconds and are repaired first.
    """
    import pyarrow as pa
    import pyarrow.compute as pc
    us = pc.cast(pc.cast(log["timestamp"], pa.timestamp("us", tz="UTC")), pa.int64())
    ms = pc.divide(us, 1000)
    cutoff = 946_684_800_000
    arrival = pc.if_else(pc.less(ms, cutoff), pc.multiply(ms, 1000), ms)
    order = pc.sort_indices(pa.table({"a": arrival, "p": log["partition"], "o": log["offset"]}),
                            sort_keys=[("a", "ascending"), ("p", "ascending"), ("o", "ascending")])
    return log.take(order)


def _write_parts(root, parts, upto):
    for i, part in enumerate(parts[:upto]):
        path = os.path.join(root, "tweet_log.parquet", f"part-{i}.parquet")
        if not os.path.exists(path):
            pq.write_table(part, path)


def _batch_votes(spark, root):
    return votes.load_votes(spark, root, "created_at_ms")


def test_round_counts_and_winners_across_restart(spark, split_root):
    root, parts = split_root
    run_id = uuid.uuid4().hex
    _write_parts(root, parts, 2)
    jobs.run_round_counts(spark, root, run_id)
    jobs.run_round_winners(spark, root, run_id)
    _write_parts(root, parts, 4)
    got = jobs.run_round_counts(spark, root, run_id)
    won = jobs.run_round_winners(spark, root, run_id)

    v = _batch_votes(spark, root)
    cut = v.agg(F.max("created_at_ms")).first()[0] - TWO_HOURS_MS
    closed = F.col("round_start") <= F.timestamp_millis(F.lit(cut - 30_000))
    exp = rounds.round_counts(v).filter(closed)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
    exp_w = (rounds.clip_rotation_job(spark, root)
             .join(rounds.round_winners_job(spark, root), ["round_start", "rank", "category"])
             .filter(closed).select("round_start", "rank", "category", "votes", "clip"))
    assert sorted(map(tuple, won.collect())) == sorted(map(tuple, exp_w.collect()))
    # every closed round appears once
    assert won.groupBy("round_start", "rank").count().filter("count > 1").count() == 0


def test_chart_stream_and_ingest(spark, split_root):
    root, parts = split_root
    run_id = uuid.uuid4().hex
    _write_parts(root, parts, 4)
    got = jobs.run_chart_snapshots(spark, root, run_id)
    again = jobs.run_chart_snapshots(spark, root, run_id)
    v = _batch_votes(spark, root)
    cut = v.agg(F.max("created_at_ms")).first()[0] - TWO_HOURS_MS
    exp = charts.chart_snapshots(v).filter(F.col("tick") <= F.timestamp_millis(F.lit(cut)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
    assert again.count() == got.count()

    ingested = jobs.tweet_topic_ingest_job(spark, root)
    batch = decode.decode_skip_corrupt(tables.tweet_log(spark, root))
    cols = ["partition", "offset", "created_at_ms", "text", "screen_name", "hashtags"]
    assert sorted(map(tuple, ingested.select(*cols).collect())) == \
        sorted(map(tuple, batch.select(*cols).collect()))


def test_users_stream_and_state(spark, split_root):
    root, parts = split_root
    _write_parts(root, parts, 4)
    got = jobs.user_activity_stream_job(spark, root)
    exp = users.user_activity_feed_job(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
    state = jobs.read_state_job(spark, root).collect()
    assert {(r.name, r["count"], r.imgUri) for r in state if r.kind == "user"} == \
        {(r.name, r.tweetCount, r.imgUri) for r in exp.collect()}
    assert {r.name: r["count"] for r in state if r.kind == "category"} == \
        {r.category: r.votes for r in votes.votes_per_category_job(spark, root).collect()}


def test_jobs_run_side_by_side_and_stop_midway(spark, split_root):
    root, parts = split_root
    _write_parts(root, parts, 4)
    run_id = uuid.uuid4().hex
    running = topologies.start_all(spark, root, run_id, files_per_batch=1, processingTime="1 second")
    assert all(query.isActive for query in running)
    topologies.stop_between_batches(spark, running)
    assert not any(query.isActive for query in running)
    # Messages of the first files are there, and those of the last aren't yet.
    some = topologies.outputs(spark, run_id)["user-message"].count()
    resumed = topologies.run_all(spark, root, run_id)
    whole = topologies.run_all(spark, root)
    assert 0 < some < whole["user-message"].count()
    for name, rows in whole.items():
        assert sorted(map(str, resumed[name].select("key", "value").collect())) == \
            sorted(map(str, rows.select("key", "value").collect())), name


def test_all_topologies_restart_keeps_outputs(spark, split_root):
    root, parts = split_root
    _write_parts(root, parts, 2)
    summary = {r["output"]: (r["rows"], r["rows_after_restart"])
               for r in topologies.all_topologies_run_job(spark, root).collect()}
    assert set(summary) == {"sounds", "charts", "user-message", "user-feed", "users"}
    assert all(a == b for a, b in summary.values()) and summary["users"][0] > 0


def test_all_jobs_share_one_decoding_of_the_topic(spark, split_root, monkeypatch):
    root, parts = split_root
    _write_parts(root, parts, 2)
    decoded, classify = [], decode.classify_rows
    monkeypatch.setattr(decode, "classify_rows", lambda log: decoded.append(log) or classify(log))
    assert topologies.run_all(spark, root)["user-message"].count() == users.user_message_feed_job(spark, root).count()
    assert len(decoded) == 2  # once by the live jobs, once by the batch feed


def test_followed_batches_never_change(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"followed-{uuid.uuid4().hex}")
    for _ in range(2):
        jobs.write_batch_once(spark.range(3), path, 0)
        files = sorted(os.listdir(os.path.join(path, "batch_id=0")))
        assert jobs.read_batches(spark, path, "id long").count() == 3 and os.listdir(path) == ["batch_id=0"]
    jobs.write_batch_once(spark.range(5), path, 0)
    assert sorted(os.listdir(os.path.join(path, "batch_id=0"))) == files


def test_print_stream_counts_what_it_prints(spark, split_root):
    root, parts = split_root
    _write_parts(root, parts, 2)
    printed = topologies.print_stream_job(spark, root)
    assert printed.agg(F.sum("printed")).first()[0] == users.user_message_feed_job(spark, root).count()


def test_relay_defaults(spark):
    # Made-up published records, some unreadable or incomplete.
    recs = spark.createDataFrame(
        [("TOPS", '{"sounds":["a/a1.ogg"]}'), ("TOPS", "not json"),
         ("u", '{"name":"x","message":"hi"}'), ("u", '{"name":"x"}'), ("u", "{")],
        "key string, value string")
    sounds = [r["sounds"] for r in topologies.relay_decode(recs.limit(2), "sounds").collect()]
    assert sounds == [["a/a1.ogg"], []]
    msgs = [(r["name"], r["message"]) for r in
            topologies.relay_decode(recs.filter("key = 'u'"), "user-message").collect()]
    assert msgs == [("x", "hi"), ("", ""), ("", "")]


def test_late_vote_audit_reports_what_the_stream_dropped(spark, split_root, scratch_dir):
    """The show's last quarter is read first, so all votes of the first quarter come hours too late."""
    _, parts = split_root
    roots = [os.path.join(scratch_dir, f"tables-{uuid.uuid4().hex}") for _ in range(2)]
    for root in roots:
        os.makedirs(os.path.join(root, "tweet_log.parquet"))
        for name in ("clip_files", "category_order"):
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), root)
    live, early = roots
    run_id = uuid.uuid4().hex
    pq.write_table(parts[3], os.path.join(live, "tweet_log.parquet", "first.parquet"))
    assert audit.late_vote_audit_job(spark, live, run_id).count() == 0
    for root in roots:
        pq.write_table(parts[0], os.path.join(root, "tweet_log.parquet", "second.parquet"))
    got = {tuple(r) for r in audit.late_vote_audit_job(spark, live, run_id).collect()}
    assert got and got == {tuple(r) for r in rounds.round_counts_job(spark, early).collect()}


def test_ingest_and_charts_resume_with_new_input(spark, scratch_dir):
    src = data_dir("sf0.001")
    root = os.path.join(scratch_dir, f"tables-{uuid.uuid4().hex}")
    os.makedirs(os.path.join(root, "tweet_log.parquet"))
    for name in ("clip_files", "category_order"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), root)
    log = _by_arrival(pq.read_table(os.path.join(src, "tweet_log.parquet")))
    half = log.num_rows // 2
    pq.write_table(log.slice(0, half), os.path.join(root, "tweet_log.parquet", "a.parquet"))
    run_id = uuid.uuid4().hex
    jobs.run_ingest(spark, root, run_id)
    jobs.run_chart_snapshots(spark, root, run_id)
    pq.write_table(log.slice(half), os.path.join(root, "tweet_log.parquet", "b.parquet"))
    base = jobs.run_ingest(spark, root, run_id)
    got_charts = jobs.run_chart_snapshots(spark, root, run_id)

    stored = jobs.read_batches(spark, f"{base}/tweets", jobs.TWEET_SCHEMA).drop("batch_id")
    batch = decode.decode_skip_corrupt(tables.tweet_log(spark, root))
    cols = ["partition", "offset", "tweet_id", "text"]
    assert sorted(map(tuple, stored.select(*cols).collect())) == \
        sorted(map(tuple, batch.select(*cols).collect()))
    bad = jobs.read_batches(spark, f"{base}/quarantine", jobs.QUARANTINE_SCHEMA)
    assert sorted(r["offset"] for r in bad.collect()) == \
        sorted(r["offset"] for r in decode.tweet_quarantine(tables.tweet_log(spark, root)).collect())

    v = _batch_votes(spark, root)
    cut = v.agg(F.max("created_at_ms")).first()[0] - TWO_HOURS_MS
    exp = charts.chart_snapshots(v).filter(F.col("tick") <= F.timestamp_millis(F.lit(cut)))
    assert sorted(map(tuple, got_charts.collect())) == sorted(map(tuple, exp.collect()))
    assert got_charts.groupBy("tick", "sound").count().filter("count > 1").count() == 0


def test_count_changelog_stream_ends_at_the_counts(spark, split_root):
    root, parts = split_root
    run_id = uuid.uuid4().hex
    _write_parts(root, parts, 2)
    jobs.run_count_changelog(spark, root, run_id)
    _write_parts(root, parts, 4)
    updates = jobs.run_count_changelog(spark, root, run_id)
    last = {r["name"]: r["c"] for r in updates.groupBy("name")
            .agg(F.max_by("count", "batch_id").alias("c")).collect()}
    exp = {r["name"]: r["tweetCount"] for r in users.user_activity_feed_job(spark, root).collect()}
    assert last == exp
    per_user = updates.groupBy("name").agg(F.collect_list(F.struct("batch_id", "count")).alias("u"))
    for r in per_user.collect():
        seq = [c for _, c in sorted((x["batch_id"], x["count"]) for x in r["u"])]
        assert seq == sorted(set(seq))


def test_count_changelog_is_read_while_it_runs_and_resumes(spark, split_root):
    root, parts = split_root
    run_id = uuid.uuid4().hex
    _write_parts(root, parts, 2)
    live = jobs.start_count_changelog(spark, root, run_id, processingTime="1 second")
    try:
        live.processAllAvailable()
        early = jobs.count_updates(spark, run_id).groupBy("name").agg(F.max("count").alias("c"))
        assert live.isActive and early.count() > 0
    finally:
        live.stop()
    _write_parts(root, parts, 4)
    last = {r["name"]: r["c"] for r in jobs.run_count_changelog(spark, root, run_id)
            .groupBy("name").agg(F.max("count").alias("c")).collect()}
    assert last == {r["name"]: r["tweetCount"] for r in users.user_activity_feed_job(spark, root).collect()}


def test_ingest_releases_its_cached_batches(spark, split_root):
    root, parts = split_root
    _write_parts(root, parts, 1)
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    jobs.run_ingest(spark, root)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= held


def test_feeds_resume_to_the_batch_feeds(spark, split_root):
    root, parts = split_root
    run_id = uuid.uuid4().hex
    _write_parts(root, parts, 2)
    topologies.run_feeds(spark, root, run_id)
    _write_parts(root, parts, 4)
    base = topologies.run_feeds(spark, root, run_id)
    got = jobs.read_batches(spark, f"{base}/user_message", topologies.MESSAGE_SCHEMA)
    exp = users.user_message_feed_job(spark, root)
    assert sorted((r["partition"], r["offset"]) for r in got.collect()) == \
        sorted((r["partition"], r["offset"]) for r in exp.collect())


def test_users_lose_nothing_when_a_log_partition_comes_late(spark, scratch_dir):
    import pyarrow.compute as pc
    root = os.path.join(scratch_dir, f"tables-{uuid.uuid4().hex}")
    topic = os.path.join(root, "tweet_log.parquet")
    os.makedirs(topic)
    log = pq.read_table(os.path.join(data_dir("sf0.001"), "tweet_log.parquet"))
    run_id = uuid.uuid4().hex
    pq.write_table(log.filter(pc.greater(log["partition"], 0)), os.path.join(topic, "a.parquet"))
    jobs.run_users(spark, root, run_id)
    pq.write_table(log.filter(pc.equal(log["partition"], 0)), os.path.join(topic, "b.parquet"))
    base = jobs.run_users(spark, root, run_id)
    count = lambda df: {r["name"]: r["tweetCount"] for r in df.collect()}
    assert count(jobs.users_table(spark, base)) == count(users.user_activity_feed_job(spark, root))


def test_charts_stopped_before_writing_are_finished_on_the_next_start(spark, split_root, monkeypatch):
    root, parts = split_root
    _write_parts(root, parts, 4)
    run_id = uuid.uuid4().hex

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "with_records", stop)
        with pytest.raises(StreamingQueryException):
            jobs.run_chart_snapshots(spark, root, run_id)
    resumed = jobs.run_chart_snapshots(spark, root, run_id)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, jobs.run_chart_snapshots(spark, root).collect()))
    assert resumed.count() > 0


def test_missing_topic_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        jobs.read_table_stream(spark, os.path.join(scratch_dir, "nowhere"))


def test_fresh_records_shuffle_no_texts(spark, scratch_dir):
    # Made-up records: offset 2 comes twice, and offset 3 was stored by the batch before.
    stored = os.path.join(scratch_dir, f"stored-{uuid.uuid4().hex}")
    jobs.write_batch(spark.createDataFrame([(0, 3)], "partition int, offset long"), stored, 0)
    rows = spark.createDataFrame([(0, 1, "a"), (0, 2, "b"), (0, 2, "b"), (0, 3, "c"), (1, 3, "d")],
                                 "partition int, offset long, text string")
    with jobs.fresh_records(spark, rows, 1, [(stored, "partition int, offset long")]) as fresh:
        assert "hashpartitioning" not in fresh._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, fresh.collect())) == [(0, 1, "a"), (0, 2, "b"), (1, 3, "d")]
