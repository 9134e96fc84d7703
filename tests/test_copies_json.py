"""Records are taken once without moving payloads, and JSON text is kept as written."""

from __future__ import annotations

import json
import os
import re
import tempfile

import pytest
from crowdtally.sources import copies, decode, tables


def _log_files(spark, rows):
    """A log of made-up rows (partition, offset, payload), over several files."""
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "log")
    spark.createDataFrame([(None, value and value.encode(), "t", p, o) for p, o, value in rows],
                          "key binary, value binary, topic string, partition int, offset long").selectExpr(
        "*", "timestamp '2026-06-12 20:00:00' as timestamp").repartition(3).write.parquet(path)
    return spark.read.schema(tables.ENVELOPE_SCHEMA).parquet(path)


def test_each_record_once(spark):
    places = [(p, o) for p in (0, 1) for o in range(300)]
    # Seen twice, three and four times, at block borders too, and one in both partitions.
    more = [(0, 5), (0, 63), (0, 64), (1, 64), (1, 70), (1, 70), (1, 71), (0, 200), (0, 200), (0, 200), (0, 299)]
    log = _log_files(spark, [(p, o, f'{{"Id":{o}}}') for p, o in places + more])
    for rows in (copies.once_each(log), copies.once_each(spark.createDataFrame(log.collect(), log.schema))):
        assert rows.columns == log.columns
        assert sorted((r.partition, r.offset) for r in rows.collect()) == sorted(places)
    found = copies.repeated_records(log.selectExpr("partition", "offset", "1L as file", "offset as row"))
    assert {(r.partition, r.offset) for r in found.collect()} == set(more)
    assert copies.once_each(log.limit(0)).count() == 0


def _nested(levels):
    return '{"a" : [' * levels + "1.50" + "]}" * levels
