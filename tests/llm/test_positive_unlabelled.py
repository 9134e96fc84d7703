"""The quality classifier on documents that it didn't learn from, and on odd rows."""

from __future__ import annotations

import os
import zlib

from crowdtally.llm import positive_unlabelled
from crowdtally.llm.tables import documents, labels


def test_held_out_accuracy(spark, small_tables):
    folder = os.path.join(os.path.dirname(small_tables), "sf0.01")
    judged = {r.doc_id: r.quality for r in labels(spark, folder).collect()}
    got = positive_unlabelled.quality_scores_job(spark, folder).collect()
    assert len(got) == documents(spark, folder).count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held = [(r.score, r.predicted, judged[r.doc_id]) for r in got if r.held_out and r.doc_id in judged]
    assert sum(predicted == quality for _, predicted, quality in held) >= 0.93 * len(held)
    good, bad = ([score for score, _, quality in held if quality == wanted] for wanted in (1, 0))
    assert sum(a > b for a in good for b in bad) >= 0.95 * len(good) * len(bad)


def test_bad_labels_are_not_used(spark, odd_documents):
    rows = [(n, 1, "x") for n in range(9)] * 2 + [(None, 1, "x"), (3, None, "y")]
    judged = spark.createDataFrame(rows, "doc_id long, quality int, score string")
    got = sorted(positive_unlabelled.quality_scores(odd_documents, judged).collect())
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in odd_documents.collect())
    with_bad = judged.union(spark.createDataFrame([(n, 0, "x") for n in range(9, 15)], judged.schema))
    assert [round(r.score, 6) for r in got] == [
        round(r.score, 6) for r in sorted(positive_unlabelled.quality_scores(odd_documents, with_bad).collect())]


def test_nothing_to_learn_from(spark, odd_documents):
    judged = spark.createDataFrame([(1, 0)], "doc_id long, quality int")
    assert {r.score for r in positive_unlabelled.quality_scores(odd_documents, judged).collect()} == {0.5}
    assert positive_unlabelled.quality_scores(odd_documents.limit(0), judged).count() == 0
