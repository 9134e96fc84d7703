"""Quality measurements and policies against a plain count."""

from __future__ import annotations

import re
from collections import Counter

from crowdtally.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    counts, covered = Counter(windows), set()
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered |= {at, at + 1, at + 2}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines), len(lines) - len(set(lines)), len(covered))


def test_measurements(odd_documents):
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for row in quality.quality_ledger(odd_documents).collect():
        assert tuple(row[m] for m in quality.MEASURES) == measured(texts[row.doc_id]), texts[row.doc_id]


def test_measurements_with_many_distinct_words():
    import numpy as np

    codes = np.array([5, 6, 7, 9, 5, 6, 7, 6, 7], np.int32)
    assert quality._repeated_words(codes, 10) == quality._repeated_words(codes, 1 << 22) == 6


def test_policies_and_ablation(spark):
    clean = " ".join(f"word{n}" for n in range(80))
    rows = [(1, clean), (2, "short"), (3, clean.replace(" ", " | ")), (4, None), (5, "| " * 80), (1, clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id as failed")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 1]
    report = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(quality.quality_ledger(docs)).collect()}
    assert report["few_words"] == (2, 2) and report["many_symbols"] == (2, 1)
    assert quality.keep_good(docs.limit(0)).count() == 0
