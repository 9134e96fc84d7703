"""Repeated strings against a count of every string of 400 bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from crowdtally.llm import repeats

SIZE = repeats.LENGTH


def brute(texts):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(hashlib.md5(t[i:i + SIZE]).digest() for t in raw for i in range(len(t) - SIZE + 1))
    for text in raw:
        gone = bytearray(len(text))
        for i in range(len(text) - SIZE + 1):
            if counts[hashlib.md5(text[i:i + SIZE]).digest()] > 1:
                gone[i:i + SIZE] = b"\1" * SIZE
        spans = [(i, i + len(run)) for i, run in runs(gone)]
        yield len(text), spans, hashlib.sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest()


def runs(gone):
    at = 0
    for part in bytes(gone).split(b"\0"):
        if part:
            yield at, part
        at += len(part) + 1


def check(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = sorted((i, *found) for (i, _), found in zip(rows, brute([t for _, t in rows])))
    got = sorted((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], r.kept_sha256) for r in repeats.repeated_spans(docs).collect())
    assert got == expected


def test_made_up_texts(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgé ", k=6))
    base = "".join(word() for _ in range(400))
    texts = [None, "", "x" * 399, "x" * 400, "y" * 401, "ab" * 700, base, base[:900], base[:900], "z" + base[500:899], "q" + base[500:900],
             base[1000:1700] + word() + base[1000:1703]]
    for _ in range(25):
        edited = list(base)
        for _ in range(rng.randint(1, 6)):
            edited[rng.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    check(spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)] + [(5, texts[5], "y")],
                                "doc_id long, text string, phrases string"))


def test_table(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    check(docs)
    assert repeats.repeated_spans(docs.limit(0)).count() == 0
