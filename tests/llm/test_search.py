"""Nearest vectors, near duplicates and repeated lines on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from crowdtally.llm import line_windows, neighbours, setsketch


def brute_nearest(rows, query_id):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    if query_id not in usable:
        return []
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    found = sorted((-round(float(unit[i] @ unit[query_id]), 12), i) for i in unit if i != query_id)
    return [i for _, i in found[:5]]


def test_nearest_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((1500, 16)))]
    rows += [(i, rows[10][1]) for i in range(2000, 2400)]
    rows += [(3000, None), (3050, [0.0] * 16), (3100, [None] + [1.0] * 15), (3150, [float("nan")] * 16)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, rank string")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = {}
    for r in neighbours.nearest(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    expected = {i: ids for i, _ in rows if i % 50 == 0 and (ids := brute_nearest(rows, i))}
    assert got.keys() == expected.keys()
    assert got[2000] == expected[2000] and got[2100] == expected[2100]
    assert sum(len({*got[i]} & {*ids}) for i, ids in expected.items()) >= 0.95 * 5 * len(expected)
    assert neighbours.nearest(table.limit(0), "true").count() == 0
    assert [r.vec_id for r in neighbours.nearest(table.filter("vec_id < 2"), "true").orderBy("query_id").collect()] == [1, 0]


@pytest.mark.parametrize("n_vectors", [1000, 12000])
def test_recall_holds_as_tables_grow(spark, monkeypatch, n_vectors):
    """Vectors without structure are the hardest; small blocks give many groups and parts."""
    monkeypatch.setattr(neighbours, "BLOCK", 500)
    monkeypatch.setattr(neighbours, "BUCKET", 10)
    vectors = np.random.default_rng(2).standard_normal((n_vectors, 24))
    vectors[-1] *= -1e-200
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, "vec_id % 50 = 0").collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for i in range(0, n_vectors, 50):
        cosines = unit @ unit[i]
        cosines[i] = -2
        hits += len(got[i] & {*np.argsort(-cosines)[:5].tolist()})
        assert len(got[i]) == 5
    assert hits >= 0.9 * 5 * len(got)


def test_lonely_queries_are_compared_with_all(spark, monkeypatch):
    """With a single probe of small buckets most queries meet too few vectors."""
    monkeypatch.setattr(neighbours.Hashes, "fit", lambda *_: None)
    monkeypatch.setattr(neighbours, "BUCKET", 0.001)
    monkeypatch.setattr(neighbours, "BLOCK", 60)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(4).standard_normal((600, 32)))]
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 3 = 0").orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    expected = {i: brute_nearest(rows, i) for i in range(0, 600, 3)}
    assert {i: len(ids) for i, ids in got.items()} == dict.fromkeys(expected, 5)
    assert sum(got[i] == ids for i, ids in expected.items()) > 150


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    texts = [None, "", "  ", "few words", "Few words", "other"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(20, 90))]
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    ids = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame([*zip(ids, texts, texts)], "doc_id long, text string, label string")
    sets = dict(zip(ids, map(shingles, texts)))
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {tuple(r) for r in setsketch.near_duplicates(docs).collect()}
    assert got == {(i, len(sets[i]), find(i), find(i) == i) for i in ids}
    assert setsketch.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines(spark):
    texts = ["a\nb\nc\nd\nx", "q\n a \nb\n\nc\nd\nz", "a\nb", None, "", "c\nc\nc\nc\nc", "a\nb\nc\nd\nx"]
    rows = [(n, t, "k") for n, t in enumerate(texts)] + [(0, texts[0], "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = sorted(map(tuple, line_windows.remove_repeated_lines(docs).collect()), key=str)
    assert got == sorted([(0, texts[0], "k", 0), (0, texts[0], "k", 0), (1, "q\n\nz", "k", 4), (2, "a\nb", "k", 0),
                          (3, None, "k", 0), (4, "", "k", 0), (5, "c", "k", 4), (6, "", "k", 5)], key=str)
    assert line_windows.remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_against_a_walk_through_all_texts(spark):
    """Texts of few different lines, so that repeated passages overlap, touch and lie within one text."""
    rng = random.Random(8)
    docs = [(n, "\n".join(rng.choices(["a", " a", "b", "c\t", "d", "e", "f", "", "  "], k=rng.randint(0, 25)))) for n in range(60)]
    seen, expected = set(), []
    for doc_id, text in docs:
        lines = text.split("\n")
        filled = [n for n, line in enumerate(lines) if line.strip()]
        gone = set()
        for places in zip(filled, filled[1:], filled[2:]):
            window = tuple(lines[n].strip() for n in places)
            if window in seen:
                gone.update(places)
            seen.add(window)
        expected.append((doc_id, "\n".join(line for n, line in enumerate(lines) if n not in gone), len(gone)))
    shuffled = spark.createDataFrame(rng.sample(docs, len(docs)), "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, line_windows.remove_repeated_lines(shuffled).collect())) == expected
