"""Token files and packing against plain encoding of each text."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from crowdtally.llm import packing, token_files
from crowdtally.session import job_folder


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, odd_documents, tokenizer_path, reference_ids):
    files = token_files.write_token_files(odd_documents, job_folder(spark, "t"), tokenizer_path)
    got = sorted(map(tuple, token_files.read_token_files(spark, files).collect()))
    expected, start = [], 0
    for doc_id, text in sorted((r.doc_id, r.text) for r in odd_documents.collect()):
        ids = [*reference_ids(text), 1]
        expected.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == expected


def test_token_files_of_no_documents(spark, odd_documents, tokenizer_path):
    files = token_files.write_token_files(odd_documents.limit(0), job_folder(spark, "t"), tokenizer_path)
    assert files.shards == [] and token_files.read_token_files(spark, files).count() == 0


def test_packing_keeps_every_token(odd_documents, tokenizer_path, reference_ids):
    rows = packing.pack_documents(odd_documents, tokenizer_path, capacity=64).collect()
    texts = {r.doc_id: [*reference_ids(r.text), 1] for r in odd_documents.collect()}
    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        assert crc(texts[r.doc_id][r.start:r.start + r.length]) == r.ids_crc32 and r.start == 64 * r.piece
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == {k: len(v) for k, v in texts.items()}
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_of_no_documents(odd_documents, tokenizer_path):
    assert packing.pack_documents(odd_documents.limit(0), tokenizer_path).count() == 0


def fewest(items, capacity):
    """The fewest sequences, by trying all fillings."""
    @cache
    def best(rest):
        if not rest:
            return 0
        first, others = rest[0], rest[1:]
        found = 1 + best(others)
        for mask in range(1, 1 << len(others)):
            chosen = [x for i, x in enumerate(others) if mask >> i & 1]
            if first + sum(chosen) <= capacity:
                found = min(found, 1 + best(tuple(x for i, x in enumerate(others) if not mask >> i & 1)))
        return found
    return best(tuple(sorted(items, reverse=True)))


def test_dominance_reduction_loses_no_optimum():
    rng = random.Random(5)
    for _ in range(150):
        capacity = rng.choice([12, 20, 31])
        items = [rng.randint(2, capacity) for _ in range(rng.randint(1, 8))]
        plan = packing._Plan(Counter(items), capacity)
        plan.reduce()
        rest = [n for n, times in plan.left.items() for _ in range(times)]
        assert plan.sequences + fewest(rest, capacity) == fewest(items, capacity), (items, capacity)


def test_large_instance_is_near_the_bound():
    lengths = np.minimum(np.random.default_rng(3).lognormal(6.3, 1.2, 200_000).astype(int) + 1, 4096)
    _, sequences = packing.plan_packing(Counter(lengths.tolist()))
    assert sequences <= 1.001 * lengths.sum() / 4096 + 1
