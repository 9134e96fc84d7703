"""Lexicon encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa

from crowdtally.llm import bpe
from crowdtally.session import job_folder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def check(docs, spark, tokenizer_path, size):
    from tokenizers import Tokenizer

    tokenizer, lexicon = Tokenizer.from_file(tokenizer_path), job_folder(spark, "lexicon")
    bpe.build_lexicon(docs, tokenizer_path, lexicon, size)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in bpe.encode_and_decode(docs, tokenizer_path, lexicon).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), sha(" ".join(map(str, ids))),
                                  sha(tokenizer.decode(ids, skip_special_tokens=False))), texts[row.doc_id]


def test_odd_documents(spark, odd_documents, tokenizer_path):
    check(odd_documents, spark, tokenizer_path, 3)
    check(odd_documents.limit(0), spark, tokenizer_path, 3)


def test_table(spark, small_tables, tokenizer_path):
    check(spark.read.parquet(os.path.join(small_tables, "documents.parquet")), spark, tokenizer_path, 2000)


def test_transducer_knows_its_words_alone(tmp_path):
    rng = random.Random(2)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 7))).encode() for _ in range(300)}
    entries = {w: tuple(w[:3]) + (len(w) % 3,) for w in words}
    bpe.compile_lexicon(entries, str(tmp_path))
    asked = sorted(words | {w + b"a" for w in words} | {b"z", b"ab" * 9})
    known, starts, ids = bpe.Lexicon(str(tmp_path)).look_up(pa.array([w.decode() for w in asked]))
    assert known.tolist() == [w in words for w in asked]
    assert [tuple(ids[a:b].tolist()) for a, b in zip(starts[:-1], starts[1:])] == [entries.get(w, ()) for w in asked]


def test_long_words_merge_like_short_ones(tokenizer_path):
    rules, rng = bpe.LexiconEncoder(tokenizer_path).rules, random.Random(4)
    parts = ["".join(rng.choices("aehnrst", k=rng.randint(2, 60))).encode() for _ in range(200)]
    starts, ids = rules.merge(parts)
    for part, a, b in zip(parts, starts[:-1], starts[1:]):
        symbols = np.append(rules.byte[list(part[:-1])], rules.last_byte[part[-1]])
        assert rules._merge_long(symbols).tolist() == ids[a:b].tolist()
