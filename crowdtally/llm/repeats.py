"""Exact removal of long repeated strings, over the whole corpus, by parsing it into phrases.

A byte is repeated if it lies in a string of LENGTH bytes that also starts at
another place. Comparing all places is costly, so texts are parsed first:

1. The least rolling hash within each string of LENGTH bytes is its trigger.
   It depends on the string alone, so equal strings have equal triggers at equal
   places. Strings in a row that share a trigger form a phrase; phrases overlap,
   so each string lies whole in one phrase.
2. Phrases whose trigger occurs once hold nothing repeated. The others make up
   the dictionary: each distinct phrase is kept once, with its number of
   occurrences, however often its text was copied.
3. Within the dictionary, suffixes are ordered as far as LENGTH bytes matter,
   which is to tell equal beginnings from different ones: first by the part that
   all strings of a stretch share, then, where that is repeated, by the string.
4. The parse carries what is repeated in a phrase back to all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .setsketch import mix
from .tables import documents, stored
from .words import bounded

LENGTH = 400
GRAM = 64
# Strings whose triggers lie in the same STRETCH bytes share LENGTH - STRETCH + 1 bytes.
STRETCH = 50
# Text held at a time where every byte is hashed, and where texts are cut.
BATCH_BYTES = 2 * 1024 * 1024
OPENED_BYTES = 8 * 1024 * 1024
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * FACTOR)


class RollingHashes:
    """64-bit hashes of any stretch of some bytes."""

    def __init__(self, content: np.ndarray):
        n = len(content)
        powers, self.inverse = np.full(n + 1, FACTOR), np.full(n + 1, INVERSE)
        powers[0] = self.inverse[0] = 1
        powers, self.inverse = np.cumprod(powers), np.cumprod(self.inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[content] * powers[:-1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    from_start = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(to_end[:n], from_start[width - 1:width - 1 + n])


def _content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where texts begin and end among their bytes, and the bytes."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return offsets - offsets[0], np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]


def find_phrases(texts: pa.Array) -> dict[str, np.ndarray]:
    """The phrases of texts: their text, first and last string, trigger's place and hash, and a hash of the phrase."""
    offsets, content = _content(texts)
    if len(content) < LENGTH:
        return dict.fromkeys(("text", "low", "high", "trigger"), np.zeros(0, np.int64)) | dict.fromkeys(
            ("gram", "phrase"), np.zeros(0, np.uint64))
    hashes = RollingHashes(content)
    at = np.arange(len(content) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # Of equal hashes, the last one counts.
    last = np.uint64(2**32 - 1)
    least = _sliding_least(grams >> np.uint64(32) << np.uint64(32) | last - at.astype(np.uint64), LENGTH - GRAM + 1)
    trigger = (last - (least & last)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[:len(trigger)]
    inside = np.flatnonzero(np.arange(len(trigger)) + LENGTH <= offsets[text + 1])
    new = np.concatenate([[True], (trigger[inside[1:]] != trigger[inside[:-1]]) | (inside[1:] != inside[:-1] + 1)])[:len(inside)]
    low = inside[new]
    high = inside[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(inside) - 1]])] if len(inside) else low
    found, begin = trigger[low], offsets[text[low]]
    return {"text": text[low], "low": low - begin, "high": high - begin, "trigger": found - low, "gram": grams[found],
            "phrase": mix(hashes.of(low, high + LENGTH) + (found - low).astype(np.uint64))}


def parse(docs: DataFrame) -> DataFrame:
    """The phrases of ``docs`` (doc_id, version, text), one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=BATCH_BYTES):
            found = find_phrases(batch["text"])
            row = pa.array(found["text"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(row), "version": batch["version"].take(row),
                **{name: found[name].astype(np.int32) for name in ("low", "high", "trigger")},
                **{name: found[name].view(np.int64) for name in ("gram", "phrase")}})

    return docs.mapInArrow(run, "doc_id long, version int, low int, high int, trigger int, gram long, phrase long")


def _removed(texts: pa.Array, covered: list[list[tuple[int, int]]]) -> Iterator[tuple[int, list[dict[str, int]], str]]:
    """Size, merged removed spans, and digest of what is left, of every text."""
    offsets, content = _content(texts)
    for start, end, strings in zip(offsets[:-1], offsets[1:], covered):
        own = content[start:end]
        if not strings:
            yield len(own), [], hashlib.sha256(own).hexdigest()
            continue
        change = np.zeros(len(own) + 1, np.int64)
        low, high = np.array(strings, np.int64).T
        np.add.at(change, low, 1)
        np.add.at(change, high + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
        yield (len(own), [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)],
               hashlib.sha256(own[~gone]).hexdigest())


RESULT = "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept_sha256 string"
KEY = ["doc_id", "version"]


def _result(doc_ids: pa.Array, texts: pa.Array, covered: list[list[tuple[int, int]]]) -> pa.RecordBatch:
    sizes, spans, digests = zip(*_removed(texts, covered))
    return pa.RecordBatch.from_pydict({
        "doc_id": doc_ids, "n_bytes": pa.array(sizes, pa.int64()),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        "kept_sha256": pa.array(digests, pa.string())})


def _strings(phrases: DataFrame, wanted: str | None) -> DataFrame:
    """Per string of the dictionary's phrases, or per stretch of strings if ``wanted`` is None, its hash.

    ``wanted`` names a column with the stretches whose strings to give.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "content", BATCH_BYTES):
            phrase, place, hashed = [], [], []
            offsets, content = _content(batch["content"])
            hashes = RollingHashes(content)
            n_strings = np.diff(offsets) - LENGTH + 1
            for n, (start, trigger, count) in enumerate(zip(offsets, batch["trigger"].to_pylist(), n_strings)):
                # A string's stretch is told by how far into it its trigger lies.
                if wanted is None:
                    found = np.arange((trigger - count + 1) // STRETCH, trigger // STRETCH + 1)
                    begin = start + trigger - STRETCH * found
                    end = begin + LENGTH - STRETCH + 1
                else:
                    found = np.arange(count)
                    found = found[np.isin((trigger - found) // STRETCH, batch[wanted][n].as_py())]
                    begin, end = start + found, start + found + LENGTH
                phrase.append(np.full(len(found), n))
                place.append(found)
                hashed.append(hashes.of(begin, end))
            if phrase:
                yield pa.RecordBatch.from_pydict({
                    "phrase": batch["phrase"].take(pa.array(np.concatenate(phrase))),
                    "place": np.concatenate(place).astype(np.int32), "hash": np.concatenate(hashed).view(np.int64)})

    return phrases.mapInArrow(run, "phrase long, place int, hash long")


def _repeated(strings: DataFrame) -> DataFrame:
    """Per phrase, the places whose hash other phrases have too."""
    shared = strings.groupBy("hash").agg(F.min("phrase").alias("low"), F.max("phrase").alias("high")).filter("low < high")
    return strings.join(shared.select("hash"), "hash").groupBy("phrase").agg(F.collect_set("place").alias("places"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, ``spans`` of repeated bytes, and the sha256 of the other bytes.

    Texts count as UTF-8. Spans are merged and ascend; end is exclusive. Strings
    are judged as they stand in ``docs``, so all copies are marked, the first
    included. Null texts count as empty, and texts under 400 bytes have no spans.
    Rows repeated whole repeat each other. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"),
                       F.col("text").cast("string").alias("text"))
    phrases = parse(docs)
    repeated = stored(phrases.groupBy("gram").count().filter("count > 1").select("gram"), "triggers")
    occurrences = stored(phrases.join(repeated, "gram").drop("gram"), "occurrences")
    place = F.struct(*KEY, "low")
    dictionary = stored(occurrences.groupBy("phrase").agg(F.min(place).alias("place"), F.count("*").alias("n")), "dictionary")
    by_text = stored(occurrences.join(dictionary, "phrase").groupBy(*KEY).agg(F.collect_set(F.struct(
        "low", "high", "trigger", "phrase", "n", (place == F.col("place")).alias("chosen"))).alias("phrases")), "parse")

    # One pass over the texts finishes those without repeated triggers, and cuts
    # the dictionary's phrases out of the others.
    def open_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=OPENED_BYTES):
            clean = batch.filter(batch["phrases"].is_null())
            other = batch.filter(batch["phrases"].is_valid())
            if clean.num_rows:
                done = _result(clean["doc_id"], clean["text"], [[]] * clean.num_rows)
                yield pa.RecordBatch.from_arrays([*done.columns, pa.nulls(len(done), pa.int32()), pa.nulls(len(done), pa.binary()),
                                                  pa.nulls(len(done), cut_type)], [*done.schema.names, "version", "content", "cut"])
            if other.num_rows:
                texts = [text.encode() for text in other["text"].to_pylist()]
                cut = [[{"phrase": p["phrase"], "trigger": p["trigger"], "content": text[p["low"]:p["high"] + LENGTH]}
                        for p in found if p["chosen"]] for text, found in zip(texts, other["phrases"].to_pylist())]
                empty = [pa.nulls(len(texts), kind) for kind in (pa.int64(), done_spans, pa.string())]
                yield pa.RecordBatch.from_arrays([other["doc_id"], *empty, other["version"], pa.array(texts, pa.binary()),
                                                  pa.array(cut, cut_type)],
                                                 ["doc_id", "n_bytes", "spans", "kept_sha256", "version", "content", "cut"])

    cut_type = pa.list_(pa.struct([("phrase", pa.int64()), ("trigger", pa.int32()), ("content", pa.binary())]))
    done_spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    opened = stored(docs.join(by_text.select(*KEY, "phrases"), KEY, "left").select("doc_id", "version", "text", "phrases").mapInArrow(
        open_texts, f"{RESULT}, version int, content binary, cut array<struct<phrase:long,trigger:int,content:binary>>"), "opened")

    contents = opened.filter("content is not null").select(F.explode("cut").alias("c")).select("c.*")
    stretches = _repeated(_strings(contents, None)).withColumnRenamed("places", "stretches")
    strings = _repeated(stored(_strings(contents.join(stretches, "phrase"), "stretches"), "strings"))
    found = stored(strings, "repeated_strings")

    covered = by_text.select(*KEY, F.explode("phrases").alias("p")).select(*KEY, "p.*").join(found, "phrase", "left").filter(
        "n > 1 or places is not null").groupBy(*KEY).agg(F.flatten(F.collect_list(F.when(
            F.col("n") > 1, F.array(F.struct("low", "high"))).otherwise(F.transform("places", lambda place: F.struct(
                (F.col("low") + place).alias("low"), (F.col("low") + place).alias("high")))))).alias("covered"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "content", OPENED_BYTES):
            yield _result(batch["doc_id"], batch["content"], [
                [(s["low"], s["high"]) for s in strings or []] for strings in batch["covered"].to_pylist()])

    rest = opened.filter("content is not null").select(*KEY, "content").join(covered, KEY, "left").select(
        "doc_id", "content", "covered").mapInArrow(finish, RESULT)
    return opened.filter("content is null").select("doc_id", "n_bytes", "spans", "kept_sha256").unionByName(rest)


def repeated_strings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all strings of 400 bytes that occur more than once in the documents: sizes, and digests of what is left."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return repeated_spans(documents(spark, folder)).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
