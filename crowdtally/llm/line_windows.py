"""Removing repeated passages: three lines in a row that occurred before.

Windows of three consecutive lines overlap, so a longer repeated passage is a
row of repeated windows, and the lines they cover merge into one removed
stretch. Single common lines are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, stored
from .words import bounded

WINDOW = 3
SPACE = " \t\n\x0b\x0c\r"
PLACE = ("doc_id", "version", "line")


def _lines(text: str) -> tuple[list[str], list[int]]:
    """All lines of a text, and the numbers of those that hold more than white space."""
    lines = text.split("\n")
    return lines, [n for n, line in enumerate(lines) if line.strip(SPACE)]


def line_windows(docs: DataFrame) -> DataFrame:
    """Per window of ``docs`` (doc_id, version, text): its place and the hash of its lines, without outer white space."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            row, place, hashes = [], [], []
            for n, text in enumerate(batch["text"].to_pylist()):
                lines, filled = _lines(text or "")
                stripped = [lines[i].strip(SPACE) for i in filled]
                found = range(len(filled) - WINDOW + 1)
                row += [n] * len(found)
                place += found
                hashes += [xxhash.xxh3_128_digest("\n".join(stripped[i:i + WINDOW])) for i in found]
            rows = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(rows), "version": batch["version"].take(rows),
                "line": pa.array(place, pa.int32()), "window": pa.array(hashes, pa.binary())})

    return docs.select("doc_id", "version", "text").mapInArrow(
        windows, "doc_id long, version long, line int, window binary")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with passages removed from ``text`` that repeat an earlier one, and their ``n_removed_lines``.

    Earlier means a smaller doc_id, then an earlier line. Lines are equal if
    they are so without white space around them; lines of white space alone
    neither count nor are removed. No row is dropped: a text may become empty.
    Null texts and those of under three lines stay as they are. Rows equal in
    doc_id and text count as one. Other columns are kept; a column
    ``n_removed_lines`` is replaced.
    """
    docs = docs.drop("n_removed_lines")
    kinds = dict(docs.dtypes)
    keyed = docs.withColumn("#row", F.struct(*docs.columns)).select(
        "#row", F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    windows = stored(line_windows(keyed), "line_windows")
    first = stored(windows.groupBy("window").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").select("window", "first"), "repeated_windows")
    # Both small sides grow with the corpus, so neither is broadcast.
    repeats = windows.join(first.hint("merge"), "window").filter(F.struct(*PLACE) != F.col("first"))
    covered = stored(repeats.groupBy("doc_id", "version").agg(F.collect_set("line").alias("windows")), "covered_lines")
    joined = keyed.join(covered.withColumnRenamed("doc_id", "id").withColumnRenamed("version", "v").hint("merge"),
                        F.expr("doc_id = id and version = v"), "left").select("#row", "windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, within="#row"):
            rows, texts, removed = batch["#row"], [], []
            for text, found in zip(rows.field("text").to_pylist(), batch["windows"].to_pylist()):
                if found:
                    lines, filled = _lines(text)
                    gone = {filled[i] for start in found for i in range(start, start + WINDOW)}
                    text = "\n".join(line for n, line in enumerate(lines) if n not in gone)
                    removed.append(len(gone))
                else:
                    removed.append(0)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(texts, pa.string()) if name == "text" else rows.field(name) for name in kinds),
                 pa.array(removed, pa.int32())], [*kinds, "n_removed_lines"])

    return joined.mapInArrow(cut, ", ".join([*(f"`{n}` {kind}" for n, kind in kinds.items()), "n_removed_lines int"]))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of three lines and more from all documents."""
    return remove_repeated_lines(documents(spark, folder).select("doc_id", "text"))
