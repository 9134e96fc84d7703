"""Packing documents into as few training sequences of a fixed length as possible.

Packing depends on lengths alone, and there are at most ``capacity`` of them,
so the plan is made on the histogram of lengths, whatever the number of
documents. It has two parts:

1. Martello-Toth dominance reduction. Some small sets of pieces are provably
   as good a content for one sequence as any other that holds their longest
   piece. They are fixed for good, which leaves a smaller instance.
2. Best fit, longest first, on what remains.

The plan is a list of runs: "the next so many pieces of length n go to
sequences s, s+1, ... at this offset". Spark numbers the pieces of each length
and looks up each one's run.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import encoder, word_bpe_path
from .tables import documents, stored
from .words import bounded

CAPACITY = 4096
END_ID = 1
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class Run(NamedTuple):
    """Pieces number ``first`` and up of a length: ``each`` of them side by side in every sequence from ``sequence``."""

    length: int
    first: int
    sequence: int
    offset: int
    each: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.capacity, self.placed, self.sequences = capacity, dict.fromkeys(self.left, 0), 0
        self.runs: list[Run] = []

    def place(self, length: int, sequence: int, offset: int, each: int, times: int) -> None:
        """Put ``each`` pieces of a length into each of ``times`` sequences."""
        self.runs.append(Run(length, self.placed[length], sequence, offset, each))
        self.placed[length] += each * times
        self.left[length] -= each * times
        if not self.left[length]:
            del self.left[length]
            self.lengths.pop(bisect_left(self.lengths, length))

    def fix(self, members: list[int], times: int) -> None:
        """Fill ``times`` new sequences with these pieces each."""
        offset = 0
        for length in members:
            self.place(length, self.sequences, offset, 1, times)
            offset += length
        self.sequences += times

    def smallest(self, n: int, but: int, above: int = 0) -> list[int]:
        """The n smallest pieces longer than ``above``, one piece of length ``but`` aside."""
        found: list[int] = []
        for length in self.lengths[bisect_right(self.lengths, above):]:
            found += [length] * min(n - len(found), self.left[length] - (length == but))
            if len(found) >= n:
                break
        return found

    def largest(self, room: int, but: list[int]) -> int | None:
        """The longest piece that fits the room, beside those in ``but``."""
        at = bisect_right(self.lengths, room) - 1
        while at >= 0 and self.left[self.lengths[at]] <= but.count(self.lengths[at]):
            at -= 1
        return self.lengths[at] if at >= 0 else None

    def best_pair(self, longest: int, room: int) -> tuple[int, int]:
        """The two pieces with the largest sum that fits; of equal sums, the one with the longest piece."""
        best = (0, 0)
        for a in reversed(self.lengths[:bisect_right(self.lengths, room)]):
            if 2 * a < sum(best):
                break
            if self.left[a] > (a == longest) and (b := self.largest(min(a, room - a), [longest, a])):
                best = max(best, (a, b), key=sum)
        return best

    def dominating(self, longest: int) -> list[int] | None:
        """A set with this piece that dominates every other set that fits and holds it, if one can be shown."""
        room = self.capacity - longest
        partner = self.largest(room, [longest])
        if partner is None:
            return [longest]
        if partner == room:
            return [longest, partner]
        three = self.smallest(3, longest)
        if len(three) < 2 or sum(three[:2]) > room:
            return [longest, partner]
        if len(three) == 3 and sum(three) <= room:
            return None
        # At most two others fit. One piece dominates all pairs if it is no
        # shorter than their sum. A pair dominates if its longer piece is the
        # longest that fits, and no pair has both pieces over its shorter one.
        a, b = self.best_pair(longest, room)
        if partner >= a + b:
            return [longest, partner]
        over = self.smallest(2, longest, above=b)
        if a == partner and (len(over) < 2 or sum(over) > room):
            return [longest, a, b]
        return None

    def reduce(self) -> None:
        """Fix dominating sets until a pass over all lengths finds none."""
        found = True
        while found:
            found = False
            for longest in self.lengths[::-1]:
                while longest in self.left and (members := self.dominating(longest)):
                    # Exact fits and lone pieces stay dominating as long as they
                    # last. For others it matters which short and long pieces
                    # remain, which is the same while four of each do.
                    lasting = len(members) == 1 or len(members) == 2 and sum(members) == self.capacity
                    self.fix(members, max(1, min((self.left[n] - 4 * (not lasting)) // members.count(n)
                                                 for n in members)))
                    found = True

    def best_fit(self) -> None:
        """Longest first, each piece into the fullest sequence that has room."""
        rooms: list[int] = []
        open_at: dict[int, list[tuple[int, int]]] = {}  # room: first sequence and their number

        def keep(room: int, sequence: int, times: int) -> None:
            if times and room:
                if room not in open_at:
                    insort(rooms, room)
                open_at.setdefault(room, []).append((sequence, times))

        for length in self.lengths[::-1]:
            while n := self.left.get(length, 0):
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    sequence, times = open_at[room].pop()
                    if not open_at[room]:
                        del open_at[room], rooms[at]
                else:
                    room, sequence, times = self.capacity, self.sequences, -(-n // (self.capacity // length))
                    self.sequences += times
                each = min(room // length, n)
                used = min(times, n // each)
                self.place(length, sequence, self.capacity - room, each, used)
                keep(room - each * length, sequence, used)
                keep(room, sequence + used, times - used)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Run], int]:
    """Runs for pieces counted by length, and the number of sequences they fill."""
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.runs, plan.sequences


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode documents and cut those over ``capacity`` tokens into pieces of that length and a rest.

    ``part`` and ``nth`` number the pieces of equal length: nth counts those
    that the same task has made before.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode, seen = TaskContext.get().partitionId(), encoder(tokenizer_path).encode, np.zeros(capacity + 1, np.int64)
        for batch in bounded(batches):
            starts, ids = encode(batch["text"], end_id)
            n_pieces = -(-np.diff(starts) // capacity)
            doc = np.repeat(np.arange(batch.num_rows), n_pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            begin = starts[doc] + piece * capacity
            length = np.minimum(starts[doc + 1] - begin, capacity)
            order = np.argsort(length, kind="stable")
            same = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            nth = np.empty(len(order), np.int64)
            nth[order] = same + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            little = ids.astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(doc)), "piece": piece.astype(np.int32),
                "start": begin - starts[doc], "length": length,
                "ids_crc32": pa.array([zlib.crc32(little[a:a + n]) for a, n in zip(begin, length)], pa.int64()),
                "part": np.full(len(doc), part, np.int32), "nth": nth})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECES_SCHEMA)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with ``length``, ``part`` and ``nth``.

    Lengths are 1 to ``capacity``. Sequences have no gaps. Pieces of equal
    length may change places from run to run, no more.
    """
    by_part = pieces.groupBy("length", "part").count()
    counts = {row.length: row.n for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs, _ = plan_packing(counts, capacity)
    table = np.array(sorted(runs), np.int64).reshape(-1, len(Run._fields))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs ascend by length, then number; a piece's run is the last that begins at or before it.
        firsts = np.searchsorted(table[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            at = np.empty(len(length), np.int64)
            for n in np.unique(length):
                own = length == n
                at[own] = firsts[n] + np.searchsorted(table[firsts[n]:firsts[n + 1], 1], number[own], side="right") - 1
            _, first, sequence, offset, each = table[at].T
            nth = number - first
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                [*kept, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    kept = [name for name in pieces.columns if name not in ("part", "nth")]
    numbered = pieces.join(bases, ["length", "part"]).select(*kept, (F.col("base") + F.col("nth")).alias("number"))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.select(*kept).dtypes)
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row a piece: doc_id, piece, start and length within the document's
    ids, ids_crc32, sequence_id, offset. A null or empty text is ``end_id``
    alone. Repeated rows are packed as often as they occur; other columns are
    ignored; an empty table gives no rows.
    """
    return pack(stored(cut_pieces(docs, tokenizer_path, capacity, end_id), "pieces"), capacity)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, folder), word_bpe_path())
