"""Words of many texts at once, as codes into the distinct words of a batch.

Tasks receive texts in Arrow batches. A word is a run of characters other
than ASCII white space. Each distinct word of a batch is looked at once; all
further work is array arithmetic over word codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 32 * 1024 * 1024


@dataclass
class Words:
    """starts: where each text's words begin in codes, and their end; codes: positions in vocabulary."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy()
    words = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    coded = words.dictionary_encode()
    # White space at either end of a text gives an empty word there.
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    return Words(before[offsets - offsets[0]],
                 coded.indices.to_numpy(zero_copy_only=False)[filled], coded.dictionary)


def take_ragged(starts: np.ndarray, values: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``picks`` of a list array, one after the other, as new starts and values."""
    lengths = starts[picks + 1] - starts[picks]
    out = np.concatenate([[0], np.cumsum(lengths)])
    return out, values[np.repeat(starts[picks] - out[:-1], lengths) + np.arange(out[-1])]


def sum_by_text(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum values over each text's stretch."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text",
            limit: int = BATCH_BYTES, within: str | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row.

    The text is a column, or a field of the struct column ``within``. A batch has a fixed number of rows, so long texts could otherwise take
    any amount of a worker's memory. No row is left out.
    """
    for batch in batches:
        texts = batch[within].field(column) if within else batch[column]
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
