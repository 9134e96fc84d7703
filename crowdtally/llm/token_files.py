"""Token ids in flat binary files with 64-bit document offsets, for memory-mapped training.

A dataset is a folder of shards. Shard ``x`` has three files of little-endian
integers without headers:

* ``x.ids``: the token ids of its documents, one after the other;
* ``x.offsets``: 64-bit, where each document starts in ``x.ids``, and the end;
* ``x.docs``: 64-bit, the document ids, ascending.

Documents ascend over all shards. The first token of a shard has the position
``base`` in the whole dataset, the sum of the earlier shards' token counts, so
shards are written side by side.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.session import job_folder

from .encoding import encoder, word_bpe_path
from .tables import documents, map_file
from .words import bounded

SHARD_SCHEMA = "part int, name string, n_docs long, n_tokens long"
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
DOCS_AT_ONCE = 10_000


@dataclass(frozen=True)
class Shard:
    name: str
    base: int
    n_docs: int
    n_tokens: int


@dataclass(frozen=True)
class TokenFiles:
    """A written dataset: its folder, the type of its ids, and its shards in document order."""

    folder: str
    dtype: str
    shards: list[Shard]


def open_shard(files: TokenFiles, shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, offsets and token ids of a shard."""
    return (map_file(files.folder, f"{shard.name}.docs", "<i8"),
            map_file(files.folder, f"{shard.name}.offsets", "<i8"),
            map_file(files.folder, f"{shard.name}.ids", files.dtype))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> TokenFiles:
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending order of doc_id.

    ``end_id`` follows each document; a null or empty text has that id alone.
    Rows with equal doc_id stay apart, in any order. Rows without a doc_id
    have no place in the order and are left out. Other columns are ignored. An
    empty table gives a dataset without shards. A task that is run again
    writes new files; only those named by the returned shards count.
    """
    from tokenizers import Tokenizer

    dtype = "<u2" if max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    filesystem, path = pafs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = pafs.FileSystem.from_uri(folder)
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer_path).encode
        name, n_docs, n_tokens, outs = f"{part:06d}-{uuid.uuid4().hex}", 0, 0, []
        for batch in bounded(batches):
            if not outs:
                outs = [filesystem.open_output_stream(f"{path}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
            starts, ids = encode(batch["text"], end_id)
            outs[0].write(ids.astype(dtype).tobytes())
            outs[1].write((starts[:-1] + n_tokens).astype("<i8").tobytes())
            outs[2].write(batch["doc_id"].to_numpy().astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + batch.num_rows, n_tokens + len(ids)
        if outs:
            outs[1].write(np.array([n_tokens], "<i8").tobytes())
            for out in outs:
                out.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .filter("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    # One row a shard, however many documents it has.
    rows = sorted(ordered.mapInArrow(write_shard, SHARD_SCHEMA).collect())
    bases = accumulate((row.n_tokens for row in rows), initial=0)
    return TokenFiles(folder, dtype, [Shard(row.name, base, row.n_docs, row.n_tokens)
                                      for row, base in zip(rows, bases)])


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Per document: doc_id, start in the whole dataset, n_tokens, and the crc32 of its ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            docs, offsets, ids = open_shard(files, Shard(**row))
            for at in range(0, len(docs), DOCS_AT_ONCE):
                ends = offsets[at:at + DOCS_AT_ONCE + 1]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.array(docs[at:at + DOCS_AT_ONCE]), "start": row["base"] + ends[:-1],
                    "n_tokens": np.diff(ends),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends[:-1], ends[1:])],
                                          pa.int64())})

    shards = spark.createDataFrame([(s.name, s.base, s.n_docs, s.n_tokens) for s in files.shards],
                                   "name string, base long, n_docs long, n_tokens long")
    return shards.repartition(max(1, len(files.shards))).mapInArrow(read, READ_SCHEMA)


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return each one's place and checksum, read from the files."""
    files = write_token_files(documents(spark, folder), job_folder(spark, "token_files"), word_bpe_path())
    return read_token_files(spark, files)
