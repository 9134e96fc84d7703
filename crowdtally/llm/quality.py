"""Quality rules kept in a bitmask ledger.

Every rule is judged once. The ledger holds each document's measurements and
one integer, ``failed``, with a bit for each rule that it breaks. A policy is
a set of rules, so applying a new version of it, or asking what a rule
changes, reads the ledger and not the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents
from .words import bounded, split_words, sum_by_text

# Measuring takes about ten times a batch's text in memory.
BATCH_BYTES = 8 * 1024 * 1024

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"

# What a document fails by, in the order of the bits. New rules go last, as
# stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "1": ("few_words", "repeated_words", "many_symbols", "word_length", "repeated_lines"),
}
CURRENT = "1"


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words that lie in a three-word window found twice or more in a text."""
    if len(codes) < 4:
        return 0
    if distinct < 1 << 21:
        codes = codes.astype(np.int64)
        windows = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    else:
        pairs = np.unique(codes[:-1].astype(np.int64) * distinct + codes[1:], return_inverse=True)[1]
        windows = pairs[:-1] * distinct + codes[2:]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(codes), bool)
    for at in (order[1:][same], order[:-1][same]):
        covered[at] = covered[at + 1] = covered[at + 2] = True
    return int(covered.sum())


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    symbols = np.flatnonzero(is_symbol[content]) + offsets[0]

    lists = pc.split_pattern(texts, "\n")
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    lines = pc.list_flatten(lists)
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    line = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False)[filled].astype(np.int64)
    n_lines = sum_by_text(bounds, filled)
    text = np.repeat(np.arange(len(texts)), n_lines)
    distinct = np.unique(text * (len(lines) + 1) + line) // (len(lines) + 1)
    return {
        "n_words": np.diff(words.starts),
        "word_chars": sum_by_text(words.starts, lengths[words.codes]),
        "n_symbols": np.diff(np.searchsorted(symbols, offsets)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct, minlength=len(texts)),
        "n_repeat_words": np.array([_repeated_words(words.codes[a:b], len(words.vocabulary))
                                    for a, b in zip(words.starts[:-1], words.starts[1:])], np.int64),
    }


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of ``docs``, and the measurements of ``text`` under names that begin with #."""
    kinds = dict(docs.select(*columns).dtypes)
    schema = ", ".join([*(f"`{name}` {kinds[name]}" for name in columns), *(f"`#{name}` long" for name in MEASURES)])
    # Texts are sent to the workers once, also if they are among the columns.
    source = "text" if kinds.get("text") == "string" else "#text"
    sent = docs.select(*columns, *([] if source == "text" else [F.col("text").cast("string").alias(source)]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, source, BATCH_BYTES):
            measured = measure_texts(batch[source])
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in columns), *(pa.array(measured[name], pa.int64()) for name in MEASURES)],
                [*columns, *(f"#{name}" for name in MEASURES)])

    return sent.mapInArrow(measure, schema)


def _with_failed(measured: DataFrame, *carried) -> DataFrame:
    """The carried columns, the measurements under their own names, and the bits of broken rules."""
    own = measured.select(*carried, *(F.col(f"#{name}").alias(name) for name in MEASURES))
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return own.withColumn("failed", sum(bits[1:], bits[0]).cast("int"))


def quality_ledger(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` of ``docs``, the measurements of ``text``, and ``failed``, the bits of broken rules.

    One row for each input row, repeated ones included. A null text counts as
    empty and breaks the rule on few words. Measurements replace columns of the
    same name among those carried.
    """
    return _with_failed(_measured(docs, list(carry)), *(name for name in carry if name not in (*MEASURES, "failed")))


def passes(policy: str = CURRENT):
    """Whether a ledger row breaks no rule of a policy."""
    return F.col("failed").bitwiseAND(policy_mask(policy)) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of a policy: documents that break it, and those that would be kept without it.

    Documents are first counted by their bits, of which there are few
    combinations, so the report costs one aggregation.
    """
    mask = policy_mask(policy)
    combinations = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).count()
    rules = [F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit"))
             for bit, name in enumerate(RULES) if name in POLICIES[policy]]
    each = combinations.select("failed", "count", F.explode(F.array(*rules)).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.expr("failed & r.bit") != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.expr("failed = r.bit"), F.col("count")).otherwise(0)).alias("n_only"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by the quality rules: measurements, and whether each is kept."""
    ledger = quality_ledger(documents(spark, folder))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes().alias("kept"), "n_lines", "failed")


def keep_good(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The rows of ``docs`` that break no rule of a policy, with all their columns."""
    row = F.struct(*docs.columns).alias("#row")
    return _with_failed(_measured(docs, docs.columns), row).filter(passes(policy)).select("#row.*")
