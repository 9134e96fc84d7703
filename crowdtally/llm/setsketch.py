"""Near duplicates found with SetSketch registers and confirmed on full shingle sets.

A document's set holds its five-word shingles. Each shingle draws random times
for the registers, and a register keeps the smallest, stored as a step on an
exponential scale. Sketches of parts merge by taking the larger step. Equal
sets have equal registers, and similar sets agree in many.

Steps of the search:

1. Documents with equal sets form a class; one of them stands for it.
2. Registers are cut into bands. Documents that agree in a band share a bucket.
3. A likelihood estimate from both sketches drops pairs far below the wanted
   similarity; the rest are compared on full sets.
4. Buckets are linked through one member first, in a few rounds with another
   member each. Only then are all pairs of a bucket looked at that are still
   in different groups. A large group of copies has become one by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import documents, stored
from .words import bounded, split_words

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, BAND_ROWS = 40, 4
REGISTERS = BANDS * BAND_ROWS
BASE = 1.001
STAR_ROUNDS = 3
BLOCK = 512
# Five standard deviations of the share of equal registers at the threshold.
MARGIN = 5 * (PERCENT / 100 * (1 - PERCENT / 100) / REGISTERS) ** 0.5
TEXT_BYTES = 8 * 1024 * 1024
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                        0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct ones stay distinct."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sorted 64-bit hashes of each text's distinct shingles.

    A text of fewer words has one shingle of all of them; a null text or one
    without words has none. Upper-case A-Z count as lower case.
    """
    words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64,
                         len(words.vocabulary))[words.codes]
    sets = []
    for start, end in zip(words.starts[:-1], words.starts[1:]):
        size = min(SHINGLE_WORDS, end - start)
        stop = end - size + 1
        shingles = sum((hashes[start + k:stop + k] * MULTIPLIERS[k] for k in range(size)),
                       np.zeros(stop - start if size else 0, np.uint64))
        sets.append(np.unique(mix(shingles + np.uint64(size))))
    return (np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]),
            np.concatenate([np.zeros(0, np.uint64), *sets]))


def sketch_sets(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Registers of each set, as rows of 16-bit steps; an empty set has zeros.

    A hash seeds a random process that visits registers at growing times, so
    each register sees exponential times of rate 1 from every element. Times
    past a limit at which a set's registers are nearly always all seen are
    not drawn; sets with an unseen register are drawn again with twice the limit.
    """
    sizes = np.diff(starts)
    least = np.full((len(sizes), REGISTERS), np.inf)
    limits = (np.log(REGISTERS) + 6) / np.maximum(sizes, 1)
    todo = sizes > 0
    while todo.any():
        least[todo] = np.inf
        owner = np.repeat(np.arange(len(sizes)), sizes)
        drawn = todo[owner]
        owner, state = owner[drawn], hashes[drawn]
        time = np.zeros(len(owner))
        while len(owner):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / REGISTERS
            early = time <= limits[owner]
            owner, state, time = owner[early], state[early], time[early]
            register = (mix(state ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
            np.minimum.at(least.reshape(-1), owner * REGISTERS + register.astype(np.int64), time)
        todo = todo & np.isinf(least).any(axis=1)
        limits[todo] *= 2
    steps = np.floor(1 - np.log(np.minimum(least, 64) / 64) / np.log(BASE))
    return np.clip(steps, 0, 65535).astype("<u2")


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets, from their registers and sizes."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    u = (n_a / (n_a + n_b))[:, None]
    tried = np.minimum(u / (1 - u), (1 - u) / u) * np.linspace(0, 1, 201)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = chance(u - (1 - u) * tried), chance(1 - u - u * tried)
    likelihood = above * np.log(more) + below * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-9))
    return tried[np.arange(len(tried)), likelihood.argmax(axis=1)]


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, a fingerprint of the set, and its sketch by bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=TEXT_BYTES):
            starts, hashes = shingle_sets(batch["text"])
            bands = sketch_sets(starts, hashes).view("<i8")
            prints = [xxhash.xxh3_128_digest(hashes[a:b]) if a < b else None for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": np.diff(starts), "fingerprint": pa.array(prints, pa.binary()),
                "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sketch, "doc_id long, n_shingles long, fingerprint binary, bands array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and the hashes of its set."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=TEXT_BYTES):
            starts, hashes = shingle_sets(batch["text"])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "shingles": pa.ListArray.from_arrays(
                starts.astype(np.int32), hashes.view(np.int64))})

    return docs.mapInArrow(hashed, "doc_id long, shingles array<long>")


def _both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Add the columns of a table keyed by doc_id for both ends of pairs (a, b)."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
    return pairs


def _likely(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose estimated similarity is not clearly below the threshold."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (batch[f"bands_{end}"].flatten().to_numpy().view("<u2").reshape(-1, REGISTERS) for end in "ab")
                found = estimate_similarity(a, b, *(batch[f"n_shingles_{end}"].to_numpy() for end in "ab"))
                yield batch.select(["a", "b"]).filter(pa.array(found >= PERCENT / 100 - MARGIN))

    return pairs.select("a", "b", "bands_a", "bands_b", "n_shingles_a", "n_shingles_b").mapInArrow(
        estimate, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    shared = _both(pairs, sets, "shingles").select(
        "a", "b", F.size(F.array_intersect("shingles_a", "shingles_b")).alias("shared"),
        (F.size("shingles_a") + F.size("shingles_b")).alias("total"))
    return shared.filter(f"100 * shared >= {PERCENT} * (total - shared)").select("a", "b")


def _links_between_groups(labelled: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between documents that share a bucket and have different labels.

    Buckets are cut into blocks, and each pair of blocks is compared on its
    own, so a task holds at most two blocks of a bucket whatever its size.
    """
    mixed = labelled.groupBy("bucket").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("low < high")
    full = labelled.join(stored(mixed.select("bucket", "blocks"), "mixed"), "bucket").join(
        sketches, "doc_id").join(sets, "doc_id")
    blocks = full.withColumn("own", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)"))).selectExpr(
        "*", "least(own, other) as i", "greatest(own, other) as j")

    def compare(table: pa.Table) -> pa.Table:
        ids, label, own = (table[c].to_numpy() for c in ("doc_id", "label", "own"))
        sizes = table["n_shingles"].to_numpy()
        registers = table["bands"].combine_chunks().flatten().to_numpy().view("<u2").reshape(-1, REGISTERS)
        one_block = table["i"][0].as_py() == table["j"][0].as_py()
        left, right = [], []
        for at in range(len(ids)):
            others = np.flatnonzero((label > label[at]) & ((own != own[at]) | one_block))
            share = (registers[others] == registers[at]).mean(axis=1)
            others = others[share >= PERCENT / 100 - MARGIN]
            left.append(np.full(len(others), at))
            right.append(others)
        a, b = np.concatenate(left), np.concatenate(right)
        likely = estimate_similarity(registers[a], registers[b], sizes[a], sizes[b]) >= PERCENT / 100 - MARGIN
        hashed = table["shingles"].combine_chunks()
        starts, values = hashed.offsets.to_numpy(), hashed.values.to_numpy()
        found = []
        for x, y in zip(a[likely], b[likely]):
            shared = len(np.intersect1d(values[starts[x]:starts[x + 1]], values[starts[y]:starts[y + 1]], True))
            if 100 * shared >= PERCENT * (sizes[x] + sizes[y] - shared):
                found.append((x, y))
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return blocks.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (doc_id, label) after groups with a link (a, b) between them have become one."""
    groups = components(_both(links, labels, "label").selectExpr("label_a as a", "label_b as b"))
    return stored(labels.join(groups.withColumnRenamed("node", "label"), "label", "left").select(
        "doc_id", F.coalesce("component", "label").alias("label")), "labels")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links of similarity
    0.75 or more, and ``kept`` marks the document of that id. Null texts and
    those without words link with nothing. doc_id should be unique; rows that
    share one also share its links. Other columns are ignored; an empty table
    gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stored(sketch_documents(docs), "sketches")
    # One document stands for all with an equal set.
    classes = stored(sketched.filter("fingerprint is not null").groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "classes")
    banded = classes.select("doc_id", F.posexplode("bands")).select("doc_id", F.xxhash64("pos", "col").alias("bucket"))
    shared = banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    members = stored(banded.join(shared, "bucket"), "buckets")
    candidates = stored(members.select("doc_id").distinct(), "candidates")
    sets = stored(_sets(docs.join(candidates, "doc_id", "left_semi")), "sets")
    sketches = classes.select("doc_id", "n_shingles", "bands")

    labels = candidates.withColumn("label", F.col("doc_id"))
    for turn in range(STAR_ROUNDS):
        # Of each bucket with several groups, link everyone with one member.
        labelled = members.join(labels, "doc_id")
        order = F.struct(F.xxhash64("doc_id", F.lit(turn)), "doc_id", "label")
        centres = labelled.groupBy("bucket").agg(F.min(order).alias("centre"), F.min("label").alias("low"),
                                                 F.max("label").alias("high")).filter("low < high")
        centres = stored(centres.selectExpr("bucket", "centre.doc_id as b", "centre.label as label_b"), "centres")
        pairs = labelled.join(centres, "bucket").filter("label != label_b").select(F.col("doc_id").alias("a"), "b")
        likely = stored(_likely(_both(pairs.distinct(), sketches, "bands", "n_shingles")), "pairs")
        labels = _merged(labels, _confirmed(likely, sets))
    labels = _merged(labels, _links_between_groups(members.join(labels, "doc_id"), sketches, sets))

    reached = stored(classes.select("fingerprint", "doc_id").join(labels, "doc_id", "left").select(
        "fingerprint", F.coalesce("label", "doc_id").alias("component_id")), "reached")
    return sketched.select("doc_id", "n_shingles", "fingerprint").join(reached, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by near duplicates and mark the one to keep of each group."""
    return near_duplicates(documents(spark, folder))
