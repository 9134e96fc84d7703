"""The trie of conversations that share their first turns, from composable fingerprints.

Conversations come in families of a base and its branches. A branch repeats the
base's first turns, its head, and goes on with turns of its own. Written out, the
heads would be stored once for every branch; here a rebuilt conversation exists
only as references to stored turns.

A turn's fingerprint is a map x -> a * x + b over 64-bit integers, and that of
several turns in a row is the maps' composition. Compositions can be combined and
undone without looking at the turns again: the fingerprint of a branch's first d
turns is that of the base's head, times the inverse of what the branch leaves out
of its own turns, times that of its own first turns. Prefixes with one fingerprint
form a node of the trie. That they are truly equal is checked on the turns that
they refer to, by half of the turns' SHA-256 that the maps don't use: all members
of a node must agree in their last turn and in the node before, which by induction
makes their prefixes equal. Should a check fail, all fingerprints are taken anew
with another salt.

A long conversation may be spread over many tasks. Each task composes its part,
and the parts' compositions are carried forward.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import conversations, stored

# Conversations of a family; a branch takes over fewer than HEADS turns.
FAMILY = 100
HEADS = 6

Maps = tuple[np.ndarray, np.ndarray]


def compose(first: Maps, then: Maps) -> Maps:
    """The maps that apply ``first``, then ``then``."""
    return first[0] * then[0], first[1] * then[0] + then[1]


def inverse(maps: Maps) -> Maps:
    """The maps that undo ``maps``, whose factors are odd."""
    factor = maps[0].copy()
    for _ in range(6):
        # Each step doubles the number of correct low bits, from three on.
        factor *= np.uint64(2) - maps[0] * factor
    return factor, np.uint64(0) - maps[1] * factor


def running(maps: Maps, new: np.ndarray) -> Maps:
    """Compositions from each stretch's begin, where ``new`` is true, up to every element."""
    a, b = maps[0].copy(), maps[1].copy()
    begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    step = 1
    while step < len(a):
        # Every element covers its last ``step`` maps; double that within its stretch.
        at = np.flatnonzero(np.arange(len(a)) - step >= begin)
        if not len(at):
            break
        a[at], b[at] = compose((a[at - step], b[at - step]), (a[at], b[at]))
        step *= 2
    return a, b


def _longs(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False).view(np.uint64) for name in names]


def turn_references(table: DataFrame, salt: int) -> DataFrame:
    """Per row of ``table`` (conv_id, turn, role, text): the text's size and the SHA-256 of role and text."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    return table.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.length(text).cast("long").alias("size"),
        F.unhex(F.sha2(F.concat(F.lit(f"{salt}:"), F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"))


def compose_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its place from 1 and the fingerprint of its conversation up to it.

    Tasks take ranges of turns, so that a conversation of any length is
    spread. ``part`` numbers the ranges; places and fingerprints begin anew in each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, places, before = None, 0, (np.ones(1, np.uint64), np.zeros(1, np.uint64))
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch["conv_id"].to_numpy()
            words = np.frombuffer(b"".join(batch["digest"].to_pylist()), "<u8").reshape(-1, 4).copy()
            new = np.concatenate([[True], conv[1:] != conv[:-1]])
            a, b = running((words[:, 0] | np.uint64(1), words[:, 1]), new)
            begin = np.maximum.accumulate(np.where(new, np.arange(len(conv)), 0))
            place = np.arange(len(conv)) - begin + 1
            if conv[0] == last:
                # The conversation goes on from the batch before.
                own = slice(0, int(np.argmax(begin > 0)) or len(conv))
                a[own], b[own] = compose(before, (a[own], b[own]))
                place[own] += places
            last, places, before = conv[-1], place[-1], (a[-1:], b[-1:])
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], "size": batch["size"], "place": place,
                "a": a.view(np.int64), "b": b.view(np.int64),
                **{f"t{n}": words[:, n].copy().view(np.int64) for n in range(4)}})

    order = ["conv_id", F.asc_nulls_first("turn"), "digest"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "conv_id long, size long, place long, a long, b long, t0 long, t1 long, t2 long, t3 long").withColumn(
        "part", F.spark_partition_id())


def carry_forward(composed: DataFrame) -> DataFrame:
    """Composed turns with places and fingerprints counted from the begin of the conversation.

    Only the last conversation of a part can go on in the next one, so what is
    carried is one row a part, whatever the number of turns.
    """
    ends = composed.groupBy("part").agg(F.max(F.struct("conv_id", "place", "a", "b")).alias("end"),
                                        F.min("conv_id").alias("first")).orderBy("part").collect()
    carried, before = {}, None
    for row in ends:
        conv, place, a, b = row.end
        own = np.array([a], np.int64).view(np.uint64), np.array([b], np.int64).view(np.uint64)
        if before and before[0] == row.first:
            carried[row.part] = before
            if conv == row.first:
                place, own = place + before[1], compose(before[2], own)
        before = conv, place, own
    if not carried:
        return composed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, part, place = (batch[name].to_numpy().copy() for name in ("conv_id", "part", "place"))
            a, b = (values.copy() for values in _longs(batch, "a", "b"))
            for number in np.unique(part):
                if int(number) in carried:
                    continued, places, maps = carried[int(number)]
                    own = (part == number) & (conv == continued)
                    a[own], b[own] = compose(maps, (a[own], b[own]))
                    place[own] += places
            new = {"place": place, "a": a.view(np.int64), "b": b.view(np.int64)}
            yield pa.RecordBatch.from_arrays([pa.array(new[n]) if n in new else batch[n] for n in batch.schema.names],
                                             batch.schema.names)

    return composed.mapInArrow(run, composed.schema)


TURN = ("size", "a", "b", "t0", "t1", "t2", "t3")
SAME = ("parent_a", "parent_b", "t2", "t3")


def branch_starts(turns: DataFrame) -> DataFrame:
    """Per conversation: the turns taken from its base, how many own ones they replace, and its length when rebuilt.

    ``own`` is the replaced turns' fingerprint. A base that doesn't exist gives no turns.
    """
    first = F.when(F.col("place") < HEADS, F.struct("place", *TURN))
    firsts = stored(turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(first)).alias("firsts"), F.max("place").alias("n_turns")),
                    "first_turns")
    bases = firsts.filter(f"conv_id % {FAMILY} = 0").select(F.col("conv_id").alias("base"), F.col("firsts").alias("base_firsts"))
    head = F.when(F.col("base_firsts").isNull(), F.slice("firsts", 1, 0)).otherwise(F.slice("base_firsts", F.lit(1), F.col("n_head")))
    return firsts.withColumn("base", F.expr(f"conv_id - conv_id % {FAMILY}")).withColumn(
        "n_head", F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(HEADS)).cast("int")).join(
        bases, "base", "left").withColumn("head", head).select(
        F.col("conv_id").alias("branch"), "n_head", "head", F.get("firsts", F.col("n_head") - 1).alias("own"),
        F.expr("size(head) + greatest(n_turns - n_head, 0)").alias("length"))


def rebuilt_prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every rebuilt conversation: fingerprints of it and of its parent, its last turn, and if it is the whole."""
    branches = stored(branch_starts(turns), "branch_starts")
    none = {"size": 0, "a": 1, "b": 0, "t0": 1, "t1": 0, "t2": 0, "t3": 0}
    long = {name: F.lit(value).cast("long") for name, value in none.items()}
    root = F.struct(F.lit(0).cast("long").alias("place"), *(long[name].alias(name) for name in TURN))
    # The maps to put before a turn's fingerprint, and to take away from it.
    around = ("head_a", "head_b", "own_a", "own_b")
    heads = branches.select("branch", "length", F.explode(F.concat(F.array(root), "head")).alias("t")).select(
        "branch", "length", F.col("t.place").alias("depth"), *(F.col("t")[name].alias(name) for name in TURN),
        *(long[name[-1]].alias(name) for name in around))
    starts = branches.select(
        "branch", "length", "n_head", F.size("head").alias("taken"),
        *(F.coalesce(F.get("head", F.size("head") - 1)[n], long[n]).alias(f"head_{n}") for n in ("a", "b")),
        *(F.coalesce(F.col("own")[n], long[n]).alias(f"own_{n}") for n in ("a", "b")))
    tails = turns.join(starts, F.expr("conv_id = branch and place > n_head")).withColumn("depth", F.expr("taken + place - n_head"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, head_a, head_b, own_a, own_b, t0, t1 = _longs(batch, "a", "b", *around, "t0", "t1")
            whole = compose(compose((head_a, head_b), inverse((own_a, own_b))), (a, b))
            parent = compose(whole, inverse((t0 | np.uint64(1), t1)))
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["branch"], "depth": batch["depth"], "whole": pc.equal(batch["depth"], batch["length"]),
                **dict(zip(("a", "b", "parent_a", "parent_b"), (v.view(np.int64) for v in (*whole, *parent)))),
                **{name: batch[name] for name in ("size", "t2", "t3")}})

    columns = ["branch", "length", "depth", *TURN, *around]
    return heads.select(*columns).unionByName(tails.select(*columns)).mapInArrow(
        run, "conv_id long, depth long, whole boolean, a long, b long, parent_a long, parent_b long, size long, t2 long, t3 long")


def equal_prefixes(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rebuilt prefixes, and the nodes that equal ones form."""
    for salt in count():
        composed = stored(compose_turns(turn_references(table, salt)), "composed_turns")
        prefixes = stored(rebuilt_prefixes(stored(carry_forward(composed), "turns")), "prefixes")
        nodes = stored(prefixes.groupBy("depth", "a", "b").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("size").alias("size"),
            F.count_if("whole").alias("n_ends"), F.min(F.when(F.col("whole"), F.col("conv_id"))).alias("first_end"),
            *(f(name).alias(f"{name}{end}") for name in SAME for f, end in ((F.min, ""), (F.max, "_max")))), "nodes")
        if nodes.filter(" or ".join(f"{name} != {name}_max" for name in SAME)).isEmpty():
            return prefixes, nodes.drop(*(f"{name}_max" for name in SAME))


def ends_digests(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """For nodes at which several conversations end: the SHA-256 of their ids, ascending and joined by commas.

    A digest depends on the order of its input, so one task reads all ids of a
    node. It holds a batch of them at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            top, depth = batch["top"].to_numpy(), batch["depth"].to_numpy()
            edges = np.flatnonzero((top[1:] != top[:-1]) | (depth[1:] != depth[:-1])) + 1
            done = []
            for start, end in zip([0, *edges], [*edges, len(top)]):
                if start == end:
                    continue
                ids = ",".join(map(str, batch["conv_id"].slice(start, end - start).to_pylist())).encode()
                if node == (top[start], depth[start]):
                    digest.update(b"," + ids)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (top[start], depth[start]), hashlib.sha256(ids)
            yield _digests(done)
        yield _digests([(*node, digest.hexdigest())] if node else [])

    tops = nodes.filter("n_ends > 1").select("depth", "a", "b", F.col("conv_id").alias("top"))
    return prefixes.filter("whole").join(tops, ["depth", "a", "b"]).select("top", "depth", "conv_id").repartition(
        "top", "depth").sortWithinPartitions("top", "depth", "conv_id").mapInArrow(run, "top long, depth long, digest string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    top, depth, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_pydict({"top": pa.array(top, pa.int64()), "depth": pa.array(depth, pa.int64()),
                                       "digest": pa.array(digest, pa.string())})


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the subtree of every node (conv_id, depth, parent_conv_id).

    Each pass doubles the number of levels that are summed up, so a trie of any
    depth takes a number of passes that is the depth's logarithm.
    """
    sums, levels = nodes.withColumnRenamed("parent_conv_id", "up"), 1
    while not (below := sums.filter("up is not null")).isEmpty():
        added = below.groupBy(F.col("up").alias("conv_id"), (F.col("depth") - levels).alias("depth")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = sums.select(F.col("conv_id").alias("up"), (F.col("depth") + levels).alias("depth"), F.col("up").alias("next"))
        sums = stored(sums.join(above, ["up", "depth"], "left").join(added, ["conv_id", "depth"], "left").select(
            "conv_id", "depth", F.col("next").alias("up"), F.expr("leaves + coalesce(more_leaves, 0)").alias("leaves"),
            F.expr("saved + coalesce(more_saved, 0)").alias("saved")), "subtree_sums")
        levels *= 2
    return sums.drop("up")


def prefix_trie(table: DataFrame) -> DataFrame:
    """The trie of the rebuilt conversations of ``table`` (conv_id, turn, role, text), one row per node.

    A conversation c is rebuilt as the first h turns of conversation c - c % 100,
    and its own turns after its first h; h is crc32(c as text) % 6. Turns are
    ordered by ``turn``, null first; equal ones by a hash of their content. A null
    role or text counts as empty, repeated rows are turns of their own, and rows
    without conv_id take no part. Other columns are ignored. An empty table has no trie.

    A node is named by its smallest member, conv_id, and its depth, the number of
    turns. Columns: parent_conv_id (null at the root), n_convs, n_children,
    n_leaves (childless nodes in the subtree), saved_tokens (characters that need
    no second reading if equal prefixes are read once, summed over the subtree), and
    ends_sha256 (see ``ends_digests``; all nodes have it).
    """
    prefixes, nodes = equal_prefixes(table)
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                         F.col("conv_id").alias("parent_conv_id"))
    linked = stored(nodes.join(above, ["depth", "parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "size", "n_ends", "first_end"), "linked_nodes")
    children = linked.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    linked = stored(linked.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children", "n_single"]), "counted_nodes")
    # Below a node with one member lies a single path, so only shared nodes need sums.
    shared = subtree_sums(linked.filter("n_convs > 1").select(
        "conv_id", "depth", "parent_conv_id", F.expr("if(n_children = 0, 1L, n_single)").alias("leaves"),
        F.expr("(n_convs - 1) * size").alias("saved")))
    digests = ends_digests(prefixes, nodes).withColumnRenamed("top", "conv_id")
    return linked.join(shared, ["conv_id", "depth"], "left").join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.coalesce(F.col("first_end").cast("string"), F.lit("")).cast("binary"), 256)).alias("ends_sha256"))


def prefix_trie_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trie of all conversations, with branches rebuilt from their bases."""
    return prefix_trie(conversations(spark, folder))
