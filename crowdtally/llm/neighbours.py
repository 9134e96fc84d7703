"""Nearest vectors by cosine, with multiprobe p-stable hashing.

Vectors are scaled to length 1, where the nearest by Euclidean distance is the
nearest by cosine. A table's hash cuts random projections of a vector into
cells. A near neighbour that misses the query's bucket most likely lies just
across a cell border close to the query, so each table is also probed at the
buckets across the nearest borders, in order of their estimated success. The
candidates of all tables are scored exactly on the original vectors.

How fine the buckets are is decided by measurement: the true neighbours of some
trial vectors are found among all vectors, and buckets are made coarser until
the probes reach nearly all of them. Vectors without much structure so get large
buckets, and more of them are looked at.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import embeddings, stored

NEAREST = 5
TABLES = 12
PROBES = 64
# Vectors a bucket should hold about, or more if the recall asks for it.
BUCKET = 200
# Vectors whose true neighbours are found first, and the share of these that the probes must reach.
TRIALS = 200
RECALL = 0.95
# Vectors in a group of buckets, about; much larger groups are split.
BLOCK = 4096
# Vectors on which cell widths are fitted, and so many bits at most.
SAMPLE = 10_000
SEED = 7


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) whose vector is not null, not zero, and has finite components only."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).filter(
        F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Hashes:
    """Random projections for every table, with cells about as wide as the projections spread.

    The number of projections, ``depth``, grows with the logarithm of the number
    of vectors, so that buckets keep their size; ``fit`` lowers it where needed.
    """

    def __init__(self, sample: np.ndarray, n_vectors: int):
        rng = np.random.default_rng(SEED)
        unit = _unit(sample)
        most = 24
        self.lines = rng.standard_normal((TABLES, most, sample.shape[1]))
        spread = np.einsum("nd,tkd->tkn", unit, self.lines)
        self.width = 2 * spread.std()
        self.shift = rng.uniform(0, self.width, (TABLES, most))
        cells = np.floor((spread + self.shift[..., None]) / self.width)
        # Two vectors of the usual distance meet in a bucket if they meet in each projection. Take the
        # fewest projections that make buckets as small as wanted; dense groups hardly change these shares.
        half = len(sample) // 2
        meet = np.cumprod((cells[..., :half] == cells[..., half:2 * half]).mean(axis=(0, 2))) if half else np.zeros(most)
        self.mixer = rng.integers(1, 2**62, (TABLES, most)) | 1
        self._cut(min(int((meet * n_vectors > BUCKET).sum()) + 1, most))

    def _cut(self, depth: int) -> None:
        self.depth = depth
        self.lines, self.shift, self.mixer = self.lines[:, :depth], self.shift[:, :depth], self.mixer[:, :depth]

    def recall(self, queries: np.ndarray, neighbours: np.ndarray) -> float:
        """The share of pairs (query, neighbour) that meet in a probed bucket of any table."""
        homes = self.buckets(np.floor(self.places(neighbours)))
        different, at = np.unique(queries, axis=0, return_inverse=True)
        return float((self.probes(different)[at.reshape(-1)] == homes[..., None]).any(axis=(1, 2)).mean())

    def fit(self, queries: np.ndarray, neighbours: np.ndarray, least: float = RECALL) -> None:
        """Use fewer projections until the recall is reached; with a single one, the probes cover nearly all cells."""
        while self.depth > 1 and self.recall(queries, neighbours) < least:
            self._cut(self.depth - 1)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where vectors lie in every table, in cell widths."""
        return (np.einsum("nd,tkd->ntk", _unit(vectors), self.lines) + self.shift) / self.width

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) * self.mixer).sum(axis=-1)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Buckets to look at for each vector and table, the most promising first."""
        places = self.places(vectors)
        cells = np.floor(places)
        found = np.empty((*places.shape[:2], PROBES), np.int64)
        for n, table in np.ndindex(places.shape[:2]):
            inside = places[n, table] - cells[n, table]
            borders = sorted([(d * d, k, -1) for k, d in enumerate(inside)] + [((1 - d) ** 2, k, 1) for k, d in enumerate(inside)])
            home = int(self.buckets(cells[n])[table])
            found[n, table] = [np.int64((home + sum(int(self.mixer[table, k]) * step for k, step in moves) + 2**63) % 2**64 - 2**63)
                               for moves in self._moves(borders)]
        return found

    @staticmethod
    def _moves(borders: list[tuple[float, int, int]]) -> Iterator[list[tuple[int, int]]]:
        """Sets of border crossings by the sum of their squared distances, the empty set first; repeats if there are too few."""
        found: list[list[tuple[int, int]]] = [[]]
        queue = [(borders[0][0], (0,))]
        while queue and len(found) < PROBES:
            score, chosen = heapq.heappop(queue)
            last = chosen[-1]
            if last + 1 < len(borders):
                step = borders[last + 1][0]
                heapq.heappush(queue, (score + step - borders[last][0], (*chosen[:-1], last + 1)))
                heapq.heappush(queue, (score + step, (*chosen, last + 1)))
            moves = [borders[i][1:] for i in chosen]
            if len({k for k, _ in moves}) == len(moves):
                found.append(moves)
        return iter(found + [[]] * (PROBES - len(found)))


def compare(rows: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """Per query, its best cosines (query_id, first, score) among vectors in the buckets it asks for.

    ``rows``: table, g, part, bucket, vec_id, vector; ``asked``: table, g, part,
    buckets, query_id, vector. Each (table, g, part) is compared by itself and
    gives up to ``count`` + 1 rows a query, as a query may find itself.
    """
    def score(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            ids, buckets = rows["vec_id"].to_numpy(), rows["bucket"].to_numpy()
            vectors, queries = (_unit(_matrix(t["vector"].combine_chunks())) for t in (rows, asked))
            for query_id, query, wanted in zip(asked["query_id"].to_pylist(), queries, asked["buckets"].to_pylist()):
                at = np.flatnonzero(np.isin(buckets, wanted))
                cosines = np.einsum("nd,d->n", vectors[at], query)
                found += [(query_id, int(ids[at[i]]), float(cosines[i])) for i in np.lexsort((ids[at], -cosines))[:count + 1]]
        query_id, first, cosines = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "first": pa.array(first, pa.int64()),
                         "score": pa.array(cosines, pa.float64())})

    key = ["table", "g", "part"]
    return rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        score, "query_id long, first long, score double").groupBy("query_id", "first").agg(F.max("score").alias("score"))


def against_all(indexed: DataFrame, n_indexed: int, queries: DataFrame, n_queries: int, count: int) -> DataFrame:
    """Compare queries (vec_id, vector) with all vectors, blocks of the ones with blocks of the others."""
    parts, blocks = (-(-n // (4 * BLOCK)) for n in (n_indexed, n_queries))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select("*", F.lit(0).alias("table"), F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    return compare(dealt(indexed, "part", parts, "g", blocks).withColumn("bucket", F.lit(0).cast("long")),
                   dealt(queries, "g", blocks, "part", parts).withColumnRenamed("vec_id", "query_id")
                   .withColumn("buckets", F.array(F.lit(0).cast("long"))), count)


def nearest(vectors: DataFrame, query: str, count: int = NEAREST) -> DataFrame:
    """For rows of ``vectors`` (vec_id, embedding) that meet ``query``, their ``count`` nearest among all other rows.

    Columns query_id, rank from 1, vec_id, and score, the cosine in double
    precision. Ties go to the smaller vec_id. Vectors that are null, zero, or
    hold null or non-finite components take no part. All vectors have one
    length, and vec_id is unique. Other columns are ignored.

    Equal vectors are indexed once, with their ``count`` + 1 smallest ids: no
    other of them can be among a query's nearest. The search is approximate, with a
    recall of about ``RECALL``; every query gets ``count`` rows if there are as many others.
    """
    used = stored(usable_vectors(vectors), "vectors")
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    members = stored(used.withColumn("nth", F.row_number().over(by_id)).filter(F.col("nth") <= count + 1)
                     .withColumn("first", F.first("vec_id").over(by_id)), "members")
    indexed = members.filter("nth = 1").select("vec_id", "vector")
    n_indexed = indexed.count()
    if not n_indexed:
        return used.selectExpr("vec_id as query_id", "cast(1 as int) as rank", "vec_id", "0D as score")
    sample = indexed.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()
    hashes = Hashes(np.array([row.vector for row in sample]), n_indexed)
    trials = used.sparkSession.createDataFrame(sample[:TRIALS], indexed.schema)
    closest = Window.partitionBy("query_id").orderBy(F.desc("score"), "first")
    true = against_all(indexed, n_indexed, trials, TRIALS, count).filter("query_id != first").withColumn(
        "rank", F.row_number().over(closest)).filter(F.col("rank") <= count)
    pairs = true.join(indexed.withColumnRenamed("vector", "near"), F.col("first") == F.col("vec_id")).join(
        trials.withColumnRenamed("vec_id", "asked"), F.col("query_id") == F.col("asked")).select("vector", "near").collect()
    if pairs:
        hashes.fit(*(np.array([row[name] for row in pairs]) for name in ("vector", "near")))
    groups = -(-n_indexed // BLOCK)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = hashes.buckets(np.floor(hashes.places(_matrix(batch["vector"]))))
            row = pa.array(np.repeat(np.arange(batch.num_rows), TABLES))
            yield pa.RecordBatch.from_pydict({
                "table": np.tile(np.arange(TABLES, dtype=np.int32), batch.num_rows),
                "g": (buckets.reshape(-1) % groups).astype(np.int32), "bucket": buckets.reshape(-1),
                "vec_id": batch["vec_id"].take(row), "vector": batch["vector"].take(row)})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, table, group, buckets = [], [], [], []
            for (n, t, _), found in zip(np.ndindex(batch.num_rows, TABLES, 1), hashes.probes(
                    _matrix(batch["vector"])).reshape(-1, PROBES)):
                for g in np.unique(found % groups):
                    row.append(n)
                    table.append(t)
                    group.append(g)
                    buckets.append(np.unique(found[found % groups == g]))
            rows = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_pydict({
                "table": pa.array(table, pa.int32()), "g": pa.array(group, pa.int32()),
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
                "query_id": batch["vec_id"].take(rows), "vector": batch["vector"].take(rows)})

    index_rows = stored(indexed.mapInArrow(index, "table int, g int, bucket long, vec_id long, vector array<double>"), "index")
    parts = stored(index_rows.groupBy("table", "g").agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("parts")), "parts")
    rows = index_rows.join(parts, ["table", "g"]).withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)")).drop("parts")
    asked = used.filter(query).mapInArrow(
        probe, "table int, g int, buckets array<long>, query_id long, vector array<double>").join(
        parts.withColumnRenamed("parts", "n"), ["table", "g"]).withColumn(
        "part", F.explode(F.expr("sequence(0L, n - 1L)"))).drop("n")
    found = stored(compare(rows, asked, count), "candidates")

    # Queries that met too few vectors are compared with all.
    wanted = min(count + 1, n_indexed)
    met = found.groupBy("query_id").agg(F.count("*").alias("met")).filter(F.col("met") >= wanted)
    short = stored(used.filter(query).join(met, F.col("query_id") == F.col("vec_id"), "left_anti"), "short")
    n_short = short.count()
    if n_short:
        found = found.join(short, F.col("query_id") == F.col("vec_id"), "left_anti").unionByName(
            against_all(indexed, n_indexed, short, n_short, count))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.join(members.select("first", "vec_id"), "first").filter("vec_id != query_id").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 5 nearest vectors of every fiftieth embedding."""
    return nearest(embeddings(spark, folder), "vec_id % 50 = 0")
