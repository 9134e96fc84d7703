"""A quality classifier learned from good examples and unjudged text alone.

Known bad text is rare and never covers all that is bad, so none is used.
Trusted positives show what good text looks like, and web text is a mixture of
good and bad whose share of good text, the class prior, is estimated. What the
mixture holds beyond that share of positives must be bad: this gives the risk of a
classifier without a single negative example (du Plessis et al., 2015). Minimised
freely, the part of the risk that stands for bad text can fall below zero, which no
true risk can, when the model fits the examples themselves. Steps that would take it
there are shortened (non-negative risk; Kiryo et al., 2017).

The class prior is the smallest share of the mixture, against that of the positives,
among texts that score above some threshold (best bin estimation; Garg et al., 2021).

All examples take part in every step. Their measures are stored once, and a step
is a pass that adds up small matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, labels, stored
from .whitening import summed
from .words import bounded, split_words, sum_by_text

BATCH_BYTES = 8 * 1024 * 1024
FOLDS = 5
GOOD = 0.3
PENALTY = 3e-3
STEPS = 20
SHORTEST = 2.0**-12
BINS = 400

# Marks that running text hardly uses, unlike . , ; : ' " - ( ) ? and the like.
RARE_MARKS = b"!#$%&*+/<=>@[\\]^_`{|}~"
DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _counts(content: np.ndarray, offsets: np.ndarray, wanted: bytes) -> np.ndarray:
    """How many of the wanted bytes each text has."""
    table = np.zeros(256, bool)
    table[list(wanted)] = True
    return np.diff(np.searchsorted(np.flatnonzero(table[content]), offsets))


def text_measures(texts: pa.Array) -> np.ndarray:
    """What the classifier sees of each text, one row a text; a null text counts as empty.

    Shares of marks, digits and capitals, length of words, how varied and
    repetitive words and lines are, and how long the text is.
    """
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    words = split_words(texts)
    n_words = np.diff(words.starts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)[words.codes]
    text = np.repeat(np.arange(len(texts)), n_words)
    size = max(len(words.vocabulary), 1)
    own, uses = np.unique(text * size + words.codes, return_counts=True)
    distinct = np.bincount(own // size, minlength=len(texts))
    commonest = np.zeros(len(texts), np.int64)
    np.maximum.at(commonest, own // size, uses)
    follows = (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])
    doubled = np.bincount(text[1:][follows], minlength=len(texts))
    lists = pc.split_pattern(texts, "\n")
    line = lists.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n_lines = np.diff(lists.offsets.to_numpy())
    line_text = np.repeat(np.arange(len(texts)), n_lines)
    lines = np.bincount(np.unique(line_text * (len(line) + 1) + line) // (len(line) + 1), minlength=len(texts))

    some, characters = np.maximum(n_words, 1), sum_by_text(words.starts, lengths)
    letters = np.maximum(characters, 1)
    return np.column_stack([
        _counts(content, offsets, RARE_MARKS) / some, _counts(content, offsets, DIGITS) / letters,
        _counts(content, offsets, CAPITALS) / letters, characters / some,
        distinct / some, commonest / some, doubled / some, 1 - lines / np.maximum(n_lines, 1), np.log1p(n_words)])


def measured(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, x) with the measures of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=BATCH_BYTES):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "x": pa.array(list(text_measures(batch["text"])),
                                                                                      pa.list_(pa.float64()))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, x array<double>")


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-softplus(-z))


@dataclass
class Model:
    """Weights of measures, which are scaled by their mean and deviation and bent to bounded curves."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray | None = None

    def terms(self, x: np.ndarray) -> np.ndarray:
        scaled = (x - self.mean) / self.deviation
        return np.column_stack([np.ones(len(x)), np.tanh(scaled), np.tanh(3 * scaled), np.clip(scaled, -5, 5)])

    def scores(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.terms(x) @ self.weights)


def _risk(examples: DataFrame, model: Model, weights: np.ndarray, prior: float) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Risk of some weights, the part of it that stands for bad text, and the risk's gradient and curvature."""
    size = len(weights)

    def terms(x: np.ndarray) -> np.ndarray:
        features, good = model.terms(x[:, :-1]), x[:, -1] > 0
        z = features @ weights
        score = sigmoid(z)
        return np.concatenate([
            [len(x), softplus(z).sum(), good.sum(), softplus(z[good]).sum(), softplus(-z[good]).sum()],
            features[good].sum(axis=0), score @ features, ((features * (score * (1 - score))[:, None]).T @ features).reshape(-1)])

    found = summed(examples, terms)
    n, as_bad, n_good, good_as_bad, good_as_good = found[:5]
    of_good, of_all, curvature = found[5:5 + size], found[5 + size:5 + 2 * size], found[5 + 2 * size:].reshape(size, size)
    bad = as_bad / n - prior * good_as_bad / n_good
    return (prior * good_as_good / n_good + max(bad, 0) + PENALTY / 2 * weights @ weights, bad,
            of_all / n - prior * of_good / n_good + PENALTY * weights, curvature / n + PENALTY * np.eye(size))


def _fit(examples: DataFrame, model: Model, prior: float) -> Model:
    """The weights of least risk, by Newton's method; steps to a negative risk of bad text are halved."""
    weights = np.zeros(3 * len(model.mean) + 1)
    risk, _, gradient, curvature = _risk(examples, model, weights, prior)
    for _ in range(STEPS):
        step, length = -np.linalg.solve(curvature, gradient), 1.0
        while length >= SHORTEST:
            new = _risk(examples, model, weights + length * step, prior)
            if new[0] < risk and new[1] >= 0:
                break
            length /= 2
        else:
            break
        weights, gained = weights + length * step, risk - new[0]
        risk, _, gradient, curvature = new
        if gained < 1e-7:
            break
    return Model(model.mean, model.deviation, weights)


def estimate_prior(examples: DataFrame, model: Model) -> float:
    """The share of good text among all examples, from how they and the good ones spread over the scores.

    Above a threshold that only good text passes, the share of all examples is
    that of the good ones times the prior. The threshold is the one with the least
    upper bound, so thresholds that few examples pass don't count for much.
    """

    def terms(x: np.ndarray) -> np.ndarray:
        place = np.minimum((model.scores(x[:, :-1]) * BINS).astype(int), BINS - 1)
        return np.concatenate([np.bincount(place, minlength=BINS), np.bincount(place[x[:, -1] > 0], minlength=BINS)]).astype(float)

    everything, good = summed(examples, terms).reshape(2, BINS)[:, ::-1].cumsum(axis=1)
    passed = good > 0
    share, share_good = everything[passed] / everything[-1], good[passed] / good[-1]
    doubt = sum(np.sqrt(np.log(40) / (2 * n)) for n in (everything[-1], good[-1]))
    return float(min(1.0, (share / share_good)[np.argmin((share + doubt) / share_good)]))


def learn(examples: DataFrame) -> Model | None:
    """A model from examples ``x``: the measures of a text, and 1 for a trusted positive or else 0.

    None if there is no positive to learn from.
    """
    size = len(text_measures(pa.array([""]))[0])
    sums = summed(examples, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]))
    if not len(sums) or not sums[size + 1]:
        return None
    mean, squares = sums[1:size + 1] / sums[0], sums[size + 2:-1] / sums[0]
    model = Model(mean, np.sqrt(np.maximum(squares - mean**2, 0)) + 1e-9)
    # Scores rank texts alike for any prior, so a first guess serves to estimate it.
    return _fit(examples, model, estimate_prior(examples, _fit(examples, model, 0.5)))


def quality_scores(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """How likely each text of ``docs`` (doc_id, text) is good, learned from the good ones of ``judged`` (doc_id, quality).

    Columns: doc_id, held_out, score from 0 to 1, and predicted, 1 from a score of
    0.3 on. Documents whose crc32(doc_id as text) is a multiple of 5 are held out:
    neither their label nor their text is learned from. Rows without doc_id are held
    out too. Only a quality of 1 is used, so other labels may be absent; without any,
    all scores are 0.5. A null text counts as empty and is scored. Repeated rows are
    scored, and weigh, as often as they occur. Other columns are ignored.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")), F.lit(FOLDS))
    texts = stored(measured(docs), "text_measures").withColumn("held_out", F.coalesce(fold == 0, F.lit(True)))
    good = judged.filter("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(1.0).alias("good")).distinct()
    model = learn(stored(texts.filter(~F.col("held_out")).join(good, "doc_id", "left").select(
        F.concat("x", F.array(F.coalesce("good", F.lit(0.0)))).alias("x")), "examples"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            scores = model.scores(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores,
                                              "predicted": (scores >= GOOD).astype(np.int32)})

    return texts.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents."""
    return quality_scores(documents(spark, folder), labels(spark, folder))
