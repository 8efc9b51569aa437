"""Toxicity as an ordered severity, by cumulative-link regression.

One weight per word or stem is shared by all grades; each grade only has a threshold
of its own: P(grade <= k) = sigmoid(threshold_k - weights . words).  The model
is small and fitted once on a bounded sample of labelled documents; scoring
reads every whole text in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm import spans
from passbook.llm.storage import stored
from passbook.sources.tables import read_table

#: Labelled documents that the model is fitted on.
MAX_LABELLED = 12_000
#: Word beginnings that get a weight.
MAX_FEATURES = 200
#: A feature occurs in this share of the graded documents, and this many times as often there as in clean ones.
LEAST_SHARE, LEAST_LIFT = 0.01, 5.0
#: Besides whole words, their first so many bytes are features: inflected and compound forms share a stem.
STEMS = (4, 5, 6, 7)

# Letters of any script form words; ASCII digits, marks and white space part them.
_BETWEEN = np.ones(256, bool)
_BETWEEN[65:91] = _BETWEEN[97:123] = _BETWEEN[128:] = False


@dataclass(frozen=True)
class SeverityModel:
    features: np.ndarray  # sorted hashes of words and stems
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one below each grade from 1 on

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...; one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -40, 40)))


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of each word and stem, in lower case; and the number of words per text."""
    data, offsets = spans.utf8(column)
    data = spans.LOWER[data]
    start, end, first = spans.words(data, offsets, _BETWEEN)
    hasher, text = spans.Hasher(data), np.repeat(np.arange(len(column)), np.diff(first))
    texts, hashes = [text], [hasher.spans(start, end)]
    for n in STEMS:
        longer = np.flatnonzero(end - start > n)
        texts.append(text[longer])
        hashes.append(hasher.spans(start[longer], start[longer] + n))
    return np.concatenate(texts), np.concatenate(hashes), np.diff(first)


def _strength(count: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """How far a count is beyond chance: by chance it varies with the root of the text's length."""
    return count / np.sqrt(np.maximum(n_words, 1))


def _labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``grade``, ``n_words``, and the features with their counts of at most ``most`` labelled documents, chosen by the hash of their id."""
    chosen = (
        labels.where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )

    def run(batch: pa.RecordBatch):
        text, feature, n_words = _features(batch.column("text"))
        order = np.lexsort((feature, text))
        text, feature = text[order], feature[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
        first = np.flatnonzero(new)
        cuts = pa.array(np.searchsorted(text[first], np.arange(len(n_words) + 1)), pa.int32())
        yield spans.batch(
            grade=batch.column("grade"),
            n_words=n_words,
            features=pa.ListArray.from_arrays(cuts, pa.array(feature[first].view(np.int64))),
            counts=pa.ListArray.from_arrays(cuts, pa.array(np.diff(np.append(first, len(text))))),
        )

    # At most ``most`` rows of two numbers: small enough to send to every task.
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("grade", "text")
    found = spans.map_texts(rows, run, "grade int, n_words long, features array<long>, counts array<long>")
    # Copies of one text say no more than one of them.
    return stored(found.dropDuplicates())


def _telling(sample: DataFrame, graded: int, clean: int) -> list[int]:
    """The features that set graded documents apart, by their shares in both kinds."""
    shares = (
        sample.select((F.col("grade") > 0).cast("long").alias("bad"), F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg((F.sum("bad") / graded).alias("graded"), (F.sum(1 - F.col("bad")) / max(1, clean)).alias("clean"))
    )
    fits = shares.where((F.col("graded") >= LEAST_SHARE) & (F.col("graded") >= LEAST_LIFT * F.col("clean")))
    return [r.feature for r in fits.orderBy(F.col("clean") - F.col("graded"), "feature").limit(MAX_FEATURES).collect()]


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED, steps: int = 500) -> SeverityModel:
    """Fit on ``labels`` (``doc_id``, ``grade`` 0, 1, 2, ...; null grades are ignored).

    Spark picks the features; only their counts, at most ``MAX_FEATURES`` for
    each of ``most`` documents, reach the driver.  With fewer than two
    different grades no text is rated above the lowest.
    """
    sample = _labelled(docs, labels, most)
    sizes = {r.grade: r["count"] for r in sample.groupBy("grade").count().collect()}
    if len(sizes) < 2:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([40.0]))
    n_grades = max(sizes) + 1

    fits = _telling(sample, sum(n for g, n in sizes.items() if g > 0), sizes.get(0, 0))
    counted = F.filter(F.arrays_zip("features", "counts"), lambda x: x["features"].isin(fits))
    rows = sample.select("grade", "n_words", counted["features"].alias("features"), counted["counts"].alias("counts")).collect()
    grade = np.array([r.grade for r in rows], np.int64)
    n_words = np.array([r.n_words for r in rows])
    features = np.sort(np.array(fits, np.int64).view(np.uint64))
    row = np.repeat(np.arange(len(rows)), [len(r.features) for r in rows])
    col = np.searchsorted(features, np.array([f for r in rows for f in r.features], np.int64).view(np.uint64))
    value = _strength(np.array([n for r in rows for n in r.counts], float), n_words[row])

    weights, gaps = np.zeros(len(fits)), np.zeros(n_grades - 1)
    first, moments = 2.0, None
    low, high = grade - 1, grade  # thresholds on either side of a grade
    for step in range(1, steps + 1):
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])
        score = np.bincount(row, weights=weights[col] * value, minlength=len(rows))
        below = np.where(high < n_grades - 1, 1 / (1 + np.exp(score - cuts[np.minimum(high, n_grades - 2)])), 1.0)
        above = np.where(low >= 0, 1 / (1 + np.exp(score - cuts[np.maximum(low, 0)])), 0.0)
        chance = np.maximum(below - above, 1e-9)
        d_below, d_above = below * (1 - below) / chance, above * (1 - above) / chance
        d_score = (d_below - d_above) / len(rows)
        d_cuts = np.zeros(n_grades - 1)
        np.add.at(d_cuts, np.minimum(high, n_grades - 2), -np.where(high < n_grades - 1, d_below, 0) / len(rows))
        np.add.at(d_cuts, np.maximum(low, 0), np.where(low >= 0, d_above, 0) / len(rows))
        d_gaps = np.array([0.0, *(d_cuts[k:].sum() * np.exp(gaps[k]) for k in range(1, n_grades - 1))])
        slope = np.concatenate([np.bincount(col, weights=d_score[row] * value, minlength=len(fits)) + 1e-5 * weights, [d_cuts.sum()], d_gaps])
        mean, square = moments or (np.zeros_like(slope), np.zeros_like(slope))
        moments = mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, first, gaps = weights - move[: len(fits)], first - move[len(fits)], gaps - move[len(fits) + 1 :]
    return SeverityModel(features, weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))]))


def grades_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``grade`` from yes/no labels: 0 for clean documents; toxic ones are
    graded 1, 2 or 3 by the thirds of their length, as a longer one holds more abuse."""
    lengths = docs.select("doc_id", F.length("text").alias("n"))
    toxic = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).join(lengths, "doc_id")
    thirds = toxic.where("toxic = 1").agg(F.percentile_approx("n", [1 / 3, 2 / 3]).alias("q")).scalar()
    grade = F.when(F.col("n") <= thirds[0], 1).when(F.col("n") <= thirds[1], 2).otherwise(3)
    return toxic.select("doc_id", F.when(F.col("toxic") == 1, grade).when(F.col("toxic") == 0, 0).alias("grade"))


def rate(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity`` (the expected grade), ``grade`` (the likeliest) and
    ``toxic`` (grade 1 or more is likelier than not) of every row.

    Null and empty texts hold no words and get the lowest severity.
    """

    def run(batch: pa.RecordBatch):
        text, feature, n_words = _features(batch.column("text"))
        n = len(n_words)
        score = np.zeros(n)
        if len(model.features):
            at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
            hit = model.features[at] == feature
            score = _strength(np.bincount(text[hit], weights=model.weights[at[hit]], minlength=n), n_words)
        least = model.at_least(score)
        chance = np.hstack([np.ones((n, 1)), least]) - np.hstack([least, np.zeros((n, 1))])
        yield spans.batch(
            doc_id=batch.column("doc_id"), severity=least.sum(1), grade=chance.argmax(1).astype(np.int32), toxic=least[:, 0] > 0.5
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return spans.map_texts(rows, run, "doc_id long, severity double, grade int, toxic boolean")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of every document, learnt from the stored labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    return rate(docs, fit(docs, grades_of(docs, labels)))
