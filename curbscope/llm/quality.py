"""Text quality by ordinal regression on graded ratings.

A text is scored by the mean weight of its hashed features: words, the shapes of
words ("Aa," for "Then,") and pairs of neighbouring shapes. All grades share
these weights; ordered thresholds on the score part one grade from the next:
P(grade <= k) = logistic(threshold_k - score).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscope.llm.labelled import fitted, labelled_sample
from curbscope.llm.texts import BASE, U, chunks, mix, text_bytes, word_hashes

BITS = 16
#: Labelled documents to fit on, at most.
SAMPLE = 4000
#: A document is rejected if the chance of any grade above the lowest is below this.
LEAST_CHANCE = 0.5

SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[97:123] = SHAPES[128:] = ord("a")
SHAPES[65:91] = ord("A")
SHAPES[48:58] = ord("0")
SHAPES[[9, 11, 12, 13]] = 32


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in order, and where each text's begin."""
    data, offsets = text_bytes(texts)
    words, first = word_hashes(data, offsets)
    classes = SHAPES[data]
    kept = np.ones(len(data), bool)
    kept[1:] = classes[1:] != classes[:-1]
    kept[offsets[offsets < len(data)]] = True
    shapes, _ = word_hashes(classes[kept], np.concatenate([[0], np.cumsum(kept)])[offsets], fold=False)
    pairs = mix(shapes * U(BASE) + np.concatenate([shapes[1:], shapes[:1]]))
    return (np.stack([words, shapes + U(1), pairs], 1).ravel() >> U(64 - BITS)).astype(np.int32), first * 3


def _means(weights: np.ndarray, places: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(weights[places])])
    return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)


@dataclass
class GradeModel:
    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """For each text and each grade but the lowest: the chance of that grade or a higher one."""
        score = _means(self.weights, *features(texts))
        return 1 / (1 + np.exp(self.thresholds[None, :] - score[:, None]))


def fit_grades(labels: np.ndarray, texts: pa.ChunkedArray, steps: int = 150) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Grades, weights and thresholds: the most likely ones, with a small quadratic
    penalty, found by Adam. The first threshold and the logarithms of the gaps are
    free, so the order holds."""
    grades = np.unique(labels)
    if len(grades) < 2:
        return [int(g) for g in grades] or [0], np.zeros(1 << BITS), np.zeros(0)
    parts = [features(x.column("text")) for batch in pa.table({"text": texts}).to_batches() for x in chunks(batch)]
    places, counts = np.concatenate([p for p, _ in parts]), np.concatenate([np.diff(f) for _, f in parts])
    first = np.concatenate([[0], np.cumsum(counts)])
    rows, counts = np.repeat(np.arange(len(labels)), np.diff(first)), np.maximum(np.diff(first), 1)
    # neighbouring grades count alike, however often each occurs
    grade = np.searchsorted(grades, labels)
    k = len(grades) - 1
    share = np.bincount(grade) / len(labels)
    values = np.concatenate([np.zeros(1 << BITS), [np.log(share[0] / (1 - share[0]))], np.zeros(k - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, steps + 1):
        weights, gaps = values[: 1 << BITS], np.exp(values[(1 << BITS) + 1 :])
        cuts = np.concatenate([[-np.inf], values[1 << BITS] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = _means(weights, places, first)
        low, high = logistic(cuts[grade] - score), logistic(cuts[grade + 1] - score)
        chance = np.maximum(high - low, 1e-12)
        from_low, from_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_score = from_high - from_low  # of the loss, for each text
        by_cut = np.bincount(grade, from_low, k + 1)[1:] - np.bincount(grade, from_high, k + 1)[:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(places, (by_score / counts)[rows], 1 << BITS), later[:1], later[1:] * gaps]) / len(labels)
        slope[: 1 << BITS] += 1e-6 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        values = values - 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(values[(1 << BITS) + 1 :])
    return [int(g) for g in grades], values[: 1 << BITS].copy(), values[1 << BITS] + np.concatenate([[0.0], np.cumsum(gaps)])


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """A model of labels.quality from at most ``sample`` labelled documents."""
    return GradeModel(*fitted(labelled_sample(documents, labels, "quality", sample), fit_grades))


def grade_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """``documents`` (text, any others) with expected_grade and chance, that of any
    grade above the lowest. A null or empty text gets what the thresholds alone
    say. If all labels had one grade or there were none, every document gets it
    with chance 1."""
    shared = documents.sparkSession.sparkContext.broadcast((model.grades, model.weights, model.thresholds))
    columns = [c for c in documents.columns if c not in ("expected_grade", "chance")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = GradeModel(*shared.value)
        for batch in (x for whole in batches for x in chunks(whole)):
            above = own.above(batch.column("text"))
            expected = own.grades[0] + above @ np.diff(own.grades) if above.shape[1] else np.full(len(batch), float(own.grades[0]))
            chance = above[:, 0] if above.shape[1] else np.ones(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(expected), pa.array(chance)], [*columns, "expected_grade", "chance"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(columns).schema]
    return documents.select(columns).mapInArrow(run, ", ".join([*fields, "expected_grade double", "chance double"]))


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's expected quality grade, and whether it is kept."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "labels"))
    graded = grade_documents(documents.select("doc_id", "text"), fit_quality(documents, labels))
    return graded.select("doc_id", "expected_grade", "chance", (F.col("chance") >= LEAST_CHANCE).alias("kept"))
