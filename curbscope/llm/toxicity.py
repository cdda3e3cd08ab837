"""Toxicity by a linear classifier over character n-grams.

The features are the runs of four and five characters of a lower-case text: that
it holds one at all, and that it holds one often for its length, since what turns up now
and then in any text may fill a toxic one. Each feature is scaled by its naive Bayes
log-count ratio: how much more often toxic texts have it than others. A logistic regression
is fitted on the scaled features, so one that is as common in both hardly counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscope.llm.labelled import fitted, labelled_sample
from curbscope.llm.texts import chunks

BITS = 20
SIZES = (4, 5)
#: Labelled documents to fit on, at most: toxic ones, and others.
SAMPLE = 2000
TOXIC = 0.7
FACTOR = np.uint32(0x9E3779B1)
#: An n-gram gives one feature if a text holds it, and another for each further number here if it
#: occurs that many times and at least once in every OFTEN characters.
LEVELS = (1, 1, 2, 3)
OFTEN = 600
#: Strength of the assumption that an n-gram says nothing, in texts.
PRIOR = 20
#: Punctuation and white space are alike, so that a word begins the same way everywhere.
PLAIN = np.array([i if chr(i).isalnum() else 32 for i in range(128)], np.uint32)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed features of each text, and where each text's begin."""
    texts = [f" {x.lower()}" if x else "" for x in texts]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(points < 128, PLAIN[points & np.uint32(127)], points)
    ends = np.cumsum([0, *map(len, texts)])
    hashed, rolling = [], np.zeros(len(points), np.uint32)
    for k in range(max(SIZES)):
        rolling = rolling[: len(points) - k] * FACTOR + (points[k:] + np.uint32(1)) * np.uint32(0x85EBCA6B)
        rolling ^= rolling >> np.uint32(15)
        if k + 1 in SIZES:
            hashed.append((rolling * FACTOR) >> np.uint32(32 - BITS))
    out, counts = [], []
    for a, b in zip(ends[:-1], ends[1:]):
        own = np.sort(np.concatenate([x[a : max(a, b - k + 1)] for x, k in zip(hashed, SIZES)]))
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else np.zeros(0, np.int64)
        own, times = own[starts], np.diff(starts, append=len(own))
        out.append(own)
        for level, least in enumerate(LEVELS[1:], 1):
            often = own[times >= max(least, (b - a) / OFTEN)]
            out.append((often * FACTOR + np.uint32(level)) * FACTOR >> np.uint32(32 - BITS))
        counts.append(sum(map(len, out[-len(LEVELS) :])))
    return np.concatenate([*out, np.zeros(0, np.uint32)]).astype(np.int32), np.cumsum([0, *counts])


def _sums(weights: np.ndarray, places: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(weights[places], dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]


def fit_toxicity(labels: np.ndarray, texts: pa.ChunkedArray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights of the n-grams, with the ratios multiplied in, and an intercept."""
    toxic = labels > 0
    if not len(toxic) or toxic.all() or not toxic.any():
        return np.zeros(1 << BITS, np.float32), 20.0 if len(toxic) and toxic.all() else -20.0
    parts = [ngrams(x.column("text").to_pylist()) for batch in pa.table({"text": texts}).to_batches() for x in chunks(batch)]
    places, counts = np.concatenate([p for p, _ in parts]), np.concatenate([np.diff(f) for _, f in parts])
    first, rows = np.concatenate([[0], np.cumsum(counts)]), np.repeat(np.arange(len(toxic), dtype=np.int32), counts)
    inside = np.bincount(places[toxic[rows]], minlength=1 << BITS)
    all_in = np.bincount(places, minlength=1 << BITS)
    # As if each feature had been in PRIOR more texts, of which the usual share is toxic: a few texts prove little.
    share = toxic.mean()
    ratio = np.log((inside + PRIOR * share) / share) - np.log((all_in - inside + PRIOR * (1 - share)) / (1 - share))
    ratio[all_in < 3] = 0
    telling = np.abs(ratio) > 0.3  # the rest of the features are left out of the fit: most of the time, hardly any effect
    used = telling[places]
    places, rows = places[used], rows[used]
    first = np.concatenate([[0], np.cumsum(used)])[first]
    # Gradient descent with momentum, in the longest steps that are safe: telling n-grams
    # gain weight first, while those of a single text hardly move.
    pace = 4 / (1 + _sums(ratio * ratio, places, first).mean())
    weights, bias = np.zeros(1 << BITS), 0.0
    change, shift = np.zeros(1 << BITS), 0.0
    for _ in range(steps):
        score = _sums(weights * ratio, places, first) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -40, 40))) - toxic) / len(toxic)
        slope = np.bincount(places, error[rows], 1 << BITS) * ratio
        change, shift = 0.9 * change - pace * slope, 0.9 * shift - 0.5 * error.sum()
        weights, bias = weights + change, bias + shift
    return (weights * ratio * telling).astype(np.float32), float(bias)


def score_toxicity(documents: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """(doc_id, score) of every row of ``documents`` (doc_id, text); the score is
    between 0 and 1, and that of the intercept for a null or very short text."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in chunks(whole)):
            score = _sums(shared.value, *ngrams(batch.column("text").to_pylist())) + bias
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(score, -40, 40))))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity. A third of the documents, by a checksum of
    doc_id, is held out: their labels are never learned from."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = labels.filter(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    others, toxic = (labelled_sample(documents, known, "toxic", SAMPLE, F.col("toxic") == k) for k in (0, 1))
    scored = score_toxicity(documents, *fitted(others.unionAll(toxic), fit_toxicity))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
