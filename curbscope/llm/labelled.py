"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, usable: Column | None = None) -> DataFrame:
    """(label, text) of at most ``most`` labelled documents, drawn by a hash of
    doc_id. A document with several labels counts with its highest; rows
    without a label, doc_id or text are left out."""
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.filter(usable)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", "text").filter("text is not null")
    return texts.join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]).select("label", "text")


def fitted(sample: DataFrame, fit: Callable[[np.ndarray, pa.ChunkedArray], Any]) -> Any:
    """What ``fit`` makes of a bounded sample's labels and texts, in one task: the
    driver gets the result, not the texts. The result must be made of plain values
    and arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("label", pa.int32()), ("text", pa.string())]))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(rows.column("label").to_numpy(), rows.column("text")))]})

    row = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(row.model) if row else fit(np.zeros(0, np.int32), pa.chunked_array([], pa.string()))  # no rows, no task
