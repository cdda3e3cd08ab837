"""Benchmark items that occur inside documents.

An item is short and a document may be long, so the measure is containment: the
share of the item's five-word shingles that the document holds. Each item is
known by its MinHash signature, the smallest hashes of its shingles. Items are
partitioned by size, and the signatures of a partition are one longer than the
number of shingles that its largest item may miss. So a document that contains
an item always holds one hash of the signature, however long it is, and the
search loses nothing. The texts of what it finds are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscope.llm.stages import Stages

WORDS, PERCENT = 5, 80


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def bind(value: Column, body: callable) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _runs(values: Column, one: callable) -> Column:
    """``one`` applied to every run of WORDS neighbours; null without any."""
    starts = lambda v: F.sequence(F.lit(0), F.size(v) - WORDS)
    run = lambda v: F.transform(starts(v), lambda i: one([F.get(v, i + k) for k in range(WORDS)]))
    return bind(values, lambda v: F.when(F.size(v) >= WORDS, run(v)))


def _hashes(words: Column) -> Column:
    return _runs(F.transform(words, lambda w: F.xxhash64(w)), lambda run: F.xxhash64(*run))


def _shingles(words: Column) -> Column:
    return F.array_distinct(_runs(words, lambda run: F.concat_ws(" ", *run)))


def contained_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Every document that contains a benchmark item, with the item: doc_id,
    text_key (a hash of the document's text), item_id, n_shared, n_item
    (shingles in common and of the item).

    ``documents`` needs doc_id and text, ``items`` item_id and text; both may
    have more columns. Contained means 80 percent of the item's shingles; case,
    punctuation and white space don't matter. Equal items are compared once,
    and each of them is in the result. Items or documents of fewer than five words, or null,
    match nothing. Equal rows of ``documents`` give one row.
    """
    stages = Stages(documents.sparkSession, "leaks")
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    items = items.select("item_id", _shingles(_words(F.col("text"))).alias("item_shingles")).filter("item_shingles is not null")
    items = items.groupBy(F.array_sort("item_shingles").alias("item_shingles")).agg(
        F.min("item_id").alias("item_id"), F.collect_set("item_id").alias("equal_items")
    )
    items = items.withColumn("n_item", F.size("item_shingles"))
    items = stages.side(items, "items", 100_000)

    largest = F.pow(F.lit(2), F.floor(F.log2("n_item")) + 1) - 1  # of the item's size partition
    hashes = F.array_sort(F.flatten(F.transform("item_shingles", lambda x: _hashes(F.split(x, " ")))))
    signature = F.slice(hashes, 1, (F.floor((100 - PERCENT) * largest / 100) + 1).cast("int"))
    index = stages.side(items.select("item_id", F.explode(signature).alias("hash")), "index")

    words = documents.select("doc_id", "text_key", _words(F.col("text")).alias("words"))
    probes = words.select("doc_id", "text_key", F.explode(_hashes(F.col("words"))).alias("hash"))
    found = stages.side(probes.join(index, "hash").select("doc_id", "text_key", "item_id").distinct(), "found")

    same = documents["doc_id"].eqNullSafe(found["doc_id"]) & (documents["text_key"] == found["text_key"])
    texts = documents.join(found, same).select(found["doc_id"], found["text_key"], "item_id", "text").join(items, "item_id")
    shared = F.size(F.array_intersect("item_shingles", _shingles(_words(F.col("text")))))
    exact = texts.select("doc_id", "text_key", "equal_items", shared.alias("n_shared"), "n_item")
    exact = exact.filter(100 * F.col("n_shared") >= PERCENT * F.col("n_item")).distinct()
    return exact.select("doc_id", "text_key", F.explode("equal_items").alias("item_id"), "n_shared", "n_item")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that contain items of the benchmark table."""
    documents, items = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return contained_items(documents, items).select("doc_id", "item_id", "n_shared", "n_item")
