"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns what it keeps.
``run`` writes every stage's result to the shared checkpoint folder and reads it
back for the next, so a lost executor never reaches beyond the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscope.llm.benchmark_leaks import contained_items
from curbscope.llm.jaccard_join import jaccard_groups
from curbscope.llm.packing import pack
from curbscope.llm.quality import LEAST_CHANCE, fit_quality, grade_documents
from curbscope.llm.secrets import redact_secrets
from curbscope.llm.stages import Stages


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier doesn't reject."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return grade_documents(docs, model).filter(F.col("chance") >= LEAST_CHANCE).select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document in one column, whose names can't clash with those beside it."""
    return docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("key"))


def _same_row(docs: DataFrame, found: DataFrame):
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (docs["key"] == found["text_key"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.
    Documents without words are in no group and stay."""
    stages = Stages(spark, "one-of-each")
    rows = stages.keep(jaccard_groups(docs).filter("group_id is not null"), "groups")
    rows = rows.groupBy("group_id", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    first = rows.groupBy("group_id").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    rows = rows.join(first, "group_id").withColumn("stays", F.struct("doc_id", "text_key").eqNullSafe(F.col("first")))
    found = stages.side(rows.filter("not stays or copies > 1").select("doc_id", "text_key", "stays"), "changed")
    docs = _keyed(docs)
    marked = docs.join(found, _same_row(docs, found), "left").select(docs["*"], "stays")
    repeated = marked.filter("stays").dropDuplicates(["doc_id", "key"])  # the same row several times
    return marked.filter("stays is null").unionAll(repeated).select("row.*")


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no item of the benchmark."""
    found = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id", "text_key").distinct()
    found = Stages(spark, "leaking").side(found, "documents")
    docs = _keyed(docs)
    return docs.join(found, _same_row(docs, found), "left_anti").select("row.*")


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with [SECRET] in the place of each secret."""
    return redact_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", no_benchmark_items),
    ("secret scans", no_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    stages, docs = Stages(spark, "pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stages.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
