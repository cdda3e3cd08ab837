"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_all_else(spark, scratch):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    a, b, item = text(60), text(40), text(20)
    # Made-up credentials.
    texts = [(1, a), (2, a), (2, a), (3, f"{a} more"), (4, b), (5, f"{b} {item}"), (6, None), (7, ""), (8, "password=hunter2hunter2")]
    names = ["source", "lang", "stays", "_key", "key", "row", "text_key", "group_id", "secrets"]
    schema = ", ".join(["doc_id long, text string", *(f"{n} string" for n in names)])
    docs = spark.createDataFrame([(*t, *names) for t in texts], schema)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8]
    clean = corpus_pipeline.no_benchmark_items(spark, kept, scratch)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 4, 6, 7, 8]
    shown = {r.doc_id: tuple(r)[1:] for r in corpus_pipeline.no_secrets(spark, clean, scratch).collect()}
    assert shown == {i: (t, *names) for i, t in [(1, a), (4, b), (6, None), (7, ""), (8, "[SECRET]")]}
    packed = corpus_pipeline.training_sequences(spark, clean, scratch)
    assert packed.count() > 0
