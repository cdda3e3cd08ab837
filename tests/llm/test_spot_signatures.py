"""Fingerprints against a plain reading of the same rule."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from curbscope.llm.spot_signatures import COMMON, compare_texts, spot_sets


def chains(text: str | None) -> set[tuple]:
    """The two content words after each common word and line start."""
    lines = [re.findall(r"[0-9a-z\x80-\U0010ffff]+", line) for line in re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split("\n")]
    words = [(w, i == 0) for line in lines for i, w in enumerate(line)]
    common = set(COMMON) if any(w not in COMMON for w, _ in words) else set()
    found = set()
    for i, (word, first) in enumerate(words):
        if word in common or first:
            found.add(tuple(w for w, _ in words[i:] if w not in common)[:2])
    return found - {()}


@pytest.fixture(scope="module")
def texts() -> list:
    rng, rows = random.Random(9), []
    for _ in range(300):
        words = [rng.choice([*COMMON[:6], "tree", "House", "été", "x1", "river", "stone", "42"]) for _ in range(rng.randint(1, 40))]
        rows.append("".join(w + rng.choice([" ", ", ", "\n", " - "]) for w in words))
    return [*rows, None, "", "  ", "the of", "one", "Die Zeit der", "long stone " * 40_000, rows[0]]


def test_signatures_equal_the_plain_rule(texts):
    plain, got, seen = [chains(t) for t in texts], spot_sets(pa.array(texts, pa.string())), {}
    assert [len(x) for x in plain] == [len(x) for x in got]
    for own, spots in zip(plain, got):
        assert seen.setdefault(frozenset(own), spots.tolist()) == spots.tolist()


def test_likeness(spark, texts):
    others = texts[1:] + texts[:1]
    table = spark.createDataFrame(list(zip(range(len(texts)), texts, others)), "`a b` long, text string, other string")
    for r in compare_texts(table, "text", ["other"]).collect():
        a, b = chains(texts[r["a b"]]), chains(others[r["a b"]])
        assert r.other_likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert len(r.text_fingerprint) == 8 * len(a)
    assert compare_texts(table.filter("false"), "text", ["other"]).count() == 0
