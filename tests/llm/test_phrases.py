"""Phrases against a count of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from curbscope.llm import phrases
from curbscope.llm.phrases import CountAutomaton, top_phrases

FOLD = {c: c + 32 for c in range(65, 91)}


def counted(rows: list[tuple], longest: int, least: int, top: int) -> set[tuple]:
    seen, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                seen[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in seen.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and frequent[p[i:j]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def test_top_phrases(spark):
    rng, rows = random.Random(3), []
    words = ["a", "B", "the", "é", "New", "york", "x-1", "||", "to", "be"]
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", ", ", ".", "\n", " "]) for _ in range(rng.randint(0, 60)))
        rows.append((text + rng.choice(["", " new York is big", "to be or not to be"]), rng.choice(["en", "fr", None]), i))
    rows += [(None, "en", 0), ("", None, 0), ("lonely", "xx", 0), ("a " * 5000, "en", 0), rows[0]]
    table = spark.createDataFrame(rows, "text string, lang string, words long").repartition(5)
    for longest, least, top in ((5, 20, 2000), (3, 5, 7)):
        got = top_phrases(table, top, longest=longest, least=least).collect()
        assert len(got) > 10 and {tuple(r) for r in got} == counted([r[:2] for r in rows], longest, least, top)
    assert top_phrases(table.filter("false")).count() == 0


def test_runs_of_rare_pairs_are_not_stored(spark, monkeypatch):
    rng, stored, keep = random.Random(4), [], phrases.Stages.keep

    def noted(self, table, name):
        table = keep(self, table, name)
        if "automaton" in table.columns:
            stored.append(table.selectExpr("sum(length(automaton))").first()[0])
        return table

    monkeypatch.setattr(phrases.Stages, "keep", noted)
    words = [f"w{i}" for i in range(50)]  # each is frequent, but hardly any pair of them
    rows = [(" ".join(rng.choice(words) for _ in range(100)) + ", well known", "en") for _ in range(200)]
    got = top_phrases(spark.createDataFrame(rows, "text string, lang string"), least=100).collect()
    assert [r.phrase for r in got] == ["well known"]
    assert stored and sum(stored) < 5000


def test_automata_unite_and_compose():
    rng, everything = np.random.default_rng(1), Counter()
    parts = []
    for _ in range(4):
        rows = rng.integers(1, 4, (50, 4)).astype(np.uint64)
        rows[rng.random(50) < 0.3, 2:] = 0
        rows, counts = np.unique(rows, axis=0, return_counts=True)
        parts.append(CountAutomaton.of_sorted(list(rows.T), counts))
        for row, n in zip(rows.tolist(), counts.tolist()):
            for k in range(1, 5):
                if row[k - 1]:
                    everything[tuple(row[:k])] += n
    whole = CountAutomaton.load(CountAutomaton.union(parts).dump())
    asked = [*everything, (3, 3, 9), (9,)]
    assert whole.compose([list(x) for x in asked]) == [everything[x] for x in asked]
    often = whole.pruned(5)
    assert often.compose([list(x) for x in asked]) == [everything[x] if everything[x] >= 5 else 0 for x in asked]
