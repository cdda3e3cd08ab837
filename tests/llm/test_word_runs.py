"""Periodic runs against a search of every period, and collapsed texts."""

from __future__ import annotations

import random

import numpy as np

from curbscope.llm.word_runs import collapse_runs, find_runs, run_digests


def every_period(words: list, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(shortest, repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    for case in range(1500):
        n = rng.randint(1, 70)
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(n)]
        if case % 2:
            start = rng.randrange(n)
            period = 1 + rng.randrange((n - start) // 2 + 1)
            words[start:] = [words[start + i % period] for i in range(n - start)]
        limits = rng.choice([(24, 3), (4, 2), (6, 3), (2, 2)])
        assert find_runs(np.array(words), *limits) == every_period(words, *limits)


def test_very_long_runs():
    assert find_runs(np.arange(200_000) % 7) == [(0, 200_000, 7)]


def test_collapsed_texts(spark):
    rows = [
        (1, "so  it\tgoes " + "on and " * 12 + "over", "x"),
        (1, "so  it\tgoes " + "on and " * 12 + "over", "x"),  # the same row twice
        (2, None, "x"),
        (3, "", "x"),
        (4, " \n few words\x0b", None),
        (None, "la " * 24, "x"),
        (5, "la " * 23 + "La", "x"),
        (6, "ü b " * 30 + "c d e " * 30, "x"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(table).collect()), key=str)
    first = (1, [(3, 24, 2)], "so it goes on and over")
    want = [
        first, first, (2, [], ""), (3, [], ""), (4, [], "few words"), (None, [(0, 24, 1)], "la"),
        (5, [], ("la " * 23) + "La"), (6, [(0, 60, 2), (60, 90, 3)], "ü b c d e"),
    ]
    assert got == sorted(want, key=str)
    most = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(table).collect()}
    assert most[6] == (2, 0, 60, 2, 30_000) and most[5] == (0, None, None, None, None)
    assert run_digests(table.filter("false")).count() == 0
