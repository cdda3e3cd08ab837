"""Periodic runs of words: stretches that repeat one passage again and again.

A run is a stretch of at least ``repeats`` periods that no neighbouring word
extends. Its words from the start and from one period on agree up to its end, and
the words before the two places differ. So runs are the maximal pairs of equal
passages that lie close enough together, and nothing has to be extended. The pairs
come from the tree of common prefixes of all suffixes, which is walked from the
leaves: each node keeps its places in text order and where the word to the left
changes, so places with the same left word are passed over as a block.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscope.llm.texts import U, chunks, mix, text_bytes, word_hashes

SHORTEST, REPEATS = 24, 3

RUNS = "array<struct<start:long,length:long,period:long>>"


def least_common(shortest: int, repeats: int) -> int:
    """Words that the two passages of any run's pair have in common, at least."""
    return max(1, -(-shortest * (repeats - 1) // repeats))


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes start, in order, and how many words each has in common
    with the one before (0 for the first). Ranks are doubled in length until all differ."""
    n, ranks = len(words), [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() < n - 1:
        step = 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(n + 1) + after, return_inverse=True)[1].astype(np.int32))
    order, common = np.argsort(ranks[-1]), np.zeros(n, np.int64)
    for k in reversed(range(len(ranks) - 1)):
        a, b = order[:-1] + common[1:], order[1:] + common[1:]
        inside = np.maximum(a, b) < n
        same = ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)]
        common[1:] += (inside & same).astype(np.int64) << k
    return order, common


class Places:
    """Places of equal passages in text order. ``changes`` are those whose left word
    differs from that of the place before."""

    __slots__ = ("all", "changes")

    def __init__(self, place: int):
        self.all, self.changes = [place], [place]

    def others(self, low: int, high: int, word: int, left: list[int]) -> Iterator[int]:
        """The places from ``low`` to ``high`` with another left word than ``word``."""
        at = bisect_left(self.all, low)
        while at < len(self.all) and self.all[at] <= high:
            if left[self.all[at]] != word:
                yield self.all[at]
                at += 1
            else:
                block = bisect_right(self.changes, self.all[at])
                if block == len(self.changes):
                    return
                at = bisect_left(self.all, self.changes[block], at)

    def add(self, place: int, left: list[int]) -> None:
        at = bisect_left(self.all, place)
        if at < len(self.all):
            after = self.all[at]
            known = bisect_left(self.changes, after)
            was = known < len(self.changes) and self.changes[known] == after
            if was and left[after] == left[place]:
                del self.changes[known]
            elif not was and left[after] != left[place]:
                self.changes.insert(known, after)
        if not at or left[self.all[at - 1]] != left[place]:
            insort(self.changes, place)
        self.all.insert(at, place)


def find_runs(words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words`` (numbers), by start and
    period. The period is the smallest of the stretch."""
    if len(words) < shortest:
        return []
    found: dict[tuple[int, int], int] = {}
    left = [-1, *words[:-1].tolist()]

    def joined(a: Places, b: Places, common: int) -> Places:
        """Both children's places, after the pairs between them."""
        near, far = max(1, shortest - common), common // (repeats - 1)
        if len(a.all) < len(b.all):
            a, b = b, a
        for place in b.all:
            for low, high in ((place - far, place - near), (place + near, place + far)):
                for other in a.others(low, high, left[place], left):
                    start, period = min(place, other), abs(place - other)
                    stretch = (start, period + common)
                    found[stretch] = min(period, found.get(stretch, period))
        for place in b.all:
            a.add(place, left)
        return a

    order, common = sorted_suffixes(words)
    least = least_common(shortest, repeats)
    deep = np.flatnonzero(common >= least)
    open_nodes: list[tuple[int, Places]] = []
    for i, after in zip(deep.tolist(), [*deep[1:].tolist(), -1]):
        # common[i] ties suffix i to the one before; the next tie is shallower than ``least`` unless it follows at once
        if not open_nodes:
            open_nodes.append((int(common[i]), Places(int(order[i - 1]))))
        own, closing = Places(int(order[i])), int(common[i + 1]) if after == i + 1 else 0
        while open_nodes and open_nodes[-1][0] > closing:
            depth, places = open_nodes.pop()
            own = joined(places, own, depth)
        if closing:
            if open_nodes and open_nodes[-1][0] == closing:
                open_nodes[-1] = (closing, joined(open_nodes[-1][1], own, closing))
            else:
                open_nodes.append((closing, own))
    return sorted((start, length, period) for (start, length), period in found.items())


def may_repeat(column: pa.Array, least: int) -> np.ndarray:
    """Which texts hold some passage of ``least`` words twice; no other has runs."""
    hashes, first = word_hashes(*text_bytes(column), fold=False)
    out = np.zeros(len(column), bool)
    if len(hashes) < least:
        return out
    text = np.repeat(np.arange(len(column)), np.diff(first))
    passages, size = hashes, 1
    while size < least:  # two overlapping halves make each longer passage
        step = min(size, least - size)
        passages = mix(passages[:-step] * U(3) + passages[step:])
        size += step
    whole = text[: len(passages)] == text[least - 1 :]
    passages, text = passages[whole] ^ mix(text[: len(passages)][whole].astype(U) + U(1)), text[: len(passages)][whole]
    order = np.argsort(passages)
    out[text[order[1:]][passages[order[1:]] == passages[order[:-1]]]] = True
    return out


def collapse_runs(documents: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """For every row of ``documents`` (doc_id, text): doc_id, runs (array of start,
    length and period in words, by start and period) and collapsed, the text with only
    the first period of each run, its words joined by one space.

    Words are parted by white space and compared exactly. A null or empty text has no
    runs and an empty result. Repeated rows stay; other columns are ignored.
    """
    least = least_common(shortest, repeats)

    def row(text: bytes, repeating: bool) -> tuple[list[tuple[int, int, int]], bytes]:
        words, found = text.split(), []
        if repeating:
            numbers: dict[bytes, int] = {}
            found = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words]), shortest, repeats)
        if found:
            kept = np.ones(len(words), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            words = compress(words, kept.tolist())
        return found, b" ".join(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in (part for whole in batches for part in chunks(whole)):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            rows = [row(text or b"", flag) for text, flag in zip(texts, may_repeat(batch.column("text"), least).tolist())]
            runs = [[dict(zip(("start", "length", "period"), r)) for r in found] for found, _ in rows]
            collapsed = pa.array([text for _, text in rows], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), collapsed], ["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def _most_repeated(runs: Column) -> Column:
    """The run with the most periods; the first of several."""
    better = lambda best, x: best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"])
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.aggregate(runs, none, lambda best, x: F.when(better(best, x), x).otherwise(best))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: how many runs it has, the one with the most
    periods (start, length, period, thousandths of its periods; null without runs), and
    checksums of the list of runs and of the collapsed text."""
    line = lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))
    rows = collapse_runs(documents).withColumn("most", _most_repeated(F.col("runs")))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
