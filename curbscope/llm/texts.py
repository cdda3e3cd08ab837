"""Vectorised hashing of words and word shingles over Arrow text columns.

All functions work on the UTF-8 bytes of many texts at once. Words are runs
of bytes other than space and the control characters 0x09 to 0x0D; A to Z
count as a to z. Every hash is 64 bits wide and the same in every process.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> U(33))
    x = x * U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U(33))
    x = x * U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U(33))


BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=U))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def once(key: Any, build: Callable[[], Any]) -> Any:
    """``build``'s result, made once in each process. Functions travel to tasks by
    value, so what they keep in module globals is gone after each task; this isn't."""
    kept = sys.modules.setdefault("curbscope_kept", ModuleType("curbscope_kept")).__dict__
    if key not in kept:
        kept[key] = build()
    return kept[key]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0..size-1 and their inverses, modulo 2**64."""
    rounded = CHUNK_BYTES * 2
    while rounded < size:
        rounded *= 2

    def run(base: int) -> np.ndarray:
        steps = np.full(rounded, base, U)
        steps[0] = 1
        return np.cumprod(steps, dtype=U)

    if rounded > CHUNK_BYTES * 2:  # a very long text's aren't worth keeping
        return run(BASE)[:size], run(pow(BASE, -1, 1 << 64))[:size]
    up, down = once("powers", lambda: (run(BASE), run(pow(BASE, -1, 1 << 64))))
    return up[:size], down[:size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts and ends
    (one offset more than there are texts). A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(batch: pa.RecordBatch, text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``limit`` bytes of text (one row
    at least), so that memory does not follow the batch size."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(lengths), 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends. ``apart`` says which bytes part words; texts do too."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~apart[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    before[edges] = False
    after[edges - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """The hash of the bytes from each start to its end."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, U)
    np.cumsum((FOLDED_VALUES if fold else BYTE_VALUES)[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U))


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and each text's first word (one
    position more than there are texts)."""
    starts, ends = word_bounds(data, offsets)
    if not len(starts):
        return np.zeros(0, U), np.zeros(len(offsets), np.int64)
    return stretch_hashes(data, starts, ends, fold), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """For every text the sorted distinct hashes of its runs of ``words``
    words; the whole text as one run if it has fewer; nothing without words."""
    hashes, first = word_hashes(*text_bytes(column))
    if not len(hashes):
        return [hashes] * len(column)
    counts = np.diff(first)
    start, end = np.repeat(first[:-1], counts), np.repeat(first[1:], counts)
    at = np.arange(len(hashes))
    runs = np.zeros(len(hashes), U)
    for k in range(words):
        here = np.where(at + k < end, hashes[np.minimum(at + k, len(hashes) - 1)], U(k + 1))
        runs = (runs + here) * U(BASE) ^ (runs >> U(29))
    runs = mix(runs)
    full = (at + words <= end) | (at == start)
    runs, bounds = runs[full], np.concatenate([[0], np.cumsum(full)])[first]
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = np.sort(runs[a:b])
        out.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own)
    return out
