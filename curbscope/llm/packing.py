"""Packing of documents into training sequences with a controlled mixture.

Every source is a queue of tokens. Deficit round-robin fills one window, that is
one sequence, after the other: each window adds a source's target share of
tokens to its deficit, a source is served when its deficit covers a piece worth
cutting, and what isn't served is carried to the next window.

The same shares cut the corpus into blocks of many windows that are packed
independently. Where each source's queue stands at the start of a block follows
from the token totals alone, so a block begins with the deficit that the blocks
before it leave, and no task waits for another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbscope.llm.stages import Stages
from curbscope.llm.texts import chunks
from curbscope.llm.tokens import tokenizer

LENGTH = 1024
BLOCK_WINDOWS = 2048
LEAST_PIECE = 128
QUEUES = 1024
END = b"\0\0"


def _tokens(folder: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, totals = TaskContext.get().partitionId(), {}
        encode = tokenizer(folder).encode
        for batch in (x for whole in batches for x in chunks(whole, limit=1 << 21)):
            ids = [encode(text or "") + END for text in batch.column("text").to_pylist()]
            starts = []
            for queue, own in zip(batch.column("queue").to_pylist(), ids):
                starts.append(totals.get(queue, 0))
                totals[queue] = starts[-1] + len(own) // 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("queue"), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 2 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "queue", "part", "start", "tokens", "ids"],
            )

    return run


class Mixture:
    """Where every queue stands when a number of tokens are packed, if queues are
    served by weight and the rest share the room of those that have run out."""

    def __init__(self, totals: dict[int, int], weights: dict[int, float]):
        self.totals = totals
        self.weights = {q: weights.get(q, total) for q, total in totals.items()}
        ends = {q: totals[q] / self.weights[q] for q in totals}
        self.times = np.array([0.0, *sorted(set(ends.values()))])
        self.packed = np.array([sum(min(totals[q], self.weights[q] * t) for q in totals) for t in self.times])
        self.blocks = -(-sum(totals.values()) // (LENGTH * BLOCK_WINDOWS))

    def position(self, queue: int, block: int) -> int:
        """Tokens of the queue that lie before the block."""
        if block >= self.blocks:
            return self.totals[queue]
        time = np.interp(block * LENGTH * BLOCK_WINDOWS, self.packed, self.times)
        return min(self.totals[queue], int(self.weights[queue] * time))

    def block(self, queue: int, position: int) -> int:
        """The block that holds the queue's token at a position."""
        packed = np.interp(position / self.weights[queue], self.times, self.packed)
        block = min(int(packed) // (LENGTH * BLOCK_WINDOWS), self.blocks - 1)
        while block and self.position(queue, block) > position:
            block -= 1
        while self.position(queue, block + 1) <= position:
            block += 1
        return block


def _cut(mixture: Mixture):
    """Documents cut where their queue passes from one block to the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for whole in batches for x in chunks(whole, "ids", 1 << 22)):
            rows = []
            for doc, queue, begin, tokens, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "queue", "begin", "tokens", "ids"))):
                at, block = 0, mixture.block(queue, begin)
                while at < tokens:
                    stop = min(tokens, mixture.position(queue, block + 1) - begin)
                    if stop > at:
                        rows.append((block, queue, begin + at, doc, at, tokens, ids[2 * at : 2 * stop]))
                    at, block = max(at, stop), block + 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ["block", "queue", "position", "doc_id", "start", "doc_tokens", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 7, kinds)], names)

    return run


def fill_windows(queues: dict[int, list[tuple[int, int]]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Deficit round-robin over queues of (piece, tokens): yields (window,
    offset, piece, start in the piece, tokens). Every window but the last is full."""
    left = {q: sum(n for _, n in pieces) for q, pieces in queues.items()}
    total, order = sum(left.values()), sorted(queues)
    share = {q: LENGTH * n / total for q, n in left.items()}
    heads = {q: [0, 0] for q in order}
    deficit, window, offset = dict.fromkeys(order, 0.0), 0, 0

    def serve(q: int, most: int) -> Iterator[tuple[int, int, int, int, int]]:
        nonlocal offset
        while most > 0 and left[q]:
            at, done = heads[q]
            piece, tokens = queues[q][at]
            taken = min(most, tokens - done)
            yield window, offset, piece, done, taken
            heads[q] = [at, done + taken] if done + taken < tokens else [at + 1, 0]
            offset, most = offset + taken, most - taken
            left[q] -= taken
            deficit[q] -= taken

    while order:
        for q in order:
            deficit[q] += share[q]
        for q in order:
            at, done = heads[q]
            if deficit[q] >= min(LEAST_PIECE, queues[q][at][1] - done):
                yield from serve(q, min(int(deficit[q]), LENGTH - offset))
        while offset < LENGTH and any(left[q] for q in order):
            q = max((q for q in order if left[q]), key=deficit.get)
            yield from serve(q, min(LENGTH - offset, max(LEAST_PIECE, int(deficit[q]))))
        window, offset = window + 1, 0
        order = [q for q in order[1:] + order[:1] if left[q]]  # another queue begins


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["queue", "position"], kind="stable")
    ids = [np.frombuffer(x, "<u2") for x in rows["ids"]]
    queues: dict[int, list[tuple[int, int]]] = {}
    for i, queue in enumerate(rows["queue"]):
        queues.setdefault(queue, []).append((i, len(ids[i])))
    windows, offsets, pieces, starts, lengths = np.array(list(fill_windows(queues))).T
    return pd.DataFrame(
        {
            "doc_id": rows["doc_id"].array[pieces],
            "start": rows["start"].to_numpy()[pieces] + starts,
            "length": lengths,
            "doc_tokens": rows["doc_tokens"].to_numpy()[pieces],
            "sequence_id": int(rows["block"].iloc[0]) * 2 * BLOCK_WINDOWS + windows,
            "offset": offsets,
            "ids": [ids[i][a : a + n].astype("<u4").tobytes() for i, a, n in zip(pieces, starts, lengths)],
        }
    )


def pack(documents: DataFrame, weights: dict[str, float] | None = None, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all packed sequences: doc_id, start, length, doc_tokens,
    sequence_id, offset, ids (little-endian 32-bit).

    ``documents`` needs doc_id, text and source; more columns are ignored. A
    document is the ids of its text and id 0; a null text is empty. A sequence has
    1024 tokens, except for the last of a block of 2048. ``weights`` gives sources
    their target shares of tokens; without it each has its share of the corpus, so
    that all last to the end. Sources that ``weights`` doesn't name, null included,
    are hashed into 1024 queues, which bounds what a task must know about queues.
    Repeated rows are packed as often as they occur.
    """
    stages = Stages(documents.sparkSession, "packing")
    named = {source: i for i, source in enumerate(weights or {})}
    queue = F.pmod(F.xxhash64("source"), F.lit(QUEUES)).cast("int")
    for source, i in named.items():
        queue = F.when(F.col("source") == source, QUEUES + i).otherwise(queue)
    rows = documents.select(F.col("doc_id").cast("long"), queue.alias("queue"), "text")
    tokens = stages.keep(
        rows.mapInArrow(_tokens(tokenizers), "doc_id long, queue int, part int, start long, tokens long, ids binary"), "tokens"
    )
    parts = tokens.groupBy("queue", "part").agg(F.sum("tokens").alias("here"))
    before = F.coalesce(F.sum("here").over(Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stages.side(parts.select("queue", "part", "here", before.alias("before")), "parts")
    totals = {q: n for q, n in parts.groupBy("queue").agg(F.sum("here")).collect()}
    shares = {q: float(weights[s]) for s, i in named.items() if (q := QUEUES + i) in totals}
    if shares:  # the others divide what the named leave of 1, by size
        others = sum(n for q, n in totals.items() if q not in shares) or 1
        rest = max(1 - sum(shares.values()), 1e-6)
        shares |= {q: rest * n / others for q, n in totals.items() if q not in shares}
    placed = tokens.join(parts, ["queue", "part"]).select("doc_id", "queue", (F.col("before") + F.col("start")).alias("begin"), "tokens", "ids")
    cut = placed.mapInArrow(
        _cut(Mixture(totals, shares)), "block long, queue int, position long, doc_id long, start long, doc_tokens long, ids binary"
    )
    return cut.groupBy("block").applyInPandas(
        _pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    packed = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
