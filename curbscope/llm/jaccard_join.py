"""Groups of documents whose word-shingle sets are nearly equal.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. No link is lost to a cap, and no group is spelled out pair by pair:

1. Documents with one and the same set become one class.
2. Shingles are put in one order for all sets, rare ones first. Two similar sets share
   one of the first shingles of both, as many as they can differ in and one more, so
   classes that share such a shingle meet in a bucket, unless their sizes are too far
   apart: most sets that share a shingle by chance never meet. Passages that many
   documents hold come last in the order and make no buckets of their own.
3. Every class of a bucket is compared with the bucket's first; the links found
   are joined to components.
4. Buckets that still hold several components are searched with an R-tree over
   vectors of group counts. The summed minima of two vectors bound the overlap
   from above, for a tree node as for a set. The vectors travel first; texts, which are
   many times larger, follow only for sets that can be similar to another. These are
   verified in place, and only links that join two components leave the task.

How common a shingle is comes from counters of a fixed number, so shingles share them
in large corpora. That changes how many sets meet, never which links are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscope.llm.components import connected_components
from curbscope.llm.stages import Stages
from curbscope.llm.texts import U, chunks, mix, shingle_sets

COORDINATES = 1024
#: Sets, and shingles, that are searched with one tree, about.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 20
#: Counters of shingles, and how many travel in one row.
COUNTERS, COUNTER_ROW = 1 << 22, 1 << 16
#: A task remembers so many sets it has seen; copies of them are neither counted nor sent again.
REMEMBERED = 500_000


def set_name(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=U) + U(len(shingles))], U)).view(np.int64)[0])


def first_shingles(shingles: np.ndarray, commonness: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a sorted set that a similar set can't all lack: the rarest, and
    of equally common ones those with the smallest hashes. One that no other set holds is left out."""
    level = commonness[(shingles % U(COUNTERS)).astype(np.int32)]
    most = len(shingles) - -(-percent * len(shingles) // 100) + 1
    first = np.argsort(level, kind="stable")[:most]
    return shingles[first[level[first] > 1]]


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each of the COORDINATES groups."""
    return np.bincount((shingles % U(COORDINATES)).astype(np.int64), minlength=COORDINATES)


def packed_vector(counts: np.ndarray) -> bytes:
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def unpacked_vectors(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, f"u{len(x) // COORDINATES}").astype(np.int32) for x in column.to_pylist()]


def _profiles(words: int):
    """The size and name of every document's set, and the count vector of each set that is
    new to the task; and, in rows of their own, how often the shingles of each counter
    occur in the task's distinct sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        counts, waiting = np.zeros(COUNTERS, np.uint32), [np.zeros(0, np.int32)]

        def count() -> None:
            places, times = np.unique(np.concatenate(waiting), return_counts=True)
            counts[places] += times.astype(np.uint32)
            del waiting[1:]

        def rows(n: int, **given: pa.Array) -> pa.RecordBatch:
            kinds = {"doc_id": pa.int64(), "text_key": pa.int64(), "n_shingles": pa.int64(), "set_id": pa.int64(), "vector": pa.binary(), "block": pa.int32(), "counts": pa.binary()}
            return pa.RecordBatch.from_arrays([given.get(name, pa.nulls(n, kind)) for name, kind in kinds.items()], list(kinds))

        for batch in (part for whole in batches for part in chunks(whole)):
            sizes, ids, vectors = [], [], []
            for own in shingle_sets(batch.column("text"), words):
                sizes.append(len(own))
                ids.append(set_name(own) if len(own) else None)
                vectors.append(None)
                if len(own) and ids[-1] not in seen:
                    vectors[-1] = packed_vector(count_vector(own))
                    waiting.append((own % U(COUNTERS)).astype(np.int32))
                    if len(seen) < REMEMBERED:
                        seen.add(ids[-1])
            if sum(map(len, waiting)) > 1 << 20:
                count()
            made = {"n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(ids, pa.int64()), "vector": pa.array(vectors, pa.binary())}
            yield rows(len(ids), doc_id=batch.column("doc_id"), text_key=batch.column("text_key"), **made)
        count()
        blocks = [x for x in range(COUNTERS // COUNTER_ROW) if counts[x * COUNTER_ROW : (x + 1) * COUNTER_ROW].any()]
        narrow = np.min_scalar_type(counts.max())
        parts = [counts[x * COUNTER_ROW : (x + 1) * COUNTER_ROW].astype(narrow).tobytes() for x in blocks]
        yield rows(len(blocks), block=pa.array(blocks, pa.int32()), counts=pa.array(parts, pa.binary()))

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed counters of each block, as the number of binary digits of each sum."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            own = counts.as_buffer()
            sums[block] = sums.get(block, 0) + np.frombuffer(own, f"u{own.size // COUNTER_ROW}").astype(np.float64)
    levels = [np.frexp(x)[1].astype(np.uint8).tobytes() for x in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], ["block", "levels"])


def _commonness(profiles: DataFrame) -> np.ndarray:
    """For every counter how common its shingles are, on a scale of doublings. The
    driver gets one byte for each counter, whatever the input's size."""
    counters = profiles.filter("block is not null").select("block", "counts").repartition("block")
    levels = np.zeros((COUNTERS // COUNTER_ROW, COUNTER_ROW), np.uint8)
    for row in counters.mapInArrow(_summed, "block int, levels binary").collect():
        levels[row.block] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()


def _keys(words: int, percent: int, commonness):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in (part for whole in batches for part in chunks(whole)):
            keys, ids, sizes = [np.zeros(0, U)], [], []
            for own in shingle_sets(batch.column("text"), words):
                if not len(own) or (name := set_name(own)) in sent:
                    continue
                if len(sent) < REMEMBERED:
                    sent.add(name)
                keys.append(first_shingles(own, commonness.value, percent))
                ids.append(name)
                sizes.append(len(own))
            owners, sizes = (np.repeat(np.array(x, np.int64), [len(x) for x in keys[1:]]) for x in (ids, sizes))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(sizes), pa.array(owners)], ["key", "size", "set_id"])

    return run


def _shared(percent: int):
    """From rows sorted by (key, size, set_id): the buckets with two sets or more, each
    row with the bucket's first set. A bucket ends where the next set is too large to be
    similar to the one before, and so to any before. A bucket of any size passes as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key = first = last = last_size = None
        sent = False  # whether the open bucket's first set is out
        for batch in batches:
            key, size, ids = (batch.column(i).to_numpy() for i in range(3))
            if not len(key):
                continue
            new = np.concatenate([[open_key is None or key[0] != open_key or percent * size[0] > 100 * last_size], (key[1:] != key[:-1]) | (percent * size[1:] > 100 * size[:-1])])
            repeat = ~new & np.concatenate([[ids[0] == last], ids[1:] == ids[:-1]])
            key, size, ids, new = key[~repeat], size[~repeat], ids[~repeat], new[~repeat]
            if not len(key):
                continue
            start = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            pivot = np.where(start >= 0, ids[start], first if first is not None else 0)
            second = ~new & np.concatenate([[not sent], new[:-1]])
            name = mix(key.view(U) ^ mix(pivot.view(U))).view(np.int64)  # a shingle can have several buckets
            out = [np.concatenate([x[second], y[~new]]) for x, y in ((name, name), (pivot, ids), (pivot, pivot))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["key", "set_id", "pivot"])
            open_key, first, last, last_size, sent = key[-1], pivot[-1], ids[-1], size[-1], not new[-1]

    return run


class CountTree:
    """An R-tree over count vectors, packed by halving the points along the
    coordinate that spreads most. A node keeps the largest count in each
    coordinate and the smallest set size below it."""

    LEAF = 16

    def __init__(self, points: np.ndarray):
        self.points, self.sizes = points, points.sum(1)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.order = np.concatenate(self._halves(np.arange(len(points))))
        highest, smallest = self.points[self.order], self.sizes[self.order]
        while len(highest) > 1:
            cuts = np.arange(0, len(highest), self.LEAF)
            highest, smallest = np.maximum.reduceat(highest, cuts), np.minimum.reduceat(smallest, cuts)
            self.levels.append((highest, smallest))

    def _halves(self, at: np.ndarray) -> list[np.ndarray]:
        if len(at) <= self.LEAF:
            return [at]
        own = self.points[at]
        at = at[np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")]
        half = -(-len(at) // 2 // self.LEAF) * self.LEAF
        return self._halves(at[:half]) + self._halves(at[half:])

    def search(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the sets that can be similar to one with these counts."""
        size, nodes = int(point.sum()), np.zeros(1, np.int64)
        for highest, smallest in [*self.levels[::-1], (self.points[self.order], self.sizes[self.order])]:
            nodes = nodes[nodes < len(highest)]
            overlap = np.minimum(highest[nodes], point).sum(1)
            found = nodes[(100 + percent) * overlap >= percent * (size + smallest[nodes])]
            nodes = (found[:, None] * self.LEAF + np.arange(self.LEAF)).ravel()
        return self.order[found]


def _are_similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(two) - common)


def joining_links(sets: list[np.ndarray], labels: list[int], stored: np.ndarray, asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions of similar sets between ``stored`` and ``asked`` whose components
    weren't joined yet, by ``labels`` or an earlier link."""
    counts = np.stack([count_vector(x) for x in sets])
    tree, links = CountTree(counts[stored]), []
    names, component = np.unique(labels, return_inverse=True)
    for q in asked.tolist():
        hits = stored[tree.search(counts[q], percent)]
        hits = hits[component[hits] != component[q]]
        for hit in hits[np.argsort(-np.minimum(counts[hits], counts[q]).sum(1), kind="stable")].tolist():
            if component[hit] == component[q]:
                continue
            if _are_similar(sets[hit], sets[q], percent):
                links.append((hit, q))
                component[component == component[hit]] = component[q]
    return links


def possible_links(counts: list[np.ndarray], labels: list[int], stored: np.ndarray, asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links through which all sets hang together that can be similar by their count
    vectors, between ``stored`` and ``asked`` and across components."""
    points = np.stack(counts)
    tree, links = CountTree(points[stored]), []
    component, group = np.unique(labels, return_inverse=True)[1], np.arange(len(points))
    for q in asked.tolist():
        hits = stored[tree.search(points[q], percent)]
        for hit in hits[(component[hits] != component[q]) & (group[hits] != group[q])].tolist():
            if group[hit] != group[q]:
                links.append((hit, q))
                group[group == group[hit]] = group[q]
    return links


def _links(find, column: str, sets_of, percent: int):
    """The links that ``find`` returns for every (key, i, j), from rows sorted by these.
    ``sets_of`` makes a set, or what stands for it, from each value of ``column``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []

        def search(rows: list[tuple]) -> None:
            ids, labels, block = (np.array([r[k] for r in rows]) for k in range(3))
            (i, j), sets = rows[0][3:5], [r[5] for r in rows]
            stored, asked = np.flatnonzero(block == i), np.flatnonzero(block == j)
            if len(stored) and len(asked):
                found.extend((int(ids[a]), int(ids[b])) for a, b in find(sets, labels, stored, asked, percent))

        at, rows = None, []
        for batch in (part for whole in batches for part in chunks(whole, column)):
            columns = [batch.column(c).to_pylist() for c in ("key", "i", "j", "set_id", "label", "block")]
            for key, i, j, *row, own in zip(*columns, sets_of(batch.column(column))):
                if (key, i, j) != at and rows:
                    search(rows)
                    rows = []
                at = key, i, j
                rows.append((*row, i, j, own))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
            found.clear()
        if rows:
            search(rows)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def _searched(groups: DataFrame, sets: DataFrame, run) -> DataFrame:
    """The links (a, b) that ``run`` finds in ``groups`` with what ``sets`` has of each set."""
    groups = groups.join(sets, "set_id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return groups.mapInArrow(run, "a long, b long")


def _can_be_similar(pairs: DataFrame, vectors: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose count vectors allow them to be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in chunks(whole, "vector_a")):
            both = zip(*(unpacked_vectors(batch.column(x)) for x in ("vector_a", "vector_b")))
            near = [(100 + percent) * int(np.minimum(one, two).sum()) >= percent * int(one.sum() + two.sum()) for one, two in both]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    first, second = (vectors.select(F.col("set_id").alias(x), F.col("vector").alias(f"vector_{x}")) for x in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "vector_a", "vector_b").mapInArrow(run, "a long, b long")


def _texts_of(wanted: DataFrame, documents: DataFrame, profiles: DataFrame, stages: Stages) -> DataFrame:
    """(set_id, text) of the ``wanted`` sets, each from one document that has it. Texts
    travel instead of shingles: they are compressed to less than half their size."""
    rows = profiles.join(wanted, "set_id").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
    rows = stages.side(rows.select("set_id", "row.*"), "asked")
    same = documents["doc_id"].eqNullSafe(rows["doc_id"]) & (documents["text_key"] == rows["text_key"])
    return documents.join(rows, same).select("set_id", "text").dropDuplicates(["set_id"])


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose shingle sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in chunks(whole, "text_a")):
            others = (own for part in chunks(batch, "text_b") for own in shingle_sets(part.column("text_b"), words))
            similar = [_are_similar(one, two, percent) for one, two in zip(shingle_sets(batch.column("text_a"), words), others)]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    first, second = (texts.select(F.col("set_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _first_pairs(buckets: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Every set (b) with the first (a) of each of its buckets, if their sizes allow
    them to be similar."""
    pairs = buckets.filter("pivot <> set_id").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
    first, second = (sizes.select(F.col("set_id").alias(x), F.col("n_shingles").alias(f"size_{x}")) for x in "ab")
    pairs = pairs.join(first, "a").join(second, "b").filter(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    return pairs.select("a", "b")


def _blocks(size: str, shingles: str) -> Column:
    return F.ceil(F.greatest(F.col(size) / BLOCK, F.col(shingles) / BLOCK_SHINGLES)).cast("int")


def _members(buckets: DataFrame, labels: DataFrame, sizes: DataFrame, stages: Stages) -> DataFrame:
    """The sets of all buckets that hold several components, dealt into groups to search.

    Sets that meet, directly or through others, are mostly few: they form one group,
    so each set travels once. Where many hang together, every bucket is a group of its own,
    and a large one is searched block by block, each pair of blocks in its own group.
    """
    named = buckets.join(labels, buckets["set_id"] == labels["node"], "left").join(sizes, "set_id")
    named = named.select("key", "set_id", F.coalesce("label", "set_id").alias("label"), "n_shingles")
    mixed = (
        named.groupBy("key")
        .agg(
            F.min("label").alias("low"), F.max("label").alias("high"), F.min("set_id").alias("first"),
            F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"), F.bit_xor("set_id").alias("members"),
        )
        .filter("low <> high and size > 2")  # two sets have been compared
        .groupBy("members", "size", "shingles")
        .agg(F.min(F.struct("key", "first")).alias("bucket"))  # the same sets often share many shingles
        .select("bucket.*", _blocks("size", "shingles").alias("blocks"))
    )
    named = stages.keep(named.join(mixed, "key"), "mixed")
    many = named.withColumn("block", F.pmod(F.hash("set_id"), "blocks"))
    many = many.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    many = many.select("key", "set_id", "label", "n_shingles", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return _grouped(many, named.select(F.col("first").alias("a"), F.col("set_id").alias("b")), stages, "meeting")


def _grouped(groups: DataFrame, links: DataFrame, stages: Stages, name: str) -> DataFrame:
    """The sets of ``groups`` that ``links`` reach, in one group for all that hang together
    by them. Sets of which too many do stay in the groups they have."""
    meeting = connected_components(links, stages).toDF("set_id", "meeting").distinct()
    meeting = groups.select("set_id", "label", "n_shingles").distinct().join(meeting, "set_id")
    few = meeting.groupBy("meeting").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"))
    meeting = stages.keep(meeting.join(few.select("meeting", (_blocks("size", "shingles") == 1).alias("few")), "meeting"), name)
    many, whole = groups.join(meeting.filter("not few").select("set_id"), "set_id").select(groups.columns), F.lit(0)
    few = meeting.filter("few").select(F.col("meeting").alias("key"), "set_id", "label", "n_shingles", whole.alias("block"), whole.alias("i"), whole.alias("j"))
    return few.unionAll(many)


def jaccard_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, text_key (a
    hash of the text), n_shingles, component_id, group_id (equal for all rows of a
    component, also where doc_ids repeat; null without words).

    Two documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more. component_id is the smallest doc_id
    that links lead to. A text with fewer words is one shingle. Without words
    (null, empty, only white space) a document links with nothing and keeps its
    own doc_id. Repeated rows stay, each with the same result. A null doc_id is
    never the smallest. Other columns are ignored.
    """
    spark = documents.sparkSession
    stages = Stages(spark, "jaccard")
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    schema = "doc_id long, text_key long, n_shingles long, set_id long, vector binary, block int, counts binary"
    profiles = stages.keep(documents.mapInArrow(_profiles(words), schema), "profiles")
    commonness = spark.sparkContext.broadcast(_commonness(profiles))
    rows = profiles.filter("block is null").select("doc_id", "text_key", "n_shingles", "set_id")
    keys = documents.mapInArrow(_keys(words, percent, commonness), "key long, size long, set_id long")
    buckets = keys.repartition("key").sortWithinPartitions("key", "size", "set_id")
    buckets = stages.keep(buckets.mapInArrow(_shared(percent), "key long, set_id long, pivot long"), "buckets")

    sizes = buckets.select("set_id").distinct().join(rows, "set_id").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"))
    sizes = stages.keep(sizes, "sizes")
    vectors = profiles.filter("vector is not null").select("set_id", "vector").join(sizes.select("set_id"), "set_id", "left_semi")
    vectors = stages.keep(vectors.dropDuplicates(["set_id"]), "vectors")
    starts = stages.keep(_can_be_similar(_first_pairs(buckets, sizes, percent), vectors, percent), "first-pairs")
    texts = _texts_of(starts.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), documents, rows, stages)
    links = stages.keep(_verified(starts, texts, words, percent), "first-links")
    labels = connected_components(links, stages)
    open_sets = stages.keep(_members(buckets, labels, sizes, stages), "open-sets")
    possible = stages.keep(_searched(open_sets, vectors, _links(possible_links, "vector", unpacked_vectors, percent)), "possible")
    near_sets = stages.keep(_grouped(open_sets, possible, stages, "near"), "near-sets")
    texts = _texts_of(near_sets.select("set_id").distinct(), documents, rows, stages)
    verified = _searched(near_sets, texts, _links(joining_links, "text", lambda column: shingle_sets(column, words), percent))
    links = stages.keep(links.unionAll(verified), "links")
    labels = connected_components(links, stages)

    # the smallest doc_id of each component, worked out on distinct sets: copies join only at the end
    named = rows.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    named = named.join(labels, named["set_id"] == labels["node"], "left").select("set_id", "least", F.coalesce("label", "set_id").alias("group_id"))
    named = named.join(named.groupBy("group_id").agg(F.min("least").alias("component_id")), "group_id")
    found = rows.join(stages.keep(named.select("set_id", "group_id", "component_id"), "groups"), "set_id", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    stages.drop("buckets", "sizes", "first-pairs", "mixed", "meeting", "open-sets", "links", "vectors", "possible", "near", "near-sets")
    return found.select("doc_id", "text_key", "n_shingles", own.alias("component_id"), "group_id")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-copy group of every document: three-word shingles, 90 percent."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return jaccard_groups(documents, words=3, percent=90).select("doc_id", "n_shingles", "component_id")
