"""Word pairs and longer phrases that occur together more often than their parts explain.

Phrases are counted with weighted acyclic automata. Each task sorts the runs of up to
five words that it reads and builds an automaton from them, whose arcs carry how many
runs pass. The automata are cut by their first two words into ranges; those of a range
are united, with the weights of equal paths summed, and what stays rare is pruned. To
score a phrase, its parts are looked up by composing them with the automaton of their range.

Only pairs of neighbours that are frequent themselves can be part of a frequent phrase,
and only frequent words of such a pair. So words are counted first, then pairs of
frequent words, and automata hold nothing but runs of frequent pairs. Tasks know both by
bitmaps of a fixed size: these miss none and let few others through, so their
size changes the work, never the result.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbscope.llm.stages import Stages
from curbscope.llm.texts import IS_SPACE, U, chunks, mix, stretch_hashes, text_bytes, word_bounds

LONGEST, LEAST, TOP = 5, 100, 2000
#: Bits of the bitmaps of frequent words and pairs.
BITMAP = 1 << 25
#: Words that a task counts at once, and words of text for each range of automata.
AT_ONCE, PER_RANGE = 1 << 19, 1 << 20

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True


def changed(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before; the first does."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


def slim(values: np.ndarray) -> np.ndarray:
    """The same numbers (none negative) in the narrowest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class CountAutomaton:
    """Sequences of labels and how often they were seen.

    ``arcs[d]`` are the arcs from depth d to d + 1, by state and label: (state they leave,
    label, weight). Each leads to the state of its own number at the next depth. Its
    weight is the number of sequences that begin with its path.
    """

    def __init__(self, arcs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.arcs = arcs

    @classmethod
    def of_sorted(cls, columns: list[np.ndarray], counts: np.ndarray) -> CountAutomaton:
        """From sorted rows of labels; 0 stands after the end of a shorter one. A row adds
        only the arcs after what it shares with the row before."""
        arcs, new, state = [], np.zeros(len(counts), bool), np.zeros(len(counts), np.int64)
        for column in columns:
            new = new | changed(column)
            starts = np.flatnonzero(new)
            weights = np.add.reduceat(counts, starts) if len(starts) else counts
            is_arc = column[starts] != 0
            starts = starts[is_arc]
            arcs.append((state[starts], column[starts], weights[is_arc]))
            opened = np.zeros(len(counts), np.int64)
            opened[starts] = 1
            state = np.cumsum(opened) - 1
        return cls(arcs)

    @classmethod
    def union(cls, parts: list[CountAutomaton]) -> CountAutomaton:
        """All sequences of several automata, with the weights of equal ones summed."""
        arcs, states = [], [np.zeros(1, np.int64)] * len(parts)
        for depth in range(max(len(p.arcs) for p in parts)):
            level = [p.arcs[depth] for p in parts]
            state = np.concatenate([own[a[0]] for own, a in zip(states, level)])
            label, weight = (np.concatenate([a[i] for a in level]) for i in (1, 2))
            order = np.lexsort((label, state))
            new = changed(state[order], label[order])
            starts, names = order[new], np.empty(len(order), np.int64)
            names[order] = np.cumsum(new) - 1
            sums = np.add.reduceat(weight[order], np.flatnonzero(new)) if len(order) else weight
            arcs.append((state[starts], label[starts], sums))
            states = np.split(names, np.cumsum([len(a[0]) for a in level])[:-1])
        return cls(arcs)

    def pruned(self, least: int) -> CountAutomaton:
        """Without the paths that were seen less than ``least`` times."""
        arcs, names = [], np.zeros(1, np.int64)
        for state, label, weight in self.arcs:
            keep = weight >= least  # no path is seen more often than its beginning
            arcs.append((names[state[keep]], label[keep], weight[keep]))
            names = np.cumsum(keep) - 1
        return CountAutomaton(arcs)

    def paths(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Labels and weights along every path of ``depth`` arcs, a row for each path."""
        at, labels, weights = np.arange(len(self.arcs[depth - 1][0])), [], []
        for state, label, weight in reversed(self.arcs[:depth]):
            labels.append(label[at])
            weights.append(weight[at])
            at = state[at]
        return np.stack(labels[::-1], 1), np.stack(weights[::-1], 1)

    def compose(self, sequences: list[list[int]]) -> list[int]:
        """How often each sequence was seen, at the beginning of others included."""
        steps = [{(s, x): i for i, (s, x) in enumerate(zip(a[0].tolist(), a[1].tolist()))} for a in self.arcs]
        out = []
        for sequence in sequences:
            state = 0
            for step, label in zip(steps, sequence):
                state = step.get((state, label))
                if state is None:
                    break
            out.append(0 if state is None else int(self.arcs[len(sequence) - 1][2][state]))
        return out

    def dump(self) -> bytes:
        labels = np.unique(np.concatenate([a[1] for a in self.arcs]))
        plain = pickle.dumps((labels, [(slim(s), slim(np.searchsorted(labels, x)), slim(w)) for s, x, w in self.arcs]))
        return len(plain).to_bytes(8) + pa.compress(plain, "zstd", asbytes=True)

    @classmethod
    def load(cls, dumped: bytes) -> CountAutomaton:
        labels, arcs = pickle.loads(pa.decompress(dumped[8:], int.from_bytes(dumped[:8]), "zstd"))
        return cls([(s.astype(np.int64), labels[x], w.astype(np.int64)) for s, x, w in arcs])


def sorted_runs(columns: list[np.ndarray]) -> np.ndarray:
    """The order of rows by all columns. Small numbers share a sort key."""
    keys, free = [], 0
    for column in columns:
        bits = int(column.max(initial=0)).bit_length()
        if not keys or free < bits:
            keys.append(np.zeros(len(column), U))
            free = 64
        keys[-1] = keys[-1] << U(bits) | column.astype(U)
        free -= bits
    return np.lexsort(keys[::-1])


def pair_labels(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * U(3) + second)


def range_of(first: np.ndarray, second: np.ndarray, ranges: int) -> np.ndarray:
    """The range that paths beginning with these two labels belong to."""
    return ((pair_labels(first, second) >> U(32)) * U(ranges) >> U(32)).astype(np.int64)


def is_set(bitmap: np.ndarray, labels: np.ndarray) -> np.ndarray:
    slot = (labels % U(BITMAP)).astype(np.int32)
    return bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1


def _labelled(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch: text bytes, starts, ends, labels (hashes of language
    and word, never 0) and the number of the piece that each stands in."""
    data, offsets = text_bytes(batch.column("text"))
    starts, ends = word_bounds(data, offsets, IS_SPACE | ENDS_PIECE)
    if not len(starts):
        return data, starts, ends, np.zeros(0, U), starts
    languages = batch.column("lang").dictionary_encode()
    names = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in languages.dictionary.to_pylist()]
    text = np.searchsorted(offsets, starts, "right") - 1
    language = np.array(names, U)[languages.indices.to_numpy()][text]
    labels = np.maximum(mix(stretch_hashes(data, starts, ends) ^ language), U(1))
    return data, starts, ends, labels, np.cumsum(ENDS_PIECE[data])[starts] + text


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each label occurs in the task's texts; and, in rows without a
    label, how many words each language has."""
    waiting: list[np.ndarray] = []

    def rows(languages: list, labels: np.ndarray | None, counts: np.ndarray) -> pa.RecordBatch:
        labels = pa.nulls(len(counts), pa.int64()) if labels is None else pa.array(labels.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), labels, pa.array(counts.astype(np.int64))], ["lang", "label", "n"])

    def counted() -> pa.RecordBatch:
        labels, counts = np.unique(np.concatenate([*waiting, np.zeros(0, U)]), return_counts=True)
        waiting.clear()
        return rows([None] * len(labels), labels, counts)

    for batch in (part for whole in batches for part in chunks(whole)):
        _, starts, _, labels, _ = _labelled(batch)
        waiting.append(labels)
        languages = batch.column("lang").dictionary_encode()
        text = np.searchsorted(text_bytes(batch.column("text"))[1], starts, "right") - 1
        yield rows(languages.dictionary.to_pylist(), None, np.bincount(languages.indices.to_numpy()[text], minlength=len(languages.dictionary)))
        if sum(map(len, waiting)) >= AT_ONCE:
            yield counted()
    yield counted()


def _neighbours(labels: np.ndarray, piece: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of frequent words that follow each other within a piece: where the first one stands, and the pair's label."""
    kept = is_set(words, labels)
    at = np.flatnonzero(kept[:-1] & kept[1:] & (piece[1:] == piece[:-1]))
    return at, pair_labels(labels[at], labels[at + 1])


def _pair_counts(frequent_words):
    """How often each pair of frequent words occurs in the task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, waiting = frequent_words.value.ravel(), [np.zeros(0, U)]

        def counted() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(waiting), return_counts=True)
            del waiting[1:]
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts.astype(np.int64))], ["label", "n"])

        for batch in (part for whole in batches for part in chunks(whole)):
            *_, labels, piece = _labelled(batch)
            waiting.append(_neighbours(labels, piece, words)[1])
            if sum(map(len, waiting)) >= AT_ONCE:
                yield counted()
        yield counted()

    return run


def _automata(frequent_words, frequent_pairs, ranges: int, longest: int):
    """Automata of the task's runs of frequent pairs, cut by range; and, in rows
    without an automaton, the words behind new labels, dealt to all ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_set, pairs_set, known = frequent_words.value.ravel(), frequent_pairs.value.ravel(), np.zeros(0, U)
        waiting: list[list[np.ndarray]] = []

        def rows(ranges=(), automata=(), labels=(), languages=(), words=()) -> pa.RecordBatch:
            n = len(ranges)
            columns = ((ranges, pa.int32()), (automata, pa.binary()), (labels, pa.int64()), (languages, pa.string()), (words, pa.string()))
            return pa.RecordBatch.from_arrays([pa.array(x if len(x) else [None] * n, t) for x, t in columns], ["range", "automaton", "label", "lang", "word"])

        def built() -> pa.RecordBatch:
            labels, goes_on = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            start = np.flatnonzero(goes_on)
            at = range_of(labels[start], labels[start + 1], ranges)
            places = np.searchsorted(known, labels).astype(np.int32) + 1  # numbers in the order of labels, which sort faster
            columns, inside = [places[start]], np.ones(len(start), bool)
            for k in range(1, longest):
                inside = inside & goes_on[np.minimum(start + k - 1, len(labels) - 1)]
                columns.append(np.where(inside, places[np.minimum(start + k, len(labels) - 1)], 0))
            order = sorted_runs([at, *columns])
            columns, at = [c[order] for c in columns], at[order]
            new = np.flatnonzero(changed(at, *columns))
            counts = np.diff(np.append(new, len(order)))
            columns, at = [c[new] for c in columns], at[new]
            cuts, names = [*np.flatnonzero(changed(at)).tolist(), len(at)], np.append(U(0), known)
            parts = [CountAutomaton.of_sorted([names[c[a:b]] for c in columns], counts[a:b]).dump() for a, b in zip(cuts, cuts[1:])]
            return rows(at[cuts[:-1]], parts)

        for batch in (part for whole in batches for part in chunks(whole)):
            data, starts, ends, labels, piece = _labelled(batch)
            if not len(labels):
                continue
            at, pairs = _neighbours(labels, piece, words_set)
            at, goes_on, kept = at[is_set(pairs_set, pairs)], np.zeros(len(labels), bool), np.zeros(len(labels), bool)
            goes_on[at] = kept[at] = kept[at + 1] = True
            unseen, first = np.unique(labels[kept], return_index=True)
            fresh = ~np.isin(unseen, known, assume_unique=True)
            if fresh.any():
                known = np.union1d(known, unseen[fresh])
                at = np.flatnonzero(kept)[first[fresh]]
                words = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                offsets = text_bytes(batch.column("text"))[1]
                text = np.searchsorted(offsets, starts[at], "right") - 1
                yield rows((unseen[fresh] % U(ranges)).astype(np.int32), labels=unseen[fresh].view(np.int64), languages=batch.column("lang").take(pa.array(text)), words=words)
            if len(at):
                waiting.append([labels[kept], goes_on[kept]])
            if sum(len(x[0]) for x in waiting) >= AT_ONCE:
                yield built()
        if waiting:
            yield built()

    return run


def _frequent_phrases(ranges: int, least: int):
    """From automata sorted by range: the united one of each range without what is rarer
    than ``least``; and in rows of their own its phrases, with how often their beginnings
    of two words and more occur, and the ranges of their endings of two words and more.
    Rows with the words behind labels pass through."""
    numbers = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_range, parts = None, []

        def rows(n: int, automata: list | None, lists: list, a: np.ndarray | None) -> pa.RecordBatch:
            lists = [pa.array(list(x), numbers) for x in lists] or [pa.nulls(n, numbers)] * 3
            columns = [pa.array([open_range] * n, pa.int32()), pa.array(automata or [None] * n, pa.binary()), *lists]
            return whole_rows([*columns, pa.nulls(n, pa.int64()) if a is None else pa.array(a), pa.nulls(n, pa.int64()), *[pa.nulls(n, pa.string())] * 2])

        def whole_rows(columns: list[pa.Array]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(columns, ["range", "automaton", "words", "firsts", "endings", "a", "label", "lang", "word"])

        def united() -> Iterator[pa.RecordBatch]:
            whole = CountAutomaton.union(parts).pruned(least)
            yield rows(1, [whole.dump()], [], None)
            for depth in range(2, len(whole.arcs) + 1):
                labels, weights = whole.paths(depth)
                endings = [range_of(labels[:, k], labels[:, k + 1], ranges) for k in range(1, depth - 1)]
                endings = np.stack(endings, 1) if endings else np.zeros((len(labels), 0), np.int64)
                yield rows(len(labels), None, [labels.view(np.int64), weights[:, 1:-1], endings], weights[:, -1])

        for batch in batches:
            spelled = batch.filter(batch.column("label").is_valid())
            if n := len(spelled):
                empty = [pa.nulls(n, pa.binary()), *[pa.nulls(n, numbers)] * 3, pa.nulls(n, pa.int64())]
                yield whole_rows([spelled.column("range"), *empty, *(spelled.column(x) for x in ("label", "lang", "word"))])
            batch = batch.filter(batch.column("automaton").is_valid())
            for at, dumped in zip(batch.column("range").to_pylist(), batch.column("automaton")):
                if at != open_range and parts:
                    yield from united()
                    parts = []
                open_range = at
                parts.append(CountAutomaton.load(dumped.as_py()))
                if len(parts) > 16 and sum(len(p.arcs[-1][0]) for p in parts[1:]) > len(parts[0].arcs[-1][0]):
                    parts = [CountAutomaton.union(parts)]
        if parts:
            yield from united()

    return run


def _ending_counts(automata: pa.Table, wanted: pa.Table) -> pa.Table:
    """How often the ``wanted`` endings of phrases occur, by the automaton of their range."""
    counts = CountAutomaton.load(automata.column("automaton")[0].as_py()).compose(
        [[x % (1 << 64) for x in ending] for ending in wanted.column("ending").to_pylist()]
    ) if len(automata) and len(wanted) else []
    return pa.table({"words": wanted.column("words"), "cut": wanted.column("cut"), "r": pa.array(counts, pa.int64())})


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """A bit for every slot of labels, those of ``frequent`` set."""
    slot, block = F.pmod("label", F.lit(BITMAP)), 32768
    blocks = frequent.groupBy(F.floor(slot / block).alias("block")).agg(F.bitmap_construct_agg(slot % block).alias("bits"))
    out = np.zeros((BITMAP // block, block // 8), np.uint8)
    for row in blocks.collect():
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out


def find_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Every phrase of 2 to ``longest`` words that occurs ``least`` times or more in the
    texts of its language: lang, phrase, a (its occurrences), l and r (those of the two parts
    that explain it best), n (all words of the language) and score, 1000 * a * n / (l * r).

    ``documents`` needs text and lang; a null lang is ``und``, and other columns are
    ignored. Case of A to Z doesn't count. Phrases end at punctuation and line ends. A phrase
    that occurs only inside one longer phrase is left out. Repeated rows count each time.
    """
    spark = documents.sparkSession
    stages = Stages(spark, "phrases")
    documents = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = documents.mapInArrow(_word_counts, "lang string, label long, n long").groupBy("lang", "label").agg(F.sum("n").alias("f"))
    counts = stages.keep(counts, "words")
    totals = counts.filter("label is null").select("lang", F.col("f").alias("n"))
    ranges = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // PER_RANGE
    frequent = counts.filter(F.col("label").isNotNull() & (F.col("f") >= least)).select("label", "f")
    frequent_words = spark.sparkContext.broadcast(_bitmap(frequent))
    pairs = documents.mapInArrow(_pair_counts(frequent_words), "label long, n long").groupBy("label").agg(F.sum("n").alias("f"))
    frequent_pairs = spark.sparkContext.broadcast(_bitmap(pairs.filter(F.col("f") >= least)))

    found = documents.mapInArrow(_automata(frequent_words, frequent_pairs, ranges, longest), "range int, automaton binary, label long, lang string, word string")
    found = found.repartition("range").sortWithinPartitions("range")
    schema = "range int, automaton binary, words array<long>, firsts array<long>, endings array<long>, a long, label long, lang string, word string"
    united = stages.keep(found.mapInArrow(_frequent_phrases(ranges, least), schema), "united")
    words = united.filter("label is not null").groupBy("label").agg(F.first("lang").alias("lang"), F.first("word").alias("word"))
    words = words.join(frequent, "label")
    phrases = united.filter("words is not null").select("range", "words", "firsts", "endings", "a")

    wanted = phrases.select("words", F.posexplode("endings").alias("cut", "range"))
    wanted = wanted.select(F.col("range").cast("int"), "words", (F.col("cut") + 1).alias("cut"), F.expr("slice(words, cut + 2, size(words))").alias("ending"))
    automata = united.filter("automaton is not null").select("range", "automaton")
    lasts = automata.groupBy("range").cogroup(wanted.groupBy("range")).applyInArrow(_ending_counts, "words array<long>, cut int, r long")
    lasts = lasts.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("cut", "r"))).alias("lasts"))
    spelled = phrases.select("words", F.posexplode("words").alias("at", "label")).join(words, "label")
    spelled = spelled.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word", "f"))).alias("spelled"), F.first("lang").alias("lang"))
    rows = stages.keep(phrases.join(spelled, "words").join(lasts, "words", "left"), "parts")
    rows = rows.select(
        "words", "lang", "a", F.array_join("spelled.word", " ").alias("phrase"),
        F.concat(F.slice("spelled.f", 1, 1), "firsts").alias("ls"),
        F.concat(F.coalesce("lasts.r", F.array().cast("array<long>")), F.slice("spelled.f", -1, 1)).alias("rs"),
    )

    # A phrase inside a longer one that occurs as often is also inside one that is a word longer.
    inner = lambda part, k: F.when(F.element_at(part, k) == F.col("a"), F.expr(f"slice(words, {1 if k < 0 else 2}, size(words) - 1)"))
    inside = rows.filter(F.size("words") > 2).select(F.explode(F.array(inner("ls", -1), inner("rs", 1))).alias("words"))
    rows = rows.join(inside.filter("words is not null").distinct(), "words", "left_anti")

    exact = lambda x: x.cast("decimal(19,0)")

    def cut(k: Column) -> Column:
        left, right = F.element_at("ls", k), F.element_at("rs", k)
        score = F.call_function("div", 1000 * exact(F.col("a")) * exact(F.col("n")), exact(left) * exact(right))
        return F.struct(score.alias("score"), k.alias("cut"), left.alias("l"), right.alias("r"))

    rows = rows.join(totals, "lang").withColumn("worst", F.array_min(F.transform(F.sequence(F.lit(1), F.size("ls")), cut)))
    return rows.select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


def top_phrases(documents: DataFrame, top: int = TOP, **limits: int) -> DataFrame:
    """The ``top`` phrases of each language by score, then by occurrences and by
    spelling: lang, rank from 1, and the columns of ``find_phrases``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = find_phrases(documents, **limits).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language that say most more than their parts."""
    return top_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
