"""Fingerprints of texts that survive edits around them.

Common words ("the", "de", "und") are anchors: the two content words that follow one
make a signature. Menus, captions and tables hold few anchors, so the signatures
describe the running text. Line starts are anchors too, which gives lists and texts in other
languages some. A fingerprint is the sorted set of a text's signatures, and two
texts are as alike as the Jaccard similarity of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbscope.llm.texts import U, chunks, mix, stretch_hashes, text_bytes, word_bounds

#: Words that are frequent in any text of their language: English, German, French, Spanish.
COMMON = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "als auf das dem den der des die ein eine er für im in ist mit nicht sich und von zu "
    "au avec ce dans de des du en est et il la le les ou par pas pour que qui sur un une "
    "al como con de del el en es la las lo los no para por que se su un una y"
).split()
CHAIN = 2

# All but letters and digits part words. Bytes of other alphabets count as letters.
APART = np.ones(256, bool)
APART[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def _hashes_of(words: Sequence[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words, pa.string()))
    return np.unique(stretch_hashes(data, offsets[:-1], offsets[1:]))


def spot_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted signatures (32 bits each) of every text; none for a null text or one
    without words. A chain that the text's end cuts short counts as it is. In a text of
    nothing but common words, these are the content."""
    data, offsets = text_bytes(column)
    starts, ends = word_bounds(data, offsets, APART)
    if not len(starts):
        return [np.zeros(0, np.uint32)] * len(column)
    hashes = stretch_hashes(data, starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    common = np.isin(hashes, _hashes_of(COMMON))
    common &= np.bincount(text[~common], minlength=len(column))[text] > 0
    line = np.cumsum(data == 10)[starts] + text
    anchor = common | np.concatenate([[True], line[1:] != line[:-1]])
    content = np.flatnonzero(~common)
    # a line's first word begins its own chain, a common word the chain after it
    at = np.searchsorted(content, np.flatnonzero(anchor))
    owner = text[anchor]
    chains = np.zeros(len(at), U)
    for k in range(CHAIN):
        word = content[np.minimum(at + k, len(content) - 1)]
        inside = (at + k < len(content)) & (text[word] == owner)
        if not k:
            found = inside
        chains = mix(chains * U(3) + np.where(inside, hashes[word], U(k)))
    keys = np.unique((owner[found].astype(U) << U(32)) | (chains[found] >> U(32)))
    return np.split((keys & U(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(keys, np.arange(1, len(column)).astype(U) << U(32)))


def written(spots: np.ndarray) -> str:
    """A set of signatures as text: eight hexadecimal digits for each, in order."""
    return spots.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The Jaccard similarity of two sets of signatures; 1 if both are empty."""
    if not len(a) and not len(b):
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True)) if len(a) and len(b) else 0
    return common / (len(a) + len(b) - common)


def compare_texts(table: DataFrame, text: str, others: Sequence[str]) -> DataFrame:
    """``table`` without its columns ``text`` and ``others``, but with the fingerprint of
    each of them in ``<name>_fingerprint`` and with ``<name>_likeness``, by which each of the
    others is like ``text`` (0 to 1). Equal texts are fully alike. Other columns stay."""
    kept = [f for f in table.schema if f.name not in (text, *others)]
    names = [*(f.name for f in kept), f"{text}_fingerprint"]
    names += [f"{name}_{what}" for name in others for what in ("fingerprint", "likeness")]
    kinds = [*(f.dataType.simpleString() for f in kept), "string", *["string", "double"] * len(others)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in chunks(whole, text)):
            own, out = spot_sets(batch.column(text)), [batch.column(f.name) for f in kept]
            out.append(pa.array(map(written, own), pa.string()))
            for name in others:
                spots = [s for part in chunks(batch, name) for s in spot_sets(part.column(name))]
                out += [pa.array(map(written, spots), pa.string()), pa.array(map(likeness, own, spots), pa.float64())]
            yield pa.RecordBatch.from_arrays(out, names)

    return table.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))
