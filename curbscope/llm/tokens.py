"""Token ids of whole texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re
import sys
from array import array

import tiktoken

from curbscope.llm.texts import once

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of text whose ids a process remembers. Frequent ones come early; more would
#: mostly be rare words that hardly return.
REMEMBERED = 250_000


class Tokenizer:
    """Encodes texts to little-endian 16-bit ids. A string that the vocabulary
    lists as an added token has that token's id, and the text on either side of it
    is encoded on its own.

    A single space between two other characters always starts a new piece of
    the split pattern, so what stands between such spaces is encoded on its own
    and remembered: most of a corpus repeats earlier pieces.
    """

    def __init__(self, path: str, added: dict[str, int]):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.added = {token: self._packed([i]) for token, i in added.items()}
        self.cuts = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})")

    @staticmethod
    def _packed(tokens: list[int]) -> bytes:
        ids = array("H", tokens)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def _whole(self, text: str) -> bytes:
        return self._packed(self.encoding.encode_ordinary(text))

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return b"".join(self.added.get(part) or self._ordinary(part) for part in self.cuts.split(text))
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        known = self.known
        first, *rest = text.split(" ")
        if not rest or not first or first[-1].isspace():
            return self._whole(text)
        out = [self._whole(first)]
        for piece in rest:
            ids = known.get(piece)
            if ids is None:
                if not piece or piece[0].isspace() or piece[-1].isspace():
                    return self._whole(text)
                ids = self._whole(" " + piece)
                if len(known) < REMEMBERED:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)


def tokenizer(folder: str | None = None) -> Tokenizer:
    """The vocabulary byte_bpe_50k of ``folder`` (default: TOKENIZER_DIR), read
    once in each process: ranks from the .tiktoken file, added tokens from the .json file."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")

    def read() -> Tokenizer:
        with open(f"{path}.json", encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        return Tokenizer(f"{path}.tiktoken", added)

    return once(("tokenizer", path), read)
