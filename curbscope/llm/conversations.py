"""Conversations as training text, with the parts that a model learns to write."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscope.llm.chat_template import compile_template, unescape

TURNS = (
    "{% for m in messages %}<turn {{ m.role|escape }}>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text|escape }}{% endgeneration %}{% else %}{{ m.text|escape }}{% endif %}"
    "</turn>\n{% endfor %}"
)
TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.DOTALL)
PARTS = 256


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), PARTS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, PARTS).columns))


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """(conv_id, part, text, generated): the formatted conversations in parts that
    follow one another within a partition. ``generated`` marks text to train on.

    ``conversations`` needs conv_id, turn, role and text; more columns are ignored.
    Rows are ordered by turn, then by role and text where turns repeat. A null role
    or text is empty, and a null conv_id is a conversation like others. However long
    a conversation is, it passes as a stream.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)

        def parts() -> Iterator[tuple]:
            for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
                messages = ({"role": role, "text": text} for _, _, role, text in turns)
                for i, (text, generated) in enumerate(render(messages=messages)):
                    yield conv_id, i, text, generated

        rows = parts()
        while block := list(islice(rows, PARTS)):
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*block), kinds)], ["conv_id", "part", "text", "generated"])

    blank = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank("role"), blank("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(run, "conv_id long, part long, text string, generated boolean")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, parts in groupby(_rows(batches), key=lambda row: row[0]):
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = n_loss = n_chars = 0
        waiting = ""
        for _, _, text, generated in parts:
            n_chars += len(text)
            waiting += text
            if generated:
                plain = unescape(text)
                n_loss += len(plain)
                loss.update(plain.encode())
            while text.startswith("</turn>") and (turn := TURN.match(waiting)):
                n_turns += 1
                turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                waiting = waiting[turn.end() :]
        if waiting:
            raise ValueError(f"conversation {conv_id} ends within a turn: {waiting[:80]!r}")
        row = {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": n_loss, "loss_sha256": loss.hexdigest(), "formatted_chars": n_chars}
        yield pa.RecordBatch.from_pylist([row], pa.schema([(k, pa.string() if "sha" in k else pa.int64()) for k in row]))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """For every conversation, what reading its formatted text back gives: the
    number of turns, digests of all turns and of the text to train on, and lengths."""
    return format_conversations(conversations).mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
