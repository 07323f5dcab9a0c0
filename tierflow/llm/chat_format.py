"""Conversations as training texts, with the place of every turn found from a template's output alone.

A template is any function from turns to a text. It is called for successive prefixes of a conversation, and
what one more turn adds to the output is that turn's span; what changes with the turn's text, and nothing else, is
the text. A template that changes what it wrote for earlier turns is detected: its outputs do not continue each other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[Sequence[Turn]], str]

_PROBE = "\ue000\ue001\ue000"
_CHARS_AT_ONCE = 1 << 22
# The first character of each control string, where the rest follows it, however many backslashes lie between.
_HEADS = r"<(?=\\*(?:/?s>|\|))|\[(?=\\*/?INST\])|\|(?=\\*>)"
_ESCAPE, _RESTORE = re.compile(f"({_HEADS})"), re.compile(r"(<|\[|\|)\\(?:(?<=<\\)(?=\\*(?:/?s>|\|))|(?<=\[\\)(?=\\*/?INST\])|(?<=\|\\)(?=\\*>))")
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with one more backslash inside each control string, so that none is left as it was."""
    return _ESCAPE.sub(r"\1\\", text)


def restore(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _RESTORE.sub(r"\1", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The template used unless another is given: ``<s>``, then ``<|role|>``, the text and ``</s>`` for each turn."""
    return "<s>" + "".join([f"<|{escape(role)}|>\n{escape(text)}</s>\n" for role, text in turns])


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` was given."""
    return [(restore(role), restore(text)) for role, text in _TURN.findall(formatted, len("<s>"))]


@dataclass
class Located:
    """A formatted conversation. Places are ``start, end, text_start, text_end`` of each turn, in characters."""

    formatted: str
    places: list[tuple[int, int, int, int]] = field(default_factory=list)
    rewritten_at: int | None = None  # the first turn that changed the output for earlier ones


def locate_turns(turns: Sequence[Turn], template: Template = marked_turns, reach: int = 16) -> Located:
    """Format ``turns`` and find each of them in the output.

    A prefix is rendered from its last ``reach`` turns, which keeps the work in proportion to a conversation's
    length. The whole conversation is rendered once more at the end; if the pieces do not make it up, the
    template looks further back, and whole prefixes are compared instead.
    """
    whole = template(turns)
    at, places, held, before = len(template([])), [], None, ""
    pieces = [template([])]
    for k, (role, _) in enumerate(turns):
        first = max(0, k - reach)
        if held != first:
            before = template(turns[first:k])
        after = template(turns[first : k + 1])
        probe = template([*turns[first:k], (role, _PROBE)])
        if not after.startswith(before):
            return Located(whole, rewritten_at=k) if first == 0 else locate_turns(turns, template, len(turns))
        text_start = probe.find(_PROBE, len(before))
        text_end = len(after) - (len(probe) - text_start - len(_PROBE))
        if text_start < 0 or text_end < text_start:
            raise ValueError("the template leaves out the text of a turn")
        shift = at - len(before)
        places.append((at, len(after) + shift, text_start + shift, text_end + shift))
        pieces.append(after[len(before) :])
        at += len(after) - len(before)
        held, before = first, after
    if "".join(pieces) != whole:
        if reach < len(turns):
            return locate_turns(turns, template, len(turns))
        raise ValueError("the template gives different outputs for the same turns")
    return Located(whole, places)


def format_conversations(
    df: DataFrame,
    template: Template = marked_turns,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned: str = "assistant",
) -> DataFrame:
    """One row for each conversation: its formatted text, where its turns lie, and which parts a model learns.

    Turns follow ``turn_col``; rows of the same turn, repeated ones included, all stay, ordered by role and text, NULLs
    first. A NULL role or text is empty. Rows without a conversation's id belong to none and are left out.
    Columns: ``id_col``; ``formatted``; ``turns``, with ``start``, ``end``, ``text_start`` and ``text_end`` in
    characters; ``loss``, with ``start`` and ``end`` of the text of each turn of role ``learned``; and ``rewritten_at``,
    the first turn (from 0) that made the template change what it had written before, else NULL. Then
    ``turns`` and ``loss`` are NULL, since no part of the output belongs to one turn. A
    conversation's text is one value and must fit into a task's memory; its turns arrive sorted, one after another.
    """
    own = df.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.col(role_col).isNotNull().alias("named"), F.col(text_col).alias("text"))
    order = ["id", "turn", "named", "role", "text"]
    dealt = own.where("id is not null").repartition("id").sortWithinPartitions(*order).select("id", "role", F.coalesce("text", F.lit("")).alias("text"))
    span = "start: long, end: long"
    kinds = [f"array<struct<{span}, text_start: long, text_end: long>>", f"array<struct<{span}>>"]
    schema = f"{id_col} {dict(df.dtypes)[id_col]}, formatted string, turns {kinds[0]}, loss {kinds[1]}, rewritten_at int"
    place = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "end", "text_start", "text_end")]))
    part = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def written() -> pa.RecordBatch:
            ids, texts, places, loss, changed = zip(*held)
            columns = [pa.array(ids), pa.array(texts, pa.string()), pa.array(places, place), pa.array(loss, part), pa.array(changed, pa.int32())]
            return pa.RecordBatch.from_arrays(columns, [id_col, "formatted", "turns", "loss", "rewritten_at"])

        for number, own_rows in groupby(rows(batches), lambda row: row[0]):
            turns = [(role, text) for _, role, text in own_rows]
            found = locate_turns(turns, template)
            places = loss = None
            if found.rewritten_at is None:
                places = [dict(zip(("start", "end", "text_start", "text_end"), p)) for p in found.places]
                loss = [{"start": p[2], "end": p[3]} for p, (role, _) in zip(found.places, turns) if role == learned]
            held.append((number, found.formatted, places, loss, found.rewritten_at))
            size += len(found.formatted)
            if size >= _CHARS_AT_ONCE:
                yield written()
                held, size = [], 0
        if held:
            yield written()

    return dealt.mapInArrow(read, schema)
