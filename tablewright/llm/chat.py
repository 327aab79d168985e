"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, only the reply itself is trained on. A conversation that ends with
another role's turn gets one more example without a target, so no turn is lost.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Marks of this template and of other common ones: an opening bracket and what follows it.
_MARK = r"(?=\||/?s>|/?SYS>>|<SYS>>|</SYS>>|/?INST\])"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _MARK)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _MARK)
_PART = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
BATCH_CHARS = 8_000_000


def escape(text: str) -> str:
    """Put a backslash after the bracket of anything that reads like a control string."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE.sub(r"\1\2", text)


def turn_head(role: str) -> str:
    return f"{TURN}{escape(role)}{TEXT}"


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """Expand conversations into examples: (``conv_id``, ``example``, ``context``, ``target``).

    ``example`` counts from 0 in each conversation. ``context`` has all earlier
    turns and the head of the reply, ``target`` the escaped reply, the only
    trained text. An example without a target (null) closes conversations that
    don't end with a reply. Turns come in order of their number, ties by role
    and text, nulls first; repeated rows are turns of their own; null roles and
    texts count as empty. Rows of a null conversation id form one conversation.

    Conversations stream through sorted partitions, so a task holds one
    conversation's text and a batch of examples, not a partition. The output
    grows with the square of a conversation's turns, as the method asks.
    """
    conv_type = turns.schema[conv_col].dataType.simpleString()
    rows = turns.select(turns[conv_col].alias("conv"), turns[turn_col].alias("turn"), F.coalesce(turns[role_col], F.lit("")).alias("role"), F.coalesce(turns[text_col], F.lit("")).alias("text"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        chars, conv, context, example, closed = 0, None, [], 0, True
        conv_arrow = pa.int64()

        def unanswered() -> int:
            whole = "".join(context)
            out.append((conv, example, whole, None))
            return len(whole)

        def written() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (conv_arrow, pa.int64(), pa.string(), pa.string()), strict=True)], [conv_col, "example", "context", "target"])

        for batch in batches:
            conv_arrow = batch.schema.field("conv").type
            for own, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "role", "text")), strict=True):
                if own != conv or not context:
                    if not closed:
                        chars += unanswered()
                    conv, context, example = own, [], 0
                head, body = turn_head(role), escape(text)
                closed = role == trained_role
                if closed:
                    context = ["".join(context)]
                    out.append((conv, example, context[0] + head, body))
                    example += 1
                    chars += len(context[0]) + len(body)
                context += [head, body, END]
                if chars > BATCH_CHARS:
                    yield written()
                    chars = 0
        if not closed:
            unanswered()
        if out:
            yield written()

    return (rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text")
            .mapInArrow(expand, f"`{conv_col}` {conv_type}, example long, context string, target string"))


def read_turns(context: str, target: str | None) -> list[tuple[str, str]]:
    """The (role, text) turns of an example, as they were before formatting."""
    whole = context + (target + END if target is not None else "")
    return [(unescape(role), unescape(text)) for role, text in _PART.findall(whole)]


def conversation_digests(examples: DataFrame, conv_col: str = "conv_id", arranged: bool = False) -> DataFrame:
    """Read formatted conversations back: turns, their digest, the trained text's length and digest, and all characters.

    One row per conversation. ``turns_sha256`` covers role, line break, text and
    line break of every turn; ``loss_sha256`` all trained texts, one after the other.
    With ``arranged``, examples are read where they lie: each conversation's must
    stand together and in order, as :func:`format_conversations` leaves them.
    """
    conv_type = examples.schema[conv_col].dataType.simpleString()
    names = [conv_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, last, loss, loss_chars, chars = None, None, hashlib.sha256(), 0, 0

        def row(conv_arrow: pa.DataType) -> pa.RecordBatch:
            turns = read_turns(*last)
            whole = hashlib.sha256()
            for role, text in turns:
                whole.update(f"{role}\n{text}\n".encode())
            values = (conv, len(turns), whole.hexdigest(), loss_chars, loss.hexdigest(), chars)
            types = (conv_arrow, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            conv_arrow = batch.schema.field(conv_col).type
            done = []
            for own, context, target in zip(batch[conv_col].to_pylist(), batch["context"], batch["target"], strict=True):
                if last is not None and own != conv:
                    done.append(row(conv_arrow))
                    loss, loss_chars, chars = hashlib.sha256(), 0, 0
                conv, last = own, (context.as_py(), target.as_py())
                chars += len(last[0]) + len(last[1] or "")
                text = unescape(last[1] or "")
                loss.update(text.encode())
                loss_chars += len(text)
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if last is not None:
            yield row(conv_arrow)

    rows = examples.select(conv_col, "example", "context", "target")
    if not arranged:
        rows = rows.repartition(conv_col).sortWithinPartitions(conv_col, "example")
    return rows.mapInArrow(digest, f"`{conv_col}` {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
