"""Turn chat records of many layouts into one marked-up text with a loss mask.

The nested field paths of a JSON record are hashed to a fingerprint, and the fingerprint
selects a declarative mapping to canonical (role, text) turns. Turns are then written
in one template. Control strings inside texts are escaped, so the output can be
read back exactly. Every turn is its own row: a conversation of any length streams
through a task and is never held as a whole.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates; none may appear unescaped inside a text.
CONTROL = (START, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}(\\*){re.escape(c[1:])}" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(\\*){re.escape(c[1:])}" for c in CONTROL))
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)


@dataclass(frozen=True)
class Layout:
    """How records with exactly these field paths become turns.

    ``turns`` lists (role, fields): the non-empty fields are joined by blank lines, and a
    turn without its fields' text is kept. ``items`` names a list of messages instead,
    with the keys of role and text. ``role_key`` and ``text_key`` alone describe a record
    that is one message.
    """

    name: str
    paths: tuple[str, ...]
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    items: str = ""
    role_key: str = ""
    text_key: str = ""
    roles: tuple[tuple[str, str], ...] = ()


SHARED_NAMES = (("human", "user"), ("gpt", "assistant"))
LAYOUTS = (
    Layout("prompt", ("prompt",), (("user", ("prompt",)),)),
    Layout("completion", ("completion",), (("assistant", ("completion",)),)),
    Layout("prompt_completion", ("prompt", "completion"), (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt_response", ("prompt", "response"), (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question_answer", ("question", "answer"), (("user", ("question",)), ("assistant", ("answer",)))),
    Layout("instruction", ("instruction", "output"), (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction_input", ("instruction", "input", "output"),
           (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("messages", ("messages[].role", "messages[].content"), items="messages", role_key="role",
           text_key="content"),
    Layout("conversations", ("conversations[].from", "conversations[].value"), items="conversations",
           role_key="from", text_key="value", roles=SHARED_NAMES),
    Layout("message", ("role", "text"), role_key="role", text_key="text"),
)


def field_paths(value, prefix: str = "") -> set[str]:
    """Every path to a value that is not an object or a list, with ``[]`` for list items."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{prefix}.{k}" if prefix else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, prefix + "[]")}
    return {prefix}


def fingerprint(paths) -> str:
    return hashlib.sha1("\n".join(sorted(paths)).encode()).hexdigest()


def to_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """The (role, text) turns of a record; null roles and texts become empty."""
    if layout.turns:
        return [(role, "\n\n".join(t for f in fields if (t := str(record[f] or "")))) for role, fields in layout.turns]
    names = dict(layout.roles)
    items = record[layout.items] if layout.items else [record]
    return [(names.get(m[layout.role_key], m[layout.role_key] or ""), str(m[layout.text_key] or "")) for m in items]


def escape(text: str) -> str:
    """Put one more backslash after the first character of every control string."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def format_turn(role: str, text: str) -> str:
    return f"{START}{escape(role).replace('\n', ' ')}\n{escape(text)}{END}\n"


def parse_turns(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn; start and end bound the escaped text."""
    for m in _TURN.finditer(formatted):
        yield unescape(m[1]), unescape(m[2]), m.start(2), m.end(2)


def format_chats(records: DataFrame, id_col: str = "conv_id", order_col: str = "turn", record_col: str = "record",
                 layouts: tuple[Layout, ...] = LAYOUTS, train_on: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format JSON chat records; a conversation's text is its rows joined in order.

    Returns (id, order, position, formatted, loss_start, loss_end, layout), one row per turn.
    ``position`` counts the turns of one record; the loss mask is the span of the escaped
    text for roles in ``train_on`` and null elsewhere. A record that is no JSON object,
    or whose fingerprint no layout has, gives one row with null text and layout, so
    nothing vanishes silently. Repeated rows are all kept; other columns are ignored.
    """
    by_print = {fingerprint(layout.paths): layout for layout in layouts}

    def rows_of(record: str | None):
        try:
            value = json.loads(record or "null")
        except ValueError:
            value = None
        layout = by_print.get(fingerprint(field_paths(value))) if isinstance(value, dict) else None
        if layout is None:
            yield 0, None, None, None, None
            return
        for i, (role, text) in enumerate(to_turns(value, layout)):
            out = format_turn(role, text)
            start, end = out.index("\n") + 1, len(out) - len(END) - 1
            masked = role in train_on
            yield i, out, start if masked else None, end if masked else None, layout.name

    @F.udf("array<struct<position:int,formatted:string,loss_start:int,loss_end:int,layout:string>>", useArrow=True)
    def convert(record):
        return [dict(zip(("position", "formatted", "loss_start", "loss_end", "layout"), r)) for r in rows_of(record)]

    return (records.select(F.col(id_col).alias(id_col), F.col(order_col).alias(order_col),
                           F.explode(convert(F.col(record_col))).alias("t"))
            .select(id_col, order_col, "t.*"))


DIGESTS = ("id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


class _Digest:
    """Running totals of one conversation as its turns are read back."""

    def __init__(self, key):
        self.key, self.turns, self.loss = key, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, formatted: str, masked: bool) -> None:
        self.chars += len(formatted)
        for role, text, _, _ in parse_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
            if masked:
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self):
        return (self.key, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def _digest_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.split()[0] for f in DIGESTS.split(", ")]
    current = None
    for batch in batches:
        done = []
        for key, formatted, masked in zip(batch["id"], batch["formatted"], batch["masked"]):
            if current is None or key != current.key:
                if current is not None:
                    done.append(current.row())
                current = _Digest(key)
            if formatted is not None:
                current.add(formatted, masked)
        yield pd.DataFrame(done, columns=columns)
    if current is not None:
        yield pd.DataFrame([current.row()], columns=columns)


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """Read formatted chats back: per conversation its turns, loss text and length.

    ``turns_sha256`` hashes role, newline, text, newline per turn, ``loss_sha256`` all text
    under the mask with nothing between. Turns with equal order are taken in the order
    of their text. Conversations stream in sorted order, so memory stays flat.
    """
    kind = dict(formatted.dtypes)[id_col]
    rows = (formatted.select(F.col(id_col).cast("string").alias("id"), F.col(order_col).alias("ord"), "position",
                             "formatted", F.col("loss_start").isNotNull().alias("masked"))
            .repartition("id").sortWithinPartitions("id", "ord", "position", "formatted")
            .select("id", "formatted", "masked"))
    return (rows.mapInPandas(_digest_sorted, DIGESTS)
            .select(F.col("id").cast(kind).alias(id_col), *[f.split()[0] for f in DIGESTS.split(", ")[1:]]))
