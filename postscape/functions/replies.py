"""What can be read from a language model's reply, as Arrow-batched functions over reply tables."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, MapType, StringType, StructField, StructType

NAMED = ArrayType(StructType([StructField("tier", IntegerType()), StructField("slot", LongType()),
                              StructField("name", StringType())]))
# An id and a cluster name on one line, as truncated replies still have them.
LOOSE_PAIR = re.compile(r'"id"\s*:\s*(\d+)[^\n]*?"cluster"\s*:\s*"([^"]+)"')


NUMERIC = re.compile(r"\s*[+-]?[0-9]+\s*")


def refuse(constant: str):
    """NaN and the infinities are no JSON."""
    raise ValueError(constant)


def json_values(text: str, brackets: str) -> Iterator[object]:
    """The whole text as JSON, then its part between the outermost brackets; None for what is not JSON."""
    opening, closing = brackets
    for part in (text, text[text.find(opening):text.rfind(closing) + 1] if opening in text else ""):
        try:
            yield json.loads(part, parse_constant=refuse)
        except (ValueError, RecursionError):
            yield None


def whole_number(value) -> int | None:
    """A number or numeric string as a 64-bit integer."""
    try:
        number = int(value) if isinstance(value, (int, float)) and not isinstance(value, bool) or (
            isinstance(value, str) and NUMERIC.fullmatch(value)) else None
    except (TypeError, ValueError, OverflowError):
        return None
    return number if number is not None and -2**63 <= number < 2**63 else None


def named_slots(reply: str | None) -> list[dict]:
    """The (tier, slot, name) rows of the first reading of a reply that has any."""
    text = (reply or "").strip()
    readings = [[(e["id"], e["cluster"]) for e in value if isinstance(e, dict) and e.keys() >= {"id", "cluster"}]
                if isinstance(value, list) else [] for value in json_values(text, "[]")]
    for tier, pairs in enumerate([*readings, LOOSE_PAIR.findall(text)], start=1):
        names = {whole_number(i): (c if isinstance(c, str) else json.dumps(c, ensure_ascii=False)).strip()
                 for i, c in pairs if c is not None}
        names.pop(None, None)
        if names:
            return [{"tier": tier, "slot": slot, "name": name} for slot, name in names.items()]
    return []


def text_members(reply: str | None) -> dict[str, str]:
    """The members of a reply's JSON object whose values are text."""
    value = next((v for v in json_values(reply or "", "{}") if v is not None), None)
    return {k: v for k, v in value.items() if isinstance(v, str)} if isinstance(value, dict) else {}


@F.pandas_udf(NAMED)
def read_named_slots(replies: pd.Series) -> pd.Series:
    return replies.map(named_slots)


@F.pandas_udf(MapType(StringType(), StringType()))
def read_text_members(replies: pd.Series) -> pd.Series:
    return replies.map(text_members)
