"""Column expressions for post text. All run inside the JVM (no Python UDF).

Spark's regex engine is Java's, whose ``\\s``, ``\\w`` and ``trim`` are not
Unicode-aware by default, so the character classes are spelled out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the same code points as Python's str.isspace().
WS = r"\t-\r\x1c-\x1f\x85\p{Z}"
# Word characters: Unicode letters, numbers and underscore.
WORD = r"\p{L}\p{N}_"

# Top-level domains that mark a bare domain name in post text.
URL_TLDS = "au br ca cn co com de edu es fr gov in io it jp net nl org ru uk us".split()

# ASCII punctuation, as Python's string.punctuation.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# A bare domain reaches from the start of an unspaced run to its last known ending. Trying that
# from no other place keeps the scan linear in runs of any length.
URL_PATTERN = (
    rf"(?iu)(?:https?://|ftp://|www\.)[^{WS}]+"
    rf"|(?<![^{WS}])[^{WS}]+\.(?:{'|'.join(URL_TLDS)})(?![{WORD}])"
)
MENTION_PATTERN = rf"@[{WORD}]+"
NON_ALNUM_PATTERN = rf"[^a-zA-Z0-9{WS}]"
WS_RUN_PATTERN = rf"[{WS}]+"
HASHTAG_PATTERN = rf"#[{WORD}]+"


def _regex_class_escape(chars: str) -> str:
    return "".join("\\" + c if c in "\\[]^-&" else c for c in chars)


PUNCT_CLASS = _regex_class_escape(ASCII_PUNCTUATION)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (Python's ``str.strip()``)."""
    return F.regexp_replace(col_of(c), rf"^[{WS}]+|(?<![{WS}])[{WS}]+\z", "")


def normalize_text(c: Column | str) -> Column:
    """cleaned_text of a post: no links, mentions, symbols or emoji; lower-case ASCII.

    1. delete URLs and bare domains, 2. delete @-mentions, 3. delete everything but
    ASCII letters, digits and white space, 4. collapse white space, lower-case, trim.
    """
    t = F.regexp_replace(col_of(c), URL_PATTERN, "")
    t = F.regexp_replace(t, MENTION_PATTERN, "")
    t = F.regexp_replace(t, NON_ALNUM_PATTERN, "")
    t = F.regexp_replace(t, WS_RUN_PATTERN, " ")
    return F.trim(F.lower(t))


def hashtag_count(c: Column | str) -> Column:
    """Number of non-overlapping '#word' occurrences, repeats included."""
    return F.regexp_count(col_of(c), F.lit(HASHTAG_PATTERN)).cast("int")


def is_retweet(stripped: Column) -> Column:
    return stripped.startswith("RT @")


def is_reply(stripped: Column) -> Column:
    return stripped.rlike(rf"^@[{WORD}]")


def word_set(cleaned: Column | str) -> Column:
    """Distinct space-separated words of a cleaned text, sorted; empty text gives []."""
    c = col_of(cleaned)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_distinct(F.split(c, " "))))


def trim_punct(c: Column) -> Column:
    """Remove ASCII punctuation from both ends of a token."""
    return F.regexp_replace(c, rf"^[{PUNCT_CLASS}]+|[{PUNCT_CLASS}]+$", "")


def title_case_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest."""
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    titled = F.transform(runs, lambda r: F.when(
        r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    ).otherwise(r))
    return F.array_join(titled, "")
