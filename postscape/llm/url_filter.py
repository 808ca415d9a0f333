"""Judge URLs by host and path rules, then by a weighted vocabulary.

The vocabulary is compiled into one Aho-Corasick automaton per task, so a URL is read
once however many terms there are. A term counts only when no letter or digit touches
it. One strict term, or several different soft terms, block a URL.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that mark adult or gambling sites on their own.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "milf", "camgirl", "camgirls", "sexcam", "sexcams", "pornhub",
                "xvideos", "blowjob", "gangbang", "onlinecasino", "escorts")
# Words that do so only together.
SOFT_TERMS = ("sex", "adult", "nude", "naked", "erotic", "escort", "cam", "casino", "poker", "slots", "betting",
              "jackpot", "dating", "hot", "girls", "teen", "viagra", "cialis", "pills", "torrent", "crack", "warez")

OUT = "host string, path string, rule string, verdict string, strict_hits int, soft_hits int"
# Most terms that a vocabulary table may hold, as every task builds the whole automaton.
MAX_TERMS = 1_000_000
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class SiteRule:
    """``allow`` or ``block`` a host with its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path) of a URL; both empty for null or when there is no ``://``."""
    _, sep, rest = (url or "").partition("://")
    if not sep:
        return "", ""
    cut = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:cut].partition("/")
    return host.translate(ASCII_LOWER), slash + path


def find_rule(host: str, path: str, by_host: dict[str, list[SiteRule]]) -> SiteRule | None:
    """The longest rule whose host is ``host`` or a parent of it and whose path starts ``path``."""
    fits, name = [], host
    while name:
        fits += [r for r in by_host.get(name, ()) if path.startswith(r.path)]
        name = name.partition(".")[2]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def build_automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for is_strict, terms in ((False, soft), (True, strict)):
        for term in terms:
            automaton.add_word(term.lower(), (term.lower(), is_strict))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def read_terms(terms: DataFrame, max_terms: int = MAX_TERMS) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """(strict, soft) terms from a table with ``term`` and ``strict`` (boolean).

    Null and empty terms are left out, and null ``strict`` means soft. A term listed as both
    is strict. Fails when there are more than ``max_terms`` different rows.
    """
    listed = terms.where("term <> ''").select("term", F.coalesce("strict", F.lit(False)).alias("strict")).distinct()
    rows = listed.limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"the vocabulary has more than {max_terms} terms")
    strict = {r["term"].lower() for r in rows if r["strict"]}
    return tuple(sorted(strict)), tuple(sorted({r["term"].lower() for r in rows} - strict))


def count_terms(url: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Number of different strict and soft terms that stand alone in the URL."""
    text, hits = url.lower(), set()
    for end, (term, is_strict) in automaton.iter(text) if len(automaton) else ():
        start = end - len(term)
        if not (start >= 0 and text[start].isalnum()) and not text[end + 1:end + 2].isalnum():
            hits.add((term, is_strict))
    strict = sum(is_strict for _, is_strict in hits)
    return strict, len(hits) - strict


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...] = (), strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, min_soft: int = 2, url_col: str = "url") -> DataFrame:
    """Add host, path, rule, verdict, strict_hits and soft_hits to every row of ``pages``.

    The longest fitting rule decides; without one, a URL is blocked for one strict or
    ``min_soft`` different soft terms, else allowed. Null URLs and URLs without ``://``
    have an empty host and path; null ones are allowed. ``read_terms`` reads ``strict`` and
    ``soft`` from a table. Columns of ``pages`` with
    the names of the added ones are replaced; rows are never merged or dropped.
    """
    by_host: dict[str, list[SiteRule]] = {}
    for r in rules:
        by_host.setdefault(r.host, []).append(r)

    @F.pandas_udf(OUT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(strict, soft)
        for urls in batches:
            out = []
            for url in urls:
                host, path = split_url(url)
                rule = find_rule(host, path, by_host)
                n_strict, n_soft = count_terms(url or "", automaton)
                blocked = n_strict > 0 or n_soft >= min_soft
                out.append((host, path, rule.host + rule.path if rule else None,
                            rule.verdict if rule else "block" if blocked else "allow", n_strict, n_soft))
            yield pd.DataFrame(out, columns=["host", "path", "rule", "verdict", "strict_hits", "soft_hits"])

    added = ["host", "path", "rule", "verdict", "strict_hits", "soft_hits"]
    judged = pages.withColumn("_judged", judge(F.col(url_col)))
    return judged.drop(*added).select(*[c for c in pages.columns if c not in added], *[f"_judged.{c}" for c in added])
