"""Scan every version of every text for credentials once, with a ledger of seen blobs.

Texts are content-addressed by SHA-256. A ledger table records which blobs were
scanned under which version of the rules; only pairs it lacks are scanned, and the
findings are joined back to every path that ever held the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, the least length of a group, and texts it needs.

    A text without any of ``hints`` (lower case) cannot match, so the pattern is not
    run on it. Matches whose ``group`` is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    ignore_case: bool = False
    hints: tuple[str, ...] = ()


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         6, group=2, ignore_case=True, hints=("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hints=("akia",)),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
# Published formats of further credentials.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 31, hints=("private key-----",)),
    Rule("code_host", r"\bgh[pousr]_[A-Za-z0-9]+", 40, hints=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("chat_app", r"\bxox[abprs]-[A-Za-z0-9-]+", 15, hints=("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-")),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30, hints=("eyj",)),
)
RULES = BASE_RULES + MORE_RULES

FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = f"blob string, rules string, findings {FINDINGS}"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A short name that changes whenever any rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, str, int]]:
    """(start, rank of the rule, kind, end) of every finding, in that order; ends are exclusive."""
    found = []
    lowered = text.lower()
    for rank, rule in enumerate(rules):
        if rule.hints and not any(h in lowered for h in rule.hints):
            continue
        flags = re.ASCII | (re.IGNORECASE if rule.ignore_case else 0)
        for m in re.finditer(rule.pattern, text, flags):
            if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                found.append((m.start(), rank, rule.kind, m.end()))
    return sorted(found)


def _scan(rules: tuple[Rule, ...]):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        version = rules_version(rules)
        for batch in batches:
            findings = [[dict(zip(("start", "rank", "kind", "end"), f)) for f in find_secrets(t, rules)]
                        for t in batch["text"]]
            yield pd.DataFrame({"blob": batch["blob"], "rules": version, "findings": findings})
    return scan


def scan_history(versions: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES,
                 text_col: str = "text") -> DataFrame:
    """Add ``blob`` and ``findings`` to every row of ``versions``, scanning only what is new.

    ``versions`` has one row per version of a path, with any columns beside the text.
    Blobs that the ledger in ``ledger_dir`` (a folder on shared storage, made when
    missing) already has under these rules are not scanned again. Null text counts as
    empty and has no findings; repeated rows and equal texts are scanned once and each
    keep their row. Existing columns named blob or findings are replaced.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = versions.drop("blob", "findings").withColumn("blob", F.sha2(text, 256))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_dir)
    done = spark.read.schema(LEDGER).parquet(ledger_dir).where(F.col("rules") == rules_version(rules))
    unseen = (keyed.select("blob", text.alias("text")).dropDuplicates(["blob"])
              .join(done.select("blob"), "blob", "left_anti"))
    unseen.mapInPandas(_scan(rules), LEDGER).write.mode("append").parquet(ledger_dir)
    # A retried append may list a blob twice; any of its rows will do.
    ledger = (spark.read.schema(LEDGER).parquet(ledger_dir)
              .where((F.col("rules") == rules_version(rules)) & (F.size("findings") > 0))
              .dropDuplicates(["blob"]).select("blob", "findings"))
    out = keyed.join(ledger, "blob", "left")
    return out.withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS)))


def spans_text(findings, kinds: tuple[str, ...] | None = None):
    """``kind:start:end`` of the findings (of the given kinds), comma-joined in order."""
    kept = findings if kinds is None else F.filter(findings, lambda f: f["kind"].isin(*kinds))
    return F.array_join(F.transform(kept, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redact(text: str, findings) -> str:
    """Replace each found span by ``<kind>``; overlapping spans become one."""
    out, at = [], 0
    for f in findings:
        if f["start"] >= at:
            out.append(f"{text[at:f['start']]}<{f['kind']}>")
        at = max(at, f["end"])
    return "".join(out) + text[at:]


def redact_secrets(documents: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES,
                   text_col: str = "text") -> DataFrame:
    """``documents`` with every found secret replaced in the text; all rows and columns stay, null texts too."""
    found = scan_history(documents.withColumn("_text", F.col(text_col)), ledger_dir, rules, "_text")

    @F.pandas_udf("string")
    def clean(texts: pd.Series, findings: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else redact(t, f) for t, f in zip(texts, findings)], dtype=object)

    redacted = F.when(F.size("findings") > 0, clean(F.col("_text"), F.col("findings"))).otherwise(F.col("_text"))
    return found.withColumn(text_col, redacted).select(*documents.columns)
