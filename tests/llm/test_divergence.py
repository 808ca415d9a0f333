"""Divergences of sources against reference SQL and hand-made cases."""

import duckdb
import numpy as np
import pytest

from postscape.llm import divergence
from postscape.llm.divergence import SOURCE_DIVERGENCES_SQL, probabilities, source_divergences


def by_sql(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR)")
    if rows:
        con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    return sorted(con.execute(SOURCE_DIVERGENCES_SQL).fetchall())


def by_spark(spark, rows):
    documents = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string")
    return sorted(map(tuple, source_divergences(documents).collect()))


def made_up_rows():
    rng = np.random.default_rng(4)
    words = ["alpha", "Beta", "gamma", "DELTA", "Éa", "éa", "zeta-eta", "it's", "x1y", "\x7f", " ", "日本"]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 12))), str(rng.choice(["en", "de"])), f"s{rng.integers(0, 5)}")
            for _ in range(400)]
    return rows + [(None, "en", "silent"), ("", None, None), ("alpha " * 50_000, "en", "s0"), ("...", "fr", "a"),
                   ("...", "fr", "b"), ("same same", "en", "twin"), ("same same", "en", "twin")] + [("once", "de", "s1")] * 10


def test_equal_to_sql(spark):
    rows = made_up_rows()
    got = by_spark(spark, rows)
    assert got == by_sql(rows)
    assert ("fr", "a", "pair", "b", 0, 1) in got


def test_equal_to_sql_in_small_parts(spark, monkeypatch):
    """Spilled stripes, many blocks of terms and several shares of sources give the same."""
    monkeypatch.setattr(divergence, "COUNTS_PER_BLOCK", 7)
    monkeypatch.setattr(divergence, "CELLS", 12)
    monkeypatch.setattr(divergence, "PIECE_BYTES", 20)
    rows = made_up_rows()
    assert by_spark(spark, rows) == by_sql(rows)


def test_stripes_are_handed_on_when_full(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(divergence, "COUNTS_HELD", 5)
    batch = pa.record_batch([pa.array(["en"] * 4), pa.array(["a"] * 4), pa.array(["one two three"] * 4)],
                            names=["lang", "source", "text"])
    parts = list(divergence._fold(iter([batch])))
    assert len(parts) > 1
    counts = [(term, entry["source"], entry["n"]) for part in parts
              for term, entries in zip(part.column(1).to_pylist(), part.column(2).to_pylist()) for entry in entries]
    assert sum(n for term, source, n in counts if (term, source) == ("two", "a")) == 4
    assert sum(n for term, source, n in counts if (term, source) == ("two", None)) == 4


def test_no_documents(spark):
    assert by_spark(spark, []) == []


@pytest.mark.parametrize("total", [1, 7, 10**9, 9 * 10**15])
def test_probabilities_are_exact(total):
    counts = np.array([0, total // 3, total - 1, total])
    assert probabilities(counts, np.int64(total)).tolist() == [1 + 10**9 * int(c) // total for c in counts]
