"""Contamination against a word-by-word brute-force version, on tables and on odd rows."""

import hashlib
import re

import pytest

from postscape.llm.decontaminate import drop_contaminated, find_contamination, window_occurrences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=13):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item_id))
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(w)))
    return sorted(out, key=repr)


def result(spark, docs, items, **options):
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in find_contamination(d, b, **options).drop("items", "text_key").collect()), key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_match_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{path}/benchmark.parquet").select("item_id", "text").collect()]
    want = brute_force(docs, items)
    assert any(r[5] for r in want)
    assert result(spark, docs, items) == want


def test_short_items_repeats_and_odd_rows(spark):
    long_item = " ".join(f"w{i}" for i in range(20))
    docs = [(1, None), (2, ""), (3, "...!"), (4, "yes"), (5, "YES, yes no"), (6, f"a {long_item} b"),
            (6, f"a {long_item} b"), (None, long_item), (7, " ".join(["x"] * 5000)), (8, "É é w0 w1"),
            (9, " ".join(f"w{i}" for i in range(12)))]
    items = [(10, long_item), (2, "yes"), (3, "x x x"), (4, None), (5, "?"), (6, "é É"), (7, "É é"), (8, "yes")]
    assert result(spark, docs, items) == brute_force(docs, items)


def test_blocks_of_windows_give_the_same_result(spark):
    items = [(i, " ".join(f"t{i}x{j}" for j in range(15))) for i in range(6)]
    docs = [(i, f"start {items[i % 6][1]} end") for i in range(12)]
    assert result(spark, docs, items) == brute_force(docs, items)
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert window_occurrences(d, b, block_windows=5).count() == window_occurrences(d, b).count() == 12 * 3


def test_empty_tables(spark):
    assert result(spark, [], [(1, "a b")]) == []
    assert result(spark, [(1, "a b")], [])[0][1:4] == (2, 0, 0)


def test_main_path_runs_no_python(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumnRenamed("source", "items")
    plan = find_contamination(docs, spark.read.parquet(f"{small_dir}/benchmark.parquet"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text and "Cartesian" not in text


def test_dropping_leaves_clean_documents_whole(spark):
    item = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, item, "x"), (1, "clean", "y"), (None, item, "z"), (None, None, "n")],
                                 "doc_id long, text string, n_hit string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r["n_hit"] for r in kept.collect()) == ["n", "y"]
