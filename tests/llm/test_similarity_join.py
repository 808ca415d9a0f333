"""The similarity join against all pairs compared in plain Python."""

import random
import re

import numpy as np
import pytest

from postscape.llm import similarity_join
from postscape.llm.similarity_join import (candidate_stars, connected_components, drop_near_duplicates,
                                            near_duplicate_classes, runs_needed)


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4) if words else 0))


def brute_force(rows, threshold=0.8):
    """(n_links, class) by shingle set: different texts at the threshold, and the smallest doc_id connected."""
    ids, texts = {}, {}
    for doc_id, text in rows:
        if s := shingles(text):
            ids.setdefault(s, []).append(doc_id)
            texts.setdefault(s, set()).add(text)
    sets = list(ids)
    links = {s: [] for s in sets}
    for i, a in enumerate(sets):
        for b in sets[i + 1:]:
            both = len(a & b)
            if both and both >= threshold * (len(a) + len(b) - both) - 1e-9:
                links[a].append(b)
                links[b].append(a)
    label = {}
    for s in sets:
        if s not in label:
            group, todo = {s}, [s]
            while todo:
                for t in links[todo.pop()]:
                    if t not in group:
                        group.add(t)
                        todo.append(t)
            first = min(d for t in group for d in ids[t])
            label |= {t: first for t in group}
    return {s: len(texts[s]) - 1 + sum(len(texts[t]) for t in links[s]) for s in sets}, label


def check(spark, rows, threshold=0.8):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in near_duplicate_classes(df, threshold).collect())
    links, label = brute_force(rows, threshold)
    want = sorted((d, label[shingles(t)], links[shingles(t)]) if shingles(t) else (d, d, 0) for d, t in rows)
    assert got == want
    return want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_match_brute_force(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet").select("doc_id", "text")
    assert any(r[2] for r in check(spark, [tuple(r) for r in docs.collect()]))


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_a_large_group_of_near_copies_is_counted_in_full(spark, monkeypatch):
    """One group many times the bucket and block sizes, beside unrelated and empty texts."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    rows = [(i, edited(base, rng, rng.randrange(4))) for i in range(700)]
    rows += [(1000 + i, " ".join(f"u{rng.randrange(10**6)}" for _ in range(60))) for i in range(100)]
    rows += [(2000, None), (2001, ""), (2002, "?"), (2003, "two words"), (2004, "Two, words"), (2005, " ".join(base) * 2)]
    want = check(spark, rows)
    assert max(r[2] for r in want) > 300


def test_pairs_inside_a_large_bucket_of_unlike_sets_are_found(spark, monkeypatch):
    """Every token is in a third of the sets, so buckets stay large, yet only the planted pairs are alike."""
    monkeypatch.setattr(similarity_join, "BUCKET_SETS", 4)
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 64)
    rng = np.random.default_rng(8)
    values = rng.integers(0, 2**32, (3, similarity_join.HASHES), dtype=np.uint32)
    tokens = rng.integers(0, 3, (6000, similarity_join.HASHES))
    copies = tokens[:100].copy()
    copies[:, :6] = (copies[:, :6] + 1) % 3
    sketches = np.take_along_axis(values, np.concatenate([tokens, copies]), axis=0)
    sets = spark.createDataFrame([(i, bytearray(s.tobytes()), bytearray(s.tobytes()[::4])) for i, s in enumerate(sketches)],
                                 "set_id long, sketch binary, short_sketch binary")
    roots = {r["node"]: r["root"] for r in connected_components(candidate_stars(sets, 0.8, 0.995)).collect()}
    assert [i for i in range(100) if roots.get(i, -1) != roots.get(6000 + i, -2)] == []
    assert len(set(roots.values())) > 50


def test_texts_that_differ_only_in_form_are_links(spark):
    text = " ".join(f"w{i}" for i in range(60))
    forms = [text, text.upper(), text + ".", text.replace(" ", ", ")]
    rows = [*enumerate(forms), (10, text), (11, text + " more"), (20, "Only two"), (21, "only two!"), (30, "alone here")]
    assert [r[2] for r in check(spark, rows)] == [4, 4, 4, 4, 4, 4, 1, 1, 0]


def test_dropping_keeps_one_of_each_group_and_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text, "x", 1), (2, text + " more", "y", 2), (2, text + " more", "y", 2), (5, "other words here", "z", 3),
            (6, None, None, 4), (7, "", None, 5), (None, "no id at all", None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, class_id int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["class_id"] for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_more_recall_needs_more_runs():
    assert runs_needed(0.9) < runs_needed(0.99) < runs_needed(0.999)
