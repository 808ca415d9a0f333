"""Runs of repeated words against a search of every period at every place."""

import random

import numpy as np

from postscape.llm.repetition import Grammar, collapse_runs


def brute_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.add((start, end - start, period))
                start = end - period + 1
    least = {}
    for start, length, period in found:
        least[start, length] = min(period, least.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in least.items())


def brute_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        period = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        words += (period * rng.randint(1, 9))[:rng.randint(1, 60)]
    return words


def check(spark, texts):
    rows = collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        words = [w.decode() for w in words]
        want = brute_runs(words)
        assert [tuple(r) for r in row.runs] == want, texts[row.doc_id]
        assert row.collapsed == brute_collapsed(words, want)


def test_random_periodic_texts_equal_brute_force(spark):
    rng = random.Random(3)
    check(spark, [" ".join(periodic_text(rng)) for _ in range(600)])


def test_odd_texts(spark):
    check(spark, [None, "", "  \n", "a", "a a a a a", "a a a a a a", " a\tb\na\x0bb  a\x0cb a b ", "x y " * 8,
                  "a b " * 900, ("a " * 50 + "b ") * 20, " ".join(map(str, range(2000)))])


def test_no_rows_and_other_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, runs string")
    assert collapse_runs(empty).collect() == []
    repeated = spark.createDataFrame([(1, "go " * 8, "x")] * 2, "doc_id long, text string, collapsed string")
    assert [tuple(r) for r in collapse_runs(repeated).collect()] == [(1, [(0, 8, 1)], "go")] * 2


def test_grammar_tells_how_far_places_agree():
    rng = np.random.default_rng(5)
    body = np.concatenate([np.tile(rng.integers(0, 3, rng.integers(1, 40)), rng.integers(1, 9)) for _ in range(30)])
    text = np.concatenate([[90], body, [91]])
    a, b = np.sort(rng.integers(1, len(text) - 1, (2, 4000)), axis=0)
    a, b = a[a < b], b[a < b]
    grammar = Grammar(text)
    for step in (1, -1):
        got = grammar.agree(a, b, step)
        for x, y, n in zip(a, b, got):
            want = 0
            back = step < 0
            while text[x + step * want - back] == text[y + step * want - back]:
                want += 1
            assert n == want
