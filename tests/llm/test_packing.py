"""Packing: tokens equal the tokenizer's own, sequences are gapless and nearly as few as possible."""

import os
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postscape.llm.packing import SumIndex, WordTokens, pack_documents, plan_patterns

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packing(rows, packed, capacity):
    tokenizer = Tokenizer.from_file(FILE)
    want = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for i, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start:start + capacity]
            want.append((doc_id, i, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed), key=repr) == \
        sorted(want, key=repr)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences), sum(w[3] for w in want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_are_packed_tightly(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet").select("doc_id", "text")
    n, tokens = check_packing([tuple(r) for r in docs.collect()], pack_documents(docs).collect(), 4096)
    assert n <= 1.02 * tokens / 4096 + 1


def test_odd_rows_and_long_texts(spark):
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "b c"), (4, "x y " * 500), (5, "é \x1cword<|endoftext|>'s"),
            (6, "q" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS length", "2 AS rank")
    check_packing(rows, pack_documents(docs, FILE, capacity=64).collect(), 64)
    assert pack_documents(docs.limit(0), FILE).count() == 0


def test_words_give_the_tokenizers_ids_with_a_small_memory():
    texts = ["It's  a\n\ntest,\ttest. 　 Ünïcödé é ́x", "don't 12 345 !?! ΣΑΣ <|endoftext|> ok", "", " ", "a b a b",
             "<|EndOfText|> A. b", "Word<|STARTOFTEXT|> End. <|endoftext|>", "It's. Don't, x.. A. É. a.b. İX. end."]
    tokenizer, words = Tokenizer.from_file(FILE), WordTokens(FILE, limit=3)
    for _ in range(3):
        assert [list(i) for i in words.encode(pa.array(texts))] == \
            [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    counts = np.zeros(101, dtype=np.int64)
    np.add.at(counts, rng.integers(1, 101, 5000), 1)
    patterns = plan_patterns(counts, 100)
    used = np.zeros_like(counts)
    for parts, n in patterns:
        assert sum(parts) <= 100
        np.add.at(used, list(parts), n)
    assert (used == counts).all()
    assert sum(n for _, n in patterns) <= 1.01 * (counts * np.arange(101)).sum() / 100 + 1


def test_sums_are_found_as_long_as_lengths_last():
    rng = np.random.default_rng(3)
    index = SumIndex(rng.integers(0, 3, 31))
    while index.left[1:].any():
        gap = int(rng.integers(1, 31))
        left = [n for n in range(1, 31) for _ in range(index.left[n])]
        for find, size in ((index.pair, 2), (index.triple, 3)):
            found = find(gap)
            possible = any(sum(c) == gap for c in combinations(left, size))
            assert bool(found) == possible
            assert not found or (sum(found) == gap and all(found.count(n) <= index.left[n] for n in found))
        index.left[rng.choice(left)] -= 1
