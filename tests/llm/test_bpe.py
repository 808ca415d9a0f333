"""The coder against the tokenizers library on the same vocabulary file."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from postscape.llm.bpe import Coder, Decoder, decode_texts, default_vocabulary, encode_texts

# Made up for the test: letters, spaces of all kinds, contractions and a control token in one alphabet.
PIECES = ["a", "b", " ", "  ", "\n", "\t", "é", "漢字", "1", "23", "!", "'s", "'ll", "<|endoftext|>", "<|", "　",
          " ", "🙂", "the", "ing", "Hello", " \n", "\x1c", "\x85", "aaaa", "----", "͸", "²", "ß"]
ODD = ["", " ", "a" * 5000, "ab" * 900, "=-" * 700, "漢" * 800, "x " * 3000, "the  end ", "\n\n", "<|endoftext|>" * 3]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def random_texts(n):
    rng = random.Random(7)
    letters = "abcdefghijklmnoprstuvwé"
    invented = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(n)]
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 50))) for _ in range(n)] + invented


def test_equal_to_the_library_with_a_small_memory(library):
    coder, decoder = Coder(default_vocabulary(), limit=50), Decoder(default_vocabulary())
    texts = random_texts(2000) + ODD
    for first in range(0, len(texts), 500):
        chunk = texts[first:first + 500]
        ids, counts = coder.encode(chunk)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        want = [e.ids for e in library.encode_batch(chunk, add_special_tokens=False)]
        assert [p.tolist() for p in parts] == want
        assert [decoder.decode(p).decode() for p in parts] == chunk


def test_pairs_that_a_merge_would_join_are_found(library):
    vocabulary = Coder(default_vocabulary()).vocabulary
    rng = np.random.default_rng(2)
    tokens = {i: text for text, i in vocabulary.guesses.items()}
    a, b = rng.choice(list(tokens), (2, 3000))
    want = [vocabulary.merge(tokens[x] + tokens[y]) == [x, y] for x, y in zip(a.tolist(), b.tolist())]
    assert vocabulary.compatible(a, b).tolist() == want


def test_tables_round_trip(spark, library):
    texts = [None, *ODD, *random_texts(50), "long words and " * 200_000]
    rows = list(enumerate(texts)) + [(0, None)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    out = decode_texts(encode_texts(documents, default_vocabulary()), default_vocabulary()).collect()
    assert sorted(r.doc_id for r in out) == sorted(i for i, _ in rows)
    for r in out:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.text) == (len(ids), ids, texts[r.doc_id] or "")
    assert encode_texts(documents.limit(0), default_vocabulary()).collect() == []


def test_broken_characters_are_replaced(spark, library):
    ids = library.encode("🙂", add_special_tokens=False).ids[:1]
    broken = spark.createDataFrame([(1, 1, bytearray(np.array(ids, "<u4").tobytes())), (2, 0, None)],
                                   "doc_id long, n_tokens long, ids binary")
    texts = {r.doc_id: r.text for r in decode_texts(broken, default_vocabulary()).collect()}
    assert texts == {1: library.decode(ids), 2: ""}
