"""Similarity join and greedy near-deduplication against brute force."""

import itertools
import random

import numpy as np
import pyarrow as pa

from postscape.operators import dedup as D


def brute(texts, t=0.9):
    sets = {s: set(x.split()) if x else set() for s, x in texts.items()}
    pairs = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        u = sets[a] | sets[b]
        j = len(sets[a] & sets[b]) / len(u) if u else 0.0
        if sets[a] and sets[b] and j >= t:
            pairs[(a, b)] = j
    survivors, dropped_by = [], {}
    for s in sorted(sets):
        hits = [v for v in survivors if (v, s) in pairs]
        if hits:
            dropped_by[s] = min(hits)
        else:
            survivors.append(s)
    return pairs, dropped_by


def make_texts(seed=7, n=120):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(40)]
    base = [" ".join(rng.sample(vocab, 12)) for _ in range(8)]
    texts = {}
    for s in range(n):
        words = base[rng.randrange(8)].split()
        if rng.random() < 0.5:
            words.append(rng.choice(vocab))
        if rng.random() < 0.3:
            words.append(f"x{rng.randrange(5)}")
        texts[s * 3 + 1] = " ".join(words) if rng.random() > 0.05 else ""
    return texts


def frame(spark, texts):
    return spark.createDataFrame(list(texts.items()), "seq bigint, cleaned_text string")


def test_pairs_match_brute_force(spark):
    texts = make_texts()
    want, _ = brute(texts)
    got = {(r.a, r.b): r.score for r in D.jaccard_pairs(frame(spark, texts)).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_greedy_matches_brute_force(spark):
    texts = make_texts(seed=11)
    _, want = brute(texts)
    out = {r.seq: (r.survives, r.dropped_by) for r in D.dedup_near(frame(spark, texts)).collect()}
    assert set(out) == set(texts)
    for s in texts:
        assert out[s] == ((s not in want), want.get(s)), s


def test_not_transitive(spark):
    a = " ".join(f"w{i}" for i in range(10))
    b = a + " extra"
    c = b + " more"
    out = {r.seq: r.survives for r in D.dedup_near(frame(spark, {1: a, 2: b, 3: c})).collect()}
    assert out == {1: True, 2: False, 3: True}


def test_approximate_agrees_on_most_posts(spark):
    texts = make_texts(seed=3, n=200)
    exact = {r.seq: r.survives for r in D.dedup_near(frame(spark, texts)).collect()}
    approx = {r.seq: r.survives for r in D.near_dedup_approx(frame(spark, texts)).collect()}
    assert set(exact) == set(approx)
    differ = sum(exact[s] != approx[s] for s in exact)
    assert differ <= 0.02 * len(exact)


def test_no_near_copies_survive_behind_an_unlike_post(spark):
    """Posts that share most words meet in the same buckets; every second one has a near copy."""
    base = [f"w{i}" for i in range(56)]
    texts = [" ".join(base + [f"own{i}x{j}" for j in range(4)]) for i in range(400)]
    texts += [f"{t} more{i}" for i, t in enumerate(texts[::2])]
    survives = {r.seq: r.survives for r in D.near_dedup_approx(frame(spark, dict(enumerate(texts)))).collect()}
    assert [s for s in range(400) if not survives[s]] == []
    assert [s for s in range(400, 600) if survives[s]] == []


def test_similar_sets_of_any_size_share_a_segment(spark):
    rng = random.Random(5)
    texts = {}
    for n in [*range(1, 40), 95, 300, 1200]:
        words = [f"w{n}x{i}" for i in range(n)]
        changed = rng.randint(0, n // 19)
        texts[2 * n] = " ".join(words)
        texts[2 * n + 1] = " ".join(words[changed:] + [f"new{i}" for i in range(changed)] + ["one"] * (n >= 30))
    want, _ = brute(texts)
    assert {(r.a, r.b) for r in D.jaccard_pairs(frame(spark, texts)).collect()} == set(want)


def test_a_word_in_every_post_makes_no_candidates(spark):
    texts = {i: " ".join(["common", "words", *[f"own{i}x{j}" for j in range(10)]]) for i in range(3000)}
    sets = D._word_sets(frame(spark, texts), "cleaned_text")
    assert D.segment_candidates(sets, 0.9).count() < 100


def test_bucket_links_do_not_depend_on_how_rows_are_batched():
    """Each bucket alone: the first post takes those alike to it, then the next of the rest."""
    rng = np.random.default_rng(3)
    rows, want = [], set()
    for bucket, size in enumerate([1, 2, 1, 40, 3, 7, 1]):
        sets = [frozenset(rng.choice(12, rng.integers(8, 11), replace=False).tolist()) for _ in range(size)]
        waiting = [(100 * bucket + i, s) for i, s in enumerate(sets)]
        rows += [(bucket, seq, sorted(s)) for seq, s in waiting]
        while waiting:
            (first, own), *waiting = waiting
            alike = {seq for seq, s in waiting if len(own & s) / len(own | s) >= 0.8}
            want |= {(first, seq) for seq in alike}
            waiting = [w for w in waiting if w[0] not in alike]
    table = pa.Table.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "seq", "words"])
    for batch_rows in (1, 3, 16, 100):
        found = [b.to_pydict() for b in D._bucket_links(0.8)(iter(table.to_batches(batch_rows)))]
        pairs = [pair for f in found for pair in zip(f["a"], f["b"])]
        assert set(pairs) == want and len(pairs) == len(want) > 10
