"""Operators on pairs of vectors, words and documents, against plain Python.

All rows are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from engagekit.llm import cells, minhash, negatives, spelling
from pyspark.sql import functions as F

ODD_TEXTS = [None, "", " \n\t", "one two", "ONE  two", "one two three"]


def plain_negatives(rows, every):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)}
    def score(a, b):
        return sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    out = set()
    for a in (i for i in rows if i % every == 0):
        order = sorted((i for i in rows if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:5]:
            most = score(a, p)
            found = [i for i in order if rows[i][0] != rows[a][0]
                     and 80 * most <= 100 * score(a, i) <= 100 * most][:5]
            out |= {(a, p, rank, i, most, score(a, i)) for rank, i in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block", [4096, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", max(3, block // 8))
    monkeypatch.setattr(negatives, "TABLE_ANCHORS", 7)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 11))
    rows = [(i, (base[rng.integers(12)] + rng.normal(scale=0.2, size=11)).round(1).astype(float).tolist(),
             int(rng.integers(3))) for i in range(150)]
    rows[10:20] = [(i, rows[5][1], i % 2) for i in range(10, 20)]            # ties
    rows += [(200, None, 1), (205, [float("nan")] * 11, 1), (210, rows[0][1], None),
             (215, [None] * 11, 0), (220, [0.0] * 11, 7), (225, [float("inf")] * 11, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    df = df.unionAll(df.limit(30)).withColumn("rank", F.lit("clash")).withColumn("id", F.lit(None))
    got = [tuple(r) for r in negatives.mine_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    expected = plain_negatives(rows, 5)
    assert set(got) == expected and len(got) == len(expected) > 100
    assert negatives.mine_negatives(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert negatives.mine_negatives(df, F.lit(False)).count() == 0


def test_lookups_give_exact_products():
    rng = np.random.default_rng(2)
    for most, kind in ((130, np.int32), (2**20, np.int64)):
        rows, anchors = rng.integers(-most, most + 1, (50, 24)), rng.integers(-most, most + 1, (9, 24))
        rows[0] = -most
        planes = negatives.bit_planes(rows, most.bit_length() + 1)
        got = negatives.scores(negatives.subset_sums(anchors, kind), planes)
        assert (got == rows @ anchors.T).all()


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE_CHARS", 50)
    monkeypatch.setattr(spelling, "HELD_WORDS", 40)
    rng = random.Random(3)
    words = ["".join(rng.choices("aabcdé", k=rng.randint(4, 8))) for _ in range(60)]
    for word in words[:40]:
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1:], word[:at] + "z" + word[at:], word[:at] + "ÿ" + word[at + 1:]]
    texts = [None, "", "1 2 3", "x" * 300, "AAbcd AaBcd aabcd", "ÉTUDES études études études"]
    texts += [rng.choice([" ", "\n", ", ", "1"]).join(
        w.title() if rng.random() < 0.2 else w
        for w in rng.choices(words, [1 / (1 + i % 50) for i in range(len(words))], k=80)) for _ in range(60)]
    counts = Counter()
    for text in texts:
        counts.update("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
                      for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    expected = {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        expected[word] = (best if best and counts[best] >= 2 * n else None, n, len(others))
    df = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    rows = spelling.spelling_variants(df).collect()
    assert {r.word: (r.form, r.n, r.n_near) for r in rows} == expected and len(rows) == len(expected)
    assert sum(r.form is not None for r in rows) > 20
    for r in rows:
        root = r.word
        while expected[root][0]:
            root = expected[root][0]
        assert r.root == root and r.form_n == (counts[r.form] if r.form else None)
    assert len({r.root for r in rows if r.form and expected[r.form][0]}) > 0     # chains occur
    assert spelling.spelling_variants(df.limit(0)).count() == 0


@pytest.mark.parametrize("small_cell, block_sets", [(32, 8192), (2, 4)])
def test_minhash_groups_match_brute_force(spark, monkeypatch, small_cell, block_sets):
    monkeypatch.setattr(cells, "SMALL_CELL", small_cell)
    monkeypatch.setattr(cells, "BLOCK_SETS", block_sets)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(14):
        base = rng.choices(words, k=rng.randint(30, 300))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    rows = minhash.minhash_duplicates(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert 14 < len(set(group)) < len(texts) - 20
    assert minhash.minhash_duplicates(df.limit(0)).count() == 0


def test_collisions_are_counted_in_full():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**32, (6, minhash.COORDINATES), dtype=np.uint32)
    table = base[rng.integers(0, 6, 600)]
    table = np.where(rng.random(table.shape) < 0.2, rng.integers(0, 2**32, table.shape, dtype=np.uint32), table)
    roots = rng.integers(0, 200, 600)
    a, b = minhash.colliding_pairs([x.tobytes() for x in table], np.ones(600, int), roots)
    expected = {(i, j) for i in range(600) for j in range(i + 1, 600) if roots[i] != roots[j]
                and (table[i] == table[j]).sum() >= minhash.MATCHES}
    assert set(zip(a.tolist(), b.tolist())) == expected and len(a) == len(expected) > 100


def test_signatures_estimate_the_jaccard_index():
    rng = np.random.default_rng(6)
    errors = []
    for _ in range(40):
        members = rng.integers(0, 2**64, 6000, dtype=np.uint64)
        same = (minhash.signature(members[:5500]) == minhash.signature(members[500:])).mean()
        errors.append(same - 5000 / 6000)
    assert abs(np.mean(errors)) < 0.03
