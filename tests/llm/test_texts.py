"""Corpus operators against plain Python on small rows. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from engagekit.llm import (cells, decontam, dedup, huffman, jaccard, licences, ngram_model,
                           packing, quality, token_files, tokens)
from engagekit.llm.counttree import CountTree
from engagekit.llm.personal_data import find_personal_data
from engagekit.session import run_path

ODD = [None, "", " \n", "one", "Two  words", "a  b\n\n c", "x. y, z!  end", "1 2\t3\r\n4",
       "don't stop", "İstanbul Été.", "same text here", "same text here",
       "tail \n", "w" * 5000, "long word run " * 3000]


def frame(spark, texts, start=0):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame(
        [(i + start, t, "a", 1) for i, t in enumerate(texts)],
        "doc_id long, text string, kept string, sequence_id int")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(400)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_the_library(spark, name):
    library = Tokenizer.from_file(tokenizer(name))
    got = {r.doc_id: r for r in tokens.count_tokens(frame(spark, ODD), tokenizer(name)).collect()}
    for i, text in enumerate(ODD):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].over_limit) == (expected, expected > 2048)
        assert got[i].n_bytes == len((text or "").encode())


def test_special_strings_count_in_their_own_case_only(spark):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    special = max((t.content for t in library.get_added_tokens_decoder().values()), key=len)
    texts = [f"{form} and x{form}." for form in (special.upper(), special, special.title())]
    for rows in (texts, texts[::-1]):
        encoder = tokens.WordIds(tokens.tokenizer_definition(path))
        for text in rows:
            data = np.frombuffer(text.encode(), np.uint8)
            got = encoder.encode(data, np.array([0, len(data)]))[0]
            assert got.tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_hold_ids_beyond_16_bits(spark, scratch_dir):
    vocab = {f"w{i}": i for i in range(70_000)}
    library = Tokenizer(WordLevel(vocab, unk_token="w0"))
    library.pre_tokenizer = WhitespaceSplit()
    library.save(f"{scratch_dir}/words.json")
    docs = frame(spark, [" ".join(vocab), "w69999 w5 w65541", None])
    token_files.write_tokens(docs, f"{scratch_dir}/corpus", f"{scratch_dir}/words.json", 69_998)
    rows = {r.doc_id: r.ids for r in token_files.read_tokens(spark, f"{scratch_dir}/corpus").collect()}
    assert rows == {0: [*range(70_000), 69_998], 1: [69_999, 5, 65_541, 69_998], 2: [69_998]}


def test_huffman_round_trip_and_optimal_length():
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.zipf(1.3, 20_000), 5_000).astype(np.uint16)
    counts = np.bincount(ids, minlength=1 << 16)
    bits = huffman.code_lengths(counts)
    assert bits.max() <= 16 and sum(2.0 ** -int(b) for b in bits[bits > 0]) == 1
    payload, marks = huffman.encode(ids, bits, huffman.codes(bits))
    sizes = np.diff([*range(0, len(ids), huffman.MARK_EVERY), len(ids)])
    assert (huffman.decode(payload, marks, sizes, huffman.decoder(bits)) == ids).all()
    share = counts[counts > 0] / len(ids)
    assert (counts * bits).sum() / len(ids) < -(share * np.log2(share)).sum() + 0.1


def test_token_files_round_trip(spark):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    path = run_path(spark, "test-corpus")
    token_files.write_tokens(frame(spark, ODD), path, tokenizer("byte_bpe_50k.json"), 2)
    start = 0
    for row in token_files.read_tokens(spark, path).orderBy("doc_id").collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.ids) == (start, ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing_is_gapless_and_tight(spark, words):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(300)]
    rows = packing.pack(frame(spark, texts), tokenizer("word_bpe_49k.json"), 1, 512).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.03 * total / 512 + 1
    assert {r.doc_id for r in rows} == set(range(len(texts)))


def test_exact_duplicates_and_later_batches(spark):
    name = f"digests_{os.getpid()}"
    dedup.open_index(spark, name, run_path(spark, name))
    first = {r.doc_id: r for r in dedup.deduplicate(frame(spark, ["a b", "ab", "a  b", None, " ", "c"]),
                                                    name).collect()}
    assert [first[i].keep_id for i in range(6)] == [2, 2, 2, 4, 4, 5]
    assert first[0].group_size == 3 and first[2].kept and not first[0].kept
    assert first[0].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    later = {r.doc_id: r for r in dedup.deduplicate(frame(spark, ["a    b", "new"], 10), name).collect()}
    assert later[10].keep_id == 2 and not later[10].kept and later[11].kept


def test_an_index_has_buckets_for_its_rows_and_is_not_shuffled(spark):
    name = f"large_digests_{os.getpid()}"
    dedup.open_index(spark, name, run_path(spark, name), expected_rows=20_500_000)
    spark.sql(f"INSERT INTO {name} VALUES ('a', 1, 1)")
    new = frame(spark, ["x", "y"]).groupBy(dedup.text_digest(F.col("text")).alias("text_sha256")).count()
    plan = new.hint("merge").join(spark.table(name), "text_sha256", "left_anti")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 21 out of 21" in text or "Bucketed: true" in text
    assert text.count("Exchange hashpartitioning") == 1           # of the new texts only


def test_repeated_ratings_and_documents_count_once(spark, words):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(words[:200] if i % 2 else words[200:], k=30)) for i in range(80)]
    docs = frame(spark, texts)
    ratings = spark.createDataFrame([(i, 1 + i % 2) for i in range(80)], "doc_id long, grade int")
    once = quality.train_quality(docs, ratings, sample_rows=60)
    again = quality.train_quality(docs.unionAll(docs).unionAll(docs).repartition(5),
                                  ratings.unionAll(ratings), sample_rows=60)
    assert (once.weights == again.weights).all() and once.weights.any()


@pytest.mark.parametrize("small_cell, block_sets", [(32, 8192), (2, 4)])
def test_near_duplicates_match_brute_force(spark, words, monkeypatch, small_cell, block_sets):
    monkeypatch.setattr(cells, "SMALL_CELL", small_cell)
    monkeypatch.setattr(cells, "BLOCK_SETS", block_sets)
    rng = random.Random(2)
    texts = [None, "", "one two", "ONE  two", "one two three"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 200))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = jaccard.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_pairs_come_from_the_first_cell_they_share():
    rng = np.random.default_rng(5)
    keys = [rng.choice(3000, rng.integers(0, 60), replace=False) for _ in range(80)]
    a, b = (x.ravel() for x in np.meshgrid(np.arange(80), np.arange(80)))
    found = cells.meet_first(pa.array([k.tolist() for k in keys], pa.list_(pa.int64())), a, b)
    assert found.tolist() == [not set(keys[i]) & set(keys[j]) for i, j in zip(a, b)]
    assert cells.meet_first(pa.array([[], []], pa.list_(pa.int64())), a[:1], b[:1]).all()


def test_count_tree_finds_every_pair_that_may_link():
    rng = np.random.default_rng(4)
    base = rng.poisson(3, (10, 128))
    counts = np.maximum(0, base[rng.integers(0, 10, 150)] + rng.integers(-1, 2, (150, 128))).astype(np.uint32)
    sizes, labels = counts.sum(1).astype(np.int64), rng.integers(0, 40, 150)
    expected = {(i, j) for i in range(150) for j in range(i) if labels[i] != labels[j]
                and 4 * min(sizes[i], sizes[j]) >= 3 * max(sizes[i], sizes[j])
                and 7 * np.minimum(counts[i], counts[j]).sum() >= 3 * (sizes[i] + sizes[j])}
    a, b = CountTree(counts, sizes).pairs(labels)
    assert {(max(p), min(p)) for p in zip(a.tolist(), b.tolist())} == expected and expected


def test_parities_never_exceed_the_true_difference():
    rng = np.random.default_rng(7)
    for size in (1, 3, 40, 700):
        a = rng.integers(0, 2**64, size, dtype=np.uint64)
        for kept in (size, size - size // 4, size // 2):
            b = np.concatenate([a[:kept], rng.integers(0, 2**64, size // 5, dtype=np.uint64)])
            true = size - kept + size // 5
            least = cells.least_difference(cells.parity(a), cells.parity(b))
            assert least <= true
            if size == 700 and kept > size // 2:      # close sets are told apart well
                assert least >= 0.75 * true


def test_parities_of_many_pairs_match_one_by_one():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 2**64, 400, dtype=np.uint64)
    sets = [np.concatenate([base[:n], rng.integers(0, 2**64, n // 9, dtype=np.uint64)])
            for n in rng.integers(200, 400, 40)]
    parities = [cells.parity(x) for x in sets]
    a, b = np.triu_indices(40, 1)
    expected = [cells.least_difference(parities[i], parities[j]) for i, j in zip(a, b)]
    assert cells.least_differences(parities, a, b).tolist() == expected and max(expected) > 50
    assert not len(cells.least_differences(parities, a[:0], b[:0]))


def test_scores_match_unigram_base_and_beat_it(spark, words):
    rng = random.Random(6)
    phrases = [rng.choices(words, k=6) for _ in range(30)]
    texts = ODD[:9] + [" ".join(w for p in rng.choices(phrases, k=20) for w in p) for _ in range(200)]
    rows = {r.doc_id: r for r in ngram_model.score_texts(frame(spark, texts)).collect()}
    docs = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for d, h in zip(docs, held) if not h for w in d)
    total = sum(counts.values())
    for i, doc in enumerate(docs):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in doc)
        assert rows[i].base_score == pytest.approx(base) and rows[i].held_out == held[i]
        assert rows[i].n_known == sum(counts[w] > 0 for w in doc) and rows[i].train_tokens == total
    out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in out) > 0.7 * sum(r.base_score for r in out)


def plain_scores(docs, held, tuning, rounds=30):
    """log10 probabilities by deleted interpolation with dictionaries, one token at a time."""
    docs = [[None, *doc] for doc in docs]                     # None also stands before the first word
    words, pairs = Counter(), Counter()
    for doc, out in zip(docs, held):
        if not out:
            words.update(doc[1:])
            pairs.update(zip(doc, doc[1:]))
    total, uniform = sum(words.values()), 1 / (len(words) + 1)

    def chances(doc, words, pairs, total):
        for a, b in zip(doc, doc[1:]):
            yield words[a].bit_length(), (uniform, words[b] / total, pairs[a, b] / max(words[a], 1))

    tokens = [t for doc, tune in zip(docs, tuning) if tune for t in chances(
        doc, words - Counter(doc[1:]), pairs - Counter(zip(doc, doc[1:])), total - len(doc) + 1)]
    weights = {bucket: (0.1, 0.6, 0.3) if bucket else (0.1, 0.9, 0) for bucket in range(65)}
    for _ in range(rounds):
        gained = {bucket: [1, 1, 0] for bucket in weights}
        for bucket, chance in tokens:
            share = [w * c for w, c in zip(weights[bucket], chance)]
            for k in range(3):
                gained[bucket][k] += share[k] / sum(share)
        weights = {b: [x / sum(g) for x in g] for b, g in gained.items()}
    return [sum(math.log10(sum(w * c for w, c in zip(weights[bucket], chance)))
                for bucket, chance in chances(doc, words, pairs, total)) for doc in docs]


@pytest.mark.parametrize("frequent", [1 << 17, 20])
def test_scores_match_a_plain_model(spark, words, monkeypatch, frequent):
    monkeypatch.setattr(ngram_model, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(ngram_model, "COUNTER_BYTES", 3000)
    rng = random.Random(7)
    phrases = [rng.choices(words, k=6) for _ in range(30)]
    texts = ODD[:9] + [" ".join(w for p in rng.choices(phrases, k=20) for w in p) for _ in range(150)]
    docs = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [None] for t in texts]
    fold = [zlib.crc32(str(i).encode()) % 7 for i in range(len(texts))]
    expected = plain_scores(docs, [f == 2 for f in fold], [f == 3 for f in fold])
    rows = {r.doc_id: r.score for r in ngram_model.score_texts(frame(spark, texts)).collect()}
    # The weights are learned from rounded estimates.
    assert [rows[i] for i in range(len(texts))] == pytest.approx(expected, rel=0.01)


def test_counts_beyond_32_bits_stay_whole():
    asked = [np.array([1, 5, 9]), np.array([5, 7])]
    replies, known = ngram_model._answers(asked, [np.array([0, 3 * 10**9, 2]), np.array([3 * 10**9, 0])])
    assert [r.tolist() for r in replies] == [[0, 6 * 10**9, 2], [6 * 10**9, 0]] and known == 2
    for values in ([], [0], [6 * 10**9, 1], [255, 256], [2**62]):
        data = ngram_model._planes(np.array(values, np.int64))
        assert ngram_model._from_planes(data, len(values)).tolist() == values


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """Spans by the plain patterns and checks, one kind after the other."""
    def digits(value):
        return re.sub("[^0-9]", "", value)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    found = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}")
                   for k, (name, pattern, valid) in enumerate(kinds)
                   for m in re.finditer(pattern, text) if valid(m[0]))
    return [span for *_, span in found]


def test_personal_data_spans(spark):
    rng = random.Random(11)
    texts = [None, "mail a.b@c.example.org_x@y.org or 1.2.3.4.5.6.7.8",
             "card 4111 1111-1111 1111 and 300.1.1.1", "call +1 (555) 010-9999. now", "a@b",
             "\U0001F600 q@r.st", "1234567890123456", "a" * 20_000 + "@b.c", "1." * 9_000]
    texts += ["".join(rng.choices("a@.+1234 -(", k=80)) for _ in range(300)]
    for row in find_personal_data(frame(spark, texts)).collect():
        expected = plain_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), texts[row.doc_id]
        assert set(expected) <= set(filter(None, row.spans.split(",")))


def test_benchmark_copies_and_edits_are_found(spark, words):
    rng = random.Random(8)
    item, other = rng.choices(words, k=40), rng.choices(words, k=30)
    filler = [rng.choices(words, k=200) for _ in range(4)]
    edited = [w for i, w in enumerate(item) if i % 11] + ["extra"]
    texts = [filler[0] + item + filler[1], filler[2] + edited + filler[3], filler[1], item[:10]]
    docs = frame(spark, [*map(" ".join, texts), None])
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontam.find_benchmark(docs, items).collect()}
    assert set(found) == {(0, 7), (1, 7)}
    assert found[0, 7].score == 1 and (found[0, 7].first_word, found[0, 7].end_word) == (200, 240)
    assert {r.doc_id for r in decontam.drop_contaminated(docs, items).collect()} == {2, 3, 4}


@pytest.mark.parametrize("full_copy", [False, True])
def test_benchmark_copies_with_regular_edits_are_found(spark, words, full_copy):
    rng = random.Random(12)
    items = [rng.choices(words, k=rng.randint(15, 60)) for _ in range(40)]
    def replaced(item, every):
        return [w if (i + 1) % every else f"new{i}" for i, w in enumerate(item)]
    def stretched(item):
        return [w for i, pair in enumerate(zip(item[::2], item[1::2])) for w in (*pair, f"new{i}")]
    copies = [edit for item in items for edit in (replaced(item, 5), replaced(item, 6), stretched(item))]
    texts = [rng.choices(words, k=80) + copy + rng.choices(words, k=80) for copy in copies]
    docs = frame(spark, map(" ".join, texts + items * full_copy))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontam.find_benchmark(docs, benchmark).collect()}
    expected = {(d, i) for d, text in enumerate(texts + items * full_copy)
                for i, item in enumerate(items) if plain_score(item, text) >= 0.6}
    assert found == expected and {(d, d // 3) for d in range(len(texts))} <= found


def test_short_and_unspaced_benchmark_items_are_found(spark, words):
    rng = random.Random(13)
    kana = [chr(c) for c in range(0x3042, 0x3094)]
    item, filler = "".join(rng.choices(kana, k=30)), "".join(rng.choices(kana, k=300))
    edited = "".join(c if i % 7 else "\u6f22" for i, c in enumerate(item))
    texts = [filler + item + filler, filler + edited + filler, filler, "who Wrote it", "wrote who", ""]
    benchmark = spark.createDataFrame([(1, item), (2, "who wrote"), (3, "it"), (4, " ")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id)
             for r in decontam.find_benchmark(frame(spark, texts), benchmark).collect()}
    assert found == {(0, 1), (1, 1), (3, 2), (3, 3)}


def plain_score(item, text):
    """The best local alignment of two word lists, as a share of a perfect copy's score."""
    if sum(word in text for word in item) < 0.6 * len(item):
        return 0
    row, best = [0] * (len(text) + 1), 0
    for word in item:
        new = [0]
        for j, other in enumerate(text):
            new.append(max(0, row[j] + (2 if word == other else -1), row[j + 1] - 1, new[j] - 1))
        row, best = new, max(best, *new)
    return best / (2 * len(item))


def test_quality_separates_held_out_texts(spark, words):
    rng = random.Random(9)
    def text(grade):
        marks = {0: ["vile"], 1: ["spam", "click"], 2: []}[grade]
        return " ".join(rng.choices(words, k=60) + marks * 2)
    grades = [rng.choice([0, 1, 2, 2]) for _ in range(3000)]
    docs = frame(spark, [text(g) for g in grades])
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:2600])], "doc_id long, grade int")
    model = quality.train_quality(docs, ratings)
    rows = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    right = [(rows[i].top_probability >= 0.5) == (grades[i] == 2) for i in range(2600, 3000)]
    assert sum(right) >= 380
    assert quality.select_quality(docs, model).columns == docs.columns


def test_licences_by_digest(spark):
    known = licences.known_licences(spark)
    mit = next(r.text for r in known.collect() if r.text.startswith("MIT License"))
    texts = [mit.upper().replace("\n\n", "\n\nCopyright (c) 2020 Someone\n\n", 1), mit + " more",
             "Hello.\nLicenced under the Apache License, version 2.0", None]
    rows = {r.doc_id: r for r in licences.find_licences(frame(spark, texts), known).collect()}
    assert rows[0].whole_text == "MIT" and rows[1].whole_text is None
    assert rows[2].notices == ["Apache-2.0"] and not rows[3].has_licence


def test_equivalent_spellings_of_neighbouring_words(spark):
    texts = ["Licence, licence LICENCE", "The copyright-owner copyright owner's", "Version version 2.0, v 3",
             "noncommercial noncommercial", "sublicences licencee"]
    got = frame(spark, texts).select(licences.normalised(F.col("text")).alias("n")).collect()
    assert [r.n for r in got] == ["license license license", "the copyright holder copyright holder s", "v 2 0 3",
                                  "non commercial non commercial", "sublicences licencee"]


def test_long_licences_and_headers(spark):
    files = Path(licences.__file__).with_name("licence_files")
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    whole = [(files / f"{name}.txt").read_text() for name in names]
    apache = whole[0].split("END OF TERMS")[0].replace("\n", "\r\n")
    header = """# Copyright 2020 Someone
        #
        # Licensed under the Apache License, Version 2.0 (the "License");
        # you may not use this file except in compliance with the License."""
    gnu = """/* A parser.
         *
         * This program is free software; you can redistribute it and/or modify
         * it under the terms of the GNU General Public License as published by the Free
         * Software Foundation; either version 2 of the License, or (at your option)
         * any later version.
         *
         * This program is distributed in the hope that it will be useful. */"""
    texts = [*whole, apache, header, gnu, "The terms\nof the licence\n\nare open."]
    found = licences.find_licences(frame(spark, texts), licences.known_licences(spark))
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].whole_text for i in range(8)] == [*names, "Apache-2.0"]
    assert [rows[i].notices for i in (8, 9, 10)] == [["Apache-2.0"], ["GPL-2.0"], []]


def test_empty_tables(spark):
    empty = frame(spark, ODD).limit(0)
    assert tokens.count_tokens(empty, tokenizer("word_bpe_49k.json")).count() == 0
    assert packing.pack(empty, tokenizer("word_bpe_49k.json"), 1).count() == 0
    assert jaccard.near_duplicates(empty).count() == 0
    assert ngram_model.score_texts(empty).count() == 0
    assert find_personal_data(empty).count() == 0
    assert licences.find_licences(empty, licences.known_licences(spark)).count() == 0
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert decontam.find_benchmark(empty, items).count() == 0
    assert decontam.find_benchmark(frame(spark, ODD), items.limit(0)).count() == 0
    ratings = spark.createDataFrame([], "doc_id long, grade int")
    model = quality.train_quality(empty, ratings)
    assert quality.score_quality(empty, model).count() == 0
    assert {r.top_probability > 0.99 for r in quality.score_quality(frame(spark, ODD), model).collect()} == {True}
    name = f"no_digests_{os.getpid()}"
    dedup.open_index(spark, name, run_path(spark, name))
    assert dedup.deduplicate(empty, name).count() == 0
    path = run_path(spark, "no-tokens")
    token_files.write_tokens(empty, path, tokenizer("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_tokens(spark, path).count() == 0
