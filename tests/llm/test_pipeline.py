"""The corpus pipeline on small tables. All texts are made up for the tests."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, path, texts, grades, items):
    docs = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(g > 1), int(g == 0)) for i, g in grades],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string"
                          ).write.parquet(f"{path}/benchmark.parquet")


def test_every_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(8)
    good, bad = (["".join(rng.choices(letters, k=6)) for _ in range(300)] for letters in ("abcdefg", "uvwxyz"))
    texts = [" ".join(rng.choices(bad if i % 4 == 0 else good, k=120)) for i in range(160)]
    grades = [(i, 0 if i % 8 == 0 else 1 if i % 4 == 0 else 2) for i in range(120)]
    item = " ".join(rng.choices(good, k=25))
    plain = len(texts)
    texts += [texts[1].replace(" ", "  "), texts[2] + " end", texts[3][:300] + " " + item + " " + texts[3][300:]]
    write_tables(spark, scratch_dir, texts, grades, [item])
    placed = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().collect()}
    assert placed == {i for i in range(plain) if i % 4 and i != 1} | {plain}      # the longer exact copy stays


def test_empty_tables_give_no_sequences(spark, scratch_dir):
    write_tables(spark, os.path.join(scratch_dir, "empty"), [], [], [])
    assert corpus_pipeline.run(spark, os.path.join(scratch_dir, "empty")).count() == 0
