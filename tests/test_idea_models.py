"""Scoring idea files, finding scenarios and measuring errors with trained models.

All ideas and posts are made up for the tests.
"""

import csv
import datetime as dt
import io
import random

import numpy as np
import pytest
from engagekit.models import training as T
from engagekit.operators.features import FEATURE_ORDER
from engagekit.plans import modeling
from engagekit.sources.csv_io import file_ideas
from engagekit.sources.tables import SCHEMAS

COLUMNS = ["title", "duration_seconds", "hour", "is_weekend", "tags", "category"]
TITLES = ["plain", 'the "best" one', "a, b", "two\nlines", "win\r\ndows", ' " ', "\ttabs ", "", '""', ",", "é 🔥", "'"]


def write_file(records, columns, line_end):
    out = io.StringIO()
    writer = csv.DictWriter(out, columns, extrasaction="ignore", lineterminator=line_end, restval="draft")
    writer.writeheader()
    for record in records:
        writer.writerow(record)
        out.write(line_end if record["hour"] == "3" else "")       # a blank line
    return out.getvalue()


def read(spark, texts):
    files = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "file_id long, csv_text string")
    rows = file_ideas(files).orderBy("file_id", "record_no").collect()
    return [[tuple(r[c] for c in ["record_no", *COLUMNS]) for r in rows if r.file_id == i] for i in range(len(texts))]


def test_layout_of_a_file_never_changes_its_ideas(spark):
    rng = random.Random(1)
    records = [{"title": rng.choice(TITLES), "duration_seconds": rng.choice(["60", "90.5", "ten minutes", ""]),
                "hour": str(rng.randrange(8)), "is_weekend": rng.choice(["True", "FALSE", "", "maybe"]),
                "tags": rng.choice(TITLES), "category": "Vlog"} for _ in range(60)]
    texts = [write_file(records, COLUMNS, "\n"), write_file(records, COLUMNS, "\r\n"),
             write_file(records, [*reversed(COLUMNS), "notes"], "\n"), "﻿" + write_file(records, COLUMNS, "\n"),
             write_file(records, COLUMNS[:2], "\n"), None, "", "title,duration_seconds\n"]
    found = read(spark, texts)
    truth = {"True": True, "FALSE": False}
    expected = [(i, r["title"] or None, float(r["duration_seconds"]) if r["duration_seconds"][:1].isdigit() else None,
                 int(r["hour"]), truth.get(r["is_weekend"]), r["tags"] or None, r["category"])
                for i, r in enumerate(records, 1)]
    assert found[:4] == [expected] * 4
    assert found[4] == [(*r[:3], None, None, None, None) for r in expected]
    assert found[5:] == [[], [], []]


def test_long_files_and_fields_are_read_whole(spark):
    long = "word, " * 200_000
    [rows] = read(spark, [f'title,hour\n"{long}",4\n' + "x,5\r\n" * 100_000])
    assert rows[0][1] == long and len(rows) == 100_001 and rows[-1][1] == "x" and rows[-1][3] == 5


def scenario_rows(base):
    """All scenarios of one idea as plain model inputs, by their definition."""
    out = []
    for duration in (240, 360, 480, 600, 900, 1200):
        for hour in range(0, 24, 2):
            for flags in range(8):
                row = dict(zip(FEATURE_ORDER, base))
                row |= {"duration_seconds": duration, "publish_hour_utc": hour, "has_money_symbol": flags >> 2,
                        "has_question_mark": flags >> 1 & 1, "has_numbers": flags & 1,
                        "prev_video_has_money": flags >> 2}
                out.append([float(row[c]) for c in FEATURE_ORDER])
    return np.array(out)


def planted(n, seed):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, len(FEATURE_ORDER)))
    X[:, 0], X[:, 13] = rng.choice([100, 300, 500, 800, 1300], n), rng.integers(0, 24, n)
    X[:, [4, 5, 6, 21]] = rng.integers(0, 2, (n, 4))
    return X, X[:, 0] / 400 - np.abs(X[:, 13] - 15) / 5 + 2 * X[:, 4] * (X[:, 16] > 0) + X[:, 23]


def posts_table(spark, path, later_rate):
    rng = random.Random(4)
    start, rows = dt.datetime(2024, 1, 1), []
    for brand, n in (("a", 40), ("b", 30), ("few", 3)):
        rows += [("c", brand, "youtube", f"{brand}{i}", rng.choice(["Win $5", "why?", "top 10"]),
                  start + dt.timedelta(hours=31 * i), 60.0 * rng.randint(1, 9), rng.randint(1, 900), 1, 1, 1, 3,
                  rng.random() * 9, "Vlog") for i in range(n)]
        rows.append(("c", brand, "youtube", f"{brand}-later", "Win $5", dt.datetime(2024, 11, 1), 90.0, 7, 1, 1, 1, 3,
                     later_rate, "Vlog"))
    rows.append(("c", "a", "youtube", "unrated", "x", dt.datetime(2024, 11, 2), 90.0, 7, 1, 1, 1, 3, None, "Vlog"))
    spark.createDataFrame(rows, SCHEMAS["post_stats"]).write.parquet(f"{path}/post_stats.parquet")
    return rows


def test_backtest_models_never_see_later_rates(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(T, "N_TREES", 8)
    found = {}
    for rate in (2.0, 1000.0):
        rows = posts_table(spark, f"{scratch_dir}/{rate}", rate)
        found[rate] = {r.brand_id: r for r in modeling.backtest_models(spark, f"{scratch_dir}/{rate}").collect()}
    assert {b: (r.model_tier, r.train_rows, r.test_rows) for b, r in found[2.0].items()} == {
        "a": ("brand", 40, 1), "b": ("brand", 30, 1), "few": ("global", 73, 1)}
    for brand, r in found[2.0].items():
        for error in ("mae", "global_mae", "baseline_mae"):
            # One post was predicted, far below 1,000: both runs must agree on the prediction.
            assert r[error] == pytest.approx(abs(1000 - found[1000.0][brand][error] - 2))
        past = [x[12] for x in rows[:-1] if x[5].year == 2024 and x[5].month < 10 and x[1] in (brand, *"ab" * (brand == "few"))]
        assert r.baseline_mae == pytest.approx(abs(np.mean(past) - 2))
    assert found[2.0]["few"].mae == found[2.0]["few"].global_mae


def test_ranges_use_the_backtest(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(T, "N_TREES", 8)
    posts_table(spark, scratch_dir, 3.0)
    spark.createDataFrame([(n, "c", brand, "youtube", "Win $5", 60.0, 12, False, "", "Vlog", None)
                           for n, brand in enumerate(["a", "b", "few", "All"])],
                          SCHEMAS["ideas"]).write.parquet(f"{scratch_dir}/ideas.parquet")
    ranges = modeling.idea_prediction_ranges(spark, scratch_dir).collect()
    # One later post a brand: its error is the brand's mean error, and 80 % of three are all three.
    worst = max(r.mae for r in modeling.backtest_models(spark, scratch_dir).collect())
    assert [(r.range_scope, r.error_rows) for r in ranges] == [("all", 3)] * 4
    assert [r.margin for r in ranges] == pytest.approx([worst] * 4)
    assert {r.idea_id: r.model_tier for r in ranges} == {0: "brand", 1: "brand", 2: "global", 3: "global"}
