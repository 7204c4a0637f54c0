import datetime as dt

from pyspark.sql import functions as F

from engagekit.operators import features as feat
from engagekit.operators.ordering import exact_quantile, group_positions

SILVER = ("client_id string, brand_id string, platform string, platform_id string, "
          "content_title string, published_at timestamp, duration_seconds double, "
          "raw_views bigint, raw_likes bigint, raw_comments bigint, raw_shares bigint, "
          "total_engagement bigint, engagement_rate_pct double, category string")


def _posts(spark, n, start=dt.datetime(2024, 1, 1), step_hours=30, brand="b"):
    rows = []
    for i in range(n):
        rows.append(("c", brand, "youtube", f"p{i:03d}", "$ deal" if i % 3 == 0 else "plain",
                     start + dt.timedelta(hours=step_hours * i), float(60 + i),
                     1000 + 10 * i, 1, 1, 1, 3, float(i), "News"))
    return spark.createDataFrame(rows, SILVER)


def test_training_rows_use_earlier_posts_only(spark):
    base = _posts(spark, 40)
    changed = base.withColumn("raw_views", F.when(F.col("platform_id") >= "p030",
                                                  F.lit(999999)).otherwise(F.col("raw_views")))
    a = feat.training_dataset(base, chunk_rows=30).where("platform_id <= 'p030'")
    b = feat.training_dataset(changed, chunk_rows=30).where("platform_id <= 'p030'")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_chunked_windows_equal_single_chunk(spark):
    base = _posts(spark, 75).unionByName(_posts(spark, 12, brand="small"))
    small_chunks = feat.training_dataset(base, chunk_rows=30)
    one_chunk = feat.training_dataset(base, chunk_rows=1_000_000)
    assert sorted(map(tuple, small_chunks.collect())) == sorted(map(tuple, one_chunk.collect()))


def test_only_brands_beyond_a_chunk_are_numbered_across_tasks(spark, monkeypatch):
    numbered = []

    def positions(posts, *args):
        numbered.append({r.brand_id for r in posts.select("brand_id").distinct().collect()})
        return group_positions(posts, *args)

    monkeypatch.setattr(feat, "group_positions", positions)
    small = _posts(spark, 12, brand="small")
    assert feat.training_dataset(small, chunk_rows=30).count() == 12 and numbered == []
    both = small.unionByName(_posts(spark, 75, brand="large"))
    assert feat.training_dataset(both, chunk_rows=30).count() == 87
    assert numbered == [{"large"}, {"large"}]


def test_training_history_values(spark):
    rows = {r["platform_id"]: r for r in feat.training_dataset(_posts(spark, 8)).collect()}
    first, sixth = rows["p000"], rows["p006"]
    assert first["rolling_avg_views_5"] == 0 and first["days_since_last_post"] == 0
    assert sixth["rolling_avg_views_5"] == sum(1000 + 10 * i for i in range(1, 6)) / 5
    assert sixth["prev_video_views"] == 1050 and sixth["prev_video_has_money"] == 0
    # posts every 30 hours: t - 7 days covers the 5 previous posts (150 h < 168 h)
    assert sixth["brand_post_frequency_7"] == 5
    assert sixth["days_since_last_post"] == 1


def test_serving_context_matches_training_row(spark):
    posts = _posts(spark, 12)
    last = dt.datetime(2024, 1, 1) + dt.timedelta(hours=30 * 11)
    serving = feat.history_context(posts.where(F.col("platform_id") < "p011"), as_of=last).first()
    training = feat.training_dataset(posts).where("platform_id = 'p011'").first()
    for c in feat.HISTORY_FEATURES:
        assert serving[c] == training[c], c


def test_history_empty_scope_is_zero(spark):
    ideas = spark.createDataFrame(
        [(1, "c", "nobody", "youtube", "t", 60.0, 17, False, "", "Other")],
        "idea_id long, client_id string, brand_id string, platform string, title string, "
        "duration_seconds double, hour int, is_weekend boolean, tags string, category string")
    hist = feat.history_context_with_all(_posts(spark, 3))
    row = feat.idea_features(ideas, hist).first()
    assert all(row[c] == 0 for c in feat.HISTORY_FEATURES)


def test_group_positions_split_hot_group(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.lit("cold")).alias("g"),
        (F.col("id") * 7919 % 5000).alias("v"))
    out = group_positions(df.repartition(16), ["g"], [F.col("v").asc()], "pos")
    got = {(r["g"], r["v"]): r["pos"] for r in out.collect()}
    for g in ("hot", "cold"):
        values = sorted(v for (gg, v) in got if gg == g)
        assert [got[(g, v)] for v in values] == list(range(1, len(values) + 1))


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([("a", float(x)) for x in [1, 2, 3, 4, 10]] + [("b", 5.0)]
                               + [("c", None)], "g string, v double")
    got = {r["g"]: r["threshold"] for r in exact_quantile(df, ["g"], "v", 0.8).collect()}
    # h = 1 + 0.8 * 4 = 4.2 -> 4 + 0.2 * (10 - 4)
    assert abs(got["a"] - 5.2) < 1e-12 and got["b"] == 5.0 and "c" not in got
