import threading

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from engagekit.models import training as T
from engagekit.operators.features import FEATURE_ORDER
from engagekit.session import ship_package


def _planted(n, seed):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, len(FEATURE_ORDER)))
    y = 4 * X[:, 0] - 2 * (X[:, 13] > 0) + rng.normal(scale=0.2, size=n)
    return X, y


def test_rows_used_are_counted_for_large_brands_only(spark, monkeypatch):
    monkeypatch.setattr(T, "FIT_ROWS", 50)
    inputs = T.model_inputs(_training_frame(spark, {"small": 20, "large": 120, "four": 4}))
    trainable, looked_at, fit_rows = T.trainable_brands(inputs), [], T.fit_rows
    expected = {r.brand_id: r["count"] for r in fit_rows(inputs, trainable).groupBy("brand_id").count().collect()}
    monkeypatch.setattr(T, "fit_rows", lambda rows, brands: looked_at.append(rows.count()) or fit_rows(rows, brands))
    assert {r.brand_id: r.n_rows for r in T.fitted_counts(inputs, trainable).collect()} == expected
    assert looked_at == [120]


def test_histograms_of_the_global_fit_do_not_grow_with_its_rows():
    assert [T.global_partitions(n) for n in (5, 80_000)] == [1, 10]
    assert T.global_partitions(40_000_000) <= 100


def _training_frame(spark, brands):
    rows = []
    for b, n in brands.items():
        X, y = _planted(n, hash(b) % 1000)
        for i in range(n):
            rows.append(("c", b, "youtube", f"{b}-{i}", None,
                         *[float(v) for v in X[i]], float(y[i])))
    cols = ["client_id", "brand_id", "platform", "platform_id", "published_at",
            *FEATURE_ORDER, "label_engagement_rate"]
    schema = ", ".join(f"{c} {'timestamp' if c == 'published_at' else 'string' if i < 5 else 'double'}"
                       for i, c in enumerate(cols))
    return spark.createDataFrame(rows, schema)


def test_brand_models_route_at_four_and_five_rows(spark):
    ship_package(spark)
    training = _training_frame(spark, {"four": 4, "five": 5, "big": 60})
    trainable = {r["brand_id"] for r in T.trainable_brands(training).collect()}
    assert trainable == {"five", "big"}
    inputs = T.model_inputs(training)
    nodes = T.fit_brand_forests(inputs, T.trainable_brands(training))
    rows = (inputs.where(F.col("brand_id") != "four")
            .withColumn("row_id", F.monotonically_increasing_id()))
    preds = T.score_with_brand_forests(rows.select("row_id", *T.BRAND, *FEATURE_ORDER), nodes)
    joined = rows.join(preds, "row_id").select("brand_id", "label", "prediction").toPandas()
    for brand, g in joined.groupby("brand_id"):
        assert g["prediction"].between(g["label"].min(), g["label"].max()).all(), brand
    big = joined[joined.brand_id == "big"]
    assert ((big.prediction - big.label) ** 2).mean() < ((big.label - big.label.mean()) ** 2).mean()


def test_rows_meet_their_brand_in_one_shuffle(spark, scratch_dir):
    _training_frame(spark, {"a": 20, "b": 30}).write.parquet(f"{scratch_dir}/training")
    inputs = T.model_inputs(spark.read.parquet(f"{scratch_dir}/training"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = T.fit_brand_forests(inputs, T.trainable_brands(inputs))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 3      # the rows, brand counts, and their partial sums


def test_brand_models_are_fitted_beside_the_global_one(spark, scratch_dir, monkeypatch):
    from engagekit.plans import modeling
    started, fit_brands, fit_global = threading.Event(), modeling._fit_brands, T.fit_global

    def brands(*args):
        started.set()
        return fit_brands(*args)

    def overall(inputs):
        assert started.wait(30)
        return fit_global(inputs)

    monkeypatch.setattr(modeling, "_fit_brands", brands)
    monkeypatch.setattr(T, "fit_global", overall)
    registry = modeling.train_models(spark, _training_frame(spark, {"a": 20, "b": 3}), scratch_dir)
    assert {(r.tier, r.brand_id, r.n_rows) for r in registry.collect()} == {("global", None, 23), ("brand", "a", 20)}


def test_brand_model_does_not_depend_on_the_order_of_posts_with_one_key():
    X, y = _planted(80, 6)
    rows = pd.DataFrame(X, columns=FEATURE_ORDER).assign(
        label=y, client_id="c", brand_id="b", platform="youtube", platform_id="same",
        published_at=pd.Timestamp("2024-01-01"))
    pd.testing.assert_frame_equal(T._train_brand(rows), T._train_brand(rows[::-1]))


def test_one_brand_never_changes_another(spark):
    ship_package(spark)
    base = _training_frame(spark, {"x": 30, "y": 30})
    other = base.withColumn("label_engagement_rate",
                            F.when(F.col("brand_id") == "y", F.lit(100.0))
                            .otherwise(F.col("label_engagement_rate")))

    def fitted(training):
        inputs = T.model_inputs(training).where("brand_id = 'x'")
        nodes = T.fit_brand_forests(T.model_inputs(training), T.trainable_brands(training))
        rows = inputs.withColumn("row_id", F.monotonically_increasing_id())
        preds = T.score_with_brand_forests(rows.select("row_id", *T.BRAND, *FEATURE_ORDER), nodes)
        return sorted(r["prediction"] for r in preds.collect())

    assert fitted(base) == fitted(other)


def test_routing_and_status(spark):
    import datetime as dt
    registry = spark.createDataFrame(
        [("global", None, None, 100, dt.datetime(2025, 1, 1), "g"),
         ("brand", "c", "own", 10, dt.datetime(2025, 1, 2), "n")], T.REGISTRY_SCHEMA)
    ideas = spark.createDataFrame([(1, "c", "own"), (2, "c", "All"), (3, "c", "other")],
                                  "idea_id long, client_id string, brand_id string")
    tiers = {r["idea_id"]: r["model_tier"] for r in T.route_model(ideas, registry).collect()}
    assert tiers == {1: "brand", 2: "global", 3: "global"}
    no_global = registry.where("tier = 'brand'")
    tiers = {r["idea_id"]: r["model_tier"] for r in T.route_model(ideas, no_global).collect()}
    assert tiers == {1: "brand", 2: "none", 3: "none"}
    brands = spark.createDataFrame([("c", "own"), ("c", "own"), ("c", "new")],
                                   "organization_id string, brand_id string")
    status = {r["brand_id"]: (r["status"], r["trained_at"].day)
              for r in T.model_status(brands, registry).collect()}
    assert status == {"own": ("brand", 2), "new": ("global", 1)}


def test_large_brand_gets_the_same_learner_on_a_bounded_choice_of_rows(
        spark, scratch_dir, monkeypatch):
    from engagekit.plans import modeling
    ship_package(spark)
    monkeypatch.setattr(T, "FIT_ROWS", 50)
    training = _training_frame(spark, {"small": 20, "large": 120, "four": 4})
    registry = modeling.train_models(spark, training, scratch_dir)
    models = {(r.tier, r.brand_id): r for r in registry.collect()}
    assert set(models) == {("global", None), ("brand", "small"), ("brand", "large")}
    assert models["brand", "small"].n_rows == 20
    assert 25 <= models["brand", "large"].n_rows <= 75
    routed = T.route_model(
        training.select("client_id", "brand_id").distinct(), registry)
    tiers = {r.brand_id: r.model_tier for r in routed.collect()}
    assert tiers == {"small": "brand", "large": "brand", "four": "global"}
    rows = (T.model_inputs(training).join(routed, T.BRAND)
            .withColumn("row_id", F.monotonically_increasing_id()))
    preds = modeling.predict_with_registry(spark, rows, registry)
    joined = rows.join(preds, "row_id").collect()
    assert len(joined) == rows.count()
    for brand in ("small", "large"):
        mine = [r for r in joined if r.brand_id == brand]
        labels = [r.label for r in mine]
        fitted = np.array([r.prediction for r in mine])
        assert min(labels) - 1e-9 <= fitted.min() and fitted.max() <= max(labels) + 1e-9
        assert ((fitted - np.array(labels)) ** 2).mean() < np.var(labels)


def test_global_model_does_not_depend_on_partitioning(spark):
    inputs = T.model_inputs(_training_frame(spark, {"a": 60, "b": 40}))

    def fitted(rows):
        return [r.prediction for r in
                T.fit_global(rows).transform(inputs).orderBy("platform_id").collect()]

    assert np.allclose(fitted(inputs.repartition(7)), fitted(inputs.coalesce(1)), rtol=1e-9)


def test_labels_that_are_no_number_count_as_zero(spark):
    training = _training_frame(spark, {"a": 5}).withColumn(
        "label_engagement_rate", F.lit(float("nan")))
    assert {r.label for r in T.model_inputs(training).collect()} == {0.0}
