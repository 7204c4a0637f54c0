"""Model jobs: training, registry, routing, status and model-based idea scoring.

Jobs that use models take ``registry``, the registry folder of an earlier training run
(``train_models`` writes it to ``<location>/registry``), so they need not train again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from engagekit.functions import numeric
from engagekit.models import evaluation, scenarios
from engagekit.models import training as T
from engagekit.operators import features as feat
from engagekit.operators import reports, scoring
from engagekit.plans.features import _silver, read_ideas
from engagekit.plans.ingestion import write_gold_tables
from engagekit.session import ensure_utc, run_path, ship_package, stored, work_path
from engagekit.sources.csv_io import file_ideas
from engagekit.sources.tables import read_table

#: Posts from this time on are the ones that a backtest predicts.
BACKTEST_CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.UTC)


def _training_table(spark: SparkSession, tables_dir: str, location: str) -> DataFrame:
    """Rebuild gold, then the training table, and read the training table back.

    Model fits then read a short lineage, and always train after gold is rebuilt.
    """
    ship_package(spark)
    write_gold_tables(_silver(spark, tables_dir), f"{location}/gold", f"{location}/training")
    return spark.read.schema(feat.TRAINING_SCHEMA).parquet(f"{location}/training")


def _dated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand of each training row: every dated post gives one."""
    return _silver(spark, tables_dir).where(F.col("published_at").isNotNull()).select(*T.BRAND)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.REGISTRY_SCHEMA).parquet(path)


def _registry(spark: SparkSession, tables_dir: str, path: str | None) -> DataFrame:
    """The registry at ``path``, or the one that training on the tables would write."""
    if path:
        return read_registry(spark, path)
    posts = _dated_posts(spark, tables_dir)
    return T.planned_registry(T.trainable_brands(posts), posts, dt.datetime.now(dt.UTC))


def trainable_brands(spark, tables_dir):
    return T.trainable_brands(_dated_posts(spark, tables_dir))


def model_status(spark, tables_dir, registry: str | None = None):
    ensure_utc(spark)
    return T.model_status(read_table(spark, tables_dir, "brands"),
                          _registry(spark, tables_dir, registry))


def route_model(spark, tables_dir, registry: str | None = None):
    ensure_utc(spark)
    routed = T.route_model(read_table(spark, tables_dir, "ideas"),
                           _registry(spark, tables_dir, registry))
    return routed.select("idea_id", "model_tier",
                         F.when(F.col("model_tier") == "brand", F.col("model_client_id"))
                         .alias("model_client_id"),
                         F.when(F.col("model_tier") == "brand", F.col("model_brand_id"))
                         .alias("model_brand_id"))


def _fit_brands(inputs: DataFrame, location: str) -> DataFrame:
    """Fit every trainable brand's forest under ``location``; returns the rows used by each."""
    trainable = T.trainable_brands(inputs)
    T.fit_brand_forests(inputs, trainable).write.mode("overwrite").parquet(
        f"{location}/brand_nodes")
    return T.fitted_counts(inputs, trainable)


def train_models(spark: SparkSession, training: DataFrame, location: str) -> DataFrame:
    """Train the global and per-brand models, persist them and write the registry.

    Returns the registry rows as written.
    """
    inputs = T.model_inputs(training)
    trained_at = dt.datetime.now(dt.UTC)
    total = training.count()
    # The last brands keep few tasks busy, so the global model is fitted beside them.
    with ThreadPoolExecutor(1) as beside:
        brands = beside.submit(inheritable_thread_target(spark)(_fit_brands), inputs, location)
        if total >= T.MIN_ROWS:
            T.fit_global(inputs).save(spark, f"{location}/global", T.TREE_SCHEMA)
        used = brands.result()
    T.registry_rows(spark, used, total, trained_at, location).write.mode(
        "overwrite").parquet(f"{location}/registry")
    return read_registry(spark, f"{location}/registry")


def stored_models(spark: SparkSession, tables_dir: str, registry: str | None = None) -> DataFrame:
    """The registry to score with: the one at ``registry``, or that of the posts in ``tables_dir``.

    Models are trained only where no registry exists for these very files of posts.
    """
    if registry:
        return read_registry(spark, registry)
    files = _silver(spark, tables_dir).select(F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")).distinct()
    count, state = files.agg(F.count("*"), F.bit_xor("file")).first()
    shared = work_path(spark, "model-registries", f"{count}-{(state or 0) & (2**64 - 1):016x}")
    try:
        models = read_registry(spark, shared)
        if not models.isEmpty():
            return models
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    location = run_path(spark, "models")
    models = train_models(spark, _training_table(spark, tables_dir, location), location)
    models.write.mode("ignore").parquet(shared)
    return models


def _trained_rows(spark: SparkSession, tables_dir: str, models: DataFrame, registry: str | None) -> DataFrame:
    """The training rows of the posts: those kept beside ``models`` if these were trained on the posts."""
    kept = None if registry else models.select("location").first()
    if kept is None:
        return stored(feat.training_dataset(_silver(spark, tables_dir)), "training")
    return spark.read.schema(feat.TRAINING_SCHEMA).parquet(f"{kept.location.rpartition('/')[0]}/training")


def predict_with_registry(spark: SparkSession, rows: DataFrame, registry: DataFrame) -> DataFrame:
    """(row_id, prediction) for routed rows, each scored by the model the registry names.

    ``rows`` carry row_id, model_tier, client_id, brand_id and the 27 features. Brand
    forests are scored together in one salted cogroup; a registry names one node table
    for each training run.
    """
    preds = []
    nodes = T.brand_nodes(spark, registry)
    if nodes is not None:
        brand_rows = rows.where(F.col("model_tier") == "brand").select(
            "row_id", *T.BRAND, *feat.FEATURE_ORDER)
        preds.append(T.score_with_brand_forests(brand_rows, nodes))
    overall = T.global_model(spark, registry)
    if overall is not None:
        preds.append(overall.transform(rows.where(F.col("model_tier") == "global")).select("row_id", "prediction"))
    if not preds:
        return rows.select("row_id", F.lit(None).cast("double").alias("prediction")).limit(0)
    return preds[0] if len(preds) == 1 else preds[0].unionByName(preds[1])


def train_engagement_models(spark, tables_dir, location: str | None = None):
    """Train every model under ``location`` (a new folder unless given); returns the registry."""
    ensure_utc(spark)
    location = location or run_path(spark, "models")
    training = _training_table(spark, tables_dir, location)
    registry = train_models(spark, training, location)
    return registry.select("tier", "client_id", "brand_id", "n_rows", "trained_at")


def train_global(spark, tables_dir):
    """Fit the global forest on every training row and return its fitted values."""
    ensure_utc(spark)
    location = run_path(spark, "models")
    training = _training_table(spark, tables_dir, location)
    inputs = T.model_inputs(training)
    total = training.count()
    if total < T.MIN_ROWS:
        return inputs.select(*T.KEY_COLUMNS, "label",
                             F.lit(None).cast("double").alias("prediction")).limit(0)
    model = T.fit_global(inputs)
    model.save(spark, f"{location}/global", T.TREE_SCHEMA)
    spark.createDataFrame(
        [("global", None, None, int(total), dt.datetime.now(dt.UTC), f"{location}/global")],
        T.REGISTRY_SCHEMA).write.mode("overwrite").parquet(f"{location}/registry")
    return model.transform(inputs).select(*T.KEY_COLUMNS, "label", "prediction")


def train_per_brand(spark, tables_dir):
    """Fit one forest per trainable brand and return each training row's fitted value."""
    ensure_utc(spark)
    location = run_path(spark, "models")
    training = _training_table(spark, tables_dir, location)
    inputs = T.model_inputs(training)
    used = _fit_brands(inputs, location)
    T.registry_rows(spark, used, 0, dt.datetime.now(dt.UTC), location).write.mode(
        "overwrite").parquet(f"{location}/registry")
    registry = read_registry(spark, f"{location}/registry")
    rows = (inputs.join(registry.select(*T.BRAND), T.BRAND, "left_semi")
            .withColumn("row_id", F.monotonically_increasing_id())
            .withColumn("model_tier", F.lit("brand")))
    rows.write.mode("overwrite").parquet(f"{location}/fitted_rows")
    rows = spark.read.schema(rows.schema).parquet(f"{location}/fitted_rows")
    preds = predict_with_registry(spark, rows, registry)
    return rows.join(preds, "row_id").select(*T.KEY_COLUMNS, "label", "prediction")


def _score_accepted(spark: SparkSession, accepted: DataFrame, history: DataFrame,
                    models: DataFrame) -> DataFrame:
    """(idea_id, client_id, brand_id, model_tier, predicted_engagement) of accepted ideas."""
    routed = T.route_model(accepted.select("idea_id", *T.BRAND), models)
    rows = (routed.join(feat.idea_features(accepted, history), "idea_id")
            .withColumn("row_id", F.col("idea_id")))
    preds = predict_with_registry(spark, rows, models)
    return (rows.select("idea_id", *T.BRAND, "model_tier", "row_id").join(preds, "row_id", "left")
            .drop("row_id").withColumnRenamed("prediction", "predicted_engagement"))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(feat.history_context_with_all(_silver(spark, tables_dir)), "history")


def score_ideas_with_models(spark, tables_dir, registry: str | None = None):
    """Validate ideas, route each to its model in the registry and score it."""
    ensure_utc(spark)
    accepted = read_ideas(spark, tables_dir)
    ship_package(spark)
    models = stored_models(spark, tables_dir, registry)
    ranked = scoring.rank_within_brand(
        _score_accepted(spark, accepted, _history(spark, tables_dir), models))
    return ranked.select("idea_id", "model_tier", "predicted_engagement",
                         F.col("rank").cast("int"))


def score_idea_files(spark, tables_dir, registry: str | None = None):
    """Read uploaded CSV files of ideas, score every idea and rank the ideas of each upload.

    Rejected ideas go to quarantine with their file, record and reason.
    """
    ensure_utc(spark)
    ship_package(spark)
    files = read_table(spark, tables_dir, "idea_files").withColumn("upload", F.monotonically_increasing_id())
    ideas = stored(file_ideas(files).withColumn("idea_id", F.monotonically_increasing_id()), "file-ideas")
    accepted, rejected = feat.validate_ideas(ideas)
    rejected.write.parquet(run_path(spark, "quarantined-file-ideas"))
    scored = _score_accepted(spark, accepted, _history(spark, tables_dir),
                             stored_models(spark, tables_dir, registry))
    found = (accepted.drop(*T.BRAND, "platform")
             .join(ideas.select("idea_id", "upload", "file_id", "record_no", "uploaded_by"), "idea_id")
             .join(scored.select("idea_id", "model_tier", "predicted_engagement"), "idea_id"))
    # All ideas of an upload came from one row of text, so one task can order them.
    best = Window.partitionBy("upload").orderBy(F.desc_nulls_last("predicted_engagement"), "record_no")
    return found.select("file_id", "record_no", "uploaded_by", "title", "duration_seconds", "hour",
                        "is_weekend", "tags", "category", "model_tier", "predicted_engagement",
                        F.row_number().over(best).alias("rank"))


def optimize_ideas_with_models(spark, tables_dir, registry: str | None = None):
    """The three best posting scenarios of each idea under its brand's model, with labels."""
    ensure_utc(spark)
    ship_package(spark)
    accepted, history = stored(read_ideas(spark, tables_dir), "ideas"), _history(spark, tables_dir)
    models = stored_models(spark, tables_dir, registry)
    shared = feat.scenario_inputs(accepted, reports.history_baseline(_silver(spark, tables_dir)), history)
    rows = (T.route_model(shared, models).withColumn("row_id", F.col("idea_id"))
            .withColumns({name: F.lit(0.0) for name in scenarios.VARYING}))
    original = _score_accepted(spark, accepted, history, models).select(
        "idea_id", "model_tier", F.col("predicted_engagement").alias("original_score"))
    found = scenarios.with_labels(scenarios.best_scenarios(rows, models))
    return original.join(found, original["idea_id"] == found["row_id"]).select(
        "idea_id", "option", "model_tier", "original_score", "duration_seconds", "publish_hour_utc",
        "has_money_symbol", "has_question_mark", "has_numbers", "predicted_engagement",
        "duration_label", "time_label", "title_label")


def model_fit_report(spark, tables_dir, registry: str | None = None):
    """Each model's error on its own training rows, beside the global model's on the same rows."""
    ensure_utc(spark)
    ship_package(spark)
    models = stored_models(spark, tables_dir, registry)
    training = _trained_rows(spark, tables_dir, models, registry)
    return evaluation.fit_report(T.model_inputs(training), models)


def _past_models(spark: SparkSession, training: DataFrame, location: str, cutoff: dt.datetime):
    """Model inputs before and from ``cutoff``, and the registry of models trained on the former."""
    past = training.where(F.col("published_at") < F.lit(cutoff))
    models = train_models(spark, past, location)
    later = training.where((F.col("published_at") >= F.lit(cutoff))
                           & numeric.finite_or_null("label_engagement_rate").isNotNull())
    return T.model_inputs(past), T.model_inputs(later), models


def backtest_models(spark, tables_dir, cutoff: dt.datetime = BACKTEST_CUTOFF):
    """Train on posts before ``cutoff``, predict the later ones and compare errors per brand."""
    ensure_utc(spark)
    location = run_path(spark, "backtest")
    return evaluation.backtest(*_past_models(spark, _training_table(spark, tables_dir, location), location, cutoff))


def idea_prediction_ranges(spark, tables_dir, registry: str | None = None,
                           cutoff: dt.datetime = BACKTEST_CUTOFF):
    """The predicted engagement of each idea with a range from errors on posts after ``cutoff``.

    Ideas are scored by the models of ``registry``; errors come from models that know only the
    posts before ``cutoff``.
    """
    ensure_utc(spark)
    ship_package(spark)
    models = stored_models(spark, tables_dir, registry)
    scored = _score_accepted(spark, read_ideas(spark, tables_dir), _history(spark, tables_dir), models)
    training = _trained_rows(spark, tables_dir, models, registry)
    _, later, past_models = _past_models(spark, training, run_path(spark, "backtest"), cutoff)
    return evaluation.prediction_ranges(scored, stored(evaluation.later_errors(later, past_models), "errors"))
