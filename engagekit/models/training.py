"""Training, registry, routing and scoring of engagement models.

* The global model is a forest over every training row, grown by all tasks together.
* Each brand with at least ``MIN_ROWS`` rows gets its own forest. Brands are
  trained in parallel, one task per brand (``applyInPandas``), and the fitted
  trees are stored as a table with a row for each. A forest is fitted on about ``FIT_ROWS``
  rows at most, chosen by a hash of their content, so no task has to hold an
  oversized brand and every brand gets the same learner.
* A registry table records every model: tier, tenant, rows used, time, location.
* Ideas are routed to their brand's model, else the global one, else none.
  Brand models meet their rows in groups of about ``SCORED_ROWS``, so a brand
  with many rows is spread over as many tasks as it needs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from engagekit.functions import numeric
from engagekit.models.forest import fit_forest, predict_forest, tree_rows
from engagekit.models.global_forest import GlobalForest, fit_trees
from engagekit.operators.features import FEATURE_ORDER
from engagekit.session import ship_package

BRAND = ["client_id", "brand_id"]
MIN_ROWS = 5
N_TREES = 100
MAX_DEPTH = 6
SEED = 42
#: Labelled rows that one brand's forest is fitted on, about; smaller brands use all of theirs.
FIT_ROWS = 200_000
#: Rows per partition of the global fit, for up to MANY_PARTITIONS; beyond these partitions grow
#: up to LARGE_PARTITION_ROWS. For each level of the trees every partition sends histograms of all
#: nodes, tens of MB however few its rows are, so their number must not grow with the rows.
GLOBAL_PARTITION_ROWS, MANY_PARTITIONS, LARGE_PARTITION_ROWS = 8_000, 96, 1_000_000
#: Rows of one brand that one task scores, about.
SCORED_ROWS = 50_000

TREE_SCHEMA = StructType([
    StructField("client_id", StringType()), StructField("brand_id", StringType()),
    StructField("tree", IntegerType()), StructField("feature", ArrayType(IntegerType())),
    StructField("threshold", ArrayType(DoubleType())), StructField("left", ArrayType(IntegerType())),
    StructField("right", ArrayType(IntegerType())), StructField("value", ArrayType(DoubleType()))])
REGISTRY_SCHEMA = StructType([
    StructField("tier", StringType()), StructField("client_id", StringType()),
    StructField("brand_id", StringType()), StructField("n_rows", LongType()),
    StructField("trained_at", TimestampType()), StructField("location", StringType())])
KEY_COLUMNS = ["client_id", "brand_id", "platform", "platform_id", "published_at"]


def model_inputs(training: DataFrame) -> DataFrame:
    """Training rows with nulls in features, and labels that are no finite number, read as 0."""
    return training.select(
        *KEY_COLUMNS,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_ORDER],
        F.coalesce(numeric.finite_or_null("label_engagement_rate"), F.lit(0.0)).alias("label"))


def trainable_brands(training: DataFrame) -> DataFrame:
    """Brands with at least MIN_ROWS rows in ``training``, which needs only the brand columns."""
    return (training.groupBy(*BRAND).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= MIN_ROWS))


def global_row_count(training: DataFrame) -> DataFrame:
    return training.agg(F.count(F.lit(1)).alias("n_rows"))


def global_partitions(rows: int) -> int:
    return max(1, min(rows // GLOBAL_PARTITION_ROWS, MANY_PARTITIONS), rows // LARGE_PARTITION_ROWS)


def fit_global(inputs: DataFrame) -> GlobalForest:
    """Fit one forest on all rows; the same rows give the same model however they are laid out."""
    ship_package(inputs.sparkSession)
    return GlobalForest(fit_trees(inputs, FEATURE_ORDER, "label", global_partitions(inputs.count()), N_TREES,
                                  MAX_DEPTH, SEED), FEATURE_ORDER)


def _train_brand(pdf: pd.DataFrame) -> pd.DataFrame:
    X = pdf[FEATURE_ORDER].to_numpy(dtype=float)
    y = pdf["label"].to_numpy(dtype=float)
    # Posts may share a key; their values then decide, not the order in which rows arrive.
    order = np.lexsort([y, *X.T, pdf["platform_id"].astype(str).to_numpy(),
                        pdf["platform"].astype(str).to_numpy(),
                        pdf["published_at"].astype("int64").to_numpy()])
    trees = tree_rows(fit_forest(X[order], y[order], N_TREES, MAX_DEPTH, seed=SEED))
    trees.insert(0, "brand_id", pdf["brand_id"].iloc[0])
    trees.insert(0, "client_id", pdf["client_id"].iloc[0])
    return trees


def fit_rows(inputs: DataFrame, trainable: DataFrame) -> DataFrame:
    """The rows that brand forests are fitted on: all of a brand's, or about FIT_ROWS of them.

    They come partitioned by brand.
    """
    # Fitting is CPU-heavy per brand while the rows are few bytes: an explicit
    # partition count keeps adaptive execution from packing all brands into
    # one task. The join and a groupBy on the same keys reuse this partitioning.
    n = 4 * inputs.sparkSession.sparkContext.defaultParallelism
    # Hashed before rows move, so a caller who needs few columns moves only those.
    hashed = inputs.withColumn("_hash", F.xxhash64(*inputs.columns))
    sizes = trainable.select(*BRAND, "n_rows").repartition(n, *BRAND)
    return (hashed.repartition(n, *BRAND).join(sizes, BRAND)
            .where(F.pmod("_hash", "n_rows") < FIT_ROWS).drop("_hash", "n_rows"))


def fitted_counts(inputs: DataFrame, trainable: DataFrame) -> DataFrame:
    """How many rows :func:`fit_rows` gives for each brand; only those of brands above FIT_ROWS are looked at."""
    large = trainable.where(F.col("n_rows") > FIT_ROWS)
    theirs = inputs.join(large.select(*BRAND), BRAND, "left_semi").select(*inputs.columns)
    chosen = fit_rows(theirs, large).groupBy(*BRAND).agg(F.count(F.lit(1)).alias("n_rows"))
    return trainable.where(F.col("n_rows") <= FIT_ROWS).dropna(subset=BRAND).unionByName(chosen)


def fit_brand_forests(inputs: DataFrame, trainable: DataFrame) -> DataFrame:
    """The trees of every trainable brand."""
    return fit_rows(inputs, trainable).groupBy(*BRAND).applyInPandas(_train_brand, TREE_SCHEMA)


def _score_brand(key, ideas: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    if ideas.empty:
        return pd.DataFrame({"row_id": pd.Series(dtype="int64"),
                             "prediction": pd.Series(dtype="float64")})
    X = ideas[FEATURE_ORDER].to_numpy(dtype=float)
    pred = predict_forest(nodes, X)
    return pd.DataFrame({"row_id": ideas["row_id"].to_numpy(dtype="int64"), "prediction": pred})


def meet_forests(rows: DataFrame, nodes: DataFrame, score: Callable, schema) -> DataFrame:
    """What ``score(key, rows, nodes)`` gives for each brand's rows and the nodes of its forest.

    Rows are dealt on row_id into groups of about SCORED_ROWS, and each group of a brand gets
    a copy of its trees.
    """
    sizes = (rows.groupBy(*BRAND).agg(F.count(F.lit(1)).alias("_n"))
             .select(*BRAND, F.ceil(F.col("_n") / SCORED_ROWS).cast("int").alias("_groups")))
    # Both salts must have one type: partitioning hashes an int and a long differently.
    own = F.pmod(F.xxhash64("row_id"), F.col("_groups")).cast("int")
    dealt = rows.join(sizes, BRAND).withColumn("_salt", own).drop("_groups")
    copied = nodes.join(sizes, BRAND).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_groups") - 1))).drop("_groups")
    # Much work on few bytes: with a fixed number of tasks brands are not merged into one.
    n = max(4 * rows.sparkSession.sparkContext.defaultParallelism,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (dealt.repartition(n, *BRAND, "_salt").groupBy(*BRAND, "_salt")
            .cogroup(copied.repartition(n, *BRAND, "_salt").groupBy(*BRAND, "_salt"))
            .applyInPandas(score, schema))


def score_with_brand_forests(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Predictions for rows (row_id, client_id, brand_id, features) from their brand's nodes."""
    out = StructType([StructField("row_id", LongType()), StructField("prediction", DoubleType())])
    return meet_forests(rows, nodes, _score_brand, out)


def brand_nodes(spark: SparkSession, registry: DataFrame) -> DataFrame | None:
    """The trees of all brand models; a registry names one table for each training run."""
    paths = [r.location for r in registry.where("tier = 'brand'").select("location").distinct().collect()]
    return spark.read.schema(TREE_SCHEMA).parquet(*paths) if paths else None


def global_nodes(spark: SparkSession, registry: DataFrame) -> DataFrame | None:
    """The trees of the global model."""
    found = registry.where("tier = 'global'").select("location").first()
    return found and spark.read.schema(TREE_SCHEMA).parquet(found.location)


def global_model(spark: SparkSession, registry: DataFrame) -> GlobalForest | None:
    nodes = global_nodes(spark, registry)
    return nodes and GlobalForest(nodes.toPandas(), FEATURE_ORDER)      # one forest of bounded size


def registry_rows(spark: SparkSession, trainable: DataFrame, total_rows: int,
                  trained_at: dt.datetime, location: str) -> DataFrame:
    """One registry row per model: the global one (if trained) and each brand's."""
    brands = trainable.select(
        F.lit("brand").alias("tier"), *BRAND, F.col("n_rows").cast("bigint"),
        F.lit(trained_at).cast("timestamp").alias("trained_at"),
        F.lit(f"{location}/brand_nodes").alias("location"))
    if total_rows < MIN_ROWS:
        return brands
    glob = spark.createDataFrame(
        [("global", None, None, int(total_rows), trained_at, f"{location}/global")],
        REGISTRY_SCHEMA)
    return glob.unionByName(brands)


def planned_registry(trainable: DataFrame, training: DataFrame,
                     trained_at: dt.datetime) -> DataFrame:
    """Registry rows a training run over ``training`` would write, without training."""
    total = global_row_count(training).where(F.col("n_rows") >= MIN_ROWS).select(
        F.lit("global").alias("tier"), F.lit(None).cast("string").alias("client_id"),
        F.lit(None).cast("string").alias("brand_id"), F.col("n_rows").cast("bigint"),
        F.lit(trained_at).cast("timestamp").alias("trained_at"),
        F.lit(None).cast("string").alias("location"))
    brands = trainable.select(F.lit("brand").alias("tier"), *BRAND,
                              F.col("n_rows").cast("bigint"),
                              F.lit(trained_at).cast("timestamp").alias("trained_at"),
                              F.lit(None).cast("string").alias("location"))
    return total.unionByName(brands)


def route_model(ideas: DataFrame, registry: DataFrame) -> DataFrame:
    """Brand model if the brand has one (never for brand 'All'), else global, else none."""
    brand_models = registry.where(F.col("tier") == "brand").select(
        F.col("client_id").alias("model_client_id"), F.col("brand_id").alias("model_brand_id"))
    has_global = registry.where(F.col("tier") == "global").select(
        F.lit(1).alias("_one"), F.lit(True).alias("_global")).limit(1)
    joined = (ideas.join(brand_models, (ideas["client_id"] == brand_models["model_client_id"])
                         & (ideas["brand_id"] == brand_models["model_brand_id"])
                         & (ideas["brand_id"] != F.lit("All")), "left")
              .withColumn("_one", F.lit(1))
              .join(F.broadcast(has_global), "_one", "left").drop("_one"))
    tier = (F.when(F.col("model_brand_id").isNotNull(), F.lit("brand"))
            .when(F.col("_global"), F.lit("global")).otherwise(F.lit("none")))
    return joined.withColumn("model_tier", tier).drop("_global")


def model_status(brands: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (organization_id, brand_id): 'brand', 'global' or 'not_trained', with the time."""
    pairs = brands.select("organization_id", "brand_id").distinct()
    own = registry.where(F.col("tier") == "brand").select(
        F.col("client_id").alias("organization_id"), "brand_id",
        F.col("trained_at").alias("_brand_at"))
    glob = registry.where(F.col("tier") == "global").select(
        F.lit(1).alias("_one"), F.col("trained_at").alias("_global_at")).limit(1)
    joined = (pairs.join(own, ["organization_id", "brand_id"], "left")
              .withColumn("_one", F.lit(1))
              .join(F.broadcast(glob), "_one", "left").drop("_one"))
    status = (F.when(F.col("_brand_at").isNotNull(), F.lit("brand"))
              .when(F.col("_global_at").isNotNull(), F.lit("global"))
              .otherwise(F.lit("not_trained")))
    return joined.select("organization_id", "brand_id", status.alias("status"),
                         F.coalesce(F.col("_brand_at"), F.col("_global_at")).alias("trained_at"))
