"""The whole refresh as one job: new pages to bronze, then silver, gold and models."""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions import numeric
from engagekit.models import training as T
from engagekit.operators import silver
from engagekit.operators.features import TRAINING_SCHEMA
from engagekit.plans.ingestion import write_gold_tables
from engagekit.plans.modeling import train_models
from engagekit.session import ensure_utc, run_path, ship_package
from engagekit.sources import bronze as B
from engagekit.sources.tables import read_table
from engagekit.sources.versions import publish, published


def _new_records(landed: DataFrame, connections: DataFrame, bronze: DataFrame) -> DataFrame:
    """Bronze rows of a batch of landed pages, newer than every row of ``bronze``.

    A post that the batch holds several times gets times in the order of request, source, page
    and position, so that its last occurrence becomes its state.
    """
    last = bronze.agg(F.max("ingested_at")).first()[0]
    start = F.greatest(F.lit(last).cast("timestamp"), F.lit(dt.datetime.now(dt.UTC)).cast("timestamp"))
    in_order = Window.partitionBy(*silver.SILVER_KEY).orderBy("request_id", "source_endpoint", "page_no", "position")
    return B.sync_landed_pages(landed, connections).withColumn("ingested_at", F.timestamp_micros(
        F.unix_micros(start) + F.row_number().over(in_order))).select(*B.BRONZE_COLUMNS)


def _brand_states(current: DataFrame, new: DataFrame, registry: DataFrame) -> DataFrame:
    states = current.groupBy(*T.BRAND).agg(
        F.count(F.lit(1)).alias("silver_posts"), numeric.sum_or_zero("raw_views").alias("total_views"),
        F.avg("engagement_rate_pct").alias("avg_rate"), F.count("published_at").alias("training_rows"))
    appended = new.groupBy(*T.BRAND).agg(F.count(F.lit(1)).alias("new_records"))
    return T.route_model(states.join(appended, T.BRAND, "left"), registry).select(
        *T.BRAND, F.coalesce("new_records", F.lit(0).cast("bigint")).alias("new_records"), "silver_posts",
        "total_views", "avg_rate", "training_rows", "model_tier")


def full_refresh(spark: SparkSession, tables_dir: str, root: str | None = None, dry_run: bool = False) -> DataFrame:
    """Land new pages, rebuild silver and gold, retrain the models and report each brand's state.

    ``root`` holds the published tables bronze, silver, gold, training and registry, a new folder
    unless given; bronze begins with the posts in ``tables_dir``. All tables are published
    together at the end, so a run that stops before leaves those of the last one. A dry run
    writes none and reports what the refresh would give.
    """
    ensure_utc(spark)
    ship_package(spark)
    root = root or run_path(spark, "refresh")
    held = published(spark, root).get("bronze", [f"{tables_dir}/bronze_posts.parquet"])
    landed = read_table(spark, tables_dir, "landed_pages")
    bronze = spark.read.schema(B.envelope_schema()).parquet(*held)
    new = _new_records(landed, read_table(spark, tables_dir, "connections"), bronze)
    if dry_run:
        current = silver.canonical_performance(bronze.unionByName(new))
        posts = current.where("published_at IS NOT NULL").select(*T.BRAND)
        return _brand_states(current, new, T.planned_registry(T.trainable_brands(posts), posts, dt.datetime.now(dt.UTC)))

    version = f"{root}/{uuid4().hex[:12]}"
    B.unreadable_pages(landed).write.parquet(f"{version}/quarantine")
    new.write.parquet(f"{version}/bronze")
    new = spark.read.schema(B.envelope_schema()).parquet(f"{version}/bronze")
    silver.write_silver(silver.canonical_performance(bronze.unionByName(new)), f"{version}/silver")
    current = spark.read.schema(silver.SILVER_SCHEMA).parquet(f"{version}/silver")
    write_gold_tables(current, f"{version}/gold", f"{version}/training")
    training = spark.read.schema(TRAINING_SCHEMA).parquet(f"{version}/training")
    registry = train_models(spark, training, version)
    publish(spark, root, {"bronze": [*held, f"{version}/bronze"], **{
        name: [f"{version}/{name}"] for name in ("silver", "gold", "training", "registry")}})
    return _brand_states(current, new, registry)
