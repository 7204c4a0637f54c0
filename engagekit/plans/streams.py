"""Streaming jobs over the service's tables.

``root`` holds a stream's checkpoint and tables. Give the same folder again to go on where
the last run stopped; without one a new stream starts.
"""

from __future__ import annotations

from uuid import uuid4

from engagekit.operators.features import TRAINING_SCHEMA
from engagekit.plans.modeling import train_models
from engagekit.session import ensure_utc, run_path, ship_package
from engagekit.sources.tables import read_table
from engagekit.sources.versions import publish
from engagekit.streaming import alerts, sync


def _stream_source(tables_dir: str, name: str) -> str:
    # A glob accepts both a single Parquet file and a folder of files.
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def incremental_sync(spark, tables_dir, root: str | None = None):
    """Stream bronze into silver; refresh gold and retrain the models if records arrived.

    The registry of the newest models is the table ``registry`` published under ``root``.
    """
    ensure_utc(spark)
    ship_package(spark)
    root = root or run_path(spark, "incremental-sync")

    def retrain() -> None:
        location = f"{root}/models/{uuid4().hex[:12]}"
        train_models(spark, spark.read.schema(TRAINING_SCHEMA).parquet(f"{root}/training"), location)
        publish(spark, root, {"registry": [f"{location}/registry"]})

    out = sync.incremental_sync(spark, _stream_source(tables_dir, "bronze_posts"), root,
                                after_gold=retrain)
    return out.select(
        "client_id", "brand_id", "platform", "platform_id", "source_endpoint", "ingested_at",
        "raw_views", "raw_likes", "raw_comments", "raw_shares", "total_engagement",
        "engagement_rate_pct")


def stream_landed_to_bronze(spark, tables_dir, root: str | None = None):
    ensure_utc(spark)
    return sync.stream_landed_to_bronze(spark, _stream_source(tables_dir, "landed_pages"),
                                        read_table(spark, tables_dir, "connections"),
                                        root or run_path(spark, "landed-stream"))


def stream_threshold_alerts(spark, tables_dir, root: str | None = None):
    """Report each post the first time that its views, engagement or rate exceed a threshold."""
    ensure_utc(spark)
    return alerts.stream_alerts(spark, _stream_source(tables_dir, "bronze_posts"),
                                root or run_path(spark, "threshold-alerts"))
