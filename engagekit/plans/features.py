"""Feature jobs: title, time and encoding features, idea validation and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import features as feat
from engagekit.operators import reports
from engagekit.session import ensure_utc, run_path
from engagekit.sources.tables import read_table


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "post_stats")


def accepted_ideas(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    accepted, _ = feat.validate_ideas(read_table(spark, tables_dir, "ideas"))
    return accepted


def read_ideas(spark, tables_dir):
    """Validate the upload, write rejected ideas with their reason to quarantine."""
    ensure_utc(spark)
    accepted, rejected = feat.validate_ideas(read_table(spark, tables_dir, "ideas"))
    rejected.write.parquet(run_path(spark, "quarantined-ideas"))
    return accepted


def title_features(spark, tables_dir):
    return feat.title_features(read_table(spark, tables_dir, "ideas"))


def time_features(spark, tables_dir):
    return feat.time_features(_silver(spark, tables_dir))


def idea_encodings(spark, tables_dir):
    return feat.idea_encodings(read_table(spark, tables_dir, "ideas"))


def idea_advice(spark, tables_dir):
    return feat.idea_advice(accepted_ideas(spark, tables_dir))


def history_context(spark, tables_dir):
    return feat.history_context(_silver(spark, tables_dir))


def training_dataset(spark, tables_dir):
    return feat.training_dataset(_silver(spark, tables_dir))


def scope_training(spark, tables_dir, brand_id: str | None = "harbor_lane"):
    """Training rows of one brand id in every organisation; None or '' keeps all."""
    posts = _silver(spark, tables_dir)
    if brand_id:
        posts = posts.where(F.col("brand_id") == F.lit(brand_id))
    return feat.training_dataset(posts).select(
        "client_id", "brand_id", "platform", "platform_id", "published_at", "label_engagement_rate")


def idea_features(spark, tables_dir):
    silver = _silver(spark, tables_dir)
    return feat.idea_features(accepted_ideas(spark, tables_dir),
                              feat.history_context_with_all(silver))


def scenario_features(spark, tables_dir):
    silver = _silver(spark, tables_dir)
    return feat.scenario_features(accepted_ideas(spark, tables_dir),
                                  reports.history_baseline(silver),
                                  feat.history_context_with_all(silver))
