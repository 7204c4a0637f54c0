"""Ingestion jobs: landed pages -> items -> bronze -> silver -> gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import features as feat
from engagekit.operators import reports, silver
from engagekit.session import ensure_utc, run_path, write_by_client
from engagekit.sources import bronze as B
from engagekit.sources import landed as L
from engagekit.sources.tables import read_table

AUDIT_DAY = dt.date(2024, 6, 1)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "landed_pages")


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "bronze_posts")


def youtube_video_ids(spark, tables_dir):
    return L.youtube_video_ids(_landed(spark, tables_dir))


def youtube_items(spark, tables_dir):
    return L.youtube_items(_landed(spark, tables_dir))


def facebook_items(spark, tables_dir):
    return L.facebook_items(_landed(spark, tables_dir))


def instagram_items(spark, tables_dir):
    return L.instagram_items(_landed(spark, tables_dir))


def tiktok_items(spark, tables_dir):
    return L.tiktok_items(_landed(spark, tables_dir))


def scraper_items(spark, tables_dir):
    return L.scraper_items(_landed(spark, tables_dir))


def tiktok_videos_only(spark, tables_dir):
    return L.tiktok_videos_only(L.scraper_items(_landed(spark, tables_dir)))


def api_error_classes(spark, tables_dir):
    return L.api_error_classes(_landed(spark, tables_dir))


def instagram_posts(spark, tables_dir):
    return L.instagram_posts(L.scraper_items(_landed(spark, tables_dir)))


def instagram_reels(spark, tables_dir):
    return L.instagram_reels(L.scraper_items(_landed(spark, tables_dir)))


def _appended(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Append ``rows`` with this load's time as ``ingested_at``, and read just them back."""
    now = F.lit(dt.datetime.now(dt.UTC)).cast("timestamp")
    stamped = rows.withColumn("ingested_at", now)
    stamped.write.mode("append").partitionBy(*partitions).parquet(path)
    return rows.sparkSession.read.schema(stamped.schema).parquet(path).where(F.col("ingested_at") == now)


def sync_landed_pages(spark, tables_dir, target: str | None = None, dry_run: bool = False):
    """Envelope rows for every active connection, appended to the bronze table in ``target``.

    A new folder is used unless one is given. The appended rows are returned, and the records
    per platform are added to the sync report beside them; pages whose body is no JSON object go
    to quarantine. A dry run returns the rows without writing.
    """
    envelopes = B.sync_landed_pages(_landed(spark, tables_dir),
                                    read_table(spark, tables_dir, "connections"))
    if dry_run:
        return envelopes
    target = target or run_path(spark, "sync")
    B.unreadable_pages(_landed(spark, tables_dir)).write.mode("append").parquet(f"{target}/quarantine")
    written = _appended(envelopes, f"{target}/bronze", "platform")
    B.sync_counts(written).withColumn("synced_at", F.current_timestamp()).write.mode("append").parquet(
        f"{target}/report")
    return written.select(*B.SYNC_COLUMNS)


def load_instagram_scrape(spark, tables_dir, target: str | None = None, dry_run: bool = False):
    """Scraped Instagram items appended to the table in ``target``, a new folder unless given."""
    rows = B.load_instagram_scrape(_landed(spark, tables_dir),
                                   read_table(spark, tables_dir, "connections"))
    if dry_run:
        return rows
    return _appended(rows, target or run_path(spark, "instagram-bronze")).select(*rows.columns)


def load_bronze(spark, tables_dir, target: str | None = None):
    """Validate envelope records, quarantine rejects, append the rest to bronze.

    ``target`` holds both tables; a new folder unless given. Returns all of bronze.
    """
    accepted, rejected = B.validate_envelopes(_bronze(spark, tables_dir))
    target = target or run_path(spark, "bronze")
    B.append_bronze(accepted, f"{target}/bronze", rejected, f"{target}/quarantine")
    return B.read_bronze(spark, f"{target}/bronze")


def write_ndjson(spark, tables_dir):
    """Write bronze rows as NDJSON batches per platform; report lines per batch."""
    root = run_path(spark, "ndjson")
    batch = B.write_ndjson(_bronze(spark, tables_dir), root,
                           dt.datetime.now(dt.timezone.utc))
    return B.ndjson_batch_counts(spark, batch)


def ingest_audit(spark, tables_dir, batch_day: dt.date = AUDIT_DAY, dry_run: bool = True):
    """Counts per platform for one day's batch; without dry run the batch is also loaded."""
    bronze = _bronze(spark, tables_dir)
    counts = B.ingest_audit(bronze, batch_day)
    if not dry_run:
        day = F.to_date("ingested_at") == F.lit(batch_day)
        accepted, rejected = B.validate_envelopes(bronze.where(day))
        target = run_path(spark, "audit-bronze")
        B.append_bronze(accepted, f"{target}/bronze", rejected, f"{target}/quarantine")
    return counts


def canonical_performance(spark, tables_dir):
    """Silver from bronze, written partitioned by client and read back."""
    target = run_path(spark, "silver")
    current = silver.canonical_performance(_bronze(spark, tables_dir))
    silver.write_silver(current, target)
    return spark.read.schema(current.schema).parquet(target).select(
        *silver.SILVER_KEY, "source_endpoint", "ingested_at", "raw_views", "raw_likes",
        "raw_comments", "raw_shares", "total_engagement", "engagement_rate_pct",
        "content_title", "published_at", "duration_seconds")


def post_growth(spark, tables_dir):
    """How each post's views and engagement grew from sync to sync."""
    return silver.post_growth(_bronze(spark, tables_dir))


def write_gold_tables(post_stats: DataFrame, gold_path: str, training_path: str) -> None:
    """Overwrite the posting-time insights table, then the training table.

    Reading a table back lists a folder for each client, so that is left to callers who need it.
    """
    write_by_client(reports.time_insights(post_stats), gold_path)
    write_by_client(feat.training_dataset(post_stats), training_path)


def refresh_gold_tables(post_stats: DataFrame, gold_path: str,
                        training_path: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the posting-time insights table, then the training table; returns both."""
    write_gold_tables(post_stats, gold_path, training_path)
    read = post_stats.sparkSession.read
    return (read.schema(reports.time_insights(post_stats).schema).parquet(gold_path),
            read.schema(feat.TRAINING_SCHEMA).parquet(training_path))


def refresh_gold(spark, tables_dir, target: str | None = None):
    """Rebuild gold insights and the training table under ``target``; return the gold rows."""
    ensure_utc(spark)
    target = target or run_path(spark, "gold")
    gold, _ = refresh_gold_tables(read_table(spark, tables_dir, "post_stats"),
                                  f"{target}/time_insights", f"{target}/training")
    return gold.select(
        "client_id", "brand_id", "platform", "day_of_week", "hour_of_day",
        "avg_engagement_rate", "avg_views", "post_count")
