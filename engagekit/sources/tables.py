"""Declared schemas of the service's tables, and a reader that applies them.

Reading with a declared schema skips inference and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "orgs": "client_id STRING, client_name STRING, created_at TIMESTAMP",
    "members": "user_id STRING, client_id STRING, role STRING, added_at TIMESTAMP",
    "brands": "brand_id STRING, organization_id STRING, brand_name STRING, created_at TIMESTAMP",
    "connections": ("organization_id STRING, brand_id STRING, platform STRING, "
                    "platform_account_id STRING, api_key STRING, access_token STRING, "
                    "is_active BOOLEAN"),
    "connection_changes": ("change_id BIGINT, changed_at TIMESTAMP, op STRING, "
                           "organization_id STRING, brand_id STRING, platform STRING, "
                           "platform_account_id STRING, api_key STRING"),
    "landed_pages": ("request_id STRING, source_endpoint STRING, platform_account_id STRING, "
                     "page_no INT, status INT, body STRING, fetched_at TIMESTAMP"),
    "bronze_posts": ("platform STRING, platform_id STRING, client_id STRING, brand_id STRING, "
                     "source_endpoint STRING, ingested_at TIMESTAMP, raw_response STRING"),
    "post_stats": ("client_id STRING, brand_id STRING, platform STRING, platform_id STRING, "
                   "content_title STRING, published_at TIMESTAMP, duration_seconds DOUBLE, "
                   "raw_views BIGINT, raw_likes BIGINT, raw_comments BIGINT, raw_shares BIGINT, "
                   "total_engagement BIGINT, engagement_rate_pct DOUBLE, category STRING"),
    "ideas": ("idea_id BIGINT, client_id STRING, brand_id STRING, platform STRING, "
              "title STRING, duration_seconds DOUBLE, hour INT, is_weekend BOOLEAN, "
              "tags STRING, category STRING, uploaded_at TIMESTAMP"),
    "idea_files": ("file_id BIGINT, client_id STRING, brand_id STRING, platform STRING, "
                   "uploaded_by STRING, uploaded_at TIMESTAMP, csv_text STRING"),
    "idea_pairs": ("pair_id BIGINT, client_id STRING, brand_id STRING, platform STRING, "
                   "base STRUCT<title: STRING, duration_seconds: DOUBLE, hour: INT, "
                   "tags: STRING, category: STRING>, "
                   "changed STRUCT<title: STRING, duration_seconds: DOUBLE, hour: INT, "
                   "tags: STRING, category: STRING>"),
    "source_docs": ("doc_id BIGINT, client_id STRING, brand_id STRING, submitted_at TIMESTAMP, "
                    "source_text STRING, target_platforms ARRAY<STRING>"),
    "generator_replies": "reply_id BIGINT, doc_id BIGINT, received_at TIMESTAMP, body STRING",
}

SILVER_COLUMNS = [
    "client_id", "brand_id", "platform", "platform_id", "content_title", "published_at",
    "duration_seconds", "raw_views", "raw_likes", "raw_comments", "raw_shares",
    "total_engagement", "engagement_rate_pct", "category",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
