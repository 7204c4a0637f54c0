"""Silver: one current row per post, built from bronze payloads of every source.

Every sync appends a post again with grown counts, so silver keeps the newest
``ingested_at`` per (client_id, brand_id, platform, platform_id), ties broken
by the greatest payload text. The pick is a ``max`` over a struct that leads
with the ordering fields: duplicates collapse map-side before the shuffle. Counts and descriptive fields are read
from the payload through a path map keyed on ``source_endpoint``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.session import write_by_client
from engagekit.sources.bronze import is_json_object
from engagekit.sources.landed import CAPTION_TITLE_CHARS, iso_duration_seconds, parse_time

SILVER_KEY = ["client_id", "brand_id", "platform", "platform_id"]
SILVER_SCHEMA = ("client_id STRING, brand_id STRING, platform STRING, platform_id STRING, "
                 "source_endpoint STRING, ingested_at TIMESTAMP, raw_views BIGINT, raw_likes BIGINT, "
                 "raw_comments BIGINT, raw_shares BIGINT, total_engagement BIGINT, "
                 "engagement_rate_pct DOUBLE, content_title STRING, published_at TIMESTAMP, "
                 "duration_seconds DOUBLE")

# JSON paths of (views, likes, comments, shares) per source; None where a source has none.
COUNT_PATHS = {
    "youtube.videos": ("$.statistics.viewCount", "$.statistics.likeCount",
                       "$.statistics.commentCount", None),
    "tiktok.research.video.query": ("$.view_count", "$.like_count", "$.comment_count",
                                    "$.share_count"),
    "scraper.tiktok": ("$.playCount", "$.diggCount", "$.commentCount", "$.shareCount"),
    "scraper.instagram.reels": ("$.play_count", "$.like_count", "$.comment_count",
                                "$.share_count"),
    "instagram.media": (None, "$.like_count", "$.comments_count", None),
    "scraper.instagram.posts": (None, "$.edge_media_preview_like.count",
                                "$.edge_media_to_comment.count", None),
    "facebook.feed": (None, "$.likes.summary.total_count", "$.comments.summary.total_count", None),
    "scraper.facebook": (None, "$.likes", "$.comments", "$.shares"),
}

# JSON paths of (title, publication time, duration) per source, and how the time is written.
DESCRIPTION_PATHS = {
    "youtube.videos": ("$.snippet.title", "$.snippet.publishedAt", "iso",
                       "$.contentDetails.duration"),
    "tiktok.research.video.query": ("$.video_description", "$.create_time", "epoch", None),
    "scraper.tiktok": ("$.text", "$.createTimeISO", "iso", "$.videoMeta.duration"),
    "scraper.instagram.reels": ("$.caption", "$.timestamp", "iso", "$.video_duration"),
    "instagram.media": ("$.caption", "$.timestamp", "iso", None),
    "scraper.instagram.posts": ("$.accessibility_caption", "$.taken_at_timestamp", "epoch",
                                "$.video_duration"),
    "facebook.feed": ("$.message", "$.created_time", "iso", None),
    "scraper.facebook": ("$.text", "$.time", "iso", None),
}


def _by_endpoint(build) -> Column:
    out = F.lit(None)
    for endpoint in COUNT_PATHS:
        value = build(endpoint)
        if value is not None:
            out = F.when(F.col("source_endpoint") == endpoint, value).otherwise(out)
    return out


def _count(v: Column, index: int) -> Column:
    def build(endpoint):
        path = COUNT_PATHS[endpoint][index]
        return None if path is None else F.try_variant_get(v, path, "bigint")
    return _by_endpoint(build).cast("bigint")


def _title(v: Column) -> Column:
    def build(endpoint):
        text = F.try_variant_get(v, DESCRIPTION_PATHS[endpoint][0], "string")
        if endpoint == "scraper.instagram.posts":
            caption = F.try_variant_get(v, "$.edge_media_to_caption.edges[0].node.text", "string")
            text = F.when(text.isNotNull() & (text != ""), text).otherwise(
                F.substring(F.coalesce(caption, F.lit("")), 1, CAPTION_TITLE_CHARS))
        elif endpoint == "scraper.instagram.reels":
            text = F.substring(F.coalesce(text, F.lit("")), 1, CAPTION_TITLE_CHARS)
        return text
    return _by_endpoint(build).cast("string")


def _published(v: Column) -> Column:
    def build(endpoint):
        _, path, kind, _ = DESCRIPTION_PATHS[endpoint]
        if kind == "epoch":
            secs = F.try_variant_get(v, path, "bigint")
            return F.when(secs != 0, F.timestamp_seconds(secs))
        return parse_time(F.try_variant_get(v, path, "string"))
    when = _by_endpoint(build).cast("timestamp")
    return F.when(when != F.timestamp_seconds(F.lit(0)), when)      # epoch 0 stands for no time


def _duration(v: Column) -> Column:
    def build(endpoint):
        path = DESCRIPTION_PATHS[endpoint][3]
        if path is None:
            return None
        if endpoint == "youtube.videos":
            return iso_duration_seconds(F.try_variant_get(v, path, "string"))
        return F.try_variant_get(v, path, "double")
    return _by_endpoint(build).cast("double")


def valid_records(bronze: DataFrame) -> DataFrame:
    """Records that tell of a post of some client, platform lower-cased."""
    return bronze.where(is_json_object("raw_response") & F.col("platform_id").isNotNull()
                        & F.col("client_id").isNotNull()).withColumn("platform", F.lower("platform"))


def current_posts(bronze: DataFrame) -> DataFrame:
    """The newest valid bronze record of each post (platform lower-cased)."""
    keyed = valid_records(bronze)
    # The greatest (ingested_at, raw_response); the endpoint only rides along.
    newest = keyed.groupBy(*SILVER_KEY).agg(
        F.max(F.struct("ingested_at", "raw_response", "source_endpoint")).alias("r"))
    return newest.select(*SILVER_KEY, "r.source_endpoint", "r.ingested_at", "r.raw_response")


def extract_silver(current: DataFrame) -> DataFrame:
    """Typed silver columns from each post's current payload."""
    v = F.try_parse_json("raw_response")
    parsed = current.withColumn("_v", v)
    views, likes, comments, shares = (_count(F.col("_v"), i) for i in range(4))
    total = (F.coalesce(likes, F.lit(0)) + F.coalesce(comments, F.lit(0))
             + F.coalesce(shares, F.lit(0))).cast("bigint")
    out = parsed.select(
        *SILVER_KEY, "source_endpoint", "ingested_at",
        views.alias("raw_views"), likes.alias("raw_likes"), comments.alias("raw_comments"),
        shares.alias("raw_shares"), total.alias("total_engagement"),
        _title(F.col("_v")).alias("content_title"),
        _published(F.col("_v")).alias("published_at"),
        _duration(F.col("_v")).alias("duration_seconds"))
    rate = F.when(F.col("raw_views") != 0,
                  F.col("total_engagement").cast("double") * 100 / F.col("raw_views"))
    return out.withColumn("engagement_rate_pct", rate).select(
        *SILVER_KEY, "source_endpoint", "ingested_at", "raw_views", "raw_likes",
        "raw_comments", "raw_shares", "total_engagement", "engagement_rate_pct",
        "content_title", "published_at", "duration_seconds")


def canonical_performance(bronze: DataFrame) -> DataFrame:
    return extract_silver(current_posts(bronze))


def post_growth(bronze: DataFrame) -> DataFrame:
    """One row per post and sync: its counts then, and what it gained since the sync before.

    Of records with the same time the greatest payload text counts. Late records take their
    place by ``ingested_at``. The last row of a post has the counts of its silver row.
    """
    # Dealt out by post once: both the snapshots and their order need nothing else.
    records = valid_records(bronze).repartition(*SILVER_KEY)
    snapshots = extract_silver(records.groupBy(*SILVER_KEY, "ingested_at").agg(
        F.max(F.struct("raw_response", "source_endpoint")).alias("r")).select(
        *SILVER_KEY, "ingested_at", "r.source_endpoint", "r.raw_response"))
    by_time = Window.partitionBy(*SILVER_KEY).orderBy("ingested_at")

    def gained(column: Column) -> Column:
        return column - F.lag(column).over(by_time)

    days = gained(F.unix_micros("ingested_at")) / F.lit(86_400_000_000.0)
    return snapshots.select(
        *SILVER_KEY, "ingested_at", F.row_number().over(by_time).alias("sync_no"), "raw_views",
        "total_engagement", gained(F.col("raw_views")).alias("views_gained"),
        gained(F.col("total_engagement")).alias("engagement_gained"), days.alias("days_since_previous")
    ).withColumn("views_per_day", F.col("views_gained") / F.col("days_since_previous"))


def write_silver(silver: DataFrame, path: str) -> None:
    """Overwrite the written clients' partitions only; other clients stay as they are."""
    write_by_client(silver, path, clients="written")
