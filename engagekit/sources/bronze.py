"""Bronze: the append-only landing table of raw items, and its loaders.

An envelope row wraps one item: platform, platform_id, client_id, brand_id,
source_endpoint, ingested_at and the item's JSON text. Loads never
de-duplicate; silver picks each post's current state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from engagekit.sources import landed as L

BRONZE_COLUMNS = ["platform", "platform_id", "client_id", "brand_id", "source_endpoint",
                  "ingested_at", "raw_response"]


def envelope_schema(*extra: str) -> StructType:
    """The bronze envelope schema, plus extra string columns."""
    fields = [StructField(c, TimestampType() if c == "ingested_at" else StringType())
              for c in BRONZE_COLUMNS]
    return StructType(fields + [StructField(c, StringType()) for c in extra])


SYNC_COLUMNS = ["platform", "platform_id", "client_id", "brand_id", "source_endpoint",
                "request_id", "page_no", "position", "raw_response"]
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Platform of each landed source.
ENDPOINT_PLATFORM = {
    "youtube.videos": "youtube", "facebook.feed": "facebook", "instagram.media": "instagram",
    "tiktok.research.video.query": "tiktok", "scraper.tiktok": "tiktok",
    "scraper.facebook": "facebook", "scraper.instagram.posts": "instagram",
    "scraper.instagram.reels": "instagram",
}


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object (not null, an array or truncated text)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.json_object_keys(t).isNotNull() & F.try_parse_json(t).isNotNull(),
                      F.lit(False))


def validate_envelopes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split envelope records into accepted rows and rejected rows with a reason."""
    ok = is_json_object("raw_response")
    accepted = records.where(ok).select(*BRONZE_COLUMNS)
    rejected = records.where(~ok).withColumn(
        "reason", F.lit("raw_response is not a JSON object"))
    return accepted, rejected


def append_bronze(accepted: DataFrame, bronze_path: str, rejected: DataFrame | None = None,
                  quarantine_path: str | None = None) -> None:
    """Append accepted rows to bronze (partitioned by platform) and rejects to quarantine."""
    (accepted.withColumn("platform_part", F.lower("platform"))
     .write.mode("append").partitionBy("platform_part").parquet(bronze_path))
    if rejected is not None and quarantine_path:
        rejected.write.mode("append").parquet(quarantine_path)


def read_bronze(spark, bronze_path: str) -> DataFrame:
    return spark.read.schema(envelope_schema()).parquet(bronze_path)


def read_ndjson(spark, path: str) -> DataFrame:
    """Read envelope NDJSON with the declared schema; malformed lines are set aside."""
    schema = envelope_schema("_corrupt_record")
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("timestampFormat", ISO_UTC).json(path))


def write_ndjson(records: DataFrame, root: str, written_at: dt.datetime) -> str:
    """Write one NDJSON batch per lower-cased platform under a batch folder named by UTC time.

    Returns the batch folder. A platform without rows writes nothing.
    """
    stamp = written_at.strftime("%Y%m%dT%H%M%SZ")
    path = f"{root.rstrip('/')}/batch-{stamp}"
    (records.select(F.lower("platform").alias("batch_platform"), *BRONZE_COLUMNS)
     .write.mode("errorifexists").partitionBy("batch_platform")
     .option("timestampFormat", ISO_UTC).option("ignoreNullFields", "false")
     .option("encoding", "UTF-8").json(path))
    return path


def ndjson_batch_counts(spark, batch_path: str) -> DataFrame:
    """Lines per platform batch, read back from the written files."""
    df = spark.read.schema(envelope_schema("batch_platform")).json(batch_path)
    return (df.groupBy(F.col("batch_platform").alias("platform"))
            .agg(F.count(F.lit(1)).alias("records")))


def ingest_audit(bronze: DataFrame, batch_day: dt.date) -> DataFrame:
    """Per platform: the day's batch size, how many load, and bronze's total after the day."""
    midnight = dt.time(tzinfo=dt.UTC)
    start = F.lit(dt.datetime.combine(batch_day, midnight)).cast("timestamp")
    end = F.lit(dt.datetime.combine(batch_day + dt.timedelta(days=1), midnight)).cast("timestamp")
    in_batch = (F.col("ingested_at") >= start) & (F.col("ingested_at") < end)
    ok = is_json_object("raw_response")
    return bronze.groupBy(F.lower("platform").alias("platform")).agg(
        F.count_if(in_batch).alias("batch_records"),
        F.count_if(in_batch & ok).alias("loaded_records"),
        F.count_if(ok & (F.col("ingested_at") < end)).alias("bronze_total"))


def landed_items(landed: DataFrame) -> DataFrame:
    """Every item a sync yields from landed pages: account, source, place and JSON text."""
    api_sources = [("youtube.videos", L.youtube_item_rows), ("facebook.feed", L.facebook_item_rows),
                   ("instagram.media", L.instagram_item_rows),
                   ("tiktok.research.video.query", L.tiktok_item_rows)]
    api_full = None
    for endpoint, rows in api_sources:
        part = rows(landed).select(
            "request_id", "page_no", "position", "item_id",
            F.lit(endpoint).alias("source_endpoint"), "platform_account_id",
            F.to_json("e").alias("raw_response"))
        api_full = part if api_full is None else api_full.unionByName(part)

    scraped = L.scraper_items(landed)
    tiktok_ok = L.tiktok_videos_only(scraped).select("request_id", "record_no",
                                                     F.lit(True).alias("_video"))
    scraped = (scraped.join(tiktok_ok, ["request_id", "record_no"], "left")
               .where((F.col("source_endpoint") != "scraper.tiktok") | F.col("_video"))
               .where(F.col("item_id").isNotNull())
               .select("request_id", F.col("record_no").alias("page_no"),
                       F.lit(0).alias("position"), "item_id", "source_endpoint",
                       "platform_account_id", F.col("body").alias("raw_response")))
    platform = F.lit(None).cast("string")
    for endpoint, name in ENDPOINT_PLATFORM.items():
        platform = F.when(F.col("source_endpoint") == endpoint, F.lit(name)).otherwise(platform)
    return (api_full.unionByName(scraped)
            .where(F.col("item_id").isNotNull() & (F.col("item_id") != ""))
            .withColumn("platform", platform))


def attach_tenants(items: DataFrame, connections: DataFrame) -> DataFrame:
    """Envelope rows: each item once per active connection of its account and platform."""
    active = connections.where(F.col("is_active")).select(
        F.col("platform_account_id").alias("_account"), F.lower("platform").alias("_platform"),
        F.col("organization_id").alias("client_id"), "brand_id")
    joined = items.join(active, (items["platform_account_id"] == active["_account"])
                        & (items["platform"] == active["_platform"]))
    return joined.select("platform", F.col("item_id").alias("platform_id"), "client_id",
                         "brand_id", "source_endpoint", "request_id",
                         F.col("page_no").cast("int"), F.col("position").cast("int"),
                         "raw_response")


def sync_landed_pages(landed: DataFrame, connections: DataFrame) -> DataFrame:
    return attach_tenants(landed_items(landed), connections)


def unreadable_pages(landed: DataFrame) -> DataFrame:
    """Landed pages whose body is no JSON object, with the reason."""
    return landed.where(~is_json_object("body")).withColumn("reason", F.lit("body is not a JSON object"))


def sync_counts(envelopes: DataFrame) -> DataFrame:
    return envelopes.groupBy("platform").agg(F.count(F.lit(1)).alias("records"))


def load_instagram_scrape(landed: DataFrame, connections: DataFrame) -> DataFrame:
    """Scraped Instagram posts and reels under the tenant of each active connected account."""
    items = L.scraper_items(landed)
    posts = L.instagram_posts(items).select(
        "request_id", "record_no", "item_id", "media_type", "title", "posted_at",
        F.lit(None).cast("bigint").alias("views"), "likes", "comments",
        F.lit(None).cast("bigint").alias("shares"), "duration_seconds",
        F.lit("scraper.instagram.posts").alias("source_endpoint"))
    reels = L.instagram_reels(items).select(
        "request_id", "record_no", "item_id", "media_type", "title", "posted_at", "views",
        "likes", "comments", "shares", "duration_seconds",
        F.lit("scraper.instagram.reels").alias("source_endpoint"))
    accounts = items.select("request_id", "source_endpoint", "record_no", "platform_account_id")
    typed = posts.unionByName(reels).join(accounts, ["request_id", "source_endpoint", "record_no"])
    active = connections.where(F.col("is_active") & (F.lower("platform") == "instagram")).select(
        F.col("platform_account_id").alias("_account"),
        F.col("organization_id").alias("client_id"), "brand_id")
    joined = typed.join(active, typed["platform_account_id"] == active["_account"])
    return joined.select(
        F.lit("instagram").alias("platform"), F.col("item_id").alias("platform_id"),
        "client_id", "brand_id", "source_endpoint", "media_type", "title", "posted_at",
        "views", "likes", "comments", "shares", "duration_seconds")
