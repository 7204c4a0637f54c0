"""Landed API pages and scraper records -> typed items.

``landed_pages`` holds HTTP response bodies and scraper export records as
fetched: one row per page, many pages per sync request. Bodies are parsed
once into VARIANT values; page walks (page limits and stop rules) are window
sums over a request's few pages, so every account and request is handled in
one distributed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum pages walked per request, by source.
YOUTUBE_SEARCH_PAGES = 5
FACEBOOK_PAGES = 5
INSTAGRAM_PAGES = 5
TIKTOK_PAGES = 3
YOUTUBE_BATCH = 50
CAPTION_TITLE_CHARS = 200

# ISO 8601 duration PnDTnHnMnS, every part optional.
ISO_DURATION = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?$"

# Instagram __typename -> media type.
INSTAGRAM_TYPES = {"GraphImage": "image", "GraphVideo": "video", "GraphSidecar": "carousel"}


def _get(v: Column | str, path: str, type_: str = "string") -> Column:
    col = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(col, path, type_)


def parse_time(text: Column) -> Column:
    """ISO 8601 text with 'Z', '+00:00' or '+0000' offsets, as a UTC timestamp."""
    return F.coalesce(F.try_to_timestamp(text),
                      F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")),
                      F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")))


def iso_duration_seconds(text: Column) -> Column:
    """Total seconds of an ISO 8601 duration; null when absent or malformed."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(text, ISO_DURATION, i).try_cast("double"), F.lit(0.0))

    ok = text.rlike(ISO_DURATION) & text.rlike(r"\d") & ~text.endswith("T")
    total = part(1) * 86400 + part(2) * 3600 + part(3) * 60 + part(4)
    return F.when(ok, total)


def pages(landed: DataFrame, endpoint: str) -> DataFrame:
    """One row per (request_id, page_no) of a source, with the body parsed.

    A page landed twice counts once; the earliest fetch (then the smallest
    body) is kept.
    """
    rows = landed.where(F.col("source_endpoint") == F.lit(endpoint))
    first = rows.groupBy("request_id", "page_no").agg(
        F.min(F.struct("fetched_at", "body", "platform_account_id", "status")).alias("p"))
    return first.select("request_id", "page_no", "p.platform_account_id", "p.status", "p.body",
                        "p.fetched_at").withColumn("v", F.try_parse_json("body"))


def walk(page_rows: DataFrame, usable: Column, has_next: Column, max_pages: int) -> DataFrame:
    """Pages a client would have fetched: 1, 2, ... while each is usable, at most
    ``max_pages``, stopping after a page without a next-page marker."""
    w = Window.partitionBy("request_id").orderBy("page_no")
    ok = (usable & (F.col("page_no") <= max_pages)).cast("int")
    marked = page_rows.select(
        "*",
        F.sum(ok).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_good"),
        F.coalesce(F.sum(has_next.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_next"))
    taken = ((F.col("page_no") >= 1) & (F.col("page_no") <= max_pages)
             & (F.col("_good") == F.col("page_no")) & (F.col("_next") == F.col("page_no") - 1))
    return marked.where(taken).drop("_good", "_next")


def _explode_items(taken: DataFrame, path: str) -> DataFrame:
    return taken.select("request_id", "platform_account_id", "page_no",
                        F.posexplode(_get("v", path, "array<variant>")).alias("position", "e"))


def youtube_video_ids(landed: DataFrame) -> DataFrame:
    p = pages(landed, "youtube.search")
    usable = (F.col("status") == 200) & F.col("v").isNotNull()
    token = _get("v", "$.nextPageToken")
    taken = walk(p, usable, token.isNotNull() & (token != ""), YOUTUBE_SEARCH_PAGES)
    items = _explode_items(taken, "$.items")
    vid = _get("e", "$.id.videoId")
    is_text = F.schema_of_variant(_get("e", "$.id.videoId", "variant")) == "STRING"
    ids = items.where(vid.isNotNull() & (vid != "") & is_text).withColumn("video_id", vid)
    n = F.row_number().over(Window.partitionBy("request_id").orderBy("page_no", "position"))
    return ids.select("request_id", "platform_account_id", F.col("page_no").cast("int"),
                      F.col("position").cast("int"), "video_id",
                      F.floor((n - 1) / YOUTUBE_BATCH).cast("int").alias("batch_no"))


def _variant_items(landed: DataFrame, endpoint: str, path: str) -> DataFrame:
    p = pages(landed, endpoint)
    ok = p.where((F.col("status") == 200) & F.col("v").isNotNull())
    return _explode_items(ok, path)


def youtube_item_rows(landed: DataFrame) -> DataFrame:
    """Raw video items (``e``) of successful detail batches that have an id."""
    items = _variant_items(landed, "youtube.videos", "$.items")
    vid = _get("e", "$.id")
    return items.where(vid.isNotNull() & (vid != "")).withColumn("item_id", vid)


def youtube_items(landed: DataFrame) -> DataFrame:
    vid = F.col("item_id")
    return youtube_item_rows(landed).select(
        "request_id", F.col("page_no").cast("int"), F.col("position").cast("int"),
        vid.alias("video_id"),
        _get("e", "$.snippet.channelId").alias("channel_id"),
        _get("e", "$.snippet.title").alias("title"),
        parse_time(_get("e", "$.snippet.publishedAt")).alias("published_at"),
        _get("e", "$.statistics.viewCount", "bigint").alias("view_count"),
        _get("e", "$.statistics.likeCount", "bigint").alias("like_count"),
        _get("e", "$.statistics.commentCount", "bigint").alias("comment_count"),
        iso_duration_seconds(_get("e", "$.contentDetails.duration")).alias("duration_seconds"))


def _graph_items(landed: DataFrame, endpoint: str, check_status: bool, max_pages: int):
    p = pages(landed, endpoint)
    data = _get("v", "$.data", "array<variant>")
    usable = F.col("v").isNotNull() & (F.coalesce(F.size(data), F.lit(0)) > 0)
    if check_status:
        usable = usable & (F.col("status") == 200)
    nxt = _get("v", "$.paging.next")
    taken = walk(p, usable, nxt.isNotNull() & (nxt != ""), max_pages)
    items = _explode_items(taken, "$.data")
    iid = _get("e", "$.id")
    return items.where(iid.isNotNull() & (iid != "")).withColumn("item_id", iid)


def facebook_item_rows(landed: DataFrame) -> DataFrame:
    return _graph_items(landed, "facebook.feed", True, FACEBOOK_PAGES)


def instagram_item_rows(landed: DataFrame) -> DataFrame:
    return _graph_items(landed, "instagram.media", False, INSTAGRAM_PAGES)


def facebook_items(landed: DataFrame) -> DataFrame:
    items, iid = facebook_item_rows(landed), F.col("item_id")
    return items.select(
        "request_id", "platform_account_id", F.col("page_no").cast("int"),
        F.col("position").cast("int"), iid.alias("post_id"),
        _get("e", "$.message").alias("message"),
        parse_time(_get("e", "$.created_time")).alias("created_time"),
        _get("e", "$.likes.summary.total_count", "bigint").alias("likes"),
        _get("e", "$.comments.summary.total_count", "bigint").alias("comments"))


def instagram_items(landed: DataFrame) -> DataFrame:
    items, iid = instagram_item_rows(landed), F.col("item_id")
    return items.select(
        "request_id", "platform_account_id", F.col("page_no").cast("int"),
        F.col("position").cast("int"), iid.alias("media_id"),
        _get("e", "$.caption").alias("caption"),
        _get("e", "$.media_type").alias("media_type"),
        parse_time(_get("e", "$.timestamp")).alias("posted_at"),
        _get("e", "$.like_count", "bigint").alias("like_count"),
        _get("e", "$.comments_count", "bigint").alias("comments_count"))


def tiktok_item_rows(landed: DataFrame) -> DataFrame:
    """Raw video items of the pages a three-page cursor walk takes, with an id."""
    p = pages(landed, "tiktok.research.video.query")
    usable = (F.col("status") == 200) & F.col("v").isNotNull()
    cursor, search = _get("v", "$.data.cursor"), _get("v", "$.data.search_id")
    go_on = (cursor.isNotNull() & ~cursor.isin("", "0")
             & search.isNotNull() & ~search.isin("", "0"))
    taken = walk(p, usable, go_on, TIKTOK_PAGES)
    items = _explode_items(taken, "$.data.videos")
    vid = _get("e", "$.id")
    return items.where(vid.isNotNull()).withColumn("item_id", vid)


def tiktok_items(landed: DataFrame) -> DataFrame:
    vid = F.col("item_id")
    return tiktok_item_rows(landed).select(
        "request_id", "platform_account_id", F.col("page_no").cast("int"),
        F.col("position").cast("int"), vid.alias("video_id"),
        _get("e", "$.video_description").alias("description"),
        F.timestamp_seconds(_get("e", "$.create_time", "bigint")).alias("created_at"),
        _get("e", "$.view_count", "bigint").alias("view_count"),
        _get("e", "$.like_count", "bigint").alias("like_count"),
        _get("e", "$.comment_count", "bigint").alias("comment_count"),
        _get("e", "$.share_count", "bigint").alias("share_count"),
        _get("e", "$.username").alias("username"),
        F.coalesce(F.size(_get("e", "$.hashtag_names", "array<variant>")), F.lit(0))
        .cast("int").alias("hashtag_count"))


def scraper_items(landed: DataFrame) -> DataFrame:
    """One item per exported scraper record whose body is a JSON object."""
    rows = landed.where(F.col("source_endpoint").startswith("scraper."))
    first = rows.groupBy("request_id", "source_endpoint", "page_no").agg(
        F.min(F.struct("fetched_at", "body", "platform_account_id")).alias("p"))
    recs = first.select("request_id", "source_endpoint", "page_no", "p.platform_account_id",
                        "p.body", "p.fetched_at")
    keys = F.json_object_keys("body")
    v = F.try_parse_json("body")
    return recs.where(v.isNotNull() & keys.isNotNull()).select(
        "request_id", "source_endpoint", "platform_account_id",
        F.col("page_no").cast("int").alias("record_no"),
        F.try_variant_get(v, "$.id", "string").alias("item_id"),
        F.array_contains(keys, "authorMeta").alias("has_author"),
        "body")


def tiktok_videos_only(items: DataFrame) -> DataFrame:
    """Scraped TikTok records with both an id key and an authorMeta key."""
    keys = F.json_object_keys("body")
    kept = items.where((F.col("source_endpoint") == "scraper.tiktok")
                       & F.array_contains(keys, "id") & F.array_contains(keys, "authorMeta"))
    return kept.select("request_id", "record_no", "item_id",
                       F.try_variant_get(F.try_parse_json("body"), "$.authorMeta.name", "string")
                       .alias("author_name"))


def api_error_classes(landed: DataFrame) -> DataFrame:
    """Failed Facebook pages classified: expired token, permission, wrong id type, other."""
    p = pages(landed, "facebook.feed").where(F.col("status") != 200)
    code = _get("v", "$.error.code", "int")
    message = F.coalesce(_get("v", "$.error.message"), F.col("body"))
    cls = (F.when(code == 190, "expired_token").when(code == 10, "permission_denied")
           .when(message.contains("Object with ID") & message.contains("does not exist"),
                 "wrong_id_type")
           .otherwise("other"))
    return p.select("request_id", F.col("page_no").cast("int"), F.col("status").cast("int"),
                    code.alias("error_code"), cls.alias("error_class"), message.alias("message"))


def instagram_posts(items: DataFrame) -> DataFrame:
    """Scraped Instagram posts as typed rows."""
    recs = items.where((F.col("source_endpoint") == "scraper.instagram.posts")
                       & F.col("item_id").isNotNull()).withColumn("v", F.try_parse_json("body"))
    tname = _get("v", "$.__typename")
    media_type = F.lit("post")
    for name, kind in reversed(list(INSTAGRAM_TYPES.items())):
        media_type = F.when(tname == name, F.lit(kind)).otherwise(media_type)
    caption = F.coalesce(_get("v", "$.edge_media_to_caption.edges[0].node.text"), F.lit(""))
    access = _get("v", "$.accessibility_caption")
    title = F.when(access.isNotNull() & (access != ""), access).otherwise(
        F.substring(caption, 1, CAPTION_TITLE_CHARS))
    taken = _get("v", "$.taken_at_timestamp", "bigint")
    dims = _get("v", "$.dimensions", "variant")
    children = F.size(_get("v", "$.edge_sidecar_to_children.edges", "array<variant>"))
    typed = recs.withColumn("media_type", media_type)
    is_video, is_carousel = F.col("media_type") == "video", F.col("media_type") == "carousel"
    return typed.select(
        "request_id", "record_no", "item_id", "media_type", title.alias("title"),
        caption.alias("caption"),
        F.when(taken.isNotNull() & (taken != 0), F.timestamp_seconds(taken)).alias("posted_at"),
        F.when(is_video, F.coalesce(_get("v", "$.video_duration", "double"), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("duration_seconds"),
        F.coalesce(_get("v", "$.edge_media_preview_like.count", "bigint"), F.lit(0))
        .cast("bigint").alias("likes"),
        F.coalesce(_get("v", "$.edge_media_to_comment.count", "bigint"), F.lit(0))
        .cast("bigint").alias("comments"),
        F.coalesce(_get("v", "$.display_url"), F.lit("")).alias("display_url"),
        F.coalesce(_get("v", "$.video_url"), F.lit("")).alias("video_url"),
        is_video.alias("is_video"), is_carousel.alias("is_carousel"),
        F.when(dims.isNotNull() & ~F.is_variant_null(dims), F.struct(
            _get(dims, "$.height", "bigint").alias("height"),
            _get(dims, "$.width", "bigint").alias("width"))).alias("dimensions"),
        F.when(is_carousel, F.coalesce(children, F.lit(0))).cast("int").alias("child_count"))


def instagram_reels(items: DataFrame) -> DataFrame:
    """Scraped Instagram reels as typed rows."""
    recs = items.where((F.col("source_endpoint") == "scraper.instagram.reels")
                       & F.col("item_id").isNotNull()).withColumn("v", F.try_parse_json("body"))
    caption = F.coalesce(_get("v", "$.caption"), F.lit(""))

    def count(path: str) -> Column:
        return F.coalesce(_get("v", path, "bigint"), F.lit(0)).cast("bigint")

    def text(path: str) -> Column:
        return F.coalesce(_get("v", path), F.lit(""))

    return recs.select(
        "request_id", "record_no", "item_id", F.lit("reel").alias("media_type"),
        F.substring(caption, 1, CAPTION_TITLE_CHARS).alias("title"), caption.alias("caption"),
        parse_time(_get("v", "$.timestamp")).alias("posted_at"),
        count("$.play_count").alias("views"), count("$.like_count").alias("likes"),
        count("$.comment_count").alias("comments"), count("$.share_count").alias("shares"),
        F.coalesce(_get("v", "$.video_duration", "double"), F.lit(0.0)).alias("duration_seconds"),
        text("$.video_url").alias("video_url"), text("$.thumbnail_url").alias("thumbnail_url"),
        text("$.music.title").alias("music_title"), text("$.music.artist").alias("music_artist"))
