"""Typed items of landed pages and scraper records, with expected rows worked out by hand.

All pages, ids, captions and error messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from engagekit.sources import bronze as B
from engagekit.sources import landed as L
from engagekit.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
LATER = dt.datetime(2024, 5, 1, 13, 0, 0)


def _landed(spark, rows):
    """Rows of (request, endpoint, account, page, status, body[, fetched_at])."""
    full = [(*r[:5], r[5] if isinstance(r[5], str) else json.dumps(r[5]), r[6] if len(r) > 6 else T0)
            for r in rows]
    return spark.createDataFrame(full, SCHEMAS["landed_pages"])


def _records(spark, endpoint, bodies):
    return L.scraper_items(_landed(spark, [("r", endpoint, "acc", i, 200, b) for i, b in enumerate(bodies)]))


def test_youtube_items_are_typed_and_failed_batches_skipped(spark):
    full = {"id": "v1", "snippet": {"channelId": "UC1", "title": " Two  spaces ",
                                    "publishedAt": "2024-05-01T12:00:00Z"},
            "statistics": {"viewCount": "1200", "likeCount": "n/a"},
            "contentDetails": {"duration": "P1DT1H2M3S"}}
    rows = [("r1", "youtube.videos", "UC1", 1, 200, {"items": [full, {"id": ""}, {"id": "v2"}]}),
            ("r1", "youtube.videos", "UC1", 1, 200, {"items": [{"id": "later"}]}, LATER),
            ("r1", "youtube.videos", "UC1", 2, 500, {"items": [{"id": "failed"}]}),
            ("r1", "youtube.videos", "UC1", 3, 200, '{"items": [{"id": "cut'),
            ("r1", "youtube.videos", "UC1", 4, 200,
             {"items": [{"id": "v3", "contentDetails": {"duration": "PT"}}]})]
    got = sorted(tuple(r) for r in L.youtube_items(_landed(spark, rows)).collect())
    assert got == [
        ("r1", 1, 0, "v1", "UC1", " Two  spaces ", T0, 1200, None, None, 90123.0),
        ("r1", 1, 2, "v2", None, None, None, None, None, None, None),
        ("r1", 4, 0, "v3", None, None, None, None, None, None, None)]


def test_instagram_walk_ignores_the_status(spark):
    def page(media, more):
        return {"data": [{"id": media, "caption": f"c {media}", "media_type": "IMAGE",
                          "timestamp": "2024-05-01T12:00:00+0000", "like_count": 3}],
                "paging": {"next": "url"} if more else {}}
    ep = "instagram.media"
    rows = [("a", ep, "1", 1, 400, page("m1", True)), ("a", ep, "1", 2, 200, page("m2", False)),
            ("a", ep, "1", 3, 200, page("m3", True)),
            ("b", ep, "2", 1, 200, {"data": []}), ("b", ep, "2", 2, 200, page("m4", True))]
    rows += [("c", ep, "3", n, 200, page(f"n{n}", True)) for n in range(1, 8)]
    got = {r.media_id: r for r in L.instagram_items(_landed(spark, rows)).collect()}
    assert sorted(got) == ["m1", "m2", "n1", "n2", "n3", "n4", "n5"]
    assert tuple(got["m1"]) == ("a", "1", 1, 0, "m1", "c m1", "IMAGE", T0, 3, None)


def test_scraper_records_and_tiktok_videos(spark):
    bodies = [{"id": 7, "authorMeta": {"name": "ana"}}, {"id": "8", "authorMeta": None}, {"id": "9"},
              {"authorMeta": {"name": "no id"}}, {"id": None, "authorMeta": {}}, "[1, 2]", "{cut"]
    items = _records(spark, "scraper.tiktok", bodies)
    assert sorted((r.record_no, r.item_id, r.has_author) for r in items.collect()) == [
        (0, "7", True), (1, "8", True), (2, "9", False), (3, None, True), (4, None, True)]
    videos = L.tiktok_videos_only(items.unionByName(
        _records(spark, "scraper.facebook", [{"id": "f", "authorMeta": {}}])))
    assert sorted((r.record_no, r.item_id, r.author_name) for r in videos.collect()) == [
        (0, "7", "ana"), (1, "8", None), (4, None, None)]


def test_error_classes_take_the_first_match(spark):
    def error(**fields):
        return {"error": fields}
    wrong_id = "Object with ID '5' does not exist"
    bodies = [error(code=190, message=wrong_id), error(code=10, message="no"),
              error(code=100, message=wrong_id), error(code=4, message="object with id does not exist"),
              "Bad gateway"]
    rows = [("r", "facebook.feed", "1", n, 400, body) for n, body in enumerate(bodies)]
    rows += [rows[0], ("r", "facebook.feed", "1", 9, 200, error(code=190)),
             ("r", "instagram.media", "1", 1, 400, error(code=190))]
    got = sorted(tuple(r) for r in L.api_error_classes(_landed(spark, rows)).collect())
    assert got == [("r", 0, 400, 190, "expired_token", wrong_id),
                   ("r", 1, 400, 10, "permission_denied", "no"),
                   ("r", 2, 400, 100, "wrong_id_type", wrong_id),
                   ("r", 3, 400, 4, "other", "object with id does not exist"),
                   ("r", 4, 400, None, "other", "Bad gateway")]


def test_instagram_posts_by_media_type(spark):
    caption = {"edges": [{"node": {"text": "x" * 250}}]}
    bodies = [{"id": "1", "__typename": "GraphVideo", "video_duration": 12.5, "taken_at_timestamp": 1714564800,
               "edge_media_to_caption": caption, "edge_media_preview_like": {"count": 4},
               "dimensions": {"height": 10, "width": 20}},
              {"id": "2", "__typename": "GraphSidecar", "accessibility_caption": "Photo", "video_duration": 9,
               "edge_media_to_caption": caption, "edge_sidecar_to_children": {"edges": [{}, {}]}},
              {"id": "3", "__typename": "Other", "taken_at_timestamp": 0}, {"__typename": "GraphImage"}]
    got = {r.item_id: r for r in L.instagram_posts(_records(spark, "scraper.instagram.posts", bodies)).collect()}
    assert sorted(got) == ["1", "2", "3"]
    video, carousel, other = got["1"], got["2"], got["3"]
    assert (video.media_type, video.title, len(video.caption), video.posted_at, video.duration_seconds,
            video.likes, video.comments, tuple(video.dimensions), video.child_count) == (
        "video", "x" * 200, 250, T0, 12.5, 4, 0, (10, 20), None)
    assert (carousel.media_type, carousel.title, carousel.duration_seconds, carousel.child_count) == (
        "carousel", "Photo", 0.0, 2)
    assert (other.media_type, other.title, other.posted_at, other.dimensions) == ("post", "", None, None)


def test_instagram_reels_fill_missing_values(spark):
    bodies = [{"id": "1", "caption": "y" * 201, "timestamp": "2024-05-01T12:00:00.000Z", "play_count": 50,
               "share_count": 2, "video_duration": 7.5, "music": {"title": "Song"}}, {"id": "2"}]
    got = {r.item_id: r for r in L.instagram_reels(_records(spark, "scraper.instagram.reels", bodies)).collect()}
    assert tuple(got["1"])[3:] == ("reel", "y" * 200, "y" * 201, T0, 50, 0, 0, 2, 7.5, "", "", "Song", "")
    assert tuple(got["2"])[3:] == ("reel", "", "", None, 0, 0, 0, 0, 0.0, "", "", "", "")


def test_scraped_instagram_goes_to_each_active_account(spark):
    landed = _landed(spark, [
        ("r", "scraper.instagram.posts", "acc", 1, 200, {"id": "p", "edge_media_preview_like": {"count": 4}}),
        ("r", "scraper.instagram.reels", "acc", 1, 200, {"id": "q", "play_count": 9}),
        ("r", "scraper.instagram.reels", "nobody", 2, 200, {"id": "z"})])
    connections = spark.createDataFrame([
        ("o1", "b1", "Instagram", "acc", None, None, True), ("o2", "b2", "instagram", "acc", None, None, True),
        ("o3", "b3", "instagram", "acc", None, None, False), ("o4", "b4", "tiktok", "acc", None, None, True),
    ], SCHEMAS["connections"])
    got = B.load_instagram_scrape(landed, connections)
    assert sorted((r.client_id, r.platform_id, r.media_type, r.views, r.likes) for r in got.collect()) == [
        ("o1", "p", "post", None, 4), ("o1", "q", "reel", 9, 0),
        ("o2", "p", "post", None, 4), ("o2", "q", "reel", 9, 0)]


def test_audit_counts_the_day_and_all_before(spark):
    day = dt.date(2024, 5, 1)
    times = [dt.datetime(2024, 4, 30, 23, 59, 59), dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 1, 23, 59, 59),
             dt.datetime(2024, 5, 2)]
    rows = [("TikTok" if n % 2 else "tiktok", str(n), "c", "b", "e", at, "{}") for n, at in enumerate(times)]
    rows += [("tiktok", "bad", "c", "b", "e", times[1], "[]"), ("facebook", "old", "c", "b", "e", times[0], "{}")]
    got = B.ingest_audit(spark.createDataFrame(rows, SCHEMAS["bronze_posts"]), day)
    assert sorted(tuple(r) for r in got.collect()) == [("facebook", 0, 0, 1), ("tiktok", 3, 2, 3)]
