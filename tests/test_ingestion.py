"""Landed-page walks, silver, bronze loads and file round trips on rows built here.

All pages, ids and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from engagekit.operators import silver
from engagekit.sources import bronze as B
from engagekit.sources import csv_io
from engagekit.sources import landed as L
from engagekit.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def _landed(spark, rows):
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6] if len(r) > 6 else T0) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["landed_pages"])


def _yt_page(ids, token=None, extra=()):
    items = [{"id": {"kind": "youtube#video", "videoId": v}} for v in ids] + list(extra)
    body = {"items": items}
    if token is not None:
        body["nextPageToken"] = token
    return json.dumps(body)


def test_youtube_search_walk_rules(spark):
    playlist = {"id": {"kind": "youtube#playlist", "playlistId": "PL1"}}
    rows = [
        # r1: page 1 (landed twice), page 2 without a token ends the walk; page 3 is ignored.
        ("r1", "youtube.search", "UC1", 1, 200, _yt_page(["a", "b"], "t2", [playlist])),
        ("r1", "youtube.search", "UC1", 1, 200, _yt_page(["a", "b"], "t2", [playlist])),
        ("r1", "youtube.search", "UC1", 2, 200, _yt_page(["c", ""])),
        ("r1", "youtube.search", "UC1", 3, 200, _yt_page(["z"], "t4")),
        # r2: page 2 failed, so the walk stops before it.
        ("r2", "youtube.search", "UC2", 1, 200, _yt_page(["d"], "t2")),
        ("r2", "youtube.search", "UC2", 2, 500, '{"error": {"code": 500}}'),
        ("r2", "youtube.search", "UC2", 3, 200, _yt_page(["y"])),
        # r3: truncated first page gives nothing.
        ("r3", "youtube.search", "UC3", 1, 200, '{"items": [{"id": {"videoId": "x"'),
        # r4: a gap (page 2 missing) stops the walk.
        ("r4", "youtube.search", "UC4", 1, 200, _yt_page(["e"], "t2")),
        ("r4", "youtube.search", "UC4", 3, 200, _yt_page(["w"])),
        # another source is not read here
        ("r5", "facebook.feed", "99", 1, 200, '{"data": []}'),
    ]
    # r6: six pages with tokens, twelve ids each; only five pages are walked.
    for p in range(1, 7):
        rows.append(("r6", "youtube.search", "UC6", p, 200,
                     _yt_page([f"v{p}_{i}" for i in range(12)], f"t{p + 1}")))
    got = L.youtube_video_ids(_landed(spark, rows)).collect()
    by_req = {}
    for r in got:
        by_req.setdefault(r.request_id, []).append((r.page_no, r.position, r.video_id, r.batch_no))
    assert sorted(by_req["r1"]) == [(1, 0, "a", 0), (1, 1, "b", 0), (2, 0, "c", 0)]
    assert sorted(by_req["r2"]) == [(1, 0, "d", 0)]
    assert "r3" not in by_req and "r5" not in by_req
    assert sorted(by_req["r4"]) == [(1, 0, "e", 0)]
    r6 = sorted(by_req["r6"])
    assert len(r6) == 60 and {p for p, *_ in r6} == {1, 2, 3, 4, 5}
    # ids numbered 1..60 in (page, position) order fall into batches of 50
    assert [b for *_, b in r6] == [0] * 50 + [1] * 10


def _tt_page(ids, cursor, search_id="s1"):
    data = {"videos": [{"id": v, "video_description": f"d {v}", "create_time": 1714564800,
                        "view_count": 10, "like_count": 1, "comment_count": 0,
                        "share_count": 0, "username": "u", "hashtag_names": ["a", "b"]}
                       for v in ids]}
    if cursor is not None:
        data["cursor"] = cursor
    if search_id is not None:
        data["search_id"] = search_id
    data["has_more"] = True
    return json.dumps({"data": data})


def test_tiktok_cursor_walk(spark):
    ep = "tiktok.research.video.query"
    rows = [
        # t1: four pages with cursors, only three are walked
        ("t1", ep, "@a", 1, 200, _tt_page([1, 2], 20)),
        ("t1", ep, "@a", 2, 200, _tt_page([3], 40)),
        ("t1", ep, "@a", 3, 200, _tt_page([4], 60)),
        ("t1", ep, "@a", 4, 200, _tt_page([5], 80)),
        # t2: cursor 0 on page 1 ends the walk after it
        ("t2", ep, "@b", 1, 200, _tt_page([6], 0)),
        ("t2", ep, "@b", 2, 200, _tt_page([7], 20)),
        # t3: no search id ends the walk after page 1
        ("t3", ep, "@c", 1, 200, _tt_page([8], 20, None)),
        ("t3", ep, "@c", 2, 200, _tt_page([9], 40)),
        # t4: failed page 1 gives nothing
        ("t4", ep, "@d", 1, 401, '{"error": {"code": "access_token_invalid"}}'),
        ("t4", ep, "@d", 2, 200, _tt_page([10], 20)),
    ]
    got = {(r.request_id, r.video_id): r for r in L.tiktok_items(_landed(spark, rows)).collect()}
    assert sorted(got) == [("t1", "1"), ("t1", "2"), ("t1", "3"), ("t1", "4"),
                           ("t2", "6"), ("t3", "8")]
    r = got[("t1", "2")]
    assert (r.page_no, r.position, r.hashtag_count, r.view_count) == (1, 1, 2, 10)
    assert r.created_at == dt.datetime(2024, 5, 1, 12, 0, 0)


def _fb_page(ids, nxt):
    body = {"data": [{"id": i, "message": f"m{i}", "created_time": "2024-05-01T10:00:00+0000",
                      "likes": {"summary": {"total_count": 3}}} for i in ids]}
    if nxt:
        body["paging"] = {"next": nxt}
    return json.dumps(body)


def test_facebook_walk_rules(spark):
    rows = [
        ("f1", "facebook.feed", "1", 1, 200, _fb_page(["p1", "p2"], "n2")),
        ("f1", "facebook.feed", "1", 2, 200, json.dumps({"data": []})),
        ("f1", "facebook.feed", "1", 3, 200, _fb_page(["p9"], None)),
        ("f2", "facebook.feed", "2", 1, 400, '{"error": {"code": 190}}'),
        ("f2", "facebook.feed", "2", 2, 200, _fb_page(["p8"], None)),
        ("f3", "facebook.feed", "3", 1, 200, _fb_page(["p3"], None)),
        ("f3", "facebook.feed", "3", 2, 200, _fb_page(["p7"], None)),
    ]
    got = L.facebook_items(_landed(spark, rows)).collect()
    assert sorted((r.request_id, r.post_id) for r in got) == [
        ("f1", "p1"), ("f1", "p2"), ("f3", "p3")]
    p1 = [r for r in got if r.post_id == "p1"][0]
    assert p1.likes == 3 and p1.comments is None
    assert p1.created_time == dt.datetime(2024, 5, 1, 10, 0, 0)


def _bronze(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["bronze_posts"])


def _tt(views, likes, comments, shares):
    return json.dumps({"id": "x", "view_count": views, "like_count": likes,
                       "comment_count": comments, "share_count": shares,
                       "create_time": 1714564800, "video_description": "hello"})


def test_silver_keeps_newest_valid_record(spark):
    ep = "tiktok.research.video.query"
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    rows = [
        ("TikTok", "v1", "c1", "b1", ep, t1, _tt(100, 5, 1, 0)),
        ("tiktok", "v1", "c1", "b1", ep, t2, _tt(200, 10, 2, 2)),
        # a record arriving late with an older time does not win
        ("tiktok", "v1", "c1", "b1", ep, t1, _tt(50, 1, 1, 1)),
        # tie on ingested_at: the greater payload text wins
        ("tiktok", "v2", "c1", "b1", ep, t1, _tt(10, 1, 0, 0)),
        ("tiktok", "v2", "c1", "b1", ep, t1, _tt(90, 1, 0, 0)),
        # zero views: engagement counted, rate null
        ("tiktok", "v3", "c1", "b1", ep, t1, _tt(0, 4, None, 1)),
        # rejected: no id, no client, truncated JSON, the text null, an array
        ("tiktok", None, "c1", "b1", ep, t2, _tt(1, 1, 1, 1)),
        ("tiktok", "v4", None, "b1", ep, t2, _tt(1, 1, 1, 1)),
        ("tiktok", "v5", "c1", "b1", ep, t2, '{"id": "v5", "view_count": 1'),
        ("tiktok", "v6", "c1", "b1", ep, t2, "null"),
        ("tiktok", "v7", "c1", "b1", ep, t2, "[1, 2]"),
        # same id under another client is another post
        ("tiktok", "v1", "c2", "b1", ep, t1, _tt(1000, 100, 0, 0)),
        # YouTube counts are text; a missing like count is null
        ("youtube", "y1", "c1", "b1", "youtube.videos", t1, json.dumps(
            {"id": "y1", "snippet": {"title": "T", "publishedAt": "2024-05-01T00:00:00Z"},
             "statistics": {"viewCount": "400", "commentCount": "4"},
             "contentDetails": {"duration": "PT4M13S"}})),
    ]
    out = {(r.client_id, r.platform_id): r
           for r in silver.canonical_performance(_bronze(spark, rows)).collect()}
    assert sorted(out) == [("c1", "v1"), ("c1", "v2"), ("c1", "v3"), ("c1", "y1"), ("c2", "v1")]
    v1 = out[("c1", "v1")]
    assert (v1.platform, v1.raw_views, v1.total_engagement, v1.ingested_at) == (
        "tiktok", 200, 14, t2)
    assert v1.engagement_rate_pct == 7.0
    assert out[("c1", "v2")].raw_views == 90
    v3 = out[("c1", "v3")]
    assert v3.total_engagement == 5 and v3.engagement_rate_pct is None
    y1 = out[("c1", "y1")]
    assert (y1.raw_views, y1.raw_likes, y1.raw_comments, y1.total_engagement) == (400, None, 4, 4)
    assert y1.engagement_rate_pct == 1.0 and y1.duration_seconds == 253.0
    assert y1.published_at == dt.datetime(2024, 5, 1)


def test_silver_reload_leaves_table_unchanged(spark, scratch_dir):
    ep = "scraper.tiktok"
    rows = [("tiktok", f"s{i}", f"c{i % 3}", "b", ep, T0 + dt.timedelta(hours=i),
             json.dumps({"id": f"s{i}", "playCount": 10 * i, "diggCount": i}))
            for i in range(12)]
    batch = _bronze(spark, rows)
    path = os.path.join(scratch_dir, "silver")
    silver.write_silver(silver.canonical_performance(batch), path)
    first = sorted(spark.read.parquet(path).collect())
    silver.write_silver(silver.canonical_performance(batch), path)
    second = sorted(spark.read.parquet(path).collect())
    assert first == second and len(first) == 12
    parts = sorted(n for n in os.listdir(path) if not n.startswith(("_", ".")))
    assert parts == [f"client_id=c{i}" for i in range(3)]


def test_a_client_folder_gets_no_file_from_every_task(spark, scratch_dir):
    rows = spark.range(4000).select((F.col("id") % 20).cast("string").alias("client_id"), "id")
    path = os.path.join(scratch_dir, "table")
    silver.write_silver(rows.repartition(16), path)
    files = [name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    assert len(files) == 20 and spark.read.parquet(path).count() == 4000


def test_load_keeps_duplicates_and_rejects_non_objects(spark, scratch_dir):
    ep = "facebook.feed"
    good = json.dumps({"id": "p", "message": "ü ☃"})
    rows = [("facebook", "p", "c", "b", ep, T0, good),
            ("facebook", "p", "c", "b", ep, T0, good),
            ("facebook", None, None, "b", ep, T0, good),
            ("facebook", "q", "c", "b", ep, T0, '{"id": "q"'),
            ("facebook", "r", "c", "b", ep, T0, "null"),
            ("facebook", "s", "c", "b", ep, T0, '"text"')]
    accepted, rejected = B.validate_envelopes(_bronze(spark, rows))
    B.append_bronze(accepted, os.path.join(scratch_dir, "bronze"), rejected,
                    os.path.join(scratch_dir, "quarantine"))
    loaded = B.read_bronze(spark, os.path.join(scratch_dir, "bronze")).collect()
    assert len(loaded) == 3
    assert sorted(r.platform_id or "" for r in loaded) == ["", "p", "p"]
    assert spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count() == 3


def test_ndjson_round_trip(spark, scratch_dir):
    rows = [("YouTube", "y1", "c1", "b", "youtube.videos", T0, '{"id": "y1", "t": "a\\nb"}'),
            ("youtube", "y1", "c1", "b", "youtube.videos", T0, '{"id": "y1", "t": "a\\nb"}'),
            ("tiktok", None, None, "b", "scraper.tiktok", T0 + dt.timedelta(microseconds=7),
             '{"id": "日本", "text": "quote \\" and, comma"}'),
            ("facebook", "f", "c2", "b", "facebook.feed", T0, "null")]
    df = _bronze(spark, rows)
    batch = B.write_ndjson(df, scratch_dir, dt.datetime(2024, 6, 1, 8, 30))
    assert os.path.basename(batch) == "batch-20240601T083000Z"
    counts = {r.platform: r.records for r in B.ndjson_batch_counts(spark, batch).collect()}
    assert counts == {"youtube": 2, "tiktok": 1, "facebook": 1}
    back = B.read_ndjson(spark, batch).select(*B.BRONZE_COLUMNS)
    assert sorted(back.collect()) == sorted(df.collect())
    for line in spark.read.text(batch).collect():
        rec = json.loads(line.value)
        assert set(rec) == set(B.BRONZE_COLUMNS)


def test_csv_round_trip(spark, scratch_dir):
    rows = [("c", "b", "youtube", "1", 'He said "hi", then left\nsecond line', T0, 61.5,
             10, 2, None, 0, 2, 20.0, "Education"),
            ("c", "b", "tiktok", "2", "", None, float("nan"), None, None, None, None, 0, None,
             None),
            ("c", "b", "tiktok", "3", None, T0, None, 0, 0, 0, 0, 0, None, "  padded  ")]
    df = spark.createDataFrame(rows, csv_io.SILVER_SCHEMA)
    path = os.path.join(scratch_dir, "export")
    csv_io.write_csv(df.repartition(3), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = csv_io.read_csv(spark, path, csv_io.SILVER_SCHEMA)

    def norm(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, df.collect()), key=str)
    header = spark.read.text(path).where(F.col("value").startswith("client_id")).first()
    assert header.value.split(",") == df.columns
