"""Sync health, dangling references and threshold alerts.

The small tables below (accounts, ids, error messages) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from engagekit.operators import monitoring as M
from engagekit.operators import silver
from engagekit.operators.tenants_sql import ORPHANED_ROWS_SQL
from engagekit.plans import monitoring as jobs
from engagekit.plans.ingestion import sync_landed_pages
from engagekit.sources.tables import SCHEMAS, read_table
from engagekit.streaming import alerts
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orphaned_rows_match_sql_and_are_set_aside(spark, folder, scratch_dir):
    path = os.path.join(data_root(), folder)
    report = jobs.orphaned_rows(spark, path, scratch_dir)
    assert_same(report, duck(path), ORPHANED_ROWS_SQL)
    found = [r for r in report.collect() if r.orphaned_rows]
    assert found
    for r in found:
        aside = spark.read.schema(SCHEMAS[r.table_name]).parquet(f"{scratch_dir}/{r.table_name}/{r.refers_to}")
        assert aside.count() == r.orphaned_rows
        assert aside.join(read_table(spark, path, r.table_name), aside.columns[:1], "left_anti").where(
            aside[aside.columns[0]].isNotNull()).count() == 0


def test_references_of_empty_tables_are_reported(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    rows = M.orphan_counts(M.reference_keys(empty)).collect()
    assert len(rows) == len(M.REFERENCES)
    assert {tuple(r)[2:] for r in rows} == {(0, 0, 0)}


def test_sync_health_states(spark):
    def at(hour):
        return dt.datetime(2024, 5, 1, hour)
    video = json.dumps({"items": [{"id": "v"}]})
    expired = json.dumps({"error": {"code": 190, "message": "expired"}})
    yt, fb = "youtube.videos", "facebook.feed"
    landed = spark.createDataFrame([
        ("r1", yt, "good", 1, 200, video, at(1)), ("r2", yt, "good", 1, 500, "oops", at(2)),
        ("r3", yt, "good", 1, 200, video, at(3)), ("r3", yt, "good", 2, 500, "late", at(4)),
        ("s1", yt, "bad", 1, 200, video, at(1)), ("s2", yt, "bad", 1, 200, '{"items": []}', at(2)),
        ("s3", yt, "bad", 1, 400, "first", at(3)), ("s3", yt, "bad", 2, 400, expired, at(3)),
        ("f1", fb, "never good", 1, 400, "<html>", at(5)),
        ("f2", fb, "other platform", 1, 400, "x", at(5))], SCHEMAS["landed_pages"])
    accounts = [("YouTube", "good", True), ("youtube", "good", True), ("youtube", "bad", True),
                ("facebook", "never good", True), ("youtube", "other platform", True), ("youtube", "gone", False)]
    connections = spark.createDataFrame([("o", "b", p, a, None, None, on) for p, a, on in accounts],
                                        SCHEMAS["connections"])
    got = {r.platform_account_id: tuple(r)[4:] for r in M.sync_health(
        M.sync_outcomes(landed), connections).collect()}
    assert got == {"good": ("ok", at(4), at(4), 0, 500, "late"),
                   "bad": ("failing", at(3), at(1), 2, 400, "expired"),
                   "never good": ("failing", at(5), None, 1, 400, "<html>"),
                   "other platform": ("never", None, None, 0, None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_health_agrees_with_synced_rows(spark, folder):
    path = os.path.join(data_root(), folder)
    yielded = {(r.platform, r.request_id) for r in sync_landed_pages(spark, path, dry_run=True).select(
        "platform", "request_id").distinct().collect()}
    syncs = {}
    for r in read_table(spark, path, "landed_pages").collect():
        platform = next(p for p in ("youtube", "facebook", "instagram", "tiktok") if p in r.source_endpoint)
        of_account = syncs.setdefault((platform, r.platform_account_id), {})
        of_account[r.request_id] = max(of_account.get(r.request_id, r.fetched_at), r.fetched_at)
    want = set()
    for c in read_table(spark, path, "connections").where("is_active").collect():
        platform = c.platform and c.platform.lower()
        ordered = sorted((when, request) for request, when in syncs.get(
            (platform, c.platform_account_id), {}).items())
        good = [i for i, (_, request) in enumerate(ordered) if (platform, request) in yielded]
        failed = len(ordered) - 1 - good[-1] if good else len(ordered)
        state = "never" if not ordered else "failing" if failed else "ok"
        want.add((c.organization_id, c.brand_id, platform, c.platform_account_id, state,
                  ordered[-1][0] if ordered else None, ordered[good[-1]][0] if good else None, failed))
    got = [tuple(r)[:8] for r in jobs.sync_health(spark, path).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_alerts_do_not_depend_on_arrival(spark, tiny_dir, scratch_dir):
    limits = {"raw_views": 5000.0, "total_engagement": 300.0, "engagement_rate_pct": 8.0}
    table = pq.read_table(os.path.join(tiny_dir, "bronze_posts.parquet"))
    half, source, root = table.num_rows // 2, f"{scratch_dir}/bronze", f"{scratch_dir}/alerts"
    os.makedirs(source)

    def land(rows, name):
        pq.write_table(rows, f"{source}/{name}.parquet", coerce_timestamps="us")

    # The second half comes first, and part of it again later.
    land(table.slice(half), "a")
    alerts.stream_alerts(spark, source, root, limits)
    land(table.slice(0, half), "b")
    land(table.slice(half, 50), "c")
    got = alerts.stream_alerts(spark, source, root, limits, max_files_per_trigger=1).collect()
    assert sorted(map(str, alerts.stream_alerts(spark, source, root, limits).collect())) == sorted(map(str, got))

    first = {}
    for r in silver.extract_silver(silver.valid_records(read_table(spark, tiny_dir, "bronze_posts"))).collect():
        for metric, limit in limits.items():
            if r[metric] is not None and r[metric] > limit:
                key = (r.client_id, r.brand_id, r.platform, r.platform_id, metric, limit)
                first[key] = min(first.get(key, (dt.datetime.max, 0)), (r.ingested_at, -float(r[metric])))
    assert {m for *_, m, _ in first} == set(limits)
    assert {tuple(r)[:6]: (r.reached_at, -r.value) for r in got} == first
    assert len(got) == len(first)
