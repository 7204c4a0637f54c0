"""Streaming jobs resume after a stop without losing or repeating records.

Each test lands a table's rows in several files over several runs (cutting
through requests and posts), then compares the streamed result with the batch
job over the whole table.
"""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from engagekit.operators import reports, silver
from engagekit.sources import bronze as B
from engagekit.sources.tables import read_table
from engagekit.streaming import sync

SILVER_COLUMNS = ["client_id", "brand_id", "platform", "platform_id", "source_endpoint",
                  "ingested_at", "raw_views", "raw_likes", "raw_comments", "raw_shares",
                  "total_engagement", "engagement_rate_pct"]


def _land(table, start, stop, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table.slice(start, stop - start), os.path.join(folder, name),
                   coerce_timestamps="us")


def _norm(rows):
    def one(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
    return sorted((one(r) for r in rows), key=repr)


def test_incremental_sync_equals_batch_silver(spark, tiny_dir, scratch_dir):
    table = pq.read_table(os.path.join(tiny_dir, "bronze_posts.parquet"))
    # Land newest records first, so later files carry older (late) records.
    order = sorted(range(table.num_rows), key=lambda i: table.column("ingested_at")[i].value,
                   reverse=True)
    table = table.take(order)
    n = table.num_rows
    src, root = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "sync")
    _land(table, 0, n // 3, src, "part-0.parquet")
    sync.incremental_sync(spark, src, root)
    _land(table, n // 3, n // 2, src, "part-1.parquet")
    _land(table, n // 2, n, src, "part-2.parquet")
    sync.incremental_sync(spark, src, root, max_files_per_trigger=1)
    first = _norm(spark.read.parquet(f"{root}/silver").select(*SILVER_COLUMNS).collect())
    refreshes = spark.read.parquet(f"{root}/gold_done").count()
    # A restart with nothing new changes nothing and rebuilds no gold.
    sync.incremental_sync(spark, src, root)
    assert spark.read.parquet(f"{root}/gold_done").count() == refreshes
    again = _norm(spark.read.parquet(f"{root}/silver").select(*SILVER_COLUMNS).collect())
    want = _norm(silver.canonical_performance(read_table(spark, tiny_dir, "bronze_posts"))
                 .select(*SILVER_COLUMNS).collect())
    assert first == want
    assert again == want
    current = spark.read.parquet(f"{root}/silver")
    gold = spark.read.parquet(f"{root}/gold")
    assert _norm(gold.select(*sorted(gold.columns)).collect()) == _norm(
        reports.time_insights(current).select(*sorted(gold.columns)).collect())


def _parsed(rows):
    out = []
    for r in rows:
        d = r.asDict()
        d["raw_response"] = json.dumps(json.loads(d["raw_response"]), sort_keys=True)
        out.append(tuple(d[c] for c in B.SYNC_COLUMNS))
    return sorted(out, key=repr)


def test_landed_stream_appends_each_row_once(spark, tiny_dir, scratch_dir):
    table = pq.read_table(os.path.join(tiny_dir, "landed_pages.parquet"))
    # Land every request's first page, then pages 2-3, then the rest, so each
    # multi-page request is split over several runs.
    page = table.column("page_no").to_pylist()
    table = table.take(sorted(range(table.num_rows), key=lambda i: page[i]))
    page = sorted(page)
    cuts = [0, page.index(2) if 2 in page else len(page),
            next((i for i, p in enumerate(page) if p > 3), len(page)), len(page)]
    connections = read_table(spark, tiny_dir, "connections")
    src, root = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "stream")
    appended = []
    for k in range(3):
        _land(table, cuts[k], cuts[k + 1], src, f"part-{k}.parquet")
        appended += sync.stream_landed_to_bronze(spark, src, connections, root).collect()
    appended += sync.stream_landed_to_bronze(spark, src, connections, root).collect()
    want = B.sync_landed_pages(read_table(spark, tiny_dir, "landed_pages"), connections)
    assert _parsed(appended) == _parsed(want.collect())
    stored = spark.read.parquet(f"{root}/bronze").select(*B.SYNC_COLUMNS)
    assert _parsed(stored.collect()) == _parsed(want.collect())
    assert stored.where(F.col("client_id").isNull()).count() == 0
