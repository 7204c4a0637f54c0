"""Rules of jobs that no reference SQL covers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from engagekit.operators import reports, tenants
from engagekit.plans.ingestion import refresh_gold_tables
from engagekit.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def _posts(spark, rates, client="007", brand="b"):
    rows = [(client, brand, "tiktok", str(n), f"t{n}", T0 + dt.timedelta(hours=n), 30.0, 10, 1, 0, 0, 1, rate, None)
            for n, rate in enumerate(rates)]
    return spark.createDataFrame(rows, SCHEMAS["post_stats"])


def test_approximate_quantile_keeps_the_best_posts(spark):
    posts = _posts(spark, [float(n * 37 % 1000) for n in range(1000)] + [None, float("nan")])
    exact = {r.platform_id for r in reports.top_quantile_posts(posts).collect()}
    close = reports.top_quantile_posts_approx(posts).collect()
    rates = sorted(r.engagement_rate_pct for r in close)
    assert rates == [float(n) for n in range(1000 - len(close), 1000)]
    assert abs(len(close) - len(exact)) <= 1 and len(exact) == 200


def test_gold_tables_are_replaced_whole(spark, scratch_dir):
    paths = f"{scratch_dir}/gold", f"{scratch_dir}/training"
    refresh_gold_tables(_posts(spark, [1.0, 2.0]).unionByName(_posts(spark, [5.0], client="7")), *paths)
    gold, training = refresh_gold_tables(_posts(spark, [4.0, None, 8.0]), *paths)
    assert sorted((r.client_id, r.day_of_week, r.hour_of_day, r.avg_engagement_rate, r.post_count)
                  for r in gold.collect()) == [("007", "Wednesday", 12, 4.0, 1), ("007", "Wednesday", 13, None, 1),
                                               ("007", "Wednesday", 14, 8.0, 1)]
    assert {r.client_id for r in training.collect()} == {"007"}


def test_connections_without_posts_say_never(spark):
    visible = spark.createDataFrame(
        [("o", "b", "B", "tiktok", "a1", True), ("o", "b", "B", "tiktok", "a1", True),
         ("o", "b", "B", "TikTok", "a2", False)],
        "organization_id string, brand_id string, brand_name string, platform string, "
        "platform_account_id string, is_active boolean")
    stats = spark.createDataFrame([("o", "b", "tiktok", "2024-05-01", 4), ("x", "b", "TikTok", "2024-05-02", 9)],
                                  "client_id string, brand_id string, platform string, last_sync string, "
                                  "post_count bigint")
    status = spark.createDataFrame([("o", "b", "global")], "organization_id string, brand_id string, status string")
    got = sorted(tuple(r)[4:] for r in tenants.connection_status(visible, stats, status).collect())
    assert got == [("a1", True, "2024-05-01", 4, "global")] * 2 + [("a2", False, "Never", 0, "global")]
