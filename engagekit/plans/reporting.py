"""Report jobs over the silver table (``post_stats``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.operators import reports
from engagekit.session import ensure_utc
from engagekit.sources.tables import read_table

HOT_ORGANISATION = "harbor_lane_media_h0t1"
HOT_BRAND = "harbor_lane"


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "post_stats")


def scope_silver(spark, tables_dir, organization_id=HOT_ORGANISATION, brand_id=HOT_BRAND,
                 platform="All"):
    return reports.scope_silver(silver(spark, tables_dir), organization_id, brand_id, platform)


def coerce_silver(spark, tables_dir):
    return reports.coerce_silver(silver(spark, tables_dir))


def channel_snapshot(spark, tables_dir):
    return reports.channel_snapshot(silver(spark, tables_dir))


def channel_health(spark, tables_dir):
    return reports.channel_health(silver(spark, tables_dir))


def time_insights(spark, tables_dir):
    return reports.time_insights(silver(spark, tables_dir))


def time_insights_rollup(spark, tables_dir):
    return reports.time_insights_rollup(reports.time_insights(silver(spark, tables_dir)))


def engagement_heatmap(spark, tables_dir):
    s = silver(spark, tables_dir)
    rollup = reports.time_insights_rollup(reports.time_insights(s))
    return reports.engagement_heatmap(rollup, s.select("client_id"))


def engagement_by_duration(spark, tables_dir):
    return reports.engagement_by_duration(silver(spark, tables_dir))


def monthly_engagement(spark, tables_dir):
    return reports.monthly_engagement(silver(spark, tables_dir))


def engagement_trend(spark, tables_dir):
    return reports.engagement_trend(silver(spark, tables_dir))


def field_coverage(spark, tables_dir):
    return reports.field_coverage(silver(spark, tables_dir))


def engagement_by_category(spark, tables_dir):
    return reports.engagement_by_category(silver(spark, tables_dir))


def engagement_by_hour(spark, tables_dir):
    return reports.engagement_by_hour(silver(spark, tables_dir))


def competitor_benchmark(spark, tables_dir):
    return reports.competitor_benchmark(silver(spark, tables_dir))


def share_of_voice(spark, tables_dir):
    return reports.share_of_voice(silver(spark, tables_dir))


def market_penetration(spark, tables_dir):
    return reports.market_penetration(silver(spark, tables_dir))


def top_quantile_posts(spark, tables_dir):
    return reports.top_quantile_posts(silver(spark, tables_dir))


def top_quantile_posts_approx(spark, tables_dir):
    return reports.top_quantile_posts_approx(silver(spark, tables_dir))


def strategy_timing(spark, tables_dir):
    return reports.strategy_timing(reports.top_quantile_posts(silver(spark, tables_dir)))


def strategy_hooks(spark, tables_dir):
    return reports.strategy_hooks(reports.top_quantile_posts(silver(spark, tables_dir)))


def strategy_advice(spark, tables_dir):
    success = reports.top_quantile_posts(silver(spark, tables_dir))
    return reports.strategy_advice(reports.strategy_hooks(success),
                                   reports.strategy_timing(success))


def estimated_earnings(spark, tables_dir):
    return reports.estimated_earnings(silver(spark, tables_dir))


def performance_kpis(spark, tables_dir):
    return reports.performance_kpis(silver(spark, tables_dir))


def monthly_revenue(spark, tables_dir):
    return reports.monthly_revenue(silver(spark, tables_dir))


def platform_efficiency(spark, tables_dir):
    return reports.platform_efficiency(silver(spark, tables_dir))


def revenue_split(spark, tables_dir):
    return reports.revenue_split(silver(spark, tables_dir))


def executive_summary(spark, tables_dir):
    return reports.executive_summary(silver(spark, tables_dir),
                                     read_table(spark, tables_dir, "brands"))


def brand_profile(spark, tables_dir):
    return reports.brand_profile(silver(spark, tables_dir))


def history_baseline(spark, tables_dir):
    return reports.history_baseline(silver(spark, tables_dir))


def top_content(spark, tables_dir):
    return reports.top_content(silver(spark, tables_dir))


def brand_stats(spark, tables_dir):
    return reports.brand_stats(silver(spark, tables_dir))


def brand_dashboard(spark, tables_dir):
    return reports.brand_dashboard(silver(spark, tables_dir))


def export_csv(spark, tables_dir, organization_id=HOT_ORGANISATION, brand_id="All",
               platform="All"):
    """Export one scope of silver as CSV with a header and return the rows read back."""
    from engagekit.session import run_path
    from engagekit.sources import csv_io
    rows = reports.scope_silver(silver(spark, tables_dir), organization_id, brand_id, platform)
    target = run_path(spark, "export-csv")
    csv_io.write_csv(rows, target)
    return csv_io.read_csv(spark, target, csv_io.SILVER_SCHEMA)


def hashtag_performance(spark, tables_dir):
    return reports.hashtag_performance(silver(spark, tables_dir))
