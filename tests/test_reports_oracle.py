import os

import pytest

from engagekit.operators import reports_sql as Q
from engagekit.plans import reporting as R
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "scope_silver": (R.scope_silver, Q.SCOPE_SILVER_SQL),
    "coerce_silver": (R.coerce_silver, Q.COERCE_SILVER_SQL),
    "export_csv": (R.export_csv, Q.EXPORT_CSV_SQL),
    "channel_snapshot": (R.channel_snapshot, Q.CHANNEL_SNAPSHOT_SQL),
    "channel_health": (R.channel_health, Q.CHANNEL_HEALTH_SQL),
    "time_insights": (R.time_insights, Q.TIME_INSIGHTS_SQL),
    "time_insights_rollup": (R.time_insights_rollup, Q.TIME_INSIGHTS_ROLLUP_SQL),
    "engagement_heatmap": (R.engagement_heatmap, Q.ENGAGEMENT_HEATMAP_SQL),
    "engagement_by_duration": (R.engagement_by_duration, Q.ENGAGEMENT_BY_DURATION_SQL),
    "monthly_engagement": (R.monthly_engagement, Q.MONTHLY_ENGAGEMENT_SQL),
    "engagement_trend": (R.engagement_trend, Q.ENGAGEMENT_TREND_SQL),
    "field_coverage": (R.field_coverage, Q.FIELD_COVERAGE_SQL),
    "engagement_by_category": (R.engagement_by_category, Q.ENGAGEMENT_BY_CATEGORY_SQL),
    "engagement_by_hour": (R.engagement_by_hour, Q.ENGAGEMENT_BY_HOUR_SQL),
    "competitor_benchmark": (R.competitor_benchmark, Q.COMPETITOR_BENCHMARK_SQL),
    "share_of_voice": (R.share_of_voice, Q.SHARE_OF_VOICE_SQL),
    "market_penetration": (R.market_penetration, Q.MARKET_PENETRATION_SQL),
    "top_quantile_posts": (R.top_quantile_posts, Q.TOP_QUANTILE_POSTS_SQL),
    "strategy_timing": (R.strategy_timing, Q.STRATEGY_TIMING_SQL),
    "strategy_hooks": (R.strategy_hooks, Q.STRATEGY_HOOKS_SQL),
    "strategy_advice": (R.strategy_advice, Q.STRATEGY_ADVICE_SQL),
    "estimated_earnings": (R.estimated_earnings, Q.ESTIMATED_EARNINGS_SQL),
    "performance_kpis": (R.performance_kpis, Q.PERFORMANCE_KPIS_SQL),
    "monthly_revenue": (R.monthly_revenue, Q.MONTHLY_REVENUE_SQL),
    "platform_efficiency": (R.platform_efficiency, Q.PLATFORM_EFFICIENCY_SQL),
    "revenue_split": (R.revenue_split, Q.REVENUE_SPLIT_SQL),
    "executive_summary": (R.executive_summary, Q.EXECUTIVE_SUMMARY_SQL),
    "brand_profile": (R.brand_profile, Q.BRAND_PROFILE_SQL),
    "history_baseline": (R.history_baseline, Q.HISTORY_BASELINE_SQL),
    "top_content": (R.top_content, Q.TOP_CONTENT_SQL),
    "brand_stats": (R.brand_stats, Q.BRAND_STATS_SQL),
    "brand_dashboard": (R.brand_dashboard, Q.BRAND_DASHBOARD_SQL),
    "hashtag_performance": (R.hashtag_performance, Q.HASHTAG_PERFORMANCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same(job(spark, path), duck(path), sql)
