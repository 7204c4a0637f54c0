"""Performance reports over silver, for every brand at once.

Each function takes a silver DataFrame (the ``post_stats`` shape) and returns
a report with one row per brand, or per brand and some other key. Grouping is
by (client_id, brand_id) because brand ids are slugs that repeat across
organisations. Aggregations are partial (map-side) before their shuffle;
per-brand "newest N" and "top N" selections use ``row_number() <= N`` so a
partial group limit runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import encodings, numeric, timeparts, titles
from engagekit.operators.ordering import approx_quantile, exact_quantile, top_rows

BRAND = ["client_id", "brand_id"]

STRATEGY_MONEY = "Your audience responds strongly to financial value or 'price' hooks ($)."
STRATEGY_QUESTION = "Interactive titles (using question marks) are key to your engagement."
STRATEGY_SHORT = "Focus on high-impact Short-Form content (under 5 mins)."
STRATEGY_LONG = "Your audience values depth; prioritize Long-Form storytelling (15+ mins)."
STRATEGY_DEFAULT = "Maintain consistent quality; no outlier patterns detected yet."

SUCCESS_QUANTILE = 0.8
FLAT_CPM = 4.5


def _newest_first() -> list[Column]:
    return [F.col("published_at").desc_nulls_last(), F.col("platform").desc_nulls_last(),
            F.col("platform_id").desc_nulls_last()]


def coerce_silver(silver: DataFrame) -> DataFrame:
    """Lower-case column names; NaN durations and rates become null."""
    df = silver.toDF(*[c.lower() for c in silver.columns])
    return (df.withColumn("duration_seconds", numeric.nan_to_null("duration_seconds"))
            .withColumn("engagement_rate_pct", numeric.nan_to_null("engagement_rate_pct")))


def scope_silver(silver: DataFrame, organization_id: str | None = None,
                 brand_id: str | None = None, platform: str | None = None) -> DataFrame:
    """Rows of one scope. A selector that is None, empty or 'All' is no filter."""
    df = silver
    for col, value in (("client_id", organization_id), ("brand_id", brand_id),
                       ("platform", platform)):
        if value is not None and value != "" and value != "All":
            df = df.where(F.col(col) == F.lit(value))
    return df


def channel_snapshot(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Post count, mean rate and best rate."""
    return silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("post_count"),
        F.avg(numeric.rate()).alias("avg_rate"),
        F.max(numeric.rate()).alias("best_rate"))


def channel_health(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Mean rate of the five newest posts and its change against the overall mean."""
    overall = silver.groupBy(*by).agg(F.avg(numeric.rate()).alias("overall_avg_rate"),
                                      F.count(F.lit(1)).alias("_rows"))
    newest = (top_rows(silver.select(*by, "published_at", "platform", "platform_id",
                                     numeric.rate().alias("_rate")),
                       by, _newest_first(), 5, "_rn")
              .groupBy(*by).agg(F.avg("_rate").alias("_recent")))
    joined = overall.join(newest, by, "left")
    recent = F.when(F.col("_rows") >= 5, F.col("_recent"))
    change = F.when(F.col("overall_avg_rate") != 0,
                    (recent - F.col("overall_avg_rate")) / F.col("overall_avg_rate") * 100)
    return joined.select(*by, recent.alias("recent_avg_rate"), "overall_avg_rate",
                         change.alias("change_pct"))


def time_insights(silver: DataFrame) -> DataFrame:
    """Gold: mean rate, mean views and post count by brand, platform, weekday and hour."""
    return (silver.groupBy("client_id", "brand_id", "platform",
                           timeparts.day_name("published_at").alias("day_of_week"),
                           timeparts.hour_utc("published_at").alias("hour_of_day"))
            .agg(F.avg(numeric.rate()).alias("avg_engagement_rate"),
                 F.avg("raw_views").alias("avg_views"),
                 F.count(F.lit(1)).alias("post_count")))


def time_insights_rollup(gold: DataFrame) -> DataFrame:
    """Per organisation, weekday and hour: unweighted mean of the gold cells' means."""
    return (gold.groupBy("client_id", "day_of_week", "hour_of_day")
            .agg(F.avg("avg_engagement_rate").alias("avg_engagement_rate")))


def engagement_heatmap(rollup: DataFrame, organisations: DataFrame) -> DataFrame:
    """Seven rows (Monday..Sunday) per organisation with 24 hour columns.

    ``organisations`` lists the client_ids to report; days without posts
    still appear, all null.
    """
    cells = (rollup.where(F.col("day_of_week").isNotNull())
             .groupBy("client_id", "day_of_week")
             .agg(*[F.max(F.when(F.col("hour_of_day") == h, F.col("avg_engagement_rate")))
                    .alias(f"h{h}") for h in range(24)]))
    days = F.array(*[F.struct(F.lit(name).alias("day_of_week"), F.lit(i + 1).alias("day_no"))
                     for i, name in enumerate(timeparts.DAY_NAMES)])
    grid = (organisations.select("client_id").distinct()
            .select("client_id", F.inline(days)))
    return (grid.join(cells, ["client_id", "day_of_week"], "left")
            .select("client_id", "day_of_week", "day_no", *[f"h{h}" for h in range(24)]))


def engagement_by_duration(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Mean rate by whole-minute duration bucket; non-finite durations dropped."""
    d = numeric.finite_or_null("duration_seconds")
    return (silver.where(d.isNotNull())
            .groupBy(*by, F.floor(F.col("duration_seconds") / 60).cast("bigint")
                     .alias("duration_min"))
            .agg(F.avg(numeric.rate()).alias("avg_rate"),
                 F.count(F.lit(1)).alias("post_count")))


def monthly_engagement(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Mean rate by calendar month; months without posts have no row."""
    return (silver.where(F.col("published_at").isNotNull())
            .groupBy(*by, timeparts.month("published_at").alias("month"))
            .agg(F.avg(numeric.rate()).alias("avg_rate")))


def engagement_trend(silver: DataFrame) -> DataFrame:
    """Monthly mean rate per brand with its change against the calendar month before.

    ``prev_avg_rate`` is null when the month before had no posts, so a gap in
    posting never compares a month with an older one. The window runs over the
    already aggregated (brand, month) rows, a few hundred per brand at most,
    so a brand holding a third of the posts is no hotter here than any other.
    """
    m = (monthly_engagement(silver)
         .withColumn("_start", F.to_date(F.col("month"), "yyyy-MM")))
    w = Window.partitionBy(*BRAND).orderBy("_start")
    prev = F.when(F.lag("_start").over(w) == F.add_months(F.col("_start"), -1),
                  F.lag("avg_rate").over(w))
    return (m.withColumn("prev_avg_rate", prev)
            .select(*BRAND, "month", "avg_rate", "prev_avg_rate",
                    (F.col("avg_rate") - F.col("prev_avg_rate")).alias("change_points"),
                    (F.try_divide(F.col("avg_rate") - F.col("prev_avg_rate"),
                                  F.col("prev_avg_rate")) * 100).alias("change_pct")))


def field_coverage(silver: DataFrame) -> DataFrame:
    """Per platform, the share of posts carrying each field, to spot payload drift.

    A title counts when it has a character other than a space; a duration when
    it is finite; a rate when it is not NaN. Platforms are compared in lower
    case. One small row per platform, built from map-side partial sums.
    """
    def share(cond: Column) -> Column:
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    title = F.col("content_title")
    return (silver.groupBy(F.lower("platform").alias("platform"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 share(title.isNotNull() & (F.length(F.trim(title)) > 0)).alias("title_share"),
                 share(F.col("published_at").isNotNull()).alias("time_share"),
                 share(F.col("raw_views").isNotNull()).alias("views_share"),
                 share(F.col("raw_likes").isNotNull()).alias("likes_share"),
                 share(F.col("raw_comments").isNotNull()).alias("comments_share"),
                 share(F.col("raw_shares").isNotNull()).alias("shares_share"),
                 share(numeric.finite_or_null("duration_seconds").isNotNull())
                 .alias("duration_share"),
                 share(numeric.rate().isNotNull()).alias("rate_share")))


def engagement_by_category(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Mean rate by category, ranked from the highest (nulls last, then by name)."""
    agg = (silver.where(F.col("category").isNotNull())
           .groupBy(*by, "category").agg(F.avg(numeric.rate()).alias("avg_rate")))
    w = Window.partitionBy(*by).orderBy(F.col("avg_rate").desc_nulls_last(),
                                        F.col("category").asc())
    return agg.withColumn("rank", F.row_number().over(w))


def engagement_by_hour(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Mean rate by UTC hour of posting."""
    return (silver.where(F.col("published_at").isNotNull())
            .groupBy(*by, timeparts.hour_utc("published_at").alias("hour"))
            .agg(F.avg(numeric.rate()).alias("avg_rate")))


def competitor_benchmark(silver: DataFrame) -> DataFrame:
    """Each brand's mean rate against the mean over the other brands' posts of its organisation."""
    per_brand = silver.groupBy(*BRAND).agg(F.sum(numeric.rate()).alias("_sum"),
                                           F.count(numeric.rate()).alias("_cnt"))
    org = Window.partitionBy("client_id")
    with_org = (per_brand
                .withColumn("_org_sum", F.sum("_sum").over(org))
                .withColumn("_org_cnt", F.sum("_cnt").over(org))
                .withColumn("_brands", F.count(F.lit(1)).over(org))
                .where(F.col("_brands") > 1))
    brand_avg = F.try_divide(F.col("_sum"), F.col("_cnt"))
    market_avg = F.try_divide(F.col("_org_sum") - F.coalesce(F.col("_sum"), F.lit(0.0)),
                              F.col("_org_cnt") - F.col("_cnt"))
    return with_org.select(*BRAND, brand_avg.alias("brand_avg_rate"),
                           market_avg.alias("market_avg_rate"),
                           (brand_avg - market_avg).alias("diff_points"))


def market_penetration(silver: DataFrame) -> DataFrame:
    """Total views per brand, nulls as 0."""
    return silver.groupBy(*BRAND).agg(
        numeric.sum_or_zero("raw_views").cast("bigint").alias("total_views"))


def share_of_voice(silver: DataFrame) -> DataFrame:
    """Brand views as a percentage of its organisation's views."""
    views = market_penetration(silver).withColumnRenamed("total_views", "brand_views")
    org_views = F.sum("brand_views").over(Window.partitionBy("client_id")).cast("bigint")
    return (views.withColumn("org_views", org_views)
            .withColumn("share_pct", F.try_divide(F.col("brand_views") * 100.0,
                                                  F.col("org_views").cast("double"))))


def _success_rows(silver: DataFrame, thresholds: DataFrame, by: list[str]) -> DataFrame:
    return (silver.join(thresholds, by)
            .where(numeric.rate() >= F.col("threshold")))


def top_quantile_posts(silver: DataFrame, by: list[str] = BRAND,
                       q: float = SUCCESS_QUANTILE) -> DataFrame:
    """The success set: rows whose rate is at or above the group's exact q quantile."""
    rated = silver.select(*by, numeric.rate().alias("_rate"))
    thresholds = exact_quantile(rated, by, "_rate", q)
    return _success_rows(silver, thresholds, by)


def top_quantile_posts_approx(silver: DataFrame, by: list[str] = BRAND,
                              q: float = SUCCESS_QUANTILE,
                              accuracy: int = 10000) -> DataFrame:
    """As ``top_quantile_posts`` with a sketch-based threshold (rank error <= n/accuracy)."""
    rated = silver.select(*by, numeric.rate().alias("_rate"))
    thresholds = approx_quantile(rated, by, "_rate", q, accuracy)
    return _success_rows(silver, thresholds, by)


def strategy_timing(success: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Modal hour, mean duration and weekday/weekend preference of a success set."""
    hours = (success.where(F.col("published_at").isNotNull())
             .groupBy(*by, timeparts.hour_utc("published_at").alias("_hour"))
             .agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(*by)
             .agg(F.max(F.struct(F.col("_n"), (-F.col("_hour")).alias("_neg_hour")))
                  .alias("_best"))
             .select(*by, (-F.col("_best._neg_hour")).alias("best_hour")))
    weekend = F.coalesce(timeparts.is_weekend("published_at"), F.lit(False)).cast("int")
    profile = success.groupBy(*by).agg(
        F.avg(numeric.finite_or_null("duration_seconds")).alias("avg_duration_seconds"),
        F.sum(weekend).alias("_weekend"),
        F.count(F.lit(1)).alias("_rows"))
    return (profile.join(hours, by, "left")
            .select(*by, "best_hour", "avg_duration_seconds",
                    F.floor(F.col("avg_duration_seconds") / 60).cast("bigint")
                    .alias("duration_minutes"),
                    F.when(F.col("_weekend") * 2 > F.col("_rows"), F.lit("Weekends"))
                    .otherwise(F.lit("Weekdays")).alias("preference")))


def strategy_hooks(success: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Percent of success-set titles with money, question and number hooks."""
    money, question, numbers = titles.hook_flags("content_title")
    return success.groupBy(*by).agg(
        (F.avg(money) * 100).alias("money_pct"),
        (F.avg(question) * 100).alias("question_pct"),
        (F.avg(numbers) * 100).alias("number_pct"))


def strategy_advice(hooks: DataFrame, timing: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Ordered advice lines from hook shares and mean duration, one row per line."""
    d = F.col("avg_duration_seconds")
    lines = F.array_compact(F.array(
        F.when(F.col("money_pct") > 30, F.lit(STRATEGY_MONEY)),
        F.when(F.col("question_pct") > 40, F.lit(STRATEGY_QUESTION)),
        F.when(d < 300, F.lit(STRATEGY_SHORT)).when(d > 900, F.lit(STRATEGY_LONG))))
    lines = F.when(F.size(lines) == 0, F.array(F.lit(STRATEGY_DEFAULT))).otherwise(lines)
    return (hooks.join(timing, by)
            .select(*by, F.posexplode(lines).alias("position", "advice"))
            .select(*by, (F.col("position") + 1).cast("int").alias("position"), "advice"))


def estimated_earnings(silver: DataFrame) -> DataFrame:
    """Per post: the platform CPM and raw_views / 1000 x CPM."""
    return silver.select(
        "client_id", "brand_id", "platform", "platform_id", "published_at", "raw_views",
        encodings.cpm("platform").alias("cpm"),
        encodings.estimated_earnings("raw_views", "platform").alias("estimated_earnings"))


def _earnings() -> Column:
    return encodings.estimated_earnings("raw_views", "platform")


def performance_kpis(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Total views, engagement and earnings, and mean rate."""
    return silver.groupBy(*by).agg(
        numeric.sum_or_zero("raw_views").cast("bigint").alias("total_views"),
        numeric.sum_or_zero("total_engagement").cast("bigint").alias("total_engagement"),
        numeric.sum_or_zero(_earnings()).cast("double").alias("total_earnings"),
        F.avg(numeric.rate()).alias("avg_rate"))


def monthly_revenue(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Earnings by calendar month; undated posts form their own (null) month."""
    return (silver.groupBy(*by, timeparts.month("published_at").alias("month"))
            .agg(numeric.sum_or_zero(_earnings()).cast("double").alias("earnings")))


def platform_efficiency(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Earnings per unit of engagement; an engagement of 0 is read as 1."""
    agg = silver.groupBy(*by, "platform").agg(
        numeric.sum_or_zero(_earnings()).cast("double").alias("earnings"),
        F.sum("total_engagement").cast("bigint").alias("engagement"))
    den = F.when(F.col("engagement") == 0, F.lit(1)).otherwise(F.col("engagement"))
    return agg.withColumn("efficiency", F.col("earnings") / den.cast("double"))


def revenue_split(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Earnings per platform with a display label and share of the brand's total."""
    agg = silver.groupBy(*by, "platform").agg(
        numeric.sum_or_zero(_earnings()).cast("double").alias("earnings"))
    label = F.concat(F.upper(F.substring("platform", 1, 1)), F.lower(F.expr("substring(platform, 2)")))
    total = F.sum("earnings").over(Window.partitionBy(*by))
    return agg.select(*by, "platform", label.alias("label"), "earnings",
                      F.try_divide(F.col("earnings") * 100.0, total).alias("share_pct"))


def executive_summary(silver: DataFrame, brands: DataFrame) -> DataFrame:
    """One report row per brand with a summary sentence (flat 4.5 CPM)."""
    agg = silver.groupBy(*BRAND).agg(
        numeric.sum_or_zero("raw_views").cast("bigint").alias("total_views"),
        F.avg(numeric.rate()).alias("avg_rate"))
    names = (brands.groupBy(F.col("organization_id").alias("client_id"), "brand_id")
             .agg(F.min("brand_name").alias("_name")))
    est = (F.col("total_views") / F.lit(1000.0) * F.lit(FLAT_CPM))
    rate_text = F.coalesce(F.regexp_replace(F.format_number(F.col("avg_rate"), 2), ",", ""),
                           F.lit("nan"))
    out = (agg.join(names, BRAND, "left")
           .withColumn("brand_name", F.coalesce(F.col("_name"), F.col("brand_id")))
           .withColumn("est_revenue", est))
    summary = F.concat(
        F.lit("One-line Business Answer: Content for "), F.col("brand_name"),
        F.lit(" has generated "), F.format_number(F.col("total_views"), 0),
        F.lit(" views with an estimated market-equivalent value of $"),
        F.format_number(F.col("est_revenue"), 2),
        F.lit(". Audience resonance remains strong with a "), rate_text,
        F.lit("% engagement rate."))
    return out.select(*BRAND, "brand_name", "total_views", "est_revenue", "avg_rate",
                      summary.alias("summary"))


def brand_profile(silver: DataFrame, by: list[str] = BRAND) -> DataFrame:
    """Mean rate, titles of the best three posts and the typical duration of the best five."""
    order = [F.col("_rate").desc_nulls_last(), F.col("published_at").desc_nulls_last(),
             F.col("platform").asc(), F.col("platform_id").asc()]
    best = top_rows(silver.select(*by, "published_at", "platform", "platform_id",
                                  "content_title", "duration_seconds",
                                  numeric.rate().alias("_rate")), by, order, 5, "_rn")
    tops = best.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.when(F.col("_rn") <= 3, F.struct(
            F.col("_rn"), F.coalesce(F.col("content_title"), F.lit("")).alias("t")))))
        .alias("_titles"),
        F.floor(F.avg(numeric.finite_or_null("duration_seconds"))).cast("bigint")
        .alias("ideal_duration_seconds"))
    means = silver.groupBy(*by).agg(F.avg(numeric.rate()).alias("avg_rate"))
    return (means.join(tops, by, "left")
            .select(*by, "avg_rate", F.transform("_titles", lambda s: s["t"]).alias("top_titles"),
                    "ideal_duration_seconds"))


def history_baseline(silver: DataFrame) -> DataFrame:
    """All-history means of views, rate and duration per brand and per organisation ('All')."""
    grouped = silver.groupingSets([["client_id", "brand_id"], ["client_id"]],
                                  "client_id", "brand_id")
    agg = grouped.agg(F.avg("raw_views").alias("avg_views"),
                      F.avg(numeric.rate()).alias("avg_rate"),
                      F.avg(numeric.finite_or_null("duration_seconds")).alias("avg_duration"),
                      F.grouping_id().alias("_gid"))
    return agg.select("client_id",
                      F.when(F.col("_gid") == 0, F.col("brand_id")).otherwise(F.lit("All"))
                      .alias("brand_id"),
                      "avg_views", "avg_rate", "avg_duration")


TOP_CONTENT_METRICS = ["raw_views", "raw_likes", "estimated_earnings", "engagement_rate_pct"]


def top_content(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per brand and metric, the ``k`` best posts (metric descending, nulls last)."""
    earn = _earnings()
    base = silver.select(*BRAND, "content_title", "platform", "platform_id", "published_at",
                         "raw_views", "raw_likes", numeric.rate().alias("engagement_rate_pct"),
                         earn.alias("estimated_earnings"))
    metric_values = F.array(*[F.struct(F.lit(m).alias("metric"),
                                       F.col(m).cast("double").alias("_v"))
                              for m in TOP_CONTENT_METRICS])
    exploded = base.select("*", F.inline(metric_values))
    order = [F.col("_v").desc_nulls_last(), F.col("published_at").desc_nulls_last(),
             F.col("platform").asc(), F.col("platform_id").asc(),
             # tie-breakers for repeated posts whose counts differ
             F.col("raw_views").desc_nulls_last(), F.col("raw_likes").desc_nulls_last(),
             F.col("engagement_rate_pct").desc_nulls_last(),
             F.col("content_title").asc_nulls_last()]
    ranked = top_rows(exploded, BRAND + ["metric"], order, k, "rank")
    return ranked.select(*BRAND, "metric", F.col("rank").cast("int"), "content_title",
                         "platform", "published_at", "raw_views", "raw_likes",
                         "engagement_rate_pct", "estimated_earnings")


def brand_stats(silver: DataFrame, by: list[str] = ("client_id", "brand_id", "platform")) -> DataFrame:
    """Latest post time as a 'last sync' label and the row count; 'Never' and 0 without times."""
    by = list(by)
    agg = silver.groupBy(*by).agg(F.max("published_at").alias("_last"),
                                  F.count(F.lit(1)).alias("_rows"))
    return agg.select(*by,
                      F.coalesce(timeparts.minute_label("_last"), F.lit("Never")).alias("last_sync"),
                      F.when(F.col("_last").isNull(), F.lit(0).cast("bigint"))
                      .otherwise(F.col("_rows")).alias("post_count"))


def brand_dashboard(silver: DataFrame) -> DataFrame:
    """One overview row per brand joining snapshot, health, KPIs and last post."""
    snap = channel_snapshot(silver)
    health = channel_health(silver).select(*BRAND, "recent_avg_rate",
                                           F.col("change_pct").alias("health_change_pct"))
    kpis = performance_kpis(silver).drop("avg_rate")
    last = brand_stats(silver, BRAND).select(*BRAND, F.col("last_sync").alias("last_post"))
    return (snap.join(health, BRAND).join(kpis, BRAND).join(last, BRAND)
            .select(*BRAND, "post_count", "avg_rate", "best_rate", "recent_avg_rate",
                    "health_change_pct", "total_views", "total_engagement", "total_earnings",
                    "last_post"))


def hashtag_performance(silver: DataFrame) -> DataFrame:
    """Per brand and hashtag: posts, views and mean rate, beside the brand's other posts' rate.

    Hashtags are lower-cased and count once per post. The other posts' mean follows from the
    brand's totals, so each post moves once per hashtag and never meets its brand's posts.
    """
    tags = F.array_distinct(F.transform(
        F.regexp_extract_all(titles.clean_title("content_title"), F.lit(titles.HASHTAG), F.lit(0)),
        lambda t: F.lower(F.substring(t, 2, 1 << 30))))
    rate = numeric.finite_or_null("engagement_rate_pct")
    posts = silver.select(*BRAND, "raw_views", rate.alias("_rate"), tags.alias("_tags"))
    sums = [F.coalesce(F.sum("_rate"), F.lit(0.0)), F.count("_rate")]
    brands = posts.groupBy(*BRAND).agg(sums[0].alias("_all_sum"), sums[1].alias("_all_n"))
    tagged = (posts.withColumn("hashtag", F.explode("_tags")).groupBy(*BRAND, "hashtag")
              .agg(F.count("*").alias("post_count"),
                   F.coalesce(F.sum("raw_views"), F.lit(0)).alias("total_views"),
                   F.avg("_rate").alias("avg_rate"), sums[0].alias("_sum"), sums[1].alias("_n")))
    others = F.col("_all_n") - F.col("_n")
    return tagged.join(brands, BRAND).select(
        *BRAND, "hashtag", "post_count", "total_views", "avg_rate",
        F.when(others > 0, (F.col("_all_sum") - F.col("_sum")) / others).alias("other_rate"))
