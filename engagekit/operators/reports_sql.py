"""Reference SQL (DuckDB dialect) for the report operators.

Each constant states what one report returns, over a ``post_stats`` view
(and ``brands`` where named). Tests run these in DuckDB and compare with the
Spark operators. Times are read as UTC wall-clock through ``timezone('UTC', ...)``.
"""

SILVER_CTE = """
s AS (
  SELECT *,
         CASE WHEN isnan(engagement_rate_pct) THEN NULL ELSE engagement_rate_pct END AS r,
         CASE WHEN isfinite(duration_seconds) THEN duration_seconds END AS fd,
         timezone('UTC', published_at) AS ts,
         raw_views / 1000.0 * CASE lower(platform) WHEN 'youtube' THEN 4.50
              WHEN 'facebook' THEN 5.20 WHEN 'instagram' THEN 6.10
              WHEN 'tiktok' THEN 0.04 ELSE 3.50 END AS earn
  FROM post_stats)
"""

SCOPE_SILVER_SQL = """
SELECT * FROM post_stats
WHERE client_id = 'harbor_lane_media_h0t1' AND brand_id = 'harbor_lane'
"""

EXPORT_CSV_SQL = """
SELECT * FROM post_stats WHERE client_id = 'harbor_lane_media_h0t1'
"""

COERCE_SILVER_SQL = """
SELECT client_id, brand_id, platform, platform_id, content_title, published_at,
       CASE WHEN isnan(duration_seconds) THEN NULL ELSE duration_seconds END AS duration_seconds,
       raw_views, raw_likes, raw_comments, raw_shares, total_engagement,
       CASE WHEN isnan(engagement_rate_pct) THEN NULL ELSE engagement_rate_pct END
         AS engagement_rate_pct,
       category
FROM post_stats
"""

CHANNEL_SNAPSHOT_SQL = f"""
WITH {SILVER_CTE}
SELECT client_id, brand_id, count(*) AS post_count, avg(r) AS avg_rate, max(r) AS best_rate
FROM s GROUP BY client_id, brand_id
"""

CHANNEL_HEALTH_SQL = f"""
WITH {SILVER_CTE},
n AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, brand_id
        ORDER BY published_at DESC NULLS LAST, platform DESC, platform_id DESC) AS rn,
        count(*) OVER (PARTITION BY client_id, brand_id) AS cnt
  FROM s),
a AS (
  SELECT client_id, brand_id,
         CASE WHEN max(cnt) >= 5 THEN avg(r) FILTER (WHERE rn <= 5) END AS recent,
         avg(r) AS overall
  FROM n GROUP BY client_id, brand_id)
SELECT client_id, brand_id, recent AS recent_avg_rate, overall AS overall_avg_rate,
       CASE WHEN overall <> 0 THEN (recent - overall) / overall * 100 END AS change_pct
FROM a
"""

TIME_INSIGHTS_SQL = f"""
WITH {SILVER_CTE}
SELECT client_id, brand_id, platform, dayname(ts) AS day_of_week,
       CAST(hour(ts) AS INTEGER) AS hour_of_day, avg(r) AS avg_engagement_rate,
       avg(raw_views) AS avg_views, count(*) AS post_count
FROM s GROUP BY ALL
"""

TIME_INSIGHTS_ROLLUP_SQL = f"""
WITH g AS ({TIME_INSIGHTS_SQL})
SELECT client_id, day_of_week, hour_of_day, avg(avg_engagement_rate) AS avg_engagement_rate
FROM g GROUP BY ALL
"""

ENGAGEMENT_HEATMAP_SQL = f"""
WITH ru AS ({TIME_INSIGHTS_ROLLUP_SQL}),
days AS (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3),
         ('Thursday', 4), ('Friday', 5), ('Saturday', 6), ('Sunday', 7)) AS t(day_of_week, day_no)),
grid AS (SELECT c.client_id, d.day_of_week, d.day_no
         FROM (SELECT DISTINCT client_id FROM post_stats) c CROSS JOIN days d)
SELECT grid.client_id, grid.day_of_week, CAST(grid.day_no AS INTEGER) AS day_no,
       {", ".join(f"max(ru.avg_engagement_rate) FILTER (WHERE ru.hour_of_day = {h}) AS h{h}" for h in range(24))}
FROM grid LEFT JOIN ru ON grid.client_id IS NOT DISTINCT FROM ru.client_id
                      AND grid.day_of_week = ru.day_of_week
GROUP BY grid.client_id, grid.day_of_week, grid.day_no
"""

ENGAGEMENT_BY_DURATION_SQL = f"""
WITH {SILVER_CTE}
SELECT client_id, brand_id, CAST(floor(fd / 60) AS BIGINT) AS duration_min,
       avg(r) AS avg_rate, count(*) AS post_count
FROM s WHERE fd IS NOT NULL GROUP BY ALL
"""

MONTHLY_ENGAGEMENT_SQL = f"""
WITH {SILVER_CTE}
SELECT client_id, brand_id, strftime(ts, '%Y-%m') AS month, avg(r) AS avg_rate
FROM s WHERE ts IS NOT NULL GROUP BY ALL
"""

ENGAGEMENT_TREND_SQL = f"""
WITH {SILVER_CTE},
m AS (SELECT client_id, brand_id, strftime(ts, '%Y-%m') AS month, avg(r) AS avg_rate
      FROM s WHERE ts IS NOT NULL GROUP BY ALL)
SELECT a.client_id, a.brand_id, a.month, a.avg_rate, b.avg_rate AS prev_avg_rate,
       a.avg_rate - b.avg_rate AS change_points,
       CASE WHEN b.avg_rate = 0 THEN NULL
            ELSE (a.avg_rate - b.avg_rate) / b.avg_rate * 100 END AS change_pct
FROM m a LEFT JOIN m b
  ON a.client_id IS NOT DISTINCT FROM b.client_id
 AND a.brand_id IS NOT DISTINCT FROM b.brand_id
 AND strptime(b.month, '%Y-%m') + INTERVAL 1 MONTH = strptime(a.month, '%Y-%m')
"""

FIELD_COVERAGE_SQL = """
SELECT lower(platform) AS platform, count(*) AS posts,
       avg(CASE WHEN length(trim(content_title)) > 0 THEN 1.0 ELSE 0.0 END) AS title_share,
       avg(CASE WHEN published_at IS NOT NULL THEN 1.0 ELSE 0.0 END) AS time_share,
       avg(CASE WHEN raw_views IS NOT NULL THEN 1.0 ELSE 0.0 END) AS views_share,
       avg(CASE WHEN raw_likes IS NOT NULL THEN 1.0 ELSE 0.0 END) AS likes_share,
       avg(CASE WHEN raw_comments IS NOT NULL THEN 1.0 ELSE 0.0 END) AS comments_share,
       avg(CASE WHEN raw_shares IS NOT NULL THEN 1.0 ELSE 0.0 END) AS shares_share,
       avg(CASE WHEN isfinite(duration_seconds) THEN 1.0 ELSE 0.0 END) AS duration_share,
       avg(CASE WHEN NOT isnan(engagement_rate_pct) THEN 1.0 ELSE 0.0 END) AS rate_share
FROM post_stats GROUP BY ALL
"""

ENGAGEMENT_BY_CATEGORY_SQL = f"""
WITH {SILVER_CTE},
a AS (SELECT client_id, brand_id, category, avg(r) AS avg_rate
      FROM s WHERE category IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY client_id, brand_id
           ORDER BY avg_rate DESC NULLS LAST, category ASC) AS INTEGER) AS rank
FROM a
"""

ENGAGEMENT_BY_HOUR_SQL = f"""
WITH {SILVER_CTE}
SELECT client_id, brand_id, CAST(hour(ts) AS INTEGER) AS hour, avg(r) AS avg_rate
FROM s WHERE ts IS NOT NULL GROUP BY ALL
"""

COMPETITOR_BENCHMARK_SQL = f"""
WITH {SILVER_CTE},
b AS (SELECT DISTINCT client_id, brand_id FROM s),
m AS (SELECT b.client_id, b.brand_id,
             (SELECT avg(r) FROM s x WHERE x.client_id = b.client_id AND x.brand_id = b.brand_id) AS brand_avg_rate,
             (SELECT avg(r) FROM s x WHERE x.client_id = b.client_id AND x.brand_id <> b.brand_id) AS market_avg_rate,
             (SELECT count(*) FROM s x WHERE x.client_id = b.client_id AND x.brand_id <> b.brand_id) AS others
      FROM b)
SELECT client_id, brand_id, brand_avg_rate, market_avg_rate,
       brand_avg_rate - market_avg_rate AS diff_points
FROM m WHERE others > 0
"""

MARKET_PENETRATION_SQL = """
SELECT client_id, brand_id, CAST(coalesce(sum(raw_views), 0) AS BIGINT) AS total_views
FROM post_stats GROUP BY ALL
"""

SHARE_OF_VOICE_SQL = f"""
WITH v AS ({MARKET_PENETRATION_SQL}),
o AS (SELECT client_id, brand_id, total_views AS brand_views,
             CAST(sum(total_views) OVER (PARTITION BY client_id) AS BIGINT) AS org_views FROM v)
SELECT *, CASE WHEN org_views <> 0 THEN brand_views * 100.0 / org_views END AS share_pct FROM o
"""

TOP_QUANTILE_POSTS_SQL = f"""
WITH {SILVER_CTE},
t AS (SELECT client_id, brand_id, quantile_cont(r, 0.8) AS threshold
      FROM s WHERE r IS NOT NULL GROUP BY ALL)
SELECT p.client_id, p.brand_id, p.platform, p.platform_id, p.content_title, p.published_at,
       p.duration_seconds, p.raw_views, p.raw_likes, p.raw_comments, p.raw_shares,
       p.total_engagement, p.engagement_rate_pct, p.category, t.threshold
FROM s p JOIN t USING (client_id, brand_id)
WHERE p.r >= t.threshold
"""

STRATEGY_TIMING_SQL = f"""
WITH q AS ({TOP_QUANTILE_POSTS_SQL}),
w AS (SELECT *, timezone('UTC', published_at) AS ts,
             CASE WHEN isfinite(duration_seconds) THEN duration_seconds END AS fd FROM q),
h AS (SELECT client_id, brand_id, CAST(hour(ts) AS INTEGER) AS hr, count(*) AS n
      FROM w WHERE ts IS NOT NULL GROUP BY ALL),
bh AS (SELECT client_id, brand_id, arg_max(hr, n * 100 - hr) AS best_hour FROM h GROUP BY ALL),
p AS (SELECT client_id, brand_id, avg(fd) AS avg_duration_seconds,
             sum(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END) AS we, count(*) AS rows_
      FROM w GROUP BY ALL)
SELECT p.client_id, p.brand_id, bh.best_hour, p.avg_duration_seconds,
       CAST(floor(p.avg_duration_seconds / 60) AS BIGINT) AS duration_minutes,
       CASE WHEN we * 2 > rows_ THEN 'Weekends' ELSE 'Weekdays' END AS preference
FROM p LEFT JOIN bh USING (client_id, brand_id)
"""

STRATEGY_HOOKS_SQL = f"""
WITH q AS ({TOP_QUANTILE_POSTS_SQL}),
f AS (SELECT client_id, brand_id, coalesce(content_title, '') AS t FROM q)
SELECT client_id, brand_id,
  avg(CASE WHEN contains(upper(t), '$') OR contains(upper(t), 'USD') OR contains(upper(t), '€')
      THEN 1 ELSE 0 END) * 100 AS money_pct,
  avg(CASE WHEN contains(t, '?') THEN 1 ELSE 0 END) * 100 AS question_pct,
  avg(CASE WHEN regexp_matches(t, '\\p{{Nd}}') THEN 1 ELSE 0 END) * 100 AS number_pct
FROM f GROUP BY ALL
"""

STRATEGY_ADVICE_SQL = f"""
WITH hk AS ({STRATEGY_HOOKS_SQL}), tm AS ({STRATEGY_TIMING_SQL}),
l AS (
  SELECT hk.client_id, hk.brand_id, list_filter([
    CASE WHEN money_pct > 30 THEN 'Your audience responds strongly to financial value or ''price'' hooks ($).' END,
    CASE WHEN question_pct > 40 THEN 'Interactive titles (using question marks) are key to your engagement.' END,
    CASE WHEN avg_duration_seconds < 300 THEN 'Focus on high-impact Short-Form content (under 5 mins).'
         WHEN avg_duration_seconds > 900 THEN 'Your audience values depth; prioritize Long-Form storytelling (15+ mins).' END
  ], lambda x: x IS NOT NULL) AS lines
  FROM hk JOIN tm USING (client_id, brand_id)),
l2 AS (SELECT client_id, brand_id,
              CASE WHEN len(lines) = 0 THEN ['Maintain consistent quality; no outlier patterns detected yet.']
                   ELSE lines END AS lines FROM l)
SELECT client_id, brand_id, CAST(i AS INTEGER) AS position, lines[i] AS advice
FROM l2, range(1, len(lines) + 1) AS g(i)
"""

ESTIMATED_EARNINGS_SQL = f"""
WITH {SILVER_CTE}
SELECT client_id, brand_id, platform, platform_id, published_at, raw_views,
       CASE lower(platform) WHEN 'youtube' THEN 4.50 WHEN 'facebook' THEN 5.20
            WHEN 'instagram' THEN 6.10 WHEN 'tiktok' THEN 0.04 ELSE 3.50 END::DOUBLE AS cpm,
       earn AS estimated_earnings
FROM s
"""

PERFORMANCE_KPIS_SQL = f"""
WITH {SILVER_CTE}
SELECT client_id, brand_id, CAST(coalesce(sum(raw_views), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(total_engagement), 0) AS BIGINT) AS total_engagement,
       coalesce(sum(earn), 0)::DOUBLE AS total_earnings, avg(r) AS avg_rate
FROM s GROUP BY ALL
"""

MONTHLY_REVENUE_SQL = f"""
WITH {SILVER_CTE}
SELECT client_id, brand_id, strftime(ts, '%Y-%m') AS month,
       coalesce(sum(earn), 0)::DOUBLE AS earnings
FROM s GROUP BY ALL
"""

PLATFORM_EFFICIENCY_SQL = f"""
WITH {SILVER_CTE},
a AS (SELECT client_id, brand_id, platform, coalesce(sum(earn), 0)::DOUBLE AS earnings,
             CAST(sum(total_engagement) AS BIGINT) AS engagement FROM s GROUP BY ALL)
SELECT *, earnings / CASE WHEN engagement = 0 THEN 1 ELSE engagement END AS efficiency FROM a
"""

REVENUE_SPLIT_SQL = f"""
WITH {SILVER_CTE},
a AS (SELECT client_id, brand_id, platform, coalesce(sum(earn), 0)::DOUBLE AS earnings
      FROM s GROUP BY ALL)
SELECT client_id, brand_id, platform,
       upper(substr(platform, 1, 1)) || lower(substr(platform, 2)) AS label, earnings,
       CASE WHEN sum(earnings) OVER (PARTITION BY client_id, brand_id) <> 0
            THEN earnings * 100.0 / sum(earnings) OVER (PARTITION BY client_id, brand_id) END
         AS share_pct
FROM a
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH {SILVER_CTE},
a AS (SELECT client_id, brand_id, CAST(coalesce(sum(raw_views), 0) AS BIGINT) AS total_views,
             avg(r) AS avg_rate FROM s GROUP BY ALL),
n AS (SELECT organization_id AS client_id, brand_id, min(brand_name) AS nm FROM brands GROUP BY ALL),
j AS (SELECT a.*, coalesce(n.nm, a.brand_id) AS brand_name,
             a.total_views / 1000.0 * 4.5 AS est_revenue
      FROM a LEFT JOIN n USING (client_id, brand_id))
SELECT client_id, brand_id, brand_name, total_views, est_revenue, avg_rate,
  'One-line Business Answer: Content for ' || brand_name || ' has generated '
  || format('{{:,}}', total_views) || ' views with an estimated market-equivalent value of $'
  || format('{{:,.2f}}', est_revenue) || '. Audience resonance remains strong with a '
  || coalesce(format('{{:.2f}}', avg_rate), 'nan') || '% engagement rate.' AS summary
FROM j
"""

BRAND_PROFILE_SQL = f"""
WITH {SILVER_CTE},
t AS (SELECT *, row_number() OVER (PARTITION BY client_id, brand_id
        ORDER BY r DESC NULLS LAST, published_at DESC NULLS LAST, platform, platform_id) AS rn
      FROM s)
SELECT client_id, brand_id, avg(r) AS avg_rate,
       list(coalesce(content_title, '') ORDER BY rn) FILTER (WHERE rn <= 3) AS top_titles,
       CAST(floor(avg(fd) FILTER (WHERE rn <= 5)) AS BIGINT) AS ideal_duration_seconds
FROM t GROUP BY ALL
"""

HISTORY_BASELINE_SQL = f"""
WITH {SILVER_CTE}
SELECT client_id, brand_id, avg(raw_views) AS avg_views, avg(r) AS avg_rate, avg(fd) AS avg_duration
FROM s GROUP BY ALL
UNION ALL
SELECT client_id, 'All', avg(raw_views), avg(r), avg(fd) FROM s GROUP BY client_id
"""

TOP_CONTENT_SQL = f"""
WITH {SILVER_CTE},
m AS (SELECT s.*, u.metric,
             CASE u.metric WHEN 'raw_views' THEN raw_views::DOUBLE WHEN 'raw_likes' THEN raw_likes::DOUBLE
                  WHEN 'estimated_earnings' THEN earn ELSE r END AS v
      FROM s, (VALUES ('raw_views'), ('raw_likes'), ('estimated_earnings'),
                      ('engagement_rate_pct')) AS u(metric)),
k AS (SELECT *, row_number() OVER (PARTITION BY client_id, brand_id, metric
        ORDER BY v DESC NULLS LAST, published_at DESC NULLS LAST, platform, platform_id,
                 raw_views DESC NULLS LAST, raw_likes DESC NULLS LAST, r DESC NULLS LAST,
                 content_title NULLS LAST) AS rk FROM m)
SELECT client_id, brand_id, metric, CAST(rk AS INTEGER) AS rank, content_title, platform,
       published_at, raw_views, raw_likes, r AS engagement_rate_pct, earn AS estimated_earnings
FROM k WHERE rk <= 10
"""

BRAND_STATS_SQL = f"""
WITH {SILVER_CTE}
SELECT client_id, brand_id, platform,
       coalesce(strftime(max(ts), '%Y-%m-%d %H:%M'), 'Never') AS last_sync,
       CASE WHEN max(ts) IS NULL THEN 0 ELSE count(*) END AS post_count
FROM s GROUP BY ALL
"""

BRAND_DASHBOARD_SQL = f"""
WITH sn AS ({CHANNEL_SNAPSHOT_SQL}), he AS ({CHANNEL_HEALTH_SQL}), kp AS ({PERFORMANCE_KPIS_SQL}),
ls AS (SELECT client_id, brand_id,
              coalesce(strftime(max(timezone('UTC', published_at)), '%Y-%m-%d %H:%M'), 'Never') AS last_post
       FROM post_stats GROUP BY ALL)
SELECT sn.client_id, sn.brand_id, sn.post_count, sn.avg_rate, sn.best_rate,
       he.recent_avg_rate, he.change_pct AS health_change_pct, kp.total_views,
       kp.total_engagement, kp.total_earnings, ls.last_post
FROM sn JOIN he USING (client_id, brand_id) JOIN kp USING (client_id, brand_id)
        JOIN ls USING (client_id, brand_id)
"""

HASHTAG_PERFORMANCE_SQL = r"""
WITH p AS (SELECT client_id, brand_id, raw_views,
                  CASE WHEN isfinite(engagement_rate_pct) THEN engagement_rate_pct END AS rate,
                  list_transform(regexp_extract_all(coalesce(content_title, ''), '#([\p{L}\p{N}_]+)', 1),
                                 lambda x: lower(x)) AS tags
           FROM post_stats),
t AS (SELECT DISTINCT client_id, brand_id, unnest(tags) AS hashtag FROM p)
SELECT client_id, brand_id, hashtag,
       count(*) FILTER (list_contains(tags, hashtag)) AS post_count,
       coalesce(sum(raw_views) FILTER (list_contains(tags, hashtag)), 0)::BIGINT AS total_views,
       avg(rate) FILTER (list_contains(tags, hashtag)) AS avg_rate,
       avg(rate) FILTER (NOT list_contains(tags, hashtag)) AS other_rate
FROM t JOIN p USING (client_id, brand_id) GROUP BY ALL
"""
