"""Reference SQL (DuckDB dialect) for feature and scoring operators.

Run over views named like the tables (``ideas``, ``post_stats``, ...).
"""

TITLE_COLUMNS = r"""
  CAST(length(t) AS INTEGER) AS title_length,
  CAST(contains(t, '#') AS INTEGER) AS has_hashtags,
  CAST(regexp_matches(t, '[^\x00-\x7F]') AS INTEGER) AS has_emojis,
  CAST(contains(upper(t), '$') OR contains(upper(t), 'USD') OR contains(upper(t), '€') AS INTEGER)
    AS has_money_symbol,
  CAST(contains(t, '?') AS INTEGER) AS has_question_mark,
  CAST(regexp_matches(t, '\p{Nd}') AS INTEGER) AS has_numbers,
  CAST(contains(t, '!') AS INTEGER) AS has_exclamation,
  CAST(regexp_matches(t, '[A-Z]{4,}') AS INTEGER) AS has_uppercase,
  CAST(contains(t, '@') AS INTEGER) AS has_mentions,
  CAST(contains(lower(t), 'link in bio') OR contains(lower(t), 'subscribe')
       OR contains(lower(t), 'follow') OR contains(lower(t), 'comment below')
       OR contains(lower(t), 'shop now') AS INTEGER) AS has_call_to_action,
  CAST(len(regexp_extract_all(t, '#[\p{L}\p{N}_]+')) AS INTEGER) AS hashtag_count,
  CAST(len(regexp_extract_all(t, '@[\p{L}\p{N}_]+')) AS INTEGER) AS mention_count
"""

TITLE_FEATURES_SQL = f"""
SELECT idea_id, {TITLE_COLUMNS}
FROM (SELECT idea_id, coalesce(title, '') AS t FROM ideas)
"""

TIME_FEATURES_SQL = """
SELECT client_id, brand_id, platform, platform_id, published_at,
       CAST(hour(timezone('UTC', published_at)) AS INTEGER) AS publish_hour_utc,
       CAST(isodow(timezone('UTC', published_at)) >= 6 AS INTEGER) AS is_weekend
FROM post_stats
"""

PLATFORM_CODE = """CAST(CASE lower({p}) WHEN 'youtube' THEN 0 WHEN 'tiktok' THEN 1
     WHEN 'instagram' THEN 2 WHEN 'facebook' THEN 3 ELSE 0 END AS INTEGER)"""

IDEA_ENCODINGS_SQL = f"""
SELECT idea_id, {PLATFORM_CODE.format(p="platform")} AS platform_encoded,
       CAST(CASE category WHEN 'Entertainment' THEN 0 WHEN 'Education' THEN 1
            WHEN 'Vlog' THEN 2 WHEN 'News' THEN 3 ELSE 4 END AS INTEGER) AS category_encoded,
       CAST(len(list_filter(string_split(coalesce(tags, ''), ','),
            lambda x: trim(x) <> '' AND regexp_replace(x, '\\s', '', 'g') <> '')) AS INTEGER)
         AS tag_count
FROM ideas
"""

READ_IDEAS_SQL = """
SELECT idea_id, client_id, brand_id, platform, coalesce(title, '') AS title, duration_seconds,
       coalesce(hour, 17) AS hour, coalesce(is_weekend, false) AS is_weekend,
       coalesce(tags, '') AS tags, coalesce(category, 'Other') AS category
FROM ideas WHERE isfinite(duration_seconds)
"""

IDEA_ADVICE_SQL = f"""
WITH a AS ({READ_IDEAS_SQL}),
l AS (SELECT idea_id, list_filter([
        CASE WHEN duration_seconds > 900 THEN 'Consider shortening video to improve retention' END,
        CASE WHEN hour < 14 OR hour > 20 THEN 'Post between 14:00–20:00 UTC' END],
        lambda x: x IS NOT NULL) AS lines FROM a)
SELECT idea_id, CAST(i AS INTEGER) AS position, lines[i] AS advice
FROM l, range(1, len(lines) + 1) AS g(i)
"""

HISTORY_VALUES = """
  SELECT *, CASE WHEN isfinite(CAST(raw_views AS DOUBLE)) THEN CAST(raw_views AS DOUBLE) END AS v,
         CASE WHEN isfinite(engagement_rate_pct) THEN engagement_rate_pct END AS r,
         CASE WHEN isfinite(duration_seconds) THEN duration_seconds END AS d,
         CAST(contains(coalesce(content_title, ''), '$') AS INTEGER) AS m
  FROM post_stats
"""

HISTORY_BODY = """
n AS (SELECT *, row_number() OVER (PARTITION BY {keys}
        ORDER BY published_at DESC NULLS LAST, platform, platform_id) AS rn FROM h)
SELECT {keys},
  coalesce(avg(v) FILTER (WHERE rn <= 5), 0) AS rolling_avg_views_5,
  coalesce(avg(r) FILTER (WHERE rn <= 5), 0) AS rolling_avg_engagement_5,
  coalesce(avg(d) FILTER (WHERE rn <= 5), 0) AS rolling_avg_duration_5,
  coalesce(max(v) FILTER (WHERE rn = 1), 0) AS prev_video_views,
  coalesce(max(r) FILTER (WHERE rn = 1), 0) AS prev_video_engagement,
  coalesce(max(d) FILTER (WHERE rn = 1), 0) AS prev_video_duration,
  CAST(coalesce(max(m) FILTER (WHERE rn = 1), 0) AS INTEGER) AS prev_video_has_money,
  coalesce(avg(v) FILTER (WHERE rn <= 30), 0) AS brand_avg_views_30,
  coalesce(avg(r) FILTER (WHERE rn <= 30), 0) AS brand_avg_engagement_30,
  CAST(count(*) FILTER (WHERE published_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 7 DAY)
       AS BIGINT) AS brand_post_frequency_7,
  CAST(coalesce(greatest(0, floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00')
        - epoch_us(max(published_at))) / 86400000000)), 0) AS BIGINT) AS days_since_last_post
FROM n GROUP BY ALL
"""

HISTORY_CONTEXT_SQL = (f"WITH h AS ({HISTORY_VALUES}),"
                       + HISTORY_BODY.format(keys="client_id, brand_id"))

HISTORY_WITH_ALL_SQL = f"""
SELECT * FROM ({HISTORY_CONTEXT_SQL})
UNION ALL
SELECT client_id, 'All' AS brand_id, * EXCLUDE (client_id) FROM (
  WITH h AS ({HISTORY_VALUES}), {HISTORY_BODY.format(keys="client_id")})
"""

TRAINING_DATASET_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN isfinite(CAST(raw_views AS DOUBLE)) THEN CAST(raw_views AS DOUBLE) END AS v,
         CASE WHEN isfinite(engagement_rate_pct) THEN engagement_rate_pct END AS r,
         CASE WHEN isfinite(duration_seconds) THEN duration_seconds END AS d,
         CAST(contains(coalesce(content_title, ''), '$') AS INTEGER) AS m,
         epoch_us(published_at) AS tu, coalesce(content_title, '') AS t
  FROM post_stats WHERE published_at IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY client_id, brand_id
        ORDER BY published_at, platform, platform_id, v NULLS LAST, r NULLS LAST, d NULLS LAST,
                 content_title NULLS LAST) AS pos FROM b),
w AS (SELECT *,
  avg(v) OVER p5 AS a_v5, avg(r) OVER p5 AS a_r5, avg(d) OVER p5 AS a_d5,
  lag(v) OVER wo AS p_v, lag(r) OVER wo AS p_r, lag(d) OVER wo AS p_d, lag(m) OVER wo AS p_m,
  avg(v) OVER p30 AS a_v30, avg(r) OVER p30 AS a_r30,
  floor((tu - lag(tu) OVER wo) / 86400000000) AS ds
  FROM o
  WINDOW wo AS (PARTITION BY client_id, brand_id ORDER BY pos),
         p5 AS (PARTITION BY client_id, brand_id ORDER BY pos ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         p30 AS (PARTITION BY client_id, brand_id ORDER BY pos ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)),
f AS (SELECT x.client_id, x.brand_id, x.pos, count(y.pos) AS freq
      FROM o x LEFT JOIN o y ON x.client_id = y.client_id AND x.brand_id = y.brand_id
        AND y.tu < x.tu AND y.tu > x.tu - 604800000000
      GROUP BY ALL)
SELECT w.client_id, w.brand_id, platform, platform_id, published_at,
  coalesce(d, 0) AS duration_seconds, {TITLE_COLUMNS},
  CAST(hour(timezone('UTC', published_at)) AS INTEGER) AS publish_hour_utc,
  CAST(isodow(timezone('UTC', published_at)) >= 6 AS INTEGER) AS is_weekend,
  {PLATFORM_CODE.format(p="platform")} AS platform_encoded,
  coalesce(a_v5, 0) AS rolling_avg_views_5, coalesce(a_r5, 0) AS rolling_avg_engagement_5,
  coalesce(a_d5, 0) AS rolling_avg_duration_5, coalesce(p_v, 0) AS prev_video_views,
  coalesce(p_r, 0) AS prev_video_engagement, coalesce(p_d, 0) AS prev_video_duration,
  CAST(coalesce(p_m, 0) AS INTEGER) AS prev_video_has_money,
  coalesce(a_v30, 0) AS brand_avg_views_30, coalesce(a_r30, 0) AS brand_avg_engagement_30,
  CAST(f.freq AS BIGINT) AS brand_post_frequency_7, CAST(coalesce(ds, 0) AS BIGINT) AS days_since_last_post,
  engagement_rate_pct AS label_engagement_rate
FROM w JOIN f USING (client_id, brand_id, pos)
"""

SCOPE_TRAINING_SQL = f"""
SELECT client_id, brand_id, platform, platform_id, published_at, label_engagement_rate
FROM ({TRAINING_DATASET_SQL}) WHERE brand_id = 'harbor_lane'
"""

IDEA_FEATURES_SQL = f"""
WITH a AS ({READ_IDEAS_SQL}), hc AS ({HISTORY_WITH_ALL_SQL}),
tf AS (SELECT idea_id, {TITLE_COLUMNS} FROM (SELECT idea_id, title AS t FROM a))
SELECT idea_id, duration_seconds, tf.* EXCLUDE (idea_id),
  CAST(hour AS INTEGER) AS publish_hour_utc, CAST(is_weekend AS INTEGER) AS is_weekend,
  {PLATFORM_CODE.format(p="platform")} AS platform_encoded,
  coalesce(rolling_avg_views_5, 0) AS rolling_avg_views_5,
  coalesce(rolling_avg_engagement_5, 0) AS rolling_avg_engagement_5,
  coalesce(rolling_avg_duration_5, 0) AS rolling_avg_duration_5,
  coalesce(prev_video_views, 0) AS prev_video_views,
  coalesce(prev_video_engagement, 0) AS prev_video_engagement,
  coalesce(prev_video_duration, 0) AS prev_video_duration,
  CAST(coalesce(prev_video_has_money, 0) AS INTEGER) AS prev_video_has_money,
  coalesce(brand_avg_views_30, 0) AS brand_avg_views_30,
  coalesce(brand_avg_engagement_30, 0) AS brand_avg_engagement_30,
  CAST(coalesce(brand_post_frequency_7, 0) AS BIGINT) AS brand_post_frequency_7,
  CAST(coalesce(days_since_last_post, 0) AS BIGINT) AS days_since_last_post
FROM a JOIN tf USING (idea_id) LEFT JOIN hc USING (client_id, brand_id)
"""

SCENARIO_GRID_SQL = """
SELECT CAST(row_number() OVER (ORDER BY di, h, mo, q, nu) - 1 AS INTEGER) AS grid_no,
       d AS g_duration, h AS g_hour, mo AS g_money, q AS g_question, nu AS g_numbers
FROM (SELECT * FROM (VALUES (0, 240), (1, 360), (2, 480), (3, 600), (4, 900), (5, 1200)) AS t(di, d)),
     range(0, 24, 2) AS hh(h), range(0, 2) AS m1(mo), range(0, 2) AS m2(q), range(0, 2) AS m3(nu)
"""

SCENARIO_FEATURES_SQL = f"""
WITH a AS ({READ_IDEAS_SQL}), hc AS ({HISTORY_WITH_ALL_SQL}),
bl AS (SELECT client_id, brand_id, avg(CAST(raw_views AS DOUBLE)) AS bv,
          avg(CASE WHEN isnan(engagement_rate_pct) THEN NULL ELSE engagement_rate_pct END) AS br,
          avg(CASE WHEN isfinite(duration_seconds) THEN duration_seconds END) AS bd
       FROM post_stats GROUP BY ALL
       UNION ALL
       SELECT client_id, 'All', avg(CAST(raw_views AS DOUBLE)),
          avg(CASE WHEN isnan(engagement_rate_pct) THEN NULL ELSE engagement_rate_pct END),
          avg(CASE WHEN isfinite(duration_seconds) THEN duration_seconds END)
       FROM post_stats GROUP BY client_id),
tf AS (SELECT a.*, x.* EXCLUDE (idea_id) FROM a JOIN ({TITLE_FEATURES_SQL.replace("FROM ideas", "FROM ideas WHERE isfinite(duration_seconds)")}) x USING (idea_id)),
g AS ({SCENARIO_GRID_SQL})
SELECT idea_id, grid_no, CAST(g_duration AS DOUBLE) AS duration_seconds, title_length,
  has_hashtags, has_emojis, CAST(g_money AS INTEGER) AS has_money_symbol,
  CAST(g_question AS INTEGER) AS has_question_mark, CAST(g_numbers AS INTEGER) AS has_numbers,
  has_exclamation, has_uppercase, has_mentions, has_call_to_action, hashtag_count, mention_count,
  CAST(g_hour AS INTEGER) AS publish_hour_utc, 0 AS is_weekend,
  {PLATFORM_CODE.format(p="platform")} AS platform_encoded,
  coalesce(bv, 0) AS rolling_avg_views_5, coalesce(br, 0) AS rolling_avg_engagement_5,
  coalesce(bd, 0) AS rolling_avg_duration_5, coalesce(bv, 0) AS prev_video_views,
  coalesce(br, 0) AS prev_video_engagement, coalesce(bd, 0) AS prev_video_duration,
  CAST(g_money AS INTEGER) AS prev_video_has_money,
  coalesce(brand_avg_views_30, 0) AS brand_avg_views_30,
  coalesce(brand_avg_engagement_30, 0) AS brand_avg_engagement_30,
  CAST(coalesce(brand_post_frequency_7, 0) AS BIGINT) AS brand_post_frequency_7,
  CAST(coalesce(days_since_last_post, 0) AS BIGINT) AS days_since_last_post
FROM tf LEFT JOIN bl USING (client_id, brand_id) LEFT JOIN hc USING (client_id, brand_id), g
"""

FIXED_SCORE = """(5.0 + CAST({m} AS DOUBLE) / 2 + CAST({q} AS DOUBLE) / 4 + CAST({n} AS DOUBLE) / 8
   - abs(CAST({h} AS DOUBLE) - 18) / 8 - abs(CAST({d} AS DOUBLE) - 480) / 1024)"""

HOOKS = """CAST(contains(upper({t}), '$') OR contains(upper({t}), 'USD') OR contains(upper({t}), '€') AS INTEGER)"""
QUESTION = "CAST(contains({t}, '?') AS INTEGER)"
DIGITS = "CAST(regexp_matches({t}, '\\p{{Nd}}') AS INTEGER)"


def _score(t: str, h: str, d: str) -> str:
    return FIXED_SCORE.format(m=HOOKS.format(t=t), q=QUESTION.format(t=t), n=DIGITS.format(t=t),
                              h=h, d=d)


RANK_IDEAS_SQL = f"""
WITH a AS ({READ_IDEAS_SQL}),
s AS (SELECT *, {_score("title", "hour", "duration_seconds")} AS predicted_engagement FROM a)
SELECT *, CAST(row_number() OVER (PARTITION BY client_id, brand_id
             ORDER BY predicted_engagement DESC NULLS LAST, idea_id) AS INTEGER) AS rank
FROM s
"""

SCORED_GRID = f"""
WITH a AS ({READ_IDEAS_SQL}), g AS ({SCENARIO_GRID_SQL}),
sg AS (SELECT a.idea_id, g.*, {FIXED_SCORE.format(m="g_money", q="g_question", n="g_numbers",
                                                   h="g_hour", d="g_duration")} AS sc
       FROM a, g)
"""

OPTIMIZE_IDEAS_SQL = f"""
{SCORED_GRID},
b AS (SELECT *, row_number() OVER (PARTITION BY idea_id ORDER BY sc DESC, grid_no) AS rn FROM sg),
o AS (SELECT idea_id, title, {_score("title", "hour", "duration_seconds")} AS original_score FROM a)
SELECT o.idea_id, title, original_score, CAST(g_duration AS INTEGER) AS best_duration_seconds,
       CAST(g_hour AS INTEGER) AS best_hour, g_money = 1 AS best_has_money,
       g_question = 1 AS best_has_question, g_numbers = 1 AS best_has_numbers, sc AS best_score
FROM o JOIN b ON o.idea_id = b.idea_id AND b.rn = 1
"""

DIVERSE_SCENARIOS_SQL = f"""
{SCORED_GRID},
r AS (SELECT *, row_number() OVER (PARTITION BY idea_id ORDER BY sc DESC, grid_no) AS ork,
             row_number() OVER (PARTITION BY idea_id, g_duration ORDER BY sc DESC, grid_no) AS drk
      FROM sg),
k AS (SELECT *, CASE WHEN drk = 1 THEN 0 ELSE 1 END AS grp FROM r WHERE drk = 1 OR ork <= 4)
SELECT idea_id, CAST(row_number() OVER (PARTITION BY idea_id ORDER BY grp, ork) AS INTEGER) AS position,
       grid_no, CAST(g_duration AS INTEGER) AS duration_seconds, CAST(g_hour AS INTEGER) AS publish_hour_utc,
       CAST(g_money AS INTEGER) AS has_money_symbol, CAST(g_question AS INTEGER) AS has_question_mark,
       CAST(g_numbers AS INTEGER) AS has_numbers, sc AS predicted_engagement
FROM k
"""

SNAPSHOT_WITH_ALL = """
SELECT client_id, brand_id,
       avg(CASE WHEN isnan(engagement_rate_pct) THEN NULL ELSE engagement_rate_pct END) AS avg_rate,
       max(CASE WHEN isnan(engagement_rate_pct) THEN NULL ELSE engagement_rate_pct END) AS best_rate
FROM post_stats GROUP BY ALL
UNION ALL
SELECT client_id, 'All',
       avg(CASE WHEN isnan(engagement_rate_pct) THEN NULL ELSE engagement_rate_pct END),
       max(CASE WHEN isnan(engagement_rate_pct) THEN NULL ELSE engagement_rate_pct END)
FROM post_stats GROUP BY client_id
"""

PREDICT_ENGAGEMENT_SQL = f"""
WITH a AS ({READ_IDEAS_SQL}), sn AS ({SNAPSHOT_WITH_ALL}),
s AS (SELECT a.idea_id, a.client_id, a.brand_id,
             {_score("title", "hour", "duration_seconds")} AS raw_score FROM a),
p AS (SELECT s.*, CASE WHEN raw_score IS NOT NULL THEN least(greatest(raw_score, 0.0), 100.0) END AS prediction,
             sn.avg_rate, sn.best_rate FROM s LEFT JOIN sn USING (client_id, brand_id))
SELECT idea_id, raw_score, prediction,
  CASE WHEN prediction IS NULL OR avg_rate IS NULL THEN NULL WHEN avg_rate = 0 THEN 0.0
       ELSE (prediction - avg_rate) / avg_rate * 100 END AS vs_avg_pct,
  CASE WHEN prediction IS NULL OR best_rate IS NULL THEN NULL WHEN best_rate = 0 THEN 0.0
       ELSE (prediction - best_rate) / best_rate * 100 END AS vs_best_pct
FROM p
"""

WHAT_IF_SQL = f"""
WITH s AS (SELECT pair_id,
  {_score("coalesce(base.title, '')", "coalesce(base.hour, 17)", "base.duration_seconds")} AS base_score,
  {_score("coalesce(changed.title, '')", "coalesce(changed.hour, 17)", "changed.duration_seconds")} AS changed_score
  FROM idea_pairs)
SELECT *, changed_score - base_score AS delta FROM s
"""

PARSE_VARIANTS_SQL = """
WITH j AS (SELECT reply_id, doc_id, CAST(body AS JSON) AS b FROM generator_replies
           WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
             AND json_type(CAST(body AS JSON), '$.variants') = 'ARRAY'),
e AS (SELECT reply_id, doc_id, i AS position, json_extract(b, '$.variants[' || i || ']') AS v
      FROM j, range(0, CAST(json_array_length(b, '$.variants') AS BIGINT)) AS r(i))
SELECT reply_id, doc_id, CAST(position AS INTEGER) AS position,
       json_extract_string(v, '$.platform') AS platform,
       json_extract_string(v, '$.content') AS content,
       TRY_CAST(json_extract(v, '$.suggested_duration_seconds') AS DOUBLE) AS suggested_duration_seconds
FROM e WHERE json_type(v) = 'OBJECT'
"""

SCORE_VARIANTS_SQL = f"""
WITH pv AS ({PARSE_VARIANTS_SQL}),
o AS (SELECT pv.*, d.client_id, d.brand_id,
             substr(coalesce(content, ''), 1, 100) AS t FROM pv JOIN source_docs d USING (doc_id)),
s AS (SELECT o.*, {_score("t", "17", "coalesce(suggested_duration_seconds, 60.0)")} AS predicted_engagement FROM o),
sn AS (SELECT client_id, brand_id,
         avg(CASE WHEN isnan(engagement_rate_pct) THEN NULL ELSE engagement_rate_pct END) AS avg_rate
       FROM post_stats GROUP BY ALL)
SELECT reply_id, position, doc_id, client_id, brand_id, platform, content,
       suggested_duration_seconds, predicted_engagement, predicted_engagement - avg_rate AS vs_mean_rate
FROM s LEFT JOIN sn USING (client_id, brand_id)
"""
