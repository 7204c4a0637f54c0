"""Model features: title hooks, posting time, encodings and brand history.

History features describe a brand's recent posts. Serving (``history_context``)
looks back from an ``as_of`` time; training (``training_dataset``) looks back
from each post using earlier posts only, so the label cannot leak and training
matches serving.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import encodings, numeric, timeparts, titles
from engagekit.operators.ordering import group_positions, top_rows
from engagekit.session import stored

BRAND = ["client_id", "brand_id"]
ALL = "All"
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)

HISTORY_FEATURES = [
    "rolling_avg_views_5", "rolling_avg_engagement_5", "rolling_avg_duration_5",
    "prev_video_views", "prev_video_engagement", "prev_video_duration",
    "prev_video_has_money", "brand_avg_views_30", "brand_avg_engagement_30",
    "brand_post_frequency_7", "days_since_last_post",
]

# The 27 model inputs in the order the models expect them.
FEATURE_ORDER = [
    "duration_seconds", "title_length", "has_hashtags", "has_emojis", "has_money_symbol",
    "has_question_mark", "has_numbers", "has_exclamation", "has_uppercase", "has_mentions",
    "has_call_to_action", "hashtag_count", "mention_count", "publish_hour_utc", "is_weekend",
    "platform_encoded", "rolling_avg_views_5", "rolling_avg_engagement_5",
    "rolling_avg_duration_5", "prev_video_views", "prev_video_engagement",
    "prev_video_duration", "prev_video_has_money", "brand_avg_views_30",
    "brand_avg_engagement_30", "brand_post_frequency_7", "days_since_last_post",
]

INT_HISTORY = {"prev_video_has_money": "int", "brand_post_frequency_7": "bigint",
               "days_since_last_post": "bigint"}

_REAL = [c for c in HISTORY_FEATURES if c not in INT_HISTORY] + ["duration_seconds"]
TRAINING_SCHEMA = ", ".join([
    "client_id STRING, brand_id STRING, platform STRING, platform_id STRING, published_at TIMESTAMP",
    *[f"{c} {'DOUBLE' if c in _REAL else INT_HISTORY.get(c, 'int').upper()}" for c in FEATURE_ORDER],
    "label_engagement_rate DOUBLE"])

DAY_MICROS = 86_400_000_000
WEEK_MICROS = 7 * DAY_MICROS

# Rows of one brand handled by one task when building training rows; larger brands are cut
# into chunks, which also receive the 30 rows before them so look-back windows are complete.
TRAINING_CHUNK_ROWS = 250_000
LOOK_BACK = 30

# Ideas: defaults for missing values, and the reason given for a rejected idea.
IDEA_DEFAULTS = {"title": "", "hour": 17, "is_weekend": False, "tags": "", "category": "Other"}
REJECT_NO_DURATION = "duration_seconds is missing or not a finite number"


def title_features(ideas: DataFrame, key: str = "idea_id", title: str = "title") -> DataFrame:
    return ideas.select(key, *titles.title_feature_columns(title))


def time_features(silver: DataFrame) -> DataFrame:
    return silver.select("client_id", "brand_id", "platform", "platform_id", "published_at",
                         timeparts.hour_utc("published_at").alias("publish_hour_utc"),
                         timeparts.is_weekend("published_at").cast("int").alias("is_weekend"))


def idea_encodings(ideas: DataFrame) -> DataFrame:
    return ideas.select("idea_id",
                        encodings.platform_encoded("platform").alias("platform_encoded"),
                        encodings.category_encoded("category").alias("category_encoded"),
                        encodings.tag_count("tags").alias("tag_count"))


def validate_ideas(ideas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an upload into accepted ideas (with defaults) and rejected ones with a reason."""
    ok = numeric.finite_or_null("duration_seconds").isNotNull()
    def default(col: str) -> Column:
        return F.coalesce(F.col(col), F.lit(IDEA_DEFAULTS[col])).alias(col)

    accepted = ideas.where(ok).select(
        "idea_id", "client_id", "brand_id", "platform", default("title"), "duration_seconds",
        default("hour"), default("is_weekend"), default("tags"), default("category"))
    rejected = ideas.where(~ok | ok.isNull()).withColumn("reason", F.lit(REJECT_NO_DURATION))
    return accepted, rejected


def idea_advice(accepted: DataFrame) -> DataFrame:
    lines = F.array_compact(F.array(
        F.when(F.col("duration_seconds") > 900,
               F.lit("Consider shortening video to improve retention")),
        F.when((F.col("hour") < 14) | (F.col("hour") > 20),
               F.lit("Post between 14:00–20:00 UTC"))))
    return (accepted.select("idea_id", F.posexplode(lines).alias("position", "advice"))
            .select("idea_id", (F.col("position") + 1).cast("int").alias("position"), "advice"))


def _history_values(silver: DataFrame, keys: list[str]) -> DataFrame:
    return silver.select(
        *keys, "published_at", "platform", "platform_id",
        numeric.finite_or_null(F.col("raw_views").cast("double")).alias("_views"),
        numeric.finite_or_null("engagement_rate_pct").alias("_rate"),
        numeric.finite_or_null("duration_seconds").alias("_dur"),
        F.coalesce(F.col("content_title"), F.lit("")).contains("$").cast("int").alias("_money"))


def history_context(silver: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    by: list[str] = BRAND) -> DataFrame:
    """The eleven history features per group, looking back from ``as_of``.

    Newest first is published_at descending (nulls last), then platform and
    platform_id. Only the newest 30 rows of a group travel through the
    shuffle; counts and the latest time are partial aggregates.
    """
    vals = _history_values(silver, by)
    order = [F.col("published_at").desc_nulls_last(), F.col("platform").asc(),
             F.col("platform_id").asc()]
    recent = top_rows(vals, by, order, LOOK_BACK, "_rn").groupBy(*by).agg(
        F.avg(F.when(F.col("_rn") <= 5, F.col("_views"))).alias("rolling_avg_views_5"),
        F.avg(F.when(F.col("_rn") <= 5, F.col("_rate"))).alias("rolling_avg_engagement_5"),
        F.avg(F.when(F.col("_rn") <= 5, F.col("_dur"))).alias("rolling_avg_duration_5"),
        F.max(F.when(F.col("_rn") == 1, F.col("_views"))).alias("prev_video_views"),
        F.max(F.when(F.col("_rn") == 1, F.col("_rate"))).alias("prev_video_engagement"),
        F.max(F.when(F.col("_rn") == 1, F.col("_dur"))).alias("prev_video_duration"),
        F.max(F.when(F.col("_rn") == 1, F.col("_money"))).alias("prev_video_has_money"),
        F.avg("_views").alias("brand_avg_views_30"),
        F.avg("_rate").alias("brand_avg_engagement_30"))
    as_of_micros = F.unix_micros(F.lit(as_of).cast("timestamp"))
    week_start = F.timestamp_micros(as_of_micros - F.lit(WEEK_MICROS))
    timing = vals.groupBy(*by).agg(
        F.count_if(F.col("published_at") > week_start).alias("brand_post_frequency_7"),
        F.max("published_at").alias("_last"))
    days = F.greatest(F.lit(0), F.floor((as_of_micros - F.unix_micros("_last")) / DAY_MICROS))
    out = (recent.join(timing, by, "full")
           .withColumn("days_since_last_post", days))
    return out.select(*by, *[_fill(c) for c in HISTORY_FEATURES])


def _fill(col: str) -> Column:
    cast = INT_HISTORY.get(col, "double")
    return F.coalesce(F.col(col).cast(cast), F.lit(0).cast(cast)).alias(col)


def history_context_with_all(silver: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Brand history plus an organisation-wide row with brand_id 'All'."""
    brands = history_context(silver, as_of, BRAND)
    orgs = (history_context(silver, as_of, ["client_id"])
            .withColumn("brand_id", F.lit(ALL)).select(*BRAND, *HISTORY_FEATURES))
    return brands.unionByName(orgs)


def post_features(title: str, duration: str, hour: Column, weekend: Column,
                  platform: str) -> list[Column]:
    """A post's own 16 features (everything but history)."""
    title_cols = titles.title_feature_columns(title)
    return [F.coalesce(numeric.finite_or_null(duration), F.lit(0.0)).alias("duration_seconds"),
            *title_cols,
            F.coalesce(hour.cast("int"), F.lit(0)).alias("publish_hour_utc"),
            F.coalesce(weekend.cast("int"), F.lit(0)).alias("is_weekend"),
            encodings.platform_encoded(platform).alias("platform_encoded")]


def idea_features(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """The 27 features of each accepted idea; a scope without history gets zeros."""
    own = accepted.select("idea_id", "client_id", "brand_id",
                          *post_features("title", "duration_seconds", F.col("hour"),
                                         F.col("is_weekend"), "platform"))
    joined = own.join(history, BRAND, "left")
    return joined.select("idea_id", *[c for c in FEATURE_ORDER if c not in HISTORY_FEATURES],
                         *[_fill(c) for c in HISTORY_FEATURES]).select("idea_id", *FEATURE_ORDER)


def _look_back(posts: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Add the history features that the 30 posts before each one give; ``keys`` bound the look-back."""
    w = Window.partitionBy(*keys).orderBy(*order)
    prev5, prev30 = w.rowsBetween(-5, -1), w.rowsBetween(-LOOK_BACK, -1)
    return posts.select(
        "*",
        F.avg("_views").over(prev5).alias("rolling_avg_views_5"),
        F.avg("_rate").over(prev5).alias("rolling_avg_engagement_5"),
        F.avg("_dur").over(prev5).alias("rolling_avg_duration_5"),
        F.lag("_views").over(w).alias("prev_video_views"),
        F.lag("_rate").over(w).alias("prev_video_engagement"),
        F.lag("_dur").over(w).alias("prev_video_duration"),
        F.lag("_money").over(w).alias("prev_video_has_money"),
        F.avg("_views").over(prev30).alias("brand_avg_views_30"),
        F.avg("_rate").over(prev30).alias("brand_avg_engagement_30"),
        F.floor((F.col("_t") - F.lag("_t").over(w)) / DAY_MICROS).alias("days_since_last_post"))


def _history_by_brand(posts: DataFrame, order: list[Column]) -> DataFrame:
    """Posts with their history features; a brand's posts meet in one task."""
    # Frames that only grow: each post is counted once, however many a week holds.
    earlier = Window.partitionBy(*BRAND).orderBy("_t")
    before_t = F.count(F.lit(1)).over(earlier.rangeBetween(Window.unboundedPreceding, -1))
    upto_week = F.count(F.lit(1)).over(earlier.rangeBetween(Window.unboundedPreceding, -WEEK_MICROS))
    return _look_back(posts, BRAND, order).withColumn("brand_post_frequency_7", before_t - upto_week)


def _history_by_chunk(posts: DataFrame, order: list[Column], chunk_rows: int) -> DataFrame:
    """As :func:`_history_by_brand`, with each brand spread over tasks of about ``chunk_rows`` posts.

    Posts are numbered within their brand by a distributed range sort. Each
    look-back window then runs over chunks of at most ``chunk_rows`` posts
    (plus the 30 posts before the chunk). The 7-day count is (posts before t) -
    (posts at or before t - 7d); the second term is found by sorting each
    post's t - 7d among the posts.
    """
    numbered = group_positions(posts, BRAND, order, "pos")

    # Look-back windows over chunks with a 30-row halo from the previous chunk.
    chunk = F.floor((F.col("pos") - 1) / chunk_rows)
    tail = ((F.col("pos") - 1) % chunk_rows) >= (chunk_rows - LOOK_BACK)
    spread = (numbered.withColumn("_own_chunk", chunk)
              .withColumn("_chunk", F.explode(F.when(tail, F.array(chunk, chunk + 1))
                                              .otherwise(F.array(chunk)))))
    windowed = (_look_back(spread, [*BRAND, "_chunk"], [F.col("pos").asc()])
                .where(F.col("_chunk") == F.col("_own_chunk")))

    # Posts strictly before t: the first position among posts at the same time, minus one.
    before_t = (numbered.groupBy(*BRAND, "_t").agg((F.min("pos") - 1).alias("_before_t")))
    # Posts at or before t - 7 days: merge shifted probes into the post sequence.
    timed = numbered.select(*BRAND, "_t", F.lit(0).alias("_kind"), "pos")
    probes = numbered.select(*BRAND, (F.col("_t") - WEEK_MICROS).alias("_t"),
                             F.lit(1).alias("_kind"), "pos")
    merged = group_positions(timed.unionByName(probes), BRAND,
                             [F.col("_t").asc(), F.col("_kind").asc(), F.col("pos").asc()],
                             "_mpos")
    week_edge = (merged.where(F.col("_kind") == 1)
                 .select(*BRAND, "pos", (F.col("_mpos") - F.col("pos")).alias("_upto_week")))
    return (windowed.join(before_t, [*BRAND, "_t"])
            .join(week_edge, [*BRAND, "pos"])
            .withColumn("brand_post_frequency_7", F.col("_before_t") - F.col("_upto_week")))


def training_dataset(silver: DataFrame, chunk_rows: int = TRAINING_CHUNK_ROWS) -> DataFrame:
    """One training row per dated post of a brand: own features, prior history, rate as label.

    Brands of at most ``chunk_rows`` posts are sorted once, each in one task. Larger ones
    are spread over many tasks, which takes several sorts.
    """
    # The halo comes from the previous chunk only, so a chunk must hold the full look-back.
    chunk_rows = max(chunk_rows, LOOK_BACK)
    base = silver.where(F.col("published_at").isNotNull()).dropna(subset=BRAND).select(
        *BRAND, "platform", "platform_id", "published_at", "content_title",
        "duration_seconds", "engagement_rate_pct",
        numeric.finite_or_null(F.col("raw_views").cast("double")).alias("_views"),
        numeric.finite_or_null("engagement_rate_pct").alias("_rate"),
        numeric.finite_or_null("duration_seconds").alias("_dur"),
        F.coalesce(F.col("content_title"), F.lit("")).contains("$").cast("int").alias("_money"),
        F.unix_micros("published_at").alias("_t"))
    order = [F.col("_t").asc(), F.col("platform").asc(), F.col("platform_id").asc(),
             # tie-breakers so repeated posts with different values number the same way
             F.col("_views").asc_nulls_last(), F.col("_rate").asc_nulls_last(),
             F.col("_dur").asc_nulls_last(), F.col("content_title").asc_nulls_last()]
    large = stored(base.groupBy(*BRAND).agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > chunk_rows).select(*BRAND), "large-brands")
    if large.isEmpty():
        joined = _history_by_brand(base, order)
    else:
        large = F.broadcast(large)      # at most one row for each chunk_rows posts
        small = _history_by_brand(base.join(large, BRAND, "left_anti"), order)
        joined = small.unionByName(
            _history_by_chunk(base.join(large, BRAND, "left_semi"), order, chunk_rows).select(*small.columns))
    own = post_features("content_title", "duration_seconds",
                        timeparts.hour_utc("published_at"),
                        timeparts.is_weekend("published_at"), "platform")
    return joined.select(
        *BRAND, "platform", "platform_id", "published_at", *own,
        *[_fill(c) for c in HISTORY_FEATURES],
        F.col("engagement_rate_pct").alias("label_engagement_rate"))


def scenario_grid(df: DataFrame, grid_no: str = "grid_no") -> DataFrame:
    """Cross each row with the 576 posting scenarios, derived from the scenario number.

    Durations {240, 360, 480, 600, 900, 1200} x hours {0, 2, ..., 22} x money,
    question and number flags {0, 1}, numbered 0..575 with the numbers flag
    varying fastest. Rows expand in place, so no join or shuffle is needed.
    """
    return scenario_values(df.withColumn(
        grid_no, F.explode(F.sequence(F.lit(0), F.lit(SCENARIO_COUNT - 1)))), grid_no)


def scenario_values(df: DataFrame, grid_no: str = "grid_no") -> DataFrame:
    """Add what each row's scenario number stands for."""
    durations = F.array(*[F.lit(d) for d in SCENARIO_DURATIONS])
    g = F.col(grid_no)
    return (df.withColumn("grid_duration", F.element_at(durations, (g / 96).cast("int") + 1))
            .withColumn("grid_hour", ((g / 8).cast("int") % 12 * 2).cast("int"))
            .withColumn("grid_money", ((g / 4).cast("int") % 2).cast("int"))
            .withColumn("grid_question", ((g / 2).cast("int") % 2).cast("int"))
            .withColumn("grid_numbers", (g % 2).cast("int")))


# Posting scenarios the optimiser explores.
SCENARIO_DURATIONS = [240, 360, 480, 600, 900, 1200]
SCENARIO_COUNT = 576


def scenario_inputs(accepted: DataFrame, baseline: DataFrame, history: DataFrame) -> DataFrame:
    """What the scenarios of one idea share: its own title and brand baselines.

    ``baseline`` is ``history_baseline`` (all-history means) and ``history`` is
    ``history_context_with_all``; both are keyed by (client_id, brand_id).
    """
    t = titles.title_feature_columns("title")
    ideas = accepted.select(
        "idea_id", "client_id", "brand_id", *t,
        encodings.platform_encoded("platform").alias("platform_encoded"))
    base = baseline.select(*BRAND, F.col("avg_views").alias("_bv"), F.col("avg_rate").alias("_br"),
                           F.col("avg_duration").alias("_bd"))
    hist = history.select(*BRAND, "brand_avg_views_30", "brand_avg_engagement_30",
                          "brand_post_frequency_7", "days_since_last_post")
    enriched = ideas.join(base, BRAND, "left").join(hist, BRAND, "left")
    zero = F.lit(0.0)
    return enriched.select(
        "idea_id", *BRAND, "title_length", "has_hashtags", "has_emojis", "has_exclamation",
        "has_uppercase", "has_mentions", "has_call_to_action", "hashtag_count", "mention_count",
        F.lit(0).alias("is_weekend"), "platform_encoded",
        F.coalesce(F.col("_bv"), zero).alias("rolling_avg_views_5"),
        F.coalesce(F.col("_br"), zero).alias("rolling_avg_engagement_5"),
        F.coalesce(F.col("_bd"), zero).alias("rolling_avg_duration_5"),
        F.coalesce(F.col("_bv"), zero).alias("prev_video_views"),
        F.coalesce(F.col("_br"), zero).alias("prev_video_engagement"),
        F.coalesce(F.col("_bd"), zero).alias("prev_video_duration"),
        *[_fill(c) for c in ["brand_avg_views_30", "brand_avg_engagement_30",
                             "brand_post_frequency_7", "days_since_last_post"]])


def scenario_features(accepted: DataFrame, baseline: DataFrame, history: DataFrame) -> DataFrame:
    """27 features for every (idea, scenario): grid values and what :func:`scenario_inputs` gives."""
    grid = scenario_grid(scenario_inputs(accepted, baseline, history)).withColumns({
        "duration_seconds": F.col("grid_duration").cast("double"), "publish_hour_utc": F.col("grid_hour"),
        "has_money_symbol": F.col("grid_money"), "has_question_mark": F.col("grid_question"),
        "has_numbers": F.col("grid_numbers"), "prev_video_has_money": F.col("grid_money")})
    return grid.select("idea_id", F.col("grid_no").cast("int"), *FEATURE_ORDER)
