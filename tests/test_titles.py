from pyspark.sql import functions as F

from engagekit.functions import encodings, titles

# Titles worked out by hand; every flag not listed is 0.
CASES = [
    (None, 0, set(), 0, 0),
    ("Save $50 today", 14, {"has_money_symbol", "has_numbers"}, 0, 0),
    ("Is this worth it?", 17, {"has_question_mark"}, 0, 0),
    ("HUGE news! #été #tips", 21,
     {"has_hashtags", "has_emojis", "has_exclamation", "has_uppercase"}, 2, 0),
    ("Subscribe for more @team", 24, {"has_mentions", "has_call_to_action"}, 0, 1),
    ("5 usd lunch", 11, {"has_money_symbol", "has_numbers"}, 0, 0),
    ("€ # @", 5, {"has_hashtags", "has_emojis", "has_money_symbol", "has_mentions"}, 0, 0),
    ("unfollowed a@b.co", 17, {"has_mentions", "has_call_to_action"}, 0, 1),
    ("٣😀", 2, {"has_emojis", "has_numbers"}, 0, 0),
]
FLAGS = [c for c in titles.TITLE_FEATURES if c.startswith("has_")]


def test_title_features_by_hand(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(CASES)],
                               "idea_id int, title string")
    rows = {r["idea_id"]: r for r in
            df.select("idea_id", *titles.title_feature_columns("title")).collect()}
    for i, (title, length, flags, hashtags, mentions) in enumerate(CASES):
        r = rows[i]
        assert r["title_length"] == length, title
        assert {f for f in FLAGS if r[f] == 1} == flags, title
        assert (r["hashtag_count"], r["mention_count"]) == (hashtags, mentions), title


def test_encodings(spark):
    df = spark.createDataFrame(
        [("YouTube", "News", " a, ,b,,"), ("All", "news", None), (None, None, "　,\t")],
        "platform string, category string, tags string")
    out = df.select(encodings.platform_encoded("platform").alias("p"),
                    encodings.category_encoded("category").alias("c"),
                    encodings.tag_count("tags").alias("t")).collect()
    assert [tuple(r) for r in out] == [(0, 3, 2), (0, 4, 0), (0, 4, 0)]


def test_earnings_per_platform(spark):
    df = spark.createDataFrame([("TikTok", 1000), ("linkedin", 2000), ("youtube", None)],
                               "platform string, raw_views bigint")
    out = df.select(encodings.estimated_earnings("raw_views", "platform").alias("e")).collect()
    assert [r["e"] for r in out] == [0.04, 7.0, None]
    assert F is not None
