"""Title hook features.

Every feature is a native expression, so it runs inside whole-stage codegen.
Regular expressions use Unicode classes because Java's ``\\w`` and ``\\d``
are ASCII-only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that mark a call to action, matched anywhere in the lower-cased title.
CALL_TO_ACTION_PHRASES = ["link in bio", "subscribe", "follow", "comment below", "shop now"]

# Markers of a money hook, matched in the upper-cased title.
MONEY_MARKERS = ["$", "USD", "€"]

NON_ASCII = r"[^\x00-\x7F]"
UNICODE_DIGIT = r"\p{Nd}"
UPPERCASE_RUN = r"[A-Z]{4,}"
HASHTAG = r"#[\p{L}\p{N}_]+"
MENTION = r"@[\p{L}\p{N}_]+"

TITLE_FEATURES = [
    "title_length", "has_hashtags", "has_emojis", "has_money_symbol", "has_question_mark",
    "has_numbers", "has_exclamation", "has_uppercase", "has_mentions",
    "has_call_to_action", "hashtag_count", "mention_count",
]


def _flag(cond: Column) -> Column:
    return cond.cast("int")


def clean_title(title: Column | str) -> Column:
    """A missing title reads as the empty string."""
    c = F.col(title) if isinstance(title, str) else title
    return F.coalesce(c, F.lit(""))


def has_money(title: Column) -> Column:
    upper = F.upper(title)
    cond = F.lit(False)
    for marker in MONEY_MARKERS:
        cond = cond | upper.contains(marker)
    return cond


def has_digit(title: Column) -> Column:
    return title.rlike(UNICODE_DIGIT)


def title_feature_columns(title: Column | str) -> list[Column]:
    """The twelve title features, named as in ``TITLE_FEATURES``."""
    t = clean_title(title)
    lower = F.lower(t)
    cta = F.lit(False)
    for phrase in CALL_TO_ACTION_PHRASES:
        cta = cta | lower.contains(phrase)
    return [
        F.length(t).cast("int").alias("title_length"),
        _flag(t.contains("#")).alias("has_hashtags"),
        _flag(t.rlike(NON_ASCII)).alias("has_emojis"),
        _flag(has_money(t)).alias("has_money_symbol"),
        _flag(t.contains("?")).alias("has_question_mark"),
        _flag(has_digit(t)).alias("has_numbers"),
        _flag(t.contains("!")).alias("has_exclamation"),
        _flag(t.rlike(UPPERCASE_RUN)).alias("has_uppercase"),
        _flag(t.contains("@")).alias("has_mentions"),
        _flag(cta).alias("has_call_to_action"),
        F.regexp_count(t, F.lit(HASHTAG)).cast("int").alias("hashtag_count"),
        F.regexp_count(t, F.lit(MENTION)).cast("int").alias("mention_count"),
    ]


def hook_flags(title: Column | str) -> list[Column]:
    """Only the three hooks the optimiser varies: money, question, numbers."""
    t = clean_title(title)
    return [
        _flag(has_money(t)).alias("has_money_symbol"),
        _flag(t.contains("?")).alias("has_question_mark"),
        _flag(has_digit(t)).alias("has_numbers"),
    ]
