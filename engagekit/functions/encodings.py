"""Integer encodings of platform and category, and tag counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform codes used by the model; matched on the lower-cased name, others are 0.
PLATFORM_CODES = {"youtube": 0, "tiktok": 1, "instagram": 2, "facebook": 3}

# Category codes, matched case-sensitively; anything else is 4.
CATEGORY_CODES = {"Entertainment": 0, "Education": 1, "Vlog": 2, "News": 3}
OTHER_CATEGORY_CODE = 4

# White space as Python's str.strip() sees it: a tag made only of these is blank.
WHITE_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Ad revenue per 1000 views by lower-cased platform, and the rate for any other.
CPM_BY_PLATFORM = {"youtube": 4.50, "facebook": 5.20, "instagram": 6.10, "tiktok": 0.04}
DEFAULT_CPM = 3.50


def _literal_map(mapping: dict) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def platform_encoded(platform: Column | str) -> Column:
    p = F.col(platform) if isinstance(platform, str) else platform
    return F.coalesce(F.try_element_at(_literal_map(PLATFORM_CODES), F.lower(p)),
                      F.lit(0)).cast("int")


def category_encoded(category: Column | str) -> Column:
    c = F.col(category) if isinstance(category, str) else category
    return F.coalesce(F.try_element_at(_literal_map(CATEGORY_CODES), c),
                      F.lit(OTHER_CATEGORY_CODE)).cast("int")


def tag_count(tags: Column | str) -> Column:
    """Comma-separated pieces that hold at least one non-white-space character."""
    t = F.col(tags) if isinstance(tags, str) else tags
    pieces = F.split(F.coalesce(t, F.lit("")), ",", -1)
    kept = F.filter(pieces, lambda s: F.regexp_replace(s, WHITE_SPACE, "") != "")
    return F.size(kept).cast("int")


def cpm(platform: Column | str) -> Column:
    p = F.col(platform) if isinstance(platform, str) else platform
    return F.coalesce(F.try_element_at(_literal_map(CPM_BY_PLATFORM), F.lower(p)),
                      F.lit(DEFAULT_CPM)).cast("double")


def estimated_earnings(views: Column | str, platform: Column | str) -> Column:
    v = F.col(views) if isinstance(views, str) else views
    return v / F.lit(1000.0) * cpm(platform)
