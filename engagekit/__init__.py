"""engagekit: social content performance analytics on Spark.

Posts from YouTube, TikTok, Instagram and Facebook land in an append-only
bronze table, become one typed silver row per post, and feed reports,
posting-time insights, title and history features, engagement models and
bulk idea ranking -- for every organisation and brand in one job.
"""

__all__ = ["session"]
