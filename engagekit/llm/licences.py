"""Licence texts by digest: a whole text, paragraph or line is looked up among known licences.

Both sides are normalised alike (case, punctuation, copyright lines, equivalent
spellings), so the lookup is an equality join on a digest and never compares texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.licence_texts import LICENCES, long_licences

#: Spellings that mean the same in licence texts, applied to normalised words.
SPELLINGS = [("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"),
             ("organisation", "organization"), ("acknowledgement", "acknowledgment"),
             ("merchantibility", "merchantability"), ("noncommercial", "non commercial"),
             ("copyright owner", "copyright holder"), ("version", "v"), ("https", "http")]
#: What separates paragraphs: lines with nothing but white space and comment marks.
BLANK_LINES = r"\n[\s#*/;-]*\n"


def normalised(text: Column) -> Column:
    """Lower-case words of a text, without copyright lines and with one spelling each."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[ \t#*/;-]*(?:copyright\b|\(c\)|©).*$", " ")
    # Two spaces between words give each word its own, so equal neighbours are both replaced.
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for other, usual in SPELLINGS:
        text = F.replace(text, F.lit(f" {other.replace(' ', '  ')} "),
                         F.lit(f" {usual.replace(' ', '  ')} "))
    text = F.regexp_replace(text, " +", " ")
    return F.trim(F.regexp_replace(text, r"\bv (?=[0-9])", ""))


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences and notices that ship with the library."""
    return spark.createDataFrame(LICENCES + long_licences(), "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Which known licence each text is, and which its lines and paragraphs name.

    Returns one row per input row: doc_id, whole_text (the licence that the entire text is,
    else null), notices (sorted licences that lines or paragraphs state) and has_licence. Null and
    empty texts match nothing. Of licences that are equal once normalised, the first by name
    counts.
    """
    known = (licences.select("licence", normalised(F.col("text")).alias("normal"))
             .filter("normal != ''").groupBy(F.sha2("normal", 256).alias("digest"))
             .agg(F.min("licence").alias("licence"), F.first(F.length("normal")).alias("size")))
    longest = known.agg(F.max("size")).first()[0] or 0
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Only short texts and lines can equal a licence; normalising at most drops characters
    # other than those of a copyright line, which whole texts may have many of.
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    telling = "(?i)licen[cs]e|spdx|terms"
    lines = F.filter(F.split("text", r"\r?\n"), lambda x: x.rlike(telling))
    paragraphs = F.filter(F.split("text", BLANK_LINES),
                          lambda x: x.contains("\n") & x.rlike(telling))
    every = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("text"))),
                     F.transform(F.concat(lines, paragraphs),
                                 lambda x: F.struct(F.lit(False).alias("whole"), x.alias("text"))))
    # Normalised before they become rows: filters on the result then don't normalise again.
    units = rows.select("row", F.explode_outer(F.transform(every, lambda x: F.struct(
        x["whole"].alias("whole"), normalised(x["text"]).alias("normal")))).alias("unit")).select("row", "unit.*")
    named = (units.filter((F.length("normal") > 0) & (F.length("normal") <= longest))
             .select("row", "whole", F.sha2("normal", 256).alias("digest"))
             .join(known.select("digest", "licence"), "digest")
             .groupBy("row").agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("whole_text"),
                                 F.sort_array(F.collect_set("licence")).alias("notices")))
    return (rows.select("row", "doc_id").join(named, "row", "left")
            .select("doc_id", "whole_text",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
                    F.col("notices").isNotNull().alias("has_licence")))
