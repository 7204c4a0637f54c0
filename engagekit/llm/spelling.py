"""Spelling variants: words of a corpus that differ by one character from a more frequent one.

Every prefix is a node of a trie and every suffix a node of a reversed trie; both are numbered.
A word is then a pair (prefix node, suffix node) at each of its places, and without one
character it is the pair around the gap. Two words differ by a replaced character if they have
a gap pair in common, and by an inserted or deleted one if a gap pair of the longer is a whole
pair of the shorter. So neighbours come from equality joins on two numbers, and are exact.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.storage import map_arrow, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: Characters searched at once, and distinct words that a task counts before it hands them on.
PIECE_CHARS, HELD_WORDS = 1 << 20, 1 << 19


def _pieces(text: str):
    """A text in parts of about PIECE_CHARS; no word is cut."""
    at = 0
    while len(text) - at > PIECE_CHARS:
        inside = LETTERS.match(text, at + PIECE_CHARS)
        end = inside.end() if inside else at + PIECE_CHARS
        yield text[at:end]
        at = end
    yield text[at:]


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z in lower case, as often as they occur in all texts."""
    def counted(words: Counter) -> pa.RecordBatch:
        kept = {w: n for w, n in words.items() if len(w) >= least_length}
        return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()),
                                           pa.array(kept.values(), pa.int64())], ["word", "n"])

    def tally(batches):
        words = Counter()
        for batch in batches:
            for text in pc.ascii_lower(pc.drop_null(batch.column(0))):
                for piece in _pieces(text.as_py()):
                    words.update(LETTERS.findall(piece))
            if len(words) > HELD_WORDS:
                yield counted(words)
                words.clear()
        yield counted(words)

    return (map_arrow(docs.select(F.col(text_col).alias("text")), tally, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def _node_numbers(parts: DataFrame, side: str) -> DataFrame:
    """A number for each distinct prefix or suffix: the nodes of a trie."""
    return stored(parts.select(side).distinct().withColumn(f"{side}_node", F.monotonically_increasing_id()),
                  f"{side}-nodes")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of words, both ways, that one edit of a character ties."""
    place, length = F.col("place"), F.length("word")
    whole = (words.withColumn("place", F.explode(F.sequence(F.lit(0), length)))
             .select("word", "n", F.lit(False).alias("gap"), F.lit(True).alias("first"),
                     F.substring("word", F.lit(1), place).alias("prefix"),
                     F.substring("word", place + 1, length).alias("suffix")))
    # Leaving out any of several equal neighbours gives the same word; the first one stands for all.
    gaps = (words.filter(length > 0).withColumn("place", F.explode(F.sequence(F.lit(0), length - 1)))
            .select("word", "n", F.lit(True).alias("gap"),
                    ((place == 0) | (F.substring("word", place + 1, F.lit(1))
                                     != F.substring("word", place, F.lit(1)))).alias("first"),
                    F.substring("word", F.lit(1), place).alias("prefix"),
                    F.substring("word", place + 2, length).alias("suffix")))
    parts = whole.unionAll(gaps)
    pairs = stored(parts.join(_node_numbers(whole, "prefix"), "prefix")
                   .join(_node_numbers(whole, "suffix"), "suffix")
                   .select("prefix_node", "suffix_node", "gap", "first", "word", "n"), "node-pairs")
    nodes = ["prefix_node", "suffix_node"]
    gap = pairs.filter("gap").select(*nodes, "first", "word", "n")
    replaced = (gap.drop("first").join(gap.select(*nodes, F.col("word").alias("near"), F.col("n").alias("near_n")),
                                       nodes).filter("word != near").select("word", "n", "near", "near_n"))
    shorter = pairs.filter("NOT gap").select(*nodes, F.col("word").alias("near"), F.col("n").alias("near_n"))
    deleted = gap.filter("first").join(shorter, nodes).select("word", "n", "near", "near_n")
    return replaced.unionAll(deleted).unionAll(deleted.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word end.

    Every form is at least twice as frequent as its word, so chains are short and have no
    cycle; each round doubles the steps taken.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(further, "root", "left_semi").isEmpty():
            return now
        now = stored(now.join(further, "root", "left")
                     .select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT) -> DataFrame:
    """Each frequent word with the more common spelling it may be a variant of.

    Two words are near if one inserted, deleted or replaced character tells them apart. ``form``
    is the near word with the greatest count (ties: the first in code-point order) if it is at
    least twice as frequent, else null; ``root`` is where following forms ends. Returns (word,
    form, root, n, n_near, form_n). Null and empty texts have no words; without words that are
    long and frequent enough the result is empty. Repeated rows count as often as they occur.
    """
    words = stored(count_words(docs, text_col, least_length, least_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = F.coalesce(-F.col("best.less") >= 2 * F.col("n"), F.lit(False))
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    return (found.join(_roots(found.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
