"""Finding benchmark items inside training documents, edited copies included.

A document is aligned with an item (Smith-Waterman over words) where it holds a seed: a pair
of neighbouring words of the item. Changed, added and missing words only lower the score. A
score that counts leaves a number of pairs intact, so one pair fewer than that, the most
frequent ones in the corpus, can be left out of the seeds without missing a copy.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.storage import map_arrow
from engagekit.llm.texthash import hashed_runs, hashed_texts, mixed

#: Scripts written without spaces between words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
#: Items of up to so many words count only where all their words follow each other.
EXACT_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
#: Least alignment score, as a share of a perfect copy's.
LEAST_SCORE = 0.6
#: Benchmark text sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20


def _spread(texts: pa.Array) -> pa.Array:
    """The texts with each character of an unspaced script as a word of its own."""
    return pc.replace_substring_regex(texts.cast(pa.large_string()), UNSPACED, r" \1 ")


def _pairs(words: np.ndarray) -> np.ndarray:
    """The hash of each word with the one after it."""
    return mixed(words[:-1] + words[1:] * np.uint64(3))


def least_points(length: int) -> int:
    """Points that an alignment with an item of ``length`` words needs to count."""
    share = 1 if length <= EXACT_WORDS else LEAST_SCORE
    return math.ceil(share * MATCH * length - 1e-9)


def intact_seeds(length: int) -> tuple[bool, int]:
    """Whether word pairs serve as seeds, and how many seeds any alignment that counts shares.

    Between two matches that are no pair lies a penalty of at least one point, so m matches
    with s points hold s - m - 1 pairs or more. Where that may be none, single words serve.
    """
    points = least_points(length)
    pairs = points - length - 1
    return (True, pairs) if pairs > 0 else (False, -(-points // MATCH))


class Benchmark:
    """Items with their seeds, looked up by sorted hash."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.pairs = [_pairs(words) for _, words in items]
        self.seeds = [pairs if intact_seeds(len(words))[0] else words
                      for (_, words), pairs in zip(items, self.pairs)]
        self.single = any(not intact_seeds(len(words))[0] for _, words in items)
        self._index(np.concatenate([np.empty(0, np.uint64), *self.seeds]))

    def _index(self, seeds: np.ndarray) -> None:
        self.keys = np.unique(seeds)
        self.bitmap = np.zeros(1 << 20, bool)
        self.bitmap[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` where a key begins, and the keys' numbers."""
        found = [self._lookup(_pairs(words))]
        if self.single:
            found.append(self._lookup(words))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _lookup(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.bitmap[(grams >> np.uint64(44)).astype(np.int64)])
        if not len(at):
            return at, at
        key = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        same = self.keys[key] == grams[at]
        return at[same], key[same]

    def drop_frequent(self, counts: np.ndarray) -> None:
        """Leave out each item's most frequent seeds, as many as no copy can do with alone."""
        kept, places = [np.empty(0, np.uint64)], []
        for item, seeds in enumerate(self.seeds):
            order = np.argsort(-counts[np.searchsorted(self.keys, seeds)], kind="stable")
            order = order[intact_seeds(len(self.items[item][1]))[1] - 1:]
            kept.append(seeds[order])
            places += [(item, at) for at in order.tolist()]
        kept = np.concatenate(kept)
        self._index(kept)
        self.where = defaultdict(list)
        for key, place in zip(np.searchsorted(self.keys, kept).tolist(), places):
            self.where[key].append(place)

    def found_in(self, words: np.ndarray) -> list[tuple[int, float, int, int]]:
        """(item id, score, first word, last word + 1) of each item that ``words`` holds."""
        starts = defaultdict(list)
        for at, key in zip(*(x.tolist() for x in self.hits(words))):
            for item, place in self.where[key]:
                starts[item].append(at - place)
        out = []
        for item, places in starts.items():
            item_id, target = self.items[item]
            points = least_points(len(target))
            # More added words than this cost too many points.
            reach, best = MATCH * len(target) - points, (0.0, 0, 0)
            places.sort()
            first = places[0]
            for place, after in zip(places, [*places[1:], None]):
                if after is not None and after - place <= reach:
                    continue
                low = max(0, first - reach)
                passage = words[low:place + len(target) + reach]
                if self._most_points(item, passage) >= points:
                    score, begin, end = align(target, passage)
                    best = max(best, (score, low + begin, low + end), key=lambda b: b[0])
                first = after
            if best[0] * MATCH * len(target) >= points - 1e-9:
                out.append((item_id, *best))
        return out

    def _most_points(self, item: int, passage: np.ndarray) -> int:
        """A bound on the alignment's points: shared words and pairs, and one."""
        return 1 + int(np.isin(self.items[item][1], passage).sum()
                       + np.isin(self.pairs[item], _pairs(passage)).sum())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its share of a perfect score, and the passage's range."""
    columns = np.arange(len(passage) + 1)
    row, begin = np.zeros(len(passage) + 1, np.int64), columns.copy()
    best = (0, 0, 0)
    for word in item:
        step = np.where(passage == word, MATCH, MISMATCH)
        down, across = row[:-1] + step, row[1:] + GAP
        new, origin = np.zeros_like(row), columns.copy()
        new[1:] = np.maximum(np.maximum(down, across), 0)
        origin[1:] = np.where(new[1:] == 0, columns[1:], np.where(
            down >= across, begin[:-1], begin[1:]))
        # A gap in the item: the best cell to the left, less one GAP for each step.
        lifted = new - GAP * columns
        reach = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == reach, columns, 0))
        row, begin = reach + GAP * columns, origin[source]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), int(begin[end]), end)
    return best[0] / (MATCH * max(1, len(item))), best[1], best[2]


def benchmark_blocks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text"):
    """The benchmark in blocks of bounded size, seeds chosen by counts over all of ``docs``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(
        "item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        table = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        found = list(zip(table["item_id"].to_pylist(),
                         hashed_texts(_spread(table["text"].combine_chunks()))))
        part = Benchmark([(i, w) for i, w in found if len(w)])
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def count(batches, shared=shared):
            counts = np.zeros(len(shared.value.keys), np.int64)
            for batch in batches:
                for _, words, _ in hashed_runs(_spread(batch.column(0))):
                    counts += np.bincount(shared.value.hits(words)[1], minlength=len(counts))
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["key", "n"])

        totals = (map_arrow(docs.select(F.col(text_col).alias("text")), count, "key long, n long")
                  .groupBy("key").agg(F.sum("n").alias("n")).collect())    # one row per seed
        counts = np.zeros(len(part.keys), np.int64)
        for row in totals:
            counts[row.key] = row.n
        part.drop_frequent(counts)
        yield part


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word) of every benchmark item in a document.

    A row needs a score of LEAST_SCORE, or a perfect one for items of up to EXACT_WORDS words;
    the range counts words of the text. In scripts without spaces each character is a word.
    Null and empty texts hold nothing, and repeated rows give repeated results.
    """
    result = None
    for part in benchmark_blocks(docs, benchmark, text_col):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def search(batches, shared=shared):
            for batch in batches:
                rows = [(doc, *hit) for doc, words in zip(batch.column(0).to_pylist(),
                                                          hashed_texts(_spread(batch.column(1))))
                        for hit in shared.value.found_in(words)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (
                            pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                        ["doc_id", "item_id", "score", "first_word", "end_word"])

        found = map_arrow(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                      F.col(text_col).alias("text")), search,
                          "doc_id long, item_id long, score double, first_word long, end_word long")
        result = found if result is None else result.unionAll(found)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their own columns."""
    at = docs.columns.index(text_col)
    rows = docs
    for part in benchmark_blocks(docs, benchmark, text_col):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def clean(batches, shared=shared):
            for batch in batches:
                texts = _spread(batch.column(at))
                yield batch.filter(pa.array([not shared.value.found_in(w)
                                             for w in hashed_texts(texts)], pa.bool_()))

        rows = map_arrow(rows, clean, docs.schema)
    return rows
