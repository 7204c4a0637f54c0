"""Grouping similar sets of shingles without comparing all pairs of them.

Every set is posted under some keys, chosen so that two similar sets share one; the sets
under one key form a cell. Every cell is first compared with one of its sets, which joins
groups of copies along a star. After that only sets of different groups are compared, so a
group of copies never becomes all its pairs. A :class:`Comparison` says how sets are compared
by their sketches; what is left is bounded by parities and verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.components import components
from engagekit.llm.storage import map_arrow, stored
from engagekit.llm.texthash import hashed_texts, mixed, ngrams

SHINGLE_WORDS = 5
#: Different sets that the cells of one group of copies are first compared with; a power of two.
PIVOTS = 8
#: Cells up to this size are compared pair by pair, larger ones by ``Comparison.within``.
SMALL_CELL = 32
#: Cells by which a set knows partners it has met. Fewer repeat some pairs; none is lost.
FIRST_CELLS = 32
#: Sets compared at once; a larger cell is compared in blocks.
BLOCK_SETS = 8192


@dataclass(frozen=True)
class Comparison:
    """When two sets link, and what their sketches tell about it beforehand.

    Sets link when ``100 * shared >= percent * union``. ``pairwise(a, b, n_a, n_b)`` tells for
    lists of sketches and arrays of sizes which pairs may link; ``within(sketches, sizes, roots)``
    gives the index pairs of one cell that may link and have different roots.
    """
    percent: int
    pairwise: Callable[[list[bytes], list[bytes], np.ndarray, np.ndarray], np.ndarray]
    within: Callable[[list[bytes], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

    def near_sizes(self, a: str, b: str):
        return 100 * F.least(a, b) >= self.percent * F.greatest(a, b)

    def few_differ(self, differ, sizes):
        """Whether sets of these summed sizes may differ in that many members."""
        return (100 + self.percent) * differ <= (100 - self.percent) * sizes


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(ngrams(words, SHINGLE_WORDS))


def set_id(members: np.ndarray) -> int | None:
    """A hash of a sorted set; None if it is empty."""
    if not len(members):
        return None
    place = np.arange(1, len(members) + 1, dtype=np.uint64)
    total = mixed(members + place * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64)
    return int(mixed(np.array([total]))[0].astype(np.int64))


def parity(members: np.ndarray) -> bytes:
    """Which of two to four times as many groups as members hold an odd number of them."""
    bits = max(3, (2 * len(members)).bit_length())
    groups = (members >> np.uint64(64 - bits)).astype(np.int64)
    return np.packbits(np.bincount(groups, minlength=1 << bits).astype(np.uint8) & 1).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """In how many groups one set has an odd number of members and the other an even one.

    Each such group has a member that only one set has.
    """
    a, b = (np.unpackbits(np.frombuffer(x, np.uint8)) for x in sorted((a, b), key=len))
    return int((a ^ np.bitwise_xor.reduce(b.reshape(len(a), -1), axis=1)).sum())


def least_differences(parities: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """:func:`least_difference` of many index pairs (a, b)."""
    lengths = np.array([len(p) for p in parities])
    least, out = np.minimum(lengths[a], lengths[b]), np.zeros(len(a), np.int64)
    for length in np.unique(least):
        at = np.flatnonzero(least == length)
        rows = np.unique(np.concatenate([a[at], b[at]]))
        # Vectors twice as long are folded by pairs of neighbouring groups.
        bits = [np.unpackbits(np.frombuffer(parities[i], np.uint8)).reshape(8 * length, -1) for i in rows]
        table = np.packbits(np.stack([np.bitwise_xor.reduce(x, axis=1) for x in bits]), axis=1)
        for part in np.array_split(at, len(at) * int(length) // (1 << 24) + 1):
            out[part] = np.bitwise_count(table[np.searchsorted(rows, a[part])]
                                         ^ table[np.searchsorted(rows, b[part])]).sum(1, dtype=np.int64)
    return out


def meet_first(earlier: pa.ListArray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which index pairs (a, b) have no cell in common among the ``earlier`` ones of each set."""
    keys = earlier.flatten().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(earlier)), np.diff(earlier.offsets.to_numpy()))
    _, cell = np.unique(keys, return_inverse=True)
    apart = np.ones(len(a), bool)
    for start in range(0, int(cell.max(initial=-1)) + 1, 1024):
        here = (cell >= start) & (cell < start + 1024)
        table = np.zeros((len(earlier), 1024), bool)
        table[owner[here], cell[here] - start] = True
        table = np.packbits(table, axis=1)
        left = np.flatnonzero(apart)
        for part in np.array_split(left, len(left) // (1 << 17) + 1):
            apart[part] = ~(table[a[part]] & table[b[part]]).any(1)
    return apart


def _shared_keys(sets: DataFrame) -> DataFrame:
    """(set_id, n_a, key, b) for the keys that several sets have; b is one of these sets."""
    postings = sets.select("set_id", F.col("n_shingles").alias("n_a"), F.explode("keys").alias("key"))
    # The least set with some leading bits flipped: one of PIVOTS sets for the cells of a group
    # of copies, so that each copy is compared with several others, not always the same one.
    flip = F.shiftleft(F.pmod(F.shiftright("key", 8), F.lit(PIVOTS)), 64 - PIVOTS.bit_length() + 1)
    ends = postings.groupBy("key").agg(F.min(F.col("set_id").bitwiseXOR(flip)).alias("b"),
                                       F.max(F.col("set_id").bitwiseXOR(flip)).alias("last"))
    pivots = stored(ends.filter("b != last").select("key", F.col("b").bitwiseXOR(flip).alias("b")),
                    "pivots")
    return postings.join(pivots, "key").distinct()


def _with_sketches(pairs: DataFrame, points: DataFrame, how: Comparison) -> DataFrame:
    """Attach both sketches to pairs (a, n_a, b); sizes too far apart go first."""
    near = (pairs.join(points.select("set_id", "n_shingles", "sketch").toDF("b", "n_b", "sketch_b"), "b")
            .filter(how.near_sizes("n_a", "n_b")))
    return near.join(points.select("set_id", "sketch").toDF("a", "sketch_a"), "a")


def _bounded(pairs: DataFrame, points: DataFrame, how: Comparison) -> DataFrame:
    """Pairs (a, b) that may link by their sketches."""
    def bound(batches):
        for batch in batches:
            a, b = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b"))
            keep = how.pairwise(a, b, *(batch.column(c).to_numpy() for c in ("n_a", "n_b")))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_arrow(_with_sketches(pairs, points, how), bound, "a long, b long")


def _close(pairs: DataFrame, points: DataFrame, how: Comparison) -> DataFrame:
    """Distinct pairs (a, b) whose sets differ little enough by their parities."""
    def side(x):
        return points.select(F.col("set_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                             F.col("parity").alias(f"parity_{x}"))

    def differ(batches):
        for batch in batches:
            keep = [how.few_differ(least_difference(a, b), n_a + n_b) for a, b, n_a, n_b in zip(
                *(batch.column(c).to_pylist() for c in ("parity_a", "parity_b", "n_a", "n_b")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_arrow(stored(pairs.distinct(), "candidates").join(side("a"), "a").join(side("b"), "b"),
                     differ, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, owners: DataFrame, how: Comparison) -> DataFrame:
    """The pairs whose shingle sets really reach the similarity."""
    pairs = stored(pairs, "close-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
                    .join(owners, "set_id").select(F.col("owner").alias("doc_id")), "owners")

    def collect(batches):
        for batch in batches:
            sets = [shingles(w) for w in hashed_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_id, sets), pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set_id", "members"])

    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    sets = stored(map_arrow(texts, collect, "set_id long, members array<long>"), "shingle-sets")

    def side(x):
        return sets.select(F.col("set_id").alias(x), F.col("members").alias(f"members_{x}"))
    shared = F.size(F.array_intersect("members_a", "members_b"))
    union = F.size("members_a") + F.size("members_b") - shared
    return stored(pairs.join(side("a"), "a").join(side("b"), "b")
                  .filter(100 * shared >= how.percent * union).select("a", "b"), "links")


def _large_cell_pairs(cells: DataFrame, points: DataFrame, how: Comparison) -> DataFrame:
    """Pairs of different groups within large cells (key, size, set_id, root, earlier)."""
    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    tasks = (cells.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .join(points, "set_id")
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "own", "set_id", "root", "earlier", "n_shingles", "sketch", "parity"))

    def search(table: pa.Table) -> pa.Table:
        sizes, ids = table["n_shingles"].to_numpy(), table["set_id"].to_numpy()
        a, b = how.within(table["sketch"].to_pylist(), sizes, table["root"].to_numpy())
        if table["i"][0] != table["j"][0]:
            own = table["own"].to_numpy()
            a, b = a[own[a] != own[b]], b[own[a] != own[b]]
        first = meet_first(pa.concat_arrays(table["earlier"].chunks), a, b)
        a, b = a[first], b[first]
        close = how.few_differ(least_differences(table["parity"].to_pylist(), a, b), sizes[a] + sizes[b])
        return pa.table({"a": ids[a[close]], "b": ids[b[close]]})

    return tasks.groupBy("key", "i", "j").applyInArrow(search, "a long, b long")


def linked_groups(docs: DataFrame, rows: DataFrame, how: Comparison) -> DataFrame:
    """(doc_id, n_shingles, component_id): the least doc_id that links reach from each document.

    ``docs`` has doc_id and text; ``rows`` (stored) has doc_id, n_shingles, set_id (null without
    words), sketch, parity and keys. Of rows with equal sets only some need to have keys.
    """
    sets = rows.filter("set_id IS NOT NULL")
    owners = sets.groupBy("set_id").agg(F.min("doc_id").alias("owner"))
    points = stored(sets.select("set_id", "n_shingles", "sketch", "parity").dropDuplicates(["set_id"]),
                    "points")
    shared = stored(_shared_keys(sets), "shared-keys")

    stars = shared.filter("set_id != b").select(F.col("set_id").alias("a"), "n_a", "b").distinct()
    links = _verified(_close(_bounded(stars, points, how), points, how), docs, owners, how)

    roots = components(links).withColumnRenamed("node", "set_id")
    cells = (shared.select("key", "set_id", "n_a").join(roots, "set_id", "left")
             .withColumn("root", F.coalesce("root", "set_id")))
    # A passage gives many cells of the same sets; one of them is enough.
    mixed_cells = (cells.groupBy("key").agg(F.count("*").alias("size"), F.min("root").alias("low"),
                                            F.max("root").alias("high"), F.bit_xor("set_id").alias("sets"))
                   .filter("low != high").groupBy("size", "low", "high", "sets")
                   .agg(F.min("key").alias("key")).select("key", "size"))
    # Similar sets meet in many cells, and the first of these gives the pair. A set remembers
    # its FIRST_CELLS least cells; sets that share one of them are not paired in later cells.
    by_key = Window.partitionBy("set_id").orderBy("key")
    first = F.when(F.col("place") <= FIRST_CELLS, F.col("key"))
    cells = stored(cells.join(mixed_cells, "key").withColumn("place", F.row_number().over(by_key))
                   .withColumn("earlier", F.collect_list(first).over(
                       by_key.rowsBetween(Window.unboundedPreceding, -1))).drop("place"), "cells")
    small = cells.filter(F.col("size") <= SMALL_CELL)
    other = small.select("key", F.col("set_id").alias("b"), F.col("root").alias("root_b"),
                         F.col("n_a").alias("n_b"), F.col("earlier").alias("earlier_b"))
    near = (small.withColumnRenamed("set_id", "a").join(other, "key")
            .filter((F.col("a") < F.col("b")) & (F.col("root") != F.col("root_b"))
                    & how.near_sizes("n_a", "n_b") & ~F.arrays_overlap("earlier", "earlier_b"))
            .select("a", "n_a", "b").distinct())
    rest = _bounded(near, points, how).unionAll(
        _large_cell_pairs(cells.filter(F.col("size") > SMALL_CELL).drop("n_a"), points, how))
    more = _verified(_close(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
                            points, how), docs, owners, how)

    roots = components(links.unionAll(more))
    grouped = (rows.select("doc_id", "n_shingles", "set_id")
               .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    least = grouped.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
