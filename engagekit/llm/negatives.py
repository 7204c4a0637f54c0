"""Hard negatives for embeddings: rows of another label that score almost like a positive.

Vectors become whole numbers, and scores are exact inner products by the method of the Four
Russians. For an anchor, the sums of all subsets of each eight components are computed once.
A candidate's components are kept as bit planes, so that one byte holds the same bit of eight
components and names the subset to look up; planes are added with shifts. Anchors and rows meet
in blocks of bounded size, and every block hands on only its best few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.storage import map_arrow, stored
from engagekit.operators.ordering import top_rows

#: Rows, and anchors, that one task compares.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 4096
#: Anchors whose subset sums are held at once.
TABLE_ANCHORS = 128
SCALE = 256
#: Scaled components of this size or more would overflow a score; such rows take no part.
TOO_LARGE = 2.0 ** 20


def subset_sums(vectors: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """(group, subset, anchor): sums of the components that each byte selects among eight."""
    groups = vectors.T.reshape(-1, 8, len(vectors)).astype(kind)
    table = np.zeros((len(groups), 256, len(vectors)), kind)
    for bit in range(8):
        table[:, 1 << bit:2 << bit] = table[:, :1 << bit] + groups[:, bit, None]
    return table


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """(row, plane, group): one bit of eight components to a byte, two's complement."""
    return np.stack([np.packbits((vectors >> p & 1).astype(np.uint8), axis=1, bitorder="little")
                     for p in range(planes)], axis=1)


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor) by lookups and shifts; the highest plane counts negative."""
    planes = planes.transpose(1, 2, 0).astype(np.intp)
    total = np.zeros((planes.shape[2], table.shape[2]), table.dtype)
    found = np.empty_like(total)
    for at in range(len(planes) - 1, -1, -1):
        total += total
        for group, subsets in zip(table, planes[at]):
            np.take(group, subsets, axis=0, out=found, mode="clip")
            if at == len(planes) - 1:
                total -= found
            else:
                total += found
    return total


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components at the end are 0."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class _Block:
    """The rows of one block in order of their ids, and the scores of some anchors with them."""

    def __init__(self, rows: pa.Table, shape: tuple[int, int, int]):
        rows = rows.sort_by("id")
        self.planes_count, groups, self.width = shape
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        packed = b"".join(rows["planes"].to_pylist())
        self.planes = np.frombuffer(packed, np.uint8).reshape(len(rows), self.planes_count, groups)
        # Sums of products, and five times them, must fit the type.
        small = 8 * self.width * 4.0 ** (self.planes_count - 1) < 2**31
        self.kind = np.int32 if small else np.int64

    def scored(self, vectors: np.ndarray, rows=slice(None)):
        for start in range(0, len(vectors), TABLE_ANCHORS):
            some = slice(start, start + TABLE_ANCHORS)
            yield some, scores(subset_sums(vectors[some], self.kind), self.planes[rows])


def _best_positives(block: _Block, anchors: pa.Table, keep: int) -> dict:
    """The first rows of each anchor's own label within the block."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = _matrix(pa.concat_arrays(anchors["vector"].chunks), block.width)
    out = [(np.empty(0, np.int64),) * 3]
    for label in np.intersect1d(labels, block.labels):
        rows, mine = np.flatnonzero(block.labels == label), np.flatnonzero(labels == label)
        n = len(rows)
        for some, score in block.scored(vectors[mine], rows):
            # One number orders by score, then by the lesser id; the anchor itself comes last.
            order = score.astype(np.int64) * n + np.arange(n - 1, -1, -1)[:, None]
            own = block.ids[rows][:, None] == ids[mine[some]]
            order[own] = np.iinfo(np.int64).min
            best = np.partition(order, max(0, n - keep), axis=0)[max(0, n - keep):]
            _, anchor = np.nonzero(best != np.iinfo(np.int64).min)
            best = best[best != np.iinfo(np.int64).min]
            out.append((ids[mine[some]][anchor], block.ids[rows[n - 1 - best % n]], best // n))
    return dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*out))))


def _best_negatives(block: _Block, anchors: pa.Table, keep: int) -> dict:
    """For each anchor and positive, the first rows of other labels in the range of scores."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = _matrix(pa.concat_arrays(anchors["vector"].chunks), block.width)
    positive, best = anchors["positives"].to_pylist(), anchors["positive_scores"].to_pylist()
    out = [(np.empty(0, np.int64),) * 5]
    for some, score in block.scored(vectors):
        for place in range(max(map(len, best[some]))):
            # No score lies between 0.8 times a negative number and that number.
            most = np.array([p[place] if place < len(p) else -1 for p in best[some]], np.int64)
            row, anchor = np.nonzero((score <= most) & (5 * score >= 4 * most)
                                     & (block.labels[:, None] != labels[some]))
            found = score[row, anchor].astype(np.int64)
            order = np.lexsort((row, -found, anchor))
            row, anchor, found = row[order], anchor[order], found[order]
            first = np.searchsorted(anchor, anchor)
            top = np.arange(len(anchor)) - first < keep
            row, anchor, found = row[top], anchor[top], found[top]
            mine = np.array([p[place] if place < len(p) else -1 for p in positive[some]], np.int64)
            out.append((ids[some][anchor], mine[anchor], most[anchor], block.ids[row], found))
    return dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"),
                    map(np.concatenate, zip(*out))))


def _compared(rows: DataFrame, anchors: DataFrame, blocks: int, shards: int, shape, best, keep: int,
              names: list[str]) -> DataFrame:
    """What ``best`` finds for every block of anchors in every block of rows."""
    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        return pa.table(best(_Block(left, shape), right, keep))

    def dealt(df: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
        df = df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        # Few bytes but much work: a fixed number of tasks is not merged into one.
        return df.repartition(min(2 * blocks * shards, 20_000), "block", "shard").groupBy("block", "shard")

    return dealt(rows, "block", blocks, "shard", shards).cogroup(
        dealt(anchors, "shard", shards, "block", blocks)).applyInArrow(
        meet, ", ".join(f"{name} long" for name in names))


def mine_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", positives: int = 5,
                   negatives: int = 5) -> DataFrame:
    """Hard negatives of each anchor and positive.

    Components become floor(256 * x); a score is the inner product of two such vectors. Rows are
    ordered by score, the highest first, then by id. An anchor's positives are its first rows of
    the same label, itself left out; the negatives of a positive are the first rows of other
    labels with a score from 80 to 100 % of the positive's. Returns (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score).

    Rows take no part if id, label, vector or a component is null, or a component is not finite
    or 4,096 or more. Shorter vectors count as ending in zeros. Of rows with one id the greatest
    by label and vector counts. Without anchors or positives the result is empty.
    """
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double") * SCALE) < TOO_LARGE))
    rows = (vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
            .filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(usable, F.lit(False)))
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.max(F.struct(F.col(label_col).cast("long").alias("label"), scaled.alias("vector"),
                                F.col("_anchor").alias("anchor"))).alias("r")).select("id", "r.*"))
    rows = stored(rows, "vectors")
    count, anchor_count, width, largest = rows.agg(
        F.count("*"), F.count_if("anchor"), F.max(F.size("vector")),
        F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()
    width, planes = -(-(width or 1) // 8) * 8, int(largest or 0).bit_length() + 1
    blocks, shards = count // BLOCK_ROWS + 1, anchor_count // BLOCK_ANCHORS + 1
    shape = planes, width // 8, width

    def pack(batches):
        for batch in batches:
            packed = bit_planes(_matrix(batch.column(2), width), planes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([x.tobytes() for x in packed], pa.binary())],
                ["id", "label", "planes"])

    packed = map_arrow(rows.select("id", "label", "vector"), pack, "id long, label long, planes binary")
    anchors = rows.filter("anchor").select("id", "label", "vector")
    found = _compared(packed, anchors, blocks, shards, shape, _best_positives, positives,
                      ["anchor_id", "positive_id", "positive_score"])
    first = stored(top_rows(found, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives)
                   .groupBy(F.col("anchor_id").alias("id"))
                   .agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
                   .select("id", F.col("p.positive_id").alias("positives"),
                           F.col("p.positive_score").alias("positive_scores")), "positives")
    found = _compared(packed, anchors.join(first, "id"), blocks, shards, shape, _best_negatives, negatives,
                      ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    ranked = top_rows(found, ["anchor_id", "positive_id"],
                      [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id",
                         "positive_score", "negative_score")
