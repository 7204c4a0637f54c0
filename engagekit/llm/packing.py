"""Packing documents into training sequences by the sum-of-squares rule.

A document goes where the squared numbers of open sequences per free length sum to the
least afterwards, which keeps a choice of free lengths for the documents to come.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.storage import map_arrow, stored
from engagekit.llm.tokens import encoded, tokenizer_definition

CAPACITY = 4096
#: Pieces packed in one task; each such group leaves at most a few sequences part-filled.
GROUP_PIECES = 25_000


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, placed longest first; each is 1 to ``capacity``."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free = np.zeros(capacity + 1, np.int64)          # open sequences by free length
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        have, after = free[size:capacity], free[:capacity - size]
        gap = capacity
        if len(have):
            # half of the change in the sum of squares, less a half
            cost = np.where(have > 0, after - have + 0.5, np.inf)
            cost[0] -= 0.5 if have[0] else 0
            at = int(cost.argmin())
            if cost[at] <= free[capacity - size]:
                gap = size + at
        if gap == capacity:
            place, opened = opened, opened + 1
        else:
            place = open_bins[gap].pop()
            free[gap] -= 1
        bins[item], offsets[item] = place, capacity - gap
        if gap > size:
            open_bins[gap - size].append(place)
            free[gap - size] += 1
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and end id, cut at ``capacity``."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch.column(0).to_pylist(),
                                   encoded(definition.value, batch.column(1))):
                ids = ids.astype("<u4").tobytes() + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_arrow(rows, cut,
                     "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Only documents longer than a sequence are cut. A null or empty text is its end id alone.
    Repeated rows are packed once each; an empty table gives no sequences. Only lengths are
    shuffled, in groups of about GROUP_PIECES pieces chosen by a hash of the row.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64(
        "doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"),
                               ("piece", "ascending")])
        bins, offsets = sum_of_squares(table["length"].to_numpy(), capacity)
        first = table["pack_group"][0].as_py() << 32
        return (table.drop_columns("pack_group").append_column("sequence_id", pa.array(bins + first))
                .append_column("offset", pa.array(offsets)))

    return grouped.groupBy("pack_group").applyInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
               "sequence_id long, offset long")
