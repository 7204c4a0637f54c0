"""How often hashed items occur in a corpus, in one count table of fixed size.

The table has COUNTERS counters whatever the corpus holds; an item's counter holds all items
that share its leading bits. Frequent items stand out from what others add, which is enough to
rank the items of a set from rare to frequent, the same way in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.storage import map_arrow

COUNTER_BITS = 22
COUNTERS = 1 << COUNTER_BITS
PARTS = 32


def _counter(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def count_table(df: DataFrame, items: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Occurrences per counter of the 64-bit hashes that ``items`` gives for each batch."""
    def count(batches):
        codec = pa.Codec("zstd", compression_level=1)
        seen = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for some in items(batch):
                at, n = np.unique(_counter(some), return_counts=True)
                seen[at] += n.astype(np.uint32)
        if seen.any():
            rows = [codec.compress(x.tobytes(), asbytes=True) for x in np.split(seen, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS)), pa.array(rows)], ["part", "counts"])

    def total(table: pa.Table) -> pa.Table:
        codec, out = pa.Codec("zstd"), np.zeros(COUNTERS // PARTS, np.uint64)
        for counts in table["counts"].to_pylist():
            out += np.frombuffer(codec.decompress(counts, 4 * len(out), asbytes=True), np.uint32)
        out = np.minimum(out, np.uint64(2**32 - 1)).astype(np.uint32)
        return pa.table({"part": table["part"][:1], "counts": pa.array([out.tobytes()], pa.binary())})

    parts = (map_arrow(df, count, "part long, counts binary").groupBy("part")
             .applyInArrow(total, "part long, counts binary").orderBy(F.col("part")).toArrow())
    counts = parts["counts"].to_pylist() or [bytes(4 * COUNTERS)]
    return np.frombuffer(b"".join(counts), np.uint32)


def rarest(items: np.ndarray, counts: np.ndarray, take: int) -> np.ndarray:
    """The ``take`` rarest items; ties go by the item itself."""
    return items[np.lexsort((items, counts[_counter(items)]))[:take]]
