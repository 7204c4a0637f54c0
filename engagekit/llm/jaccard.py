"""Near duplicates: documents whose sets of 5-word shingles have a Jaccard index of 0.75.

Two such sets share one of the rarest quarter of their shingles, so documents meet in the
cells of those shingles only. Cells compare count vectors: the summed minima of the counts
per hash group bound the overlap, and an R-tree over the vectors serves large cells. The
module ``cells`` does the rest: groups of copies along a star, parities, and verification.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.cells import Comparison, linked_groups, parity, set_id, shingles
from engagekit.llm.counttree import CountTree, may_link
from engagekit.llm.rarity import count_table, rarest
from engagekit.llm.storage import map_arrow, stored
from engagekit.llm.texthash import hashed_texts

#: Groups of a small set's count vector; larger sets have more, about four members to each.
LEAST_GROUPS = 128


def _group_counts(members: np.ndarray) -> np.ndarray:
    """How many members fall into each hash group; a byte holds the few that share one."""
    bits = max(LEAST_GROUPS.bit_length() - 1, (len(members) // 4).bit_length())
    groups = (members >> np.uint64(64 - bits)).astype(np.int64)
    return np.bincount(groups, minlength=1 << bits).astype(np.uint8)


def _fold(counts: bytes, groups: int) -> np.ndarray:
    """The same counts over fewer groups."""
    counts = np.frombuffer(counts, np.uint8)
    return counts if len(counts) == groups else counts.reshape(groups, -1).sum(1, dtype=np.uint32)


def _pair_may_link(a: list[bytes], b: list[bytes], n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    keep = np.zeros(len(a), bool)
    for i, (x, y) in enumerate(zip(a, b)):
        groups = min(len(x), len(y))
        keep[i] = may_link(_fold(x, groups)[None], _fold(y, groups)[None], n_a[i], n_b[i])[0]
    return keep


def _cell_pairs(counts: list[bytes], sizes: np.ndarray, roots: np.ndarray):
    points = np.stack([_fold(c, LEAST_GROUPS).astype(np.uint32) for c in counts])
    return CountTree(points, sizes).pairs(roots)


COMPARISON = Comparison(75, _pair_may_link, _cell_pairs)


def _signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch, parity, keys); a text without words has no set_id."""
    def distinct_sets(batch):
        seen = set()
        for members in map(shingles, hashed_texts(batch.column(0))):
            if (name := set_id(members)) not in seen:
                seen.add(name)
                yield members

    shared = docs.sparkSession.sparkContext.broadcast(count_table(docs.select("text"), distinct_sets))

    def sign(batches):
        seen = set()
        for batch in batches:
            rows = []
            for members in map(shingles, hashed_texts(batch.column(1))):
                name = set_id(members)
                # A similar set shares a member of this quarter; copies are posted once a task.
                take = 0 if name is None or name in seen else len(members) - -(-3 * len(members) // 4) + 1
                seen.add(name)
                rows.append((len(members), name, _group_counts(members).tobytes(), parity(members),
                             rarest(members, shared.value, take).view(np.int64)))
            sizes, names, counts, parities, keys = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(counts, pa.binary()), pa.array(parities, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "sketch", "parity", "keys"])

    return stored(map_arrow(docs, sign, "doc_id long, n_shingles long, set_id long, "
                                        "sketch binary, parity binary, keys array<long>"), "signatures")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer than five
    words is one shingle; null and empty texts have none and link with nothing. The
    component is the least doc_id that links reach. Repeated rows share their component; an
    empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return linked_groups(docs, _signatures(docs), COMPARISON)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the least doc_id of each group of near duplicates, columns unchanged."""
    found = near_duplicates(docs, id_col, text_col)
    dropped = stored(found.filter("doc_id != component_id").select(F.col("doc_id").alias("_dropped"))
                     .distinct(), "dropped")
    return docs.join(dropped, docs[id_col].cast("long") == dropped["_dropped"], "left_anti")
