"""Near duplicates by MinHash: documents whose 5-word shingles have a Jaccard index of 0.85.

A signature holds, for each of COORDINATES hash functions, the least hash of a document's
shingles; two documents agree in a coordinate with a probability equal to their Jaccard index.
Documents are posted under coordinate-value pairs. A pair must collide in at least MATCHES
coordinates, so two documents that do also share one of the rarest COORDINATES - MATCHES + 1
postings of each: only this prefix is posted. Collisions are then counted over the signatures,
skipping pairs as soon as the coordinates left cannot make up what they lack. Links are
confirmed on the whole sets of shingles.

A pair exactly at the similarity misses MATCHES collisions with a probability of 2 in a million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.cells import Comparison, linked_groups, parity, set_id, shingles
from engagekit.llm.rarity import count_table, rarest
from engagekit.llm.storage import map_arrow, stored
from engagekit.llm.texthash import hashed_texts, mixed

COORDINATES = 64
MATCHES = 40
#: Coordinates counted for all pairs of a cell before the others are counted for what is left.
FIRST_COORDINATES = 32
#: Sets whose collisions with a cell are counted at once.
COUNTED_SETS = 256

_FACTORS = np.random.default_rng(20250102).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(members: np.ndarray) -> np.ndarray:
    """The least hash of a set under each hash function, in 32 bits; an empty set has zeros."""
    if not len(members):
        return np.zeros(COORDINATES, np.uint32)
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for start in range(0, len(members), 4096):
        least = np.minimum(least, (members[start:start + 4096] * _FACTORS[:, None]).min(1))
    return (mixed(least) >> np.uint64(32)).astype(np.uint32)


def _signed(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint32).reshape(-1, COORDINATES)


def postings(signed: np.ndarray) -> np.ndarray:
    """One 64-bit item for each coordinate-value pair of a signature."""
    return mixed((np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)) | signed)


def _collide(a: list[bytes], b: list[bytes], n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    return (_signed(a) == _signed(b)).sum(1) >= MATCHES


def colliding_pairs(sketches: list[bytes], sizes: np.ndarray, roots: np.ndarray):
    """Index pairs of different roots with at least MATCHES collisions.

    After the first coordinates a pair is skipped unless the others could still complete it.
    """
    table = _signed(sketches)
    columns = np.ascontiguousarray(table.T)
    least = MATCHES - (COORDINATES - FIRST_COORDINATES)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0, len(table), COUNTED_SETS):
        some = slice(start, start + COUNTED_SETS)
        hits = np.zeros((len(table[some]), len(table) - start), np.uint8)
        for column in columns[:FIRST_COORDINATES]:
            hits += column[some, None] == column[None, start:]
        a, b = np.nonzero(hits >= least)
        so_far = hits[a, b]
        a, b = a + start, b + start
        apart = (a < b) & (roots[a] != roots[b])
        a, b, so_far = a[apart], b[apart], so_far[apart]
        for part in np.array_split(np.arange(len(a)), len(a) // (1 << 17) + 1):
            rest = (table[a[part], FIRST_COORDINATES:] == table[b[part], FIRST_COORDINATES:]).sum(1)
            full = part[so_far[part] + rest >= MATCHES]
            found.append((a[full], b[full]))
    return tuple(np.concatenate(x) for x in zip(*found))


COMPARISON = Comparison(85, _collide, colliding_pairs)


def _signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch, parity) of each document."""
    def sign(batches):
        for batch in batches:
            rows = [(len(s), set_id(s), signature(s).tobytes(), parity(s))
                    for s in map(shingles, hashed_texts(batch.column(1)))]
            sizes, names, sketches, parities = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(sketches, pa.binary()), pa.array(parities, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "sketch", "parity"])

    return stored(map_arrow(docs, sign, "doc_id long, n_shingles long, set_id long, "
                                        "sketch binary, parity binary"), "minhashes")


def _posted(signed: DataFrame) -> DataFrame:
    """Add ``keys``: the rarest postings of each set, once a task for equal sets."""
    def distinct_sets(batch):
        names, first = np.unique(batch.column(0).to_numpy(), return_index=True)
        if len(names):
            yield postings(_signed(batch.column(1).take(pa.array(first)).to_pylist())).ravel()

    counts = count_table(signed.filter("set_id IS NOT NULL").select("set_id", "sketch"), distinct_sets)
    shared = signed.sparkSession.sparkContext.broadcast(counts)

    def post(batches):
        seen = {None}
        for batch in batches:
            keys = []
            items = postings(_signed(batch.column("sketch").to_pylist()))
            for name, mine in zip(batch.column("set_id").to_pylist(), items):
                take = 0 if name in seen else COORDINATES - MATCHES + 1
                seen.add(name)
                keys.append(rarest(mine, shared.value, take).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "keys"])

    return stored(map_arrow(signed, post, "doc_id long, n_shingles long, set_id long, sketch binary, "
                                          "parity binary, keys array<long>"), "postings")


def minhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer than five
    words is one shingle; null and empty texts have none and link with nothing. The component
    is the least doc_id that links reach, and that document is kept. Repeated rows share their
    result; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = linked_groups(docs, _posted(_signatures(docs)), COMPARISON)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
