"""Tokenised corpora as compact files: Huffman-coded ids in ascending document order.

A corpus is a folder with two Parquet tables. ``codes`` has the code length of each id.
``blocks`` has one row per block of neighbouring documents: their ids and token counts,
the coded bits, and bit offsets at which a reader can start. A block needs nothing but
the code table, so any task can decode any block.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm import huffman
from engagekit.llm.storage import map_arrow, stored
from engagekit.llm.tokens import encoded, tokenizer_definition, vocabulary_size

BLOCK_BYTES = 1 << 20
CODES = "id int, bits int, n long"
BLOCKS = ("part int, block int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "marks array<long>, payload binary")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every text, append ``end_id`` to each, and write the corpus to ``path``.

    Null texts are empty: their end id alone. Repeated ids stay apart, ordered by the
    bytes of their tokens. Ids are staged once so that the global counts precede the coding.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_definition(tokenizer))
    size = max(vocabulary_size(definition.value), end_id + 1)
    kind = np.uint16 if size <= 1 << 16 else np.uint32

    def tokenise(batches):
        for batch in batches:
            out = [np.append(ids, end_id).astype(kind).tobytes()
                   for ids in encoded(definition.value, batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())],
                                             ["doc_id", "ids"])

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_py(), kind), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])],
                                         ["id", "n"])

    staged = stored(map_arrow(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                          F.col(text_col).alias("text")),
                              tokenise, "doc_id long, ids binary"), "token-ids")
    counts = np.zeros(size, np.int64)
    for row in (map_arrow(staged.select("ids"), count, "id int, n long")
                .groupBy("id").agg(F.sum("n").alias("n")).collect()):   # one row per token id
        counts[row.id] = row.n
    bits = huffman.code_lengths(counts)
    used = np.flatnonzero(bits)
    spark.createDataFrame(list(zip(used.tolist(), bits[used].tolist(), counts[used].tolist())),
                          CODES).coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast(bits)

    def code_blocks(batches):
        from pyspark import TaskContext

        lengths, table = shared.value, huffman.codes(shared.value)
        part, block, rows, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(data.as_buffer(), kind)
                payload, marks = huffman.encode(ids, lengths, table)
                rows.append((doc_id, len(ids), marks, payload))
                size += len(payload)
                if size >= BLOCK_BYTES:
                    yield _block(part, block, rows)
                    block, rows, size = block + 1, [], 0
        if rows:
            yield _block(part, block, rows)

    ordered = staged.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    map_arrow(ordered, code_blocks, BLOCKS).write.option("compression", "none").parquet(
        f"{path}/blocks")


def _block(part: int, block: int, rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, counts, marks, payloads = zip(*rows)
    starts = np.cumsum([0, *map(len, payloads)])[:-1] * 8
    offsets = np.concatenate([np.asarray(m, np.int64) + s for m, s in zip(marks, starts)])
    values = [part, block, sum(counts), doc_ids, counts, offsets, b"".join(payloads)]
    kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                      ["part", "block", "n_tokens", "doc_ids", "doc_tokens",
                                       "marks", "payload"])


def read_tokens(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document of a written corpus.

    ``start`` counts the ids of all documents before. With ``digest_only`` the ids
    themselves stay out of the result.
    """
    known = spark.read.schema(CODES).parquet(f"{path}/codes").collect()
    bits = np.zeros(1 + max((row.id for row in known), default=0), np.uint8)
    for row in known:
        bits[row.id] = row.bits
    shared = spark.sparkContext.broadcast(bits)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per written file, then per block: the sums before each give its start.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = Window.partitionBy("part").orderBy("block")
    starts = blocks.select("part", "block", (F.sum("n_tokens").over(within) - F.col("n_tokens"))
                           .alias("inside")).join(parts, "part").select(
        "part", "block", (F.col("inside") + F.col("before")).alias("start"))

    def decode(batches):
        table = huffman.decoder(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.asarray(row["doc_tokens"], np.int64)
                runs = -(-counts // huffman.MARK_EVERY)
                sizes = np.full(int(runs.sum()), huffman.MARK_EVERY, np.int64)
                sizes[np.cumsum(runs) - 1] = counts - (runs - 1) * huffman.MARK_EVERY
                ids = huffman.decode(row["payload"], np.asarray(row["marks"]), sizes, table)
                ends = np.cumsum(counts)
                docs = np.split(ids.astype("<u4"), ends[:-1])
                columns = [pa.array(row["doc_ids"], pa.int64()),
                           pa.array(row["start"] + ends - counts), pa.array(counts),
                           pa.array([crc32(d.tobytes()) for d in docs], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if not digest_only:
                    columns.append(pa.array([d.astype(np.int32) for d in docs],
                                            pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_arrow(blocks.drop("n_tokens").join(starts, ["part", "block"]), decode,
                     schema if digest_only else schema + ", ids array<int>")
