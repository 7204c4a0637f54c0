"""Exact duplicates by a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New documents are reduced
to one candidate per digest, merged against the index without shuffling it, and the
digests it lacks are appended, so later batches are deduplicated against all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.storage import stored

INDEX_SCHEMA = "text_sha256 STRING, keep_id BIGINT, n_points BIGINT"
#: Digests that one bucket of an index is meant for, about 100 MB.
BUCKET_ROWS = 1_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", ""), 256)


def open_index(spark: SparkSession, table: str, path: str, expected_rows: int = 0) -> None:
    """Register the digest index kept at ``path``, creating it when it is new.

    A new index gets buckets for ``expected_rows``, the texts it will hold in time, and 16 at
    least. Each bucket is merged by one task.
    """
    buckets = max(16, -(-expected_rows // BUCKET_ROWS))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({INDEX_SCHEMA}) USING parquet "
              f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Add the new texts of ``docs`` to ``index`` and say which document stays for each.

    Texts are equal when they differ only in ASCII white space. Of equal new texts the one
    with the most code points stays, then the smallest id; a text that the index already
    holds keeps its earlier document. Returns one row per input row (doc_id, keep_id,
    group_size, kept, text_sha256); group_size counts equal rows of this batch. Null texts
    are empty texts, equal to one another; rows repeated with their id share their result.
    """
    spark = docs.sparkSession
    buckets = int(next(r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {index}").collect()
                       if r.col_name == "Num Buckets"))
    text = F.col(text_col)
    rows = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                              F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_points"),
                              text_digest(text).alias("text_sha256")), "digests")
    best = (rows.groupBy("text_sha256")
            .agg(F.max(F.struct("n_points", (-F.col("doc_id")).alias("order"))).alias("best"),
                 F.count("*").alias("group_size")))
    fresh = (best.hint("merge").join(spark.table(index), "text_sha256", "left_anti")
             .select("text_sha256", (-F.col("best.order")).alias("keep_id"), "best.n_points"))
    (fresh.repartition(buckets, "text_sha256").write.format("parquet").mode("append")
     .bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(index))
    keepers = (spark.table(index).select("text_sha256", "keep_id")
               .join(best.select("text_sha256", "group_size"), "text_sha256"))
    return (rows.join(keepers, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def keep_first_copies(docs: DataFrame, index: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`deduplicate` gives up, all columns kept."""
    found = stored(deduplicate(docs, index, id_col, text_col), "kept")
    keep = found.filter("kept").select("doc_id", "text_sha256")
    once = keep.distinct()
    rows = docs.join(once, docs[id_col].cast("long").eqNullSafe(once["doc_id"])
                     & (text_digest(docs[text_col]) == once["text_sha256"]), "left_semi")
    repeated = keep.groupBy("doc_id", "text_sha256").count().filter("count > 1")
    return rows if repeated.isEmpty() else rows.dropDuplicates([id_col, text_col])
