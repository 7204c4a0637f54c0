"""Incremental sync with Structured Streaming.

Both jobs read an append-only table as a file stream, process whatever is
available (``trigger(availableNow=True)``) and stop. The stream checkpoint
records which files each micro-batch consumed, so a restart neither skips nor
repeats input. Work that follows the stream (gold, envelopes) is tracked by a
marker: the last staged micro-batch whose follow-up finished. A run picks up
every batch after the marker, so a crash between the stream and its
follow-up is repaired by the next run.

* ``incremental_sync`` keeps, per post, the newest valid bronze record.
  Each micro-batch reduces its records to one candidate per post, merges
  them with the stored state of the affected clients only, and overwrites
  those clients' partitions. The merge keeps the greater (ingested_at,
  payload), so replaying a batch changes nothing and a late, older record
  never replaces a newer state. Gold and the training table are then rebuilt
  for the clients that received records, and only when records arrived.
* ``stream_landed_to_bronze`` stages landed pages per micro-batch. A
  request's pages can span runs, so each run walks again every request that
  received pages since the marker, over all of its staged pages, and appends
  only the envelope rows bronze does not hold yet (as a multiset: repeated
  connection rows still multiply rows). Bronze itself is the record of what
  was emitted, so a rerun never appends a row twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.operators import features, reports, silver
from engagekit.session import write_by_client
from engagekit.sources import bronze as B
from engagekit.sources.tables import SCHEMAS

STATE_COLUMNS = [*silver.SILVER_KEY, "source_endpoint", "ingested_at", "raw_response"]
STATE_SCHEMA = ("client_id STRING, brand_id STRING, platform STRING, platform_id STRING, "
                "source_endpoint STRING, ingested_at TIMESTAMP, raw_response STRING")
AFFECTED_SCHEMA = "client_id STRING, batch INT"
LANDED_SCHEMA = f"{SCHEMAS['landed_pages']}, batch INT"
ENVELOPE_SCHEMA = ("platform STRING, platform_id STRING, client_id STRING, brand_id STRING, "
                   "source_endpoint STRING, request_id STRING, page_no INT, position INT, "
                   "raw_response STRING, ingested_at TIMESTAMP")


def _read(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read back a table with its declared types: ids such as 007 are text in folder names too."""
    return spark.read.schema(schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    candidates = silver.current_posts(batch)
    clients = candidates.select("client_id").distinct()
    state_path, staging = f"{root}/state", f"{root}/staging/batch-{batch_id}"
    merged = candidates
    if _exists(spark, state_path):
        stored = _read(spark, STATE_SCHEMA, state_path).join(clients, "client_id", "left_semi")
        merged = silver.current_posts(stored.unionByName(candidates))
    merged.select(*STATE_COLUMNS).write.mode("overwrite").parquet(staging)
    staged = _read(spark, STATE_SCHEMA, staging)
    write_by_client(staged, state_path, clients="written")
    silver.write_silver(silver.extract_silver(staged), f"{root}/silver")
    clients.write.mode("overwrite").parquet(f"{root}/affected/batch={batch_id}")


def _done_upto(spark: SparkSession, marker_path: str) -> int:
    """The last micro-batch whose follow-up work finished, or -1."""
    if not _exists(spark, marker_path):
        return -1
    last = _read(spark, "batch INT", marker_path).agg(F.max("batch")).first()[0]
    return -1 if last is None else int(last)


def mark_done(spark: SparkSession, marker_path: str, batch: int) -> None:
    spark.createDataFrame([(batch,)], "batch INT").write.mode("append").parquet(marker_path)


def pending(spark: SparkSession, schema: str, staged_path: str, marker_path: str):
    """Staged rows of micro-batches after the marker, and the newest such batch."""
    if not _exists(spark, staged_path):
        return None, None
    staged = _read(spark, schema, staged_path)
    new = staged.where(F.col("batch") > F.lit(_done_upto(spark, marker_path)))
    newest = new.agg(F.max("batch")).first()[0]
    return (None, None) if newest is None else (new, int(newest))


def incremental_sync(spark: SparkSession, bronze_source: str, root: str,
                     max_files_per_trigger: int | None = None,
                     after_gold: Callable[[], None] | None = None) -> DataFrame:
    """Stream bronze records into silver under ``root``; returns the silver table.

    ``after_gold`` runs once gold and the training table are refreshed, so only when records
    arrived. A run that stops before its end runs it again.
    """
    reader = spark.readStream.schema(SCHEMAS["bronze_posts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(bronze_source)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: _merge_batch(spark, df, batch_id, root))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    affected, newest = pending(spark, AFFECTED_SCHEMA, f"{root}/affected", f"{root}/gold_done")
    if affected is not None:
        refresh_gold_for_affected(spark, root, affected.select("client_id").distinct())
        if after_gold:
            after_gold()
        mark_done(spark, f"{root}/gold_done", newest)
    return _read(spark, silver.SILVER_SCHEMA, f"{root}/silver")


def refresh_gold_for_affected(spark: SparkSession, root: str, affected: DataFrame) -> None:
    """Rebuild posting-time insights and training rows of the clients that received records.

    Both tables are partitioned by client, so only those clients' partitions
    are rewritten.
    """
    current = _read(spark, silver.SILVER_SCHEMA, f"{root}/silver").join(affected, "client_id", "left_semi")
    current.write.mode("overwrite").parquet(f"{root}/staging/gold-input")
    current = _read(spark, silver.SILVER_SCHEMA, f"{root}/staging/gold-input")
    for table, rows in (("gold", reports.time_insights(current)),
                        ("training", features.training_dataset(current))):
        write_by_client(rows, f"{root}/{table}", clients="written")


def _stage_landed(batch: DataFrame, batch_id: int, root: str) -> None:
    batch.write.mode("overwrite").parquet(f"{root}/landed/batch={batch_id}")


# Identity of an envelope row; equal rows are told apart by their occurrence number.
ENVELOPE_KEY = ["request_id", "source_endpoint", "page_no", "position", "platform",
                "platform_id", "client_id", "brand_id"]


def _numbered(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*ENVELOPE_KEY).orderBy("raw_response")
    return rows.withColumn("_occ", F.row_number().over(w))


def stream_landed_to_bronze(spark: SparkSession, landed_source: str, connections: DataFrame,
                            root: str) -> DataFrame:
    """Land new pages into bronze exactly once per row; returns the rows appended this run."""
    stream = spark.readStream.schema(SCHEMAS["landed_pages"]).parquet(landed_source)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: _stage_landed(df, batch_id, root))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    empty = spark.createDataFrame([], B.envelope_schema()).select(
        *[F.lit(None).cast("string").alias(c) for c in B.SYNC_COLUMNS]).limit(0)
    new, newest = pending(spark, LANDED_SCHEMA, f"{root}/landed", f"{root}/emitted")
    if new is None:
        return empty
    requests = new.select("request_id").distinct()
    pages = (_read(spark, LANDED_SCHEMA, f"{root}/landed").join(requests, "request_id", "left_semi")
             .select(*[c.split()[0] for c in SCHEMAS["landed_pages"].split(", ")]))
    rows = _numbered(B.sync_landed_pages(pages, connections))
    bronze_path = f"{root}/bronze"
    if _exists(spark, bronze_path):
        held = _numbered(_read(spark, ENVELOPE_SCHEMA, bronze_path).join(requests, "request_id", "left_semi"))
        rows = rows.join(held.select(*ENVELOPE_KEY, "_occ"), [*ENVELOPE_KEY, "_occ"],
                         "left_anti")
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    out_path = f"{bronze_path}/run={run_id}"
    (rows.drop("_occ").withColumn("ingested_at", F.current_timestamp())
     .write.mode("overwrite").parquet(out_path))
    mark_done(spark, f"{root}/emitted", newest)
    return _read(spark, ENVELOPE_SCHEMA, out_path).select(*B.SYNC_COLUMNS)
