"""Alerts for posts whose numbers exceed a threshold for the first time, from a stream of records.

Each micro-batch is reduced to the first crossing per post and metric. The earliest crossing
wins when batches are merged, so order of arrival, late records and replays change nothing.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import silver
from engagekit.sources import versions
from engagekit.sources.tables import SCHEMAS
from engagekit.streaming.sync import mark_done, pending

THRESHOLDS = {"raw_views": 100_000.0, "total_engagement": 10_000.0, "engagement_rate_pct": 20.0}
ALERT_SCHEMA = ("client_id STRING, brand_id STRING, platform STRING, platform_id STRING, "
                "metric STRING, threshold DOUBLE, reached_at TIMESTAMP, value DOUBLE")


def first_alerts(alerts: DataFrame) -> DataFrame:
    """The earliest alert of each post and metric, with the greatest value of that time."""
    first = F.min(F.struct(F.col("reached_at").isNull().alias("undated"), "reached_at",
                           (-F.col("value")).alias("below")))
    return alerts.groupBy(*silver.SILVER_KEY, "metric", "threshold").agg(first.alias("a")).select(
        *silver.SILVER_KEY, "metric", "threshold", F.col("a.reached_at").alias("reached_at"),
        (-F.col("a.below")).alias("value"))


def crossings(bronze: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """First alerts among bronze records; every valid record counts, not only a post's newest."""
    metrics = F.array(*[F.struct(F.lit(name).alias("metric"), F.lit(float(limit)).alias("threshold"),
                                 F.col(name).cast("double").alias("value"))
                        for name, limit in thresholds.items()])
    records = silver.extract_silver(silver.valid_records(bronze))
    return first_alerts(records.select(
        *silver.SILVER_KEY, F.col("ingested_at").alias("reached_at"), F.inline(metrics)
    ).where("value > threshold"))


def stream_alerts(spark: SparkSession, bronze_source: str, root: str,
                  thresholds: dict[str, float] = THRESHOLDS,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all records that arrived, publish the table ``alerts`` under ``root``, return it.

    The same ``root`` goes on where the last run stopped. A run that fails after its stream is
    made up for by the next one.
    """
    reader = spark.readStream.schema(SCHEMAS["bronze_posts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def stage(batch: DataFrame, batch_id: int) -> None:
        crossings(batch, thresholds).write.mode("overwrite").parquet(f"{root}/crossings/batch={batch_id}")

    (reader.parquet(bronze_source).writeStream.foreachBatch(stage)
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
     .awaitTermination())
    new, newest = pending(spark, f"{ALERT_SCHEMA}, batch INT", f"{root}/crossings", f"{root}/merged")
    if new is not None:
        alerts = new.drop("batch")
        if "alerts" in versions.published(spark, root):
            alerts = alerts.unionByName(versions.read_published(spark, root, "alerts", ALERT_SCHEMA))
        path = f"{root}/alerts/{uuid4().hex[:12]}"
        first_alerts(alerts).write.parquet(path)
        versions.publish(spark, root, {"alerts": [path]})
        mark_done(spark, f"{root}/merged", newest)
    if "alerts" not in versions.published(spark, root):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return versions.read_published(spark, root, "alerts", ALERT_SCHEMA)
