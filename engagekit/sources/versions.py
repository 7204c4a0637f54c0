"""Tables that change together.

A refresh writes new versions of its tables beside the old ones and then names all of them in
one manifest. Readers follow the newest manifest, so they see either every new table or none,
and a refresh that stops half-way leaves the old ones in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "name STRING, place INT, path STRING"


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """The newest manifest's number and tables; 0 and none before the first."""
    try:
        manifests = spark.read.schema(f"{MANIFEST}, version INT").parquet(f"{root}/manifests")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    version = manifests.agg(F.max("version")).first()[0] or 0
    tables: dict[str, list[str]] = {}
    for row in manifests.where(F.col("version") == version).orderBy("name", "place").collect():
        tables.setdefault(row["name"], []).append(row["path"])
    return version, tables


def published(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The paths of each table under ``root`` by the newest manifest; empty before the first."""
    return _newest(spark, root)[1]


def publish(spark: SparkSession, root: str, tables: dict[str, list[str]]) -> None:
    """Let readers of ``root`` see ``tables`` from now on; tables left out stay as they are."""
    version, before = _newest(spark, root)
    rows = [(name, place, path) for name, paths in (before | tables).items() for place, path in enumerate(paths)]
    # One file, which its commit makes visible whole. A second writer of this version fails.
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("errorifexists").parquet(
        f"{root}/manifests/version={version + 1}")


def read_published(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*published(spark, root)[name])
