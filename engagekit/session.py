"""Session settings and shared storage locations.

Every job works in UTC. Jobs that write tables or cut lineage place their
output under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "engagekit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in UTC_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone: hours, weekdays and months are UTC values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when a cluster names none: a machine-local default would lose data
    when an executor goes away. A session that runs in one local process has
    no other machines and gets a temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[[\d*, ]+\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="engagekit-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write "
                           "tables need a shared folder")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'gold')``."""
    return "/".join([checkpoint_root(spark), "engagekit", *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back with its own schema.

    What is read twice is then computed once, and a lost executor costs a reread.
    """
    path = run_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_client(rows: DataFrame, path: str, clients: str = "all") -> None:
    """Overwrite the table at ``path``, which has one folder for each client.

    With ``clients="written"`` clients without rows keep their folders. Rows meet by client first,
    so a folder gets one file, or some if the client is large, and not one from every task.
    """
    (rows.hint("rebalance", "client_id").write.mode("overwrite")
     .option("partitionOverwriteMode", {"all": "static", "written": "dynamic"}[clients])
     .partitionBy("client_id").parquet(path))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``engagekit`` importable in Python workers (for grouped-map jobs).

    Zips the installed package once per application and adds it with
    ``addPyFile``; harmless where executors already have it installed.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="engagekit-pkg-"), "engagekit.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
