"""Checks of the service's own data: syncs that stopped bringing posts, and dangling references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.operators.tenants import ORGANIZATION_COLUMNS
from engagekit.sources.bronze import landed_items

SYNC_KEY = ["platform", "platform_account_id", "request_id"]

#: Columns that identify a row of each table that others refer to.
REFERRED_KEYS = {"orgs": ["client_id"], "brands": ["organization_id", "brand_id"],
                 "members": ["client_id", "user_id"], "connections": ["platform_account_id"],
                 "source_docs": ["doc_id"]}

#: (table, table it refers to, columns that do so)
REFERENCES = [
    *((table, "orgs", [org]) for table, org in ORGANIZATION_COLUMNS.items() if table != "orgs"),
    *((table, "brands", [org, "brand_id"]) for table, org in ORGANIZATION_COLUMNS.items()
      if table not in ("orgs", "members", "brands")),
    ("idea_files", "members", ["client_id", "uploaded_by"]),
    ("landed_pages", "connections", ["platform_account_id"]),
    ("generator_replies", "source_docs", ["doc_id"])]


def sync_outcomes(landed: DataFrame) -> DataFrame:
    """One row per sync of an account: when, whether it gave any item, and its last failed page."""
    pages = landed.select(
        F.regexp_extract("source_endpoint", "youtube|facebook|instagram|tiktok", 0).alias("platform"),
        "platform_account_id", "request_id", "fetched_at", F.lit(False).alias("good"),
        F.when(F.col("status") != 200, F.struct(
            "fetched_at", "source_endpoint", "page_no", "body", "status")).alias("failure"))
    items = landed_items(landed).select(*SYNC_KEY, F.lit(True).alias("good"))
    return pages.unionByName(items, allowMissingColumns=True).groupBy(*SYNC_KEY).agg(
        F.max("fetched_at").alias("synced_at"), F.max("good").alias("good"),
        F.max("failure").alias("failure"))


def sync_health(outcomes: DataFrame, connections: DataFrame) -> DataFrame:
    """One row per active account: its last syncs, how many failed since a good one, and why.

    Accounts that never synced have the state 'never' and no times. ``outcomes`` is read twice.
    """
    account = ["platform", "platform_account_id"]
    place = F.struct("synced_at", "request_id")
    latest = outcomes.groupBy(*account).agg(
        F.max(F.when(F.col("good"), place)).alias("last_good"),
        F.max(F.struct("synced_at", "request_id", "good", "failure")).alias("last"))
    later = outcomes.join(latest, account).where(
        F.col("last_good").isNull() | (place > F.col("last_good")))
    failed = later.groupBy(*account).agg(F.count(F.lit(1)).alias("failed_syncs"))
    active = connections.where("is_active").select(
        "organization_id", "brand_id", F.lower("platform").alias("platform"),
        "platform_account_id").distinct()
    state = F.when(F.col("last").isNull(), "never").when(F.col("last.good"), "ok").otherwise("failing")
    body = F.col("last.failure.body")
    message = F.try_variant_get(F.try_parse_json(body), "$.error.message", "string")
    return active.join(latest, account, "left").join(failed, account, "left").select(
        "organization_id", "brand_id", *account, state.alias("sync_state"),
        F.col("last.synced_at").alias("last_sync"), F.col("last_good.synced_at").alias("last_good_sync"),
        F.coalesce("failed_syncs", F.lit(0)).cast("bigint").alias("failed_syncs"),
        F.col("last.failure.status").alias("error_status"), F.coalesce(message, body).alias("error_message"))


def _key(columns: list[str]) -> Column:
    """The values as text; null if one of them is."""
    parts = [F.col(c).cast("string") for c in columns]
    return F.when(reduce(Column.__and__, [p.isNotNull() for p in parts]), F.array(*parts))


def reference_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, refers_to, key, n, missing): each key in use, its rows, and whether it dangles.

    Every table is reduced to its distinct keys first, so a key with many rows is joined once.
    Rows with a null in their key, and rows for all brands, refer to nothing.
    """
    def used(table: str, refers_to: str, columns: list[str]) -> DataFrame:
        rows = tables[table].select(_key(columns).alias("key")).where("key IS NOT NULL")
        if refers_to == "brands":
            rows = rows.where(F.col("key")[1] != "All")
        return rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(table).alias("table_name"), F.lit(refers_to).alias("refers_to"), "key", "n")

    known = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("refers_to"), _key(columns).alias("key")).distinct()
        for name, columns in REFERRED_KEYS.items()]).withColumn("known", F.lit(True))
    return reduce(DataFrame.unionByName, [used(*reference) for reference in REFERENCES]).join(
        known, ["refers_to", "key"], "left").select(
        "table_name", "refers_to", "key", "n", F.col("known").isNull().alias("missing"))


def orphan_counts(keys: DataFrame) -> DataFrame:
    """Rows checked, rows that dangle and distinct missing keys of every reference, zeros included."""
    counts = keys.groupBy("table_name", "refers_to").agg(
        F.sum("n").alias("rows_checked"), F.sum(F.when(F.col("missing"), F.col("n"))).alias("orphaned_rows"),
        F.count_if("missing").alias("missing_keys"))
    every = keys.sparkSession.createDataFrame([r[:2] for r in REFERENCES], "table_name string, refers_to string")
    return every.join(counts, ["table_name", "refers_to"], "left").fillna(0)


def orphans(rows: DataFrame, keys: DataFrame, table: str, refers_to: str) -> DataFrame:
    """The rows of a table whose reference dangles, unchanged."""
    columns = next(c for t, r, c in REFERENCES if (t, r) == (table, refers_to))
    missing = keys.where(F.col("missing") & (F.col("table_name") == table)
                         & (F.col("refers_to") == refers_to)).select(F.col("key").alias("_key"))
    return rows.join(missing, _key(columns) == F.col("_key"), "left_semi")
