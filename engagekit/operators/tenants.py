"""Tenancy: organisations, members, brands and platform connections.

These are small dimension tables next to the post tables. Joins between them
are left to adaptive execution, which broadcasts a side once its measured
size is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONNECTION_KEY = ["organization_id", "brand_id", "platform"]
CONNECTION_COLUMNS = ["organization_id", "brand_id", "platform", "platform_account_id",
                      "api_key", "access_token", "is_active"]

# Public profile URL prefixes by platform; TikTok handles drop every '@'.
PROFILE_URLS = {"tiktok": "https://www.tiktok.com/@", "instagram": "https://www.instagram.com/",
                "facebook": "https://www.facebook.com/"}


def active_connections(connections: DataFrame, platform: str) -> DataFrame:
    """Active accounts of one platform (exact, case-sensitive), with keys and tokens."""
    return connections.where(F.col("is_active") & (F.col("platform") == F.lit(platform))).select(
        F.col("organization_id").alias("client_id"), "brand_id", "platform",
        "platform_account_id", "api_key", "access_token")


def org_brands(brands: DataFrame) -> DataFrame:
    """Per organisation: number of brand rows and the sorted (id, name) list."""
    return brands.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("brand_count"),
        F.sort_array(F.collect_list(F.struct("brand_id", "brand_name"))).alias("brands"))


def user_organizations(members: DataFrame, orgs: DataFrame) -> DataFrame:
    return members.join(orgs.select("client_id", "client_name"), "client_id").select(
        "user_id", "client_id", "client_name", "role")


def platform_connections(connections: DataFrame, brands: DataFrame) -> DataFrame:
    """Connections with brand names; orphans hidden and no secret columns."""
    return connections.join(brands.select("organization_id", "brand_id", "brand_name"),
                            ["organization_id", "brand_id"]).select(
        "organization_id", "brand_id", "brand_name", "platform", "platform_account_id",
        "is_active")


def connected_brands(brands: DataFrame, connections: DataFrame) -> DataFrame:
    """Whether each brand, and each organisation as a whole ('All'), has any connection."""
    pairs = brands.select("organization_id", "brand_id").distinct()
    counted = connections.select("organization_id", "brand_id").distinct().join(
        pairs, ["organization_id", "brand_id"], "left_semi").withColumn("_has", F.lit(True))
    per_brand = pairs.join(counted, ["organization_id", "brand_id"], "left").select(
        "organization_id", "brand_id",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_connection"))
    per_org = per_brand.groupBy("organization_id").agg(
        F.bool_or("has_connection").alias("has_connection")).select(
        "organization_id", F.lit("All").alias("brand_id"), "has_connection")
    return per_brand.unionByName(per_org)


def distinct_platform_keys(connections: DataFrame) -> DataFrame:
    """Distinct saved keys per organisation and platform, shown only by their last four characters."""
    keys = (connections.where(F.col("api_key").isNotNull())
            .select("organization_id", "platform", "api_key").distinct())
    masked = F.concat(F.lit("Key ending in ..."),
                      F.expr("substring(api_key, greatest(length(api_key) - 3, 1))"))
    return keys.select("organization_id", "platform", masked.alias("masked_key"))


def tenant_ids(brands: DataFrame) -> DataFrame:
    """Brand ids derived from names (lower case, spaces as '_') against the stored ids."""
    derived = F.replace(F.lower("brand_name"), F.lit(" "), F.lit("_"))
    return brands.select("organization_id", "brand_name", derived.alias("derived_id"),
                         F.col("brand_id").alias("stored_id"),
                         (derived == F.col("brand_id")).alias("matches"))


#: Digits of a new client id, and what spreads successive ones over all 16^4 (odd, so each occurs once).
ID_DIGITS, ID_STEP = 4, 40503


def onboard_organizations(requests: DataFrame, orgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New client ids for ``requests`` (request_id, client_name, user_id), and the rejected ones.

    A client id is the name in lower case with '_' for spaces, '_' and four hexadecimal digits.
    Requests of one name are numbered, and each number stands for one of the digits that neither
    ``orgs`` nor another request has, so no central counter is needed. Rejected are requests
    without a name or requester, and those for which a name has no digits left.
    """
    reason = (F.when(F.coalesce("client_name", F.lit("")) == "", "no client_name")
              .when(F.col("user_id").isNull(), "no requester"))
    checked = requests.withColumn("reason", reason)
    stem = F.replace(F.lower("client_name"), F.lit(" "), F.lit("_"))
    numbered = checked.where("reason IS NULL").withColumn("_stem", stem).withColumn(
        "_no", F.row_number().over(Window.partitionBy("_stem").orderBy("request_id")))
    taken = (orgs.where(F.col("client_id").rlike(f"_[0-9a-f]{{{ID_DIGITS}}}$"))
             .groupBy(F.expr(f"left(client_id, length(client_id) - {ID_DIGITS + 1})").alias("_stem"))
             .agg(F.collect_set(F.right("client_id", F.lit(ID_DIGITS))).alias("_taken")))
    limit = 16 ** ID_DIGITS
    wanted = (numbered.groupBy("_stem").agg(F.count(F.lit(1)).alias("_n")).join(taken, "_stem", "left")
              .withColumn("_taken", F.coalesce("_taken", F.array().cast("array<string>"))))
    last = F.least(F.col("_n") + F.size("_taken"), F.lit(limit)) - 1
    digits = F.transform(F.sequence(F.lit(0).cast("long"), last.cast("long")), lambda i: F.lower(F.lpad(F.hex(
        F.pmod(i * ID_STEP + F.crc32("_stem"), F.lit(limit))), ID_DIGITS, "0")))
    free = wanted.select("_stem", F.posexplode(F.array_except(digits, "_taken")).alias("_place", "_digits")
                         ).withColumn("_no", F.col("_place") + 1).drop("_place")
    given = numbered.join(free, ["_stem", "_no"], "left")
    created = given.where("_digits IS NOT NULL").select(
        "request_id", F.concat_ws("_", "_stem", "_digits").alias("client_id"), "client_name", "user_id",
        F.lit("admin").alias("role"))
    full = given.where("_digits IS NULL").withColumn("reason", F.lit("no client id left for this name"))
    return created, checked.where("reason IS NOT NULL").unionByName(full.select(*checked.columns))


#: The column of each table that names its organisation.
ORGANIZATION_COLUMNS = {
    "orgs": "client_id", "members": "client_id", "brands": "organization_id",
    "connections": "organization_id", "connection_changes": "organization_id",
    "bronze_posts": "client_id", "post_stats": "client_id", "ideas": "client_id",
    "idea_pairs": "client_id", "idea_files": "client_id", "source_docs": "client_id"}


def belongings(tables: dict[str, DataFrame], organization_id: str) -> dict[str, DataFrame]:
    """Each table with ``_gone``: whether a row leaves with the organisation; it is never null.

    Replies leave with the document they answer, and landed pages with an account that no other
    organisation connects.
    """
    own = {name: F.coalesce(F.col(column) == organization_id, F.lit(False))
           for name, column in ORGANIZATION_COLUMNS.items()}
    docs = tables["source_docs"].where(own["source_docs"]).select("doc_id").distinct()
    accounts = (tables["connections"].groupBy("platform_account_id")
                .agg(F.bool_and(own["connections"]).alias("_own")).where("_own").drop("_own"))
    marked = {name: tables[name].withColumn("_gone", gone) for name, gone in own.items()}
    for name, gone, key in (("generator_replies", docs, "doc_id"), ("landed_pages", accounts, "platform_account_id")):
        marked[name] = (tables[name].join(gone.withColumn("_gone", F.lit(True)), key, "left")
                        .select(*tables[name].columns, F.coalesce("_gone", F.lit(False)).alias("_gone")))
    return marked


def account_handles(connections: DataFrame) -> DataFrame:
    p = F.lower("platform")
    acct = F.col("platform_account_id")
    handle = F.when(p == "tiktok", F.replace(acct, F.lit("@"), F.lit(""))).otherwise(acct)
    url = (F.when(p == "tiktok", F.concat(F.lit(PROFILE_URLS["tiktok"]), handle))
           .when(p == "instagram", F.concat(F.lit(PROFILE_URLS["instagram"]), acct, F.lit("/")))
           .when(p == "facebook", F.concat(F.lit(PROFILE_URLS["facebook"]), acct)))
    return connections.select("organization_id", "brand_id", "platform", "platform_account_id",
                              handle.alias("handle"), url.alias("profile_url"))


def connection_status(visible: DataFrame, stats: DataFrame, status: DataFrame) -> DataFrame:
    """Visible connections with their post statistics and their brand's model status."""
    s = stats.select(F.col("client_id").alias("organization_id"), "brand_id", "platform",
                     "last_sync", "post_count")
    m = status.select("organization_id", "brand_id", F.col("status").alias("model_status"))
    return (visible.join(s, ["organization_id", "brand_id", "platform"], "left")
            .join(m, ["organization_id", "brand_id"], "left")
            .select("organization_id", "brand_id", "brand_name", "platform",
                    "platform_account_id", "is_active",
                    F.coalesce(F.col("last_sync"), F.lit("Never")).alias("last_sync"),
                    F.coalesce(F.col("post_count"), F.lit(0).cast("bigint")).alias("post_count"),
                    "model_status"))


def apply_connection_changes(connections: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one batch of insert/update/delete requests, in change_id order.

    Per (organisation, brand, platform): the last delete removes every row that
    existed before it; an update rewrites every row that exists when it runs,
    so a surviving row ends with the values of the last update made after it
    was created. Both are per-key aggregates, so no change is paired with any
    other.
    """
    ops = changes.withColumn("op", F.lower("op")).where(F.col("op").isin("insert", "update",
                                                                          "delete"))
    per_key = ops.groupBy(*CONNECTION_KEY).agg(
        F.max(F.when(F.col("op") == "delete", F.col("change_id"))).alias("_last_delete"),
        F.max(F.when(F.col("op") == "update", F.struct(
            F.col("change_id").alias("id"), "platform_account_id", "api_key"))).alias("_upd"))
    inserts = ops.where(F.col("op") == "insert").select(
        *CONNECTION_KEY, "platform_account_id", "api_key",
        F.col("api_key").alias("access_token"), F.lit(True).alias("is_active"),
        F.col("change_id").alias("_created"))
    existing = connections.select(*CONNECTION_COLUMNS, F.lit(None).cast("bigint").alias("_created"))
    rows = existing.unionByName(inserts).join(per_key, CONNECTION_KEY, "left")
    alive = F.col("_last_delete").isNull() | (F.col("_created").isNotNull()
                                              & (F.col("_created") > F.col("_last_delete")))
    updated = F.col("_upd").isNotNull() & (F.col("_created").isNull()
                                          | (F.col("_upd.id") > F.col("_created")))
    return rows.where(alive).select(
        *CONNECTION_KEY,
        F.when(updated, F.col("_upd.platform_account_id")).otherwise(
            F.col("platform_account_id")).alias("platform_account_id"),
        F.when(updated, F.col("_upd.api_key")).otherwise(F.col("api_key")).alias("api_key"),
        F.when(updated, F.col("_upd.api_key")).otherwise(F.col("access_token"))
        .alias("access_token"),
        "is_active")
