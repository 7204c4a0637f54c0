"""Tenancy jobs over organisations, members, brands and connections."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.models.training import brand_nodes
from engagekit.operators import reports, tenants
from engagekit.plans.modeling import model_status, read_registry
from engagekit.session import ensure_utc, run_path, stored
from engagekit.sources import versions
from engagekit.sources.tables import SCHEMAS, read_table


def _t(spark, tables_dir, name):
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def active_connections(spark, tables_dir, platform: str = "youtube"):
    return tenants.active_connections(_t(spark, tables_dir, "connections"), platform)


def org_brands(spark, tables_dir):
    return tenants.org_brands(_t(spark, tables_dir, "brands"))


def user_organizations(spark, tables_dir):
    return tenants.user_organizations(_t(spark, tables_dir, "members"),
                                      _t(spark, tables_dir, "orgs"))


def platform_connections(spark, tables_dir):
    return tenants.platform_connections(_t(spark, tables_dir, "connections"),
                                        _t(spark, tables_dir, "brands"))


def connected_brands(spark, tables_dir):
    return tenants.connected_brands(_t(spark, tables_dir, "brands"),
                                    _t(spark, tables_dir, "connections"))


def distinct_platform_keys(spark, tables_dir):
    return tenants.distinct_platform_keys(_t(spark, tables_dir, "connections"))


def tenant_ids(spark, tables_dir):
    return tenants.tenant_ids(_t(spark, tables_dir, "brands"))


def account_handles(spark, tables_dir):
    return tenants.account_handles(_t(spark, tables_dir, "connections"))


def connection_status(spark, tables_dir):
    visible = tenants.platform_connections(_t(spark, tables_dir, "connections"),
                                           _t(spark, tables_dir, "brands"))
    stats = reports.brand_stats(_t(spark, tables_dir, "post_stats"))
    return tenants.connection_status(visible, stats, model_status(spark, tables_dir))


def apply_connection_changes(spark, tables_dir):
    """Apply the change table in one batch and write the new connections snapshot."""
    changes = _t(spark, tables_dir, "connection_changes")
    snapshot = tenants.apply_connection_changes(_t(spark, tables_dir, "connections"), changes)
    target = run_path(spark, "connections")
    snapshot.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*tenants.CONNECTION_COLUMNS)


def onboard_organizations(spark, tables_dir, root: str | None = None):
    """Create a workspace for each request, with its requester as admin.

    Every organisation's row asks for a new workspace of its name, requested by its first
    member. New organisations and memberships are added together to the tables published
    under ``root``, and rejected requests go to quarantine there.
    """
    root = root or run_path(spark, "workspaces")
    tables = {"orgs": [f"{tables_dir}/orgs.parquet"], "members": [f"{tables_dir}/members.parquet"]}
    tables |= versions.published(spark, root)
    orgs, members = _t(spark, tables_dir, "orgs"), _t(spark, tables_dir, "members")
    first = members.groupBy("client_id").agg(F.min(F.struct("added_at", "user_id")).alias("m"))
    requests = orgs.join(first, "client_id", "left").select(
        F.col("client_id").alias("request_id"), "client_name", F.col("m.user_id").alias("user_id"))
    known = spark.read.schema(SCHEMAS["orgs"]).parquet(*tables["orgs"])
    created, rejected = tenants.onboard_organizations(requests, known)
    new = f"{root}/{uuid4().hex[:12]}"
    created, now = stored(created, "new-workspaces"), F.current_timestamp()
    rejected.write.parquet(f"{new}/quarantine")
    created.select("client_id", "client_name", now.alias("created_at")).write.parquet(f"{new}/orgs")
    created.select("user_id", "client_id", "role", now.alias("added_at")).write.parquet(f"{new}/members")
    versions.publish(spark, root, {name: [*tables[name], f"{new}/{name}"] for name in ("orgs", "members")})
    return created


def erase_organization(spark, tables_dir, organization_id: str = "harbor_lane_media_h0t1",
                       root: str | None = None, registry: str | None = None):
    """Write every table anew without an organisation's rows; report what was removed and is left.

    The new tables are published together under ``root``, so readers never see some of them
    only. With a ``registry`` folder its brand models are dropped in the same way: the published
    registry and node table have none of the organisation's rows.
    """
    ensure_utc(spark)
    root = root or run_path(spark, "erased")
    held = versions.published(spark, root)
    names = [*tenants.ORGANIZATION_COLUMNS, "generator_replies", "landed_pages"]
    marked = tenants.belongings({name: spark.read.schema(SCHEMAS[name]).parquet(
        *held.get(name, [f"{tables_dir}/{name}.parquet"])) for name in names}, organization_id)
    new, counts = f"{root}/{uuid4().hex[:12]}", []
    for name, rows in marked.items():
        rows.where("NOT _gone").drop("_gone").write.parquet(f"{new}/{name}")
        counts.append(rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"),
                               F.count_if("_gone").alias("rows_removed")))
    report = stored(reduce(DataFrame.unionByName, counts).withColumn(
        "rows_left", F.col("rows_before") - F.col("rows_removed")), "erasure")
    if registry:
        models, others = read_registry(spark, registry), ~F.col("client_id").eqNullSafe(organization_id)
        nodes = brand_nodes(spark, models)
        if nodes is not None:
            nodes.where(others).write.parquet(f"{new}/brand_nodes")
        models.where(others).withColumn("location", F.when(
            F.col("tier") == "brand", f"{new}/brand_nodes").otherwise(F.col("location"))).write.parquet(f"{new}/registry")
        names.append("registry")
    versions.publish(spark, root, {name: [f"{new}/{name}"] for name in names})
    return report


def apply_change_batches(spark, connections, batches, root: str):
    """Apply change batches in sequence, writing a snapshot after each; returns the last."""
    current = connections
    for i, batch in enumerate(batches):
        path = f"{root}/snapshot-{i:05d}"
        tenants.apply_connection_changes(current, batch).write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path).select(*tenants.CONNECTION_COLUMNS)
    return current.where(F.lit(True))
