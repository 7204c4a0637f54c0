"""Monitoring jobs: the health of every account's syncs, and rows that refer to nothing."""

from __future__ import annotations

from engagekit.operators import monitoring
from engagekit.operators.tenants import ORGANIZATION_COLUMNS
from engagekit.session import ensure_utc, run_path, stored
from engagekit.sources.tables import read_table


def sync_health(spark, tables_dir):
    """Whether each active account's syncs still bring posts, since when not, and the error."""
    ensure_utc(spark)
    outcomes = stored(monitoring.sync_outcomes(read_table(spark, tables_dir, "landed_pages")), "syncs")
    return monitoring.sync_health(outcomes, read_table(spark, tables_dir, "connections"))


def orphaned_rows(spark, tables_dir, target: str | None = None):
    """Count the rows that refer to a missing organisation, brand, member, account or document.

    Copies of these rows are written to ``<target>/<table>/<table referred to>``, a new folder
    unless given; the tables themselves stay as they are.
    """
    ensure_utc(spark)
    target = target or run_path(spark, "orphans")
    tables = {name: read_table(spark, tables_dir, name)
              for name in (*ORGANIZATION_COLUMNS, "landed_pages", "generator_replies")}
    keys = stored(monitoring.reference_keys(tables), "reference-keys")
    report = monitoring.orphan_counts(keys)
    for row in report.where("orphaned_rows > 0").collect():     # one row per pair of tables
        monitoring.orphans(tables[row.table_name], keys, row.table_name, row.refers_to).write.mode(
            "append").parquet(f"{target}/{row.table_name}/{row.refers_to}")
    return report
