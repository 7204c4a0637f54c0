import os

import pandas as pd
import pytest

from engagekit.operators import tenants
from engagekit.operators import tenants_sql as Q
from engagekit.plans import tenancy as Tn
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "active_connections": (Tn.active_connections, Q.ACTIVE_CONNECTIONS_SQL),
    "org_brands": (Tn.org_brands, Q.ORG_BRANDS_SQL),
    "user_organizations": (Tn.user_organizations, Q.USER_ORGANIZATIONS_SQL),
    "platform_connections": (Tn.platform_connections, Q.PLATFORM_CONNECTIONS_SQL),
    "connected_brands": (Tn.connected_brands, Q.CONNECTED_BRANDS_SQL),
    "distinct_platform_keys": (Tn.distinct_platform_keys, Q.DISTINCT_PLATFORM_KEYS_SQL),
    "tenant_ids": (Tn.tenant_ids, Q.TENANT_IDS_SQL),
    "account_handles": (Tn.account_handles, Q.ACCOUNT_HANDLES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_tenancy_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same(job(spark, path), duck(path), sql)


def _replay(connections: pd.DataFrame, changes: pd.DataFrame) -> list[tuple]:
    """Apply changes one by one, the slow obvious way."""
    rows = [dict(r) for r in connections.to_dict("records")]
    key = ["organization_id", "brand_id", "platform"]
    for ch in changes.sort_values("change_id").to_dict("records"):
        op = (ch["op"] or "").lower()
        match = [all(r[k] == ch[k] for k in key) for r in rows]
        if op == "insert":
            rows.append({**{k: ch[k] for k in key}, "platform_account_id": ch["platform_account_id"],
                         "api_key": ch["api_key"], "access_token": ch["api_key"], "is_active": True})
        elif op == "update":
            for r, m in zip(rows, match):
                if m:
                    r.update(platform_account_id=ch["platform_account_id"], api_key=ch["api_key"],
                             access_token=ch["api_key"])
        elif op == "delete":
            rows = [r for r, m in zip(rows, match) if not m]
    cols = tenants.CONNECTION_COLUMNS
    return sorted(tuple(str(r[c]) for c in cols) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_connection_changes_match_replay(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = Tn.apply_connection_changes(spark, path).toPandas()
    con = duck(path)
    want = _replay(con.execute("SELECT * FROM connections").df(),
                   con.execute("SELECT * FROM connection_changes").df())
    norm = got.astype(object).where(got.notna(), None)
    assert sorted(tuple(str(r[c]) for c in tenants.CONNECTION_COLUMNS)
                  for r in norm.to_dict("records")) == want


def test_changes_in_two_batches_equal_one_batch(spark, scratch_dir):
    # made-up connection rows and change requests for the test
    conns = spark.createDataFrame(
        [("o1", "b1", "youtube", "acc1", "k1", "k1", True),
         ("o1", "b1", "youtube", "acc1", "k1", "k1", False),
         ("o1", "b2", "tiktok", "@x", None, None, True)],
        "organization_id string, brand_id string, platform string, platform_account_id string, "
        "api_key string, access_token string, is_active boolean")
    schema = ("change_id bigint, op string, organization_id string, brand_id string, "
              "platform string, platform_account_id string, api_key string")
    first = spark.createDataFrame([(1, "UPDATE", "o1", "b1", "youtube", "acc2", "k2"),
                                   (2, "insert", "o1", "b1", "youtube", "acc3", "k3")], schema)
    second = spark.createDataFrame([(3, "update", "o1", "b1", "youtube", "acc4", None),
                                    (4, "delete", "o1", "b2", "tiktok", None, None),
                                    (5, "insert", "o1", "b2", "tiktok", "@y", "k5"),
                                    (6, "rename", "o1", "b1", "youtube", "z", "z")], schema)
    one = tenants.apply_connection_changes(conns, first.unionByName(second))
    two = Tn.apply_change_batches(spark, conns, [first, second], scratch_dir)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
    rows = sorted(map(tuple, one.collect()), key=str)
    assert ("o1", "b2", "tiktok", "@y", "k5", "k5", True) in rows
    assert sum(1 for r in rows if r[1] == "b1") == 3
    assert all(r[3] == "acc4" and r[4] is None for r in rows if r[1] == "b1")
