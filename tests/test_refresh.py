"""Growth, onboarding, erasure and the whole refresh.

Records and organisations built here are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from engagekit.models import training as T
from engagekit.operators import silver, tenants
from engagekit.plans import ingestion, refresh, tenancy
from engagekit.sources.bronze import SYNC_COLUMNS, envelope_schema
from engagekit.sources.tables import SCHEMAS, read_table
from engagekit.sources.versions import publish, published
from engagekit.streaming import sync

DAY = dt.datetime(2024, 3, 1)


def record(post, day, views, likes, client="c", platform="youtube"):
    payload = {"id": post, "statistics": {"viewCount": str(views), "likeCount": str(likes)}}
    if views is None:
        del payload["statistics"]["viewCount"]
    return (platform, post, client, "b", "youtube.videos", DAY + dt.timedelta(days=day), json.dumps(payload))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_growth_from_sync_to_sync(spark):
    rows = [record("p", 4, 500, 9, platform="YouTube"), record("p", 0, 100, 2), record("p", 0, 100, 2),
            record("p", 2, 90, 5),                                        # late, and fewer views
            record("p", 4, 400, 8, platform="youtube"), record("q", 1, None, 3), record("q", 1.5, 40, 3),
            ("youtube", "p", "c", "b", "youtube.videos", DAY + dt.timedelta(days=9), '{"id": "p", "stat'),
            ("youtube", "p", None, "b", "youtube.videos", DAY + dt.timedelta(days=9), "{}")]
    bronze = spark.createDataFrame(rows, envelope_schema())
    found = {(r.platform_id, r.sync_no): tuple(r)[6:] for r in silver.post_growth(bronze).collect()}
    assert found == {("p", 1): (100, 2, None, None, None, None), ("p", 2): (90, 5, -10, 3, 2.0, -5.0),
                     ("p", 3): (500, 9, 410, 4, 2.0, 205.0), ("q", 1): (None, 3, None, None, None, None),
                     ("q", 2): (40, 3, None, 0, 0.5, None)}


def test_last_snapshot_equals_silver(spark, tiny_dir):
    bronze = read_table(spark, tiny_dir, "bronze_posts")
    columns = [*silver.SILVER_KEY, "ingested_at", "raw_views", "total_engagement"]
    last = silver.post_growth(bronze).groupBy(*silver.SILVER_KEY).agg(
        F.max(F.struct("ingested_at", "raw_views", "total_engagement")).alias("r")).select(*silver.SILVER_KEY, "r.*")
    assert rows_of(last) == rows_of(silver.canonical_performance(bronze).select(*columns))


def test_new_client_ids_are_unique(spark):
    names = ["My Shop"] * 1000 + ["my shop", " my shop", " ", "", None, "Ünder"]
    requests = [(f"r{i:04}", name, "u") for i, name in enumerate(names)] + [("last", "Orphan", None)]
    taken = [(f"my_shop_{i:04x}", "x", DAY) for i in range(0, 65536, 2)] + [("my_shop_FFFF", "x", DAY)]
    created, rejected = tenants.onboard_organizations(
        spark.createDataFrame(requests, "request_id string, client_name string, user_id string"),
        spark.createDataFrame(taken, SCHEMAS["orgs"]))
    rows = created.collect()
    ids = {r.client_id for r in rows}
    assert len(rows) == len(ids) == 1004 and not ids & {t[0] for t in taken}
    assert all(r.client_id[:-5] == r.client_name.lower().replace(" ", "_") for r in rows)
    assert all(int(r.client_id[-4:], 16) >= 0 and r.client_id[-5] == "_" and r.role == "admin" for r in rows)
    assert {r.request_id: r.reason for r in rejected.collect()} == {
        "r1003": "no client_name", "r1004": "no client_name", "last": "no requester"}


def test_names_without_free_ids_are_rejected(spark):
    taken = spark.range(65534).select(F.concat(F.lit("a_"), F.lower(F.lpad(F.hex("id"), 4, "0"))).alias("client_id"))
    requests = spark.createDataFrame([(str(i), "A", "u") for i in range(3)], "request_id string, client_name string, user_id string")
    created, rejected = tenants.onboard_organizations(requests, taken)
    assert {r.client_id for r in created.collect()} == {"a_fffe", "a_ffff"} and rejected.count() == 1


def test_onboarding_again_gives_other_ids(spark, tiny_dir, scratch_dir):
    first = tenancy.onboard_organizations(spark, tiny_dir, scratch_dir).collect()
    second = tenancy.onboard_organizations(spark, tiny_dir, scratch_dir).collect()
    orgs = spark.read.schema(SCHEMAS["orgs"]).parquet(*published(spark, scratch_dir)["orgs"])
    members = spark.read.schema(SCHEMAS["members"]).parquet(*published(spark, scratch_dir)["members"])
    assert len(first) == len(second) > 0
    assert orgs.count() == orgs.select("client_id").distinct().count() == len(first) * 2 + read_table(spark, tiny_dir, "orgs").count()
    assert members.where("role = 'admin'").join(orgs, "client_id", "left_semi").count() >= 2 * len(first)


def test_erasing_an_organization(spark, tiny_dir, scratch_dir):
    gone = read_table(spark, tiny_dir, "post_stats").groupBy("client_id").count().orderBy(F.desc("count")).first()[0]
    report = {r.table_name: r for r in tenancy.erase_organization(spark, tiny_dir, gone, scratch_dir).collect()}
    assert len(report) == 13 and all(r.rows_before == r.rows_removed + r.rows_left for r in report.values())
    tables = published(spark, scratch_dir)
    for name, column in tenants.ORGANIZATION_COLUMNS.items():
        before = read_table(spark, tiny_dir, name)
        left = spark.read.schema(SCHEMAS[name]).parquet(*tables[name])
        others = before.where(~F.col(column).eqNullSafe(gone))
        assert repr(rows_of(left)) == repr(rows_of(others)), name              # nan is not equal to itself
        assert report[name].rows_left == left.count()
    docs = {r.doc_id for r in read_table(spark, tiny_dir, "source_docs").where(F.col("client_id") == gone).collect()}
    replies = read_table(spark, tiny_dir, "generator_replies").collect()
    assert report["generator_replies"].rows_removed == sum(r.doc_id in docs for r in replies)
    again = tenancy.erase_organization(spark, tiny_dir, gone, scratch_dir).collect()
    assert {r.rows_removed for r in again} == {0}


def test_shared_accounts_keep_their_pages(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])
    tables = {name: table(name, []) for name in SCHEMAS}
    tables["connections"] = table("connections", [(c, "b", "tiktok", account, None, None, False)
                                                  for c, account in (("x", "own"), ("x", "both"), ("y", "both"), ("y", "other"))])
    tables["landed_pages"] = table("landed_pages", [("r", "scraper.tiktok", a, 1, 200, "{}", DAY)
                                                    for a in ("own", "both", "other", "unknown")])
    marked = tenants.belongings(tables, "x")["landed_pages"].where("_gone").collect()
    assert [r.platform_account_id for r in marked] == ["own"]


def test_refresh_publishes_all_tables_or_none(spark, tiny_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(T, "N_TREES", 4)
    planned = rows_of(refresh.full_refresh(spark, tiny_dir, dry_run=True))
    first = rows_of(refresh.full_refresh(spark, tiny_dir, scratch_dir))
    assert [r[:5] + r[6:] for r in first] == [r[:5] + r[6:] for r in planned] and sum(r[2] for r in first) > 0
    tables = published(spark, scratch_dir)
    assert set(tables) == {"bronze", "silver", "gold", "training", "registry"}
    before = rows_of(spark.read.schema(silver.SILVER_SCHEMA).parquet(*tables["silver"]).drop("ingested_at"))

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as broken, pytest.raises(InterruptedError):
        broken.setattr(refresh, "train_models", stop)
        refresh.full_refresh(spark, tiny_dir, scratch_dir)
    assert published(spark, scratch_dir) == tables
    refresh.full_refresh(spark, tiny_dir, scratch_dir)                    # the same batch again
    tables = published(spark, scratch_dir)
    assert len(tables["bronze"]) == 3
    assert rows_of(spark.read.schema(silver.SILVER_SCHEMA).parquet(*tables["silver"]).drop("ingested_at")) == before


def test_manifests_keep_tables_that_are_left_out(spark, scratch_dir):
    assert published(spark, scratch_dir) == {}
    publish(spark, scratch_dir, {"a": ["x", "y"], "b": ["z"]})
    publish(spark, scratch_dir, {"b": ["w"]})
    assert published(spark, scratch_dir) == {"a": ["x", "y"], "b": ["w"]}


def test_client_ids_that_look_like_numbers_stay_apart(spark, scratch_dir):
    source, trained = os.path.join(scratch_dir, "bronze"), []
    for client in ("007", "7"):
        spark.createDataFrame([record(f"p{i}", i, 10 + i, 1, client) for i in range(4)], envelope_schema()
                              ).write.mode("append").parquet(source)
        found = sync.incremental_sync(spark, source, f"{scratch_dir}/sync", after_gold=lambda: trained.append(1))
    assert {tuple(r) for r in found.groupBy("client_id").count().collect()} == {("007", 4), ("7", 4)}
    sync.incremental_sync(spark, source, f"{scratch_dir}/sync", after_gold=lambda: trained.append(1))
    assert len(trained) == 2                                              # nothing new, nothing trained


def test_syncs_append_to_the_same_bronze(spark, tiny_dir, scratch_dir):
    first = ingestion.sync_landed_pages(spark, tiny_dir, scratch_dir).count()
    assert ingestion.sync_landed_pages(spark, tiny_dir, scratch_dir).count() == first > 0
    held = spark.read.parquet(f"{scratch_dir}/bronze")
    assert held.count() == 2 * first and set(SYNC_COLUMNS) < set(held.columns)
