"""Load jobs: reports against SQL restatements, and the laws of the write path."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldcure.plans import loads as P
from fieldcure.session import Run
from fieldcure.sinks.merge import upsert
from fieldcure.sinks.store import TableStore
from tests.oracle import assert_matches_sql, rows_of_spark

CASES = [
    (P.hierarchy_layered_load, P.HIERARCHY_LAYERED_LOAD_SQL),
    (P.recoded_layered_load, P.RECODED_LAYERED_LOAD_SQL),
    (P.flat_layered_load, P.FLAT_LAYERED_LOAD_SQL),
    (P.upsert_gold_households, P.UPSERT_GOLD_HOUSEHOLDS_SQL),
    (P.restart_after_failed_load, P.RESTART_AFTER_FAILED_LOAD_SQL),
    (P.staged_append_load, P.STAGED_APPEND_LOAD_SQL),
    (P.append_new_only, P.APPEND_NEW_ONLY_SQL),
    (P.gated_load, P.GATED_LOAD_SQL),
    (P.schema_guard, P.SCHEMA_GUARD_SQL),
    (P.split_identifiers, P.SPLIT_IDENTIFIERS_SQL),
    (P.latest_export_per_round, P.LATEST_EXPORT_PER_ROUND_SQL),
    (P.append_raw_bronze, P.APPEND_RAW_BRONZE_SQL),
]


def fresh_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="fieldcure-store-"))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_restatement(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, path), path, sql)


def test_upsert_semantics(spark):
    target = spark.createDataFrame([("a", "x", 1, "keep"), ("b", "y", 2, "keep")],
                                   "k string, v string, n int, other string")
    incoming = spark.createDataFrame([("a", None, 5), ("c", "z", 7)], "k string, v string, n int")
    got = {r["k"]: tuple(r) for r in upsert(target, incoming, ["k"]).collect()}
    # an incoming NULL overwrites; target-only columns stay; new keys insert; others untouched
    assert got == {"a": ("a", None, 5, "keep"), "b": ("b", "y", 2, "keep"), "c": ("c", "z", 7, None)}
    twice = upsert(upsert(target, incoming, ["k"]), incoming, ["k"])
    assert rows_of_spark(twice) == rows_of_spark(upsert(target, incoming, ["k"]))


def test_upsert_is_idempotent_across_runs(spark, sf):
    store = fresh_store(spark)
    first = P.upsert_gold_households(spark, sf, Run(run_id="20260101T000000Z-000001"), store)
    second = P.upsert_gold_households(spark, sf, Run(run_id="20260102T000000Z-000002"), store)
    drop = ["_run_id"]
    assert rows_of_spark(first.drop(*drop)) == rows_of_spark(second.drop(*drop))


@pytest.mark.parametrize("stop", ["checks", "bronze"])
def test_restart_gives_one_clean_run(spark, sf, stop):
    run = Run()
    clean_store = fresh_store(spark)
    clean = P.load_households(spark, sf, run, clean_store)
    store = fresh_store(spark)
    P.load_households(spark, sf, run, store, stop_after=stop)
    again = P.load_households(spark, sf, run, store)
    assert rows_of_spark(again) == rows_of_spark(clean)
    bronze = store.read_run("bronze_household", run.run_id)
    assert bronze.count() == spark.read.parquet(f"{sf}/households.parquet").count()


def test_staged_append_rerun_adds_nothing(spark, sf):
    store = fresh_store(spark)
    first = P.staged_append_load(spark, sf, Run(run_id="20260101T000000Z-000001"), store).count()
    assert first > 0
    second = P.staged_append_load(spark, sf, Run(run_id="20260102T000000Z-000002"), store)
    assert second.count() == 0
    # rerunning the first run replaces its own rows rather than doubling them
    again = P.staged_append_load(spark, sf, Run(run_id="20260101T000000Z-000001"), store)
    assert again.count() == first


def test_gold_and_restricted_are_one_to_one(spark, data_root):
    path = os.path.join(data_root, "odd")
    store = fresh_store(spark)
    restricted = P.split_identifiers(spark, path, Run(), store)
    gold = store.current("gold_household")
    assert gold.join(restricted, "root_uuid", "left_anti").count() == 0
    assert restricted.join(gold, "root_uuid", "left_anti").count() == 0
    assert not {"enumerator_name", "enumerator_phone_number", "household_name"} & set(gold.columns)


def test_blocked_exports_write_only_issues(spark, sf):
    store = fresh_store(spark)
    report = P.hierarchy_layered_load(spark, sf, Run(), store)
    blocked = {r["export_id"] for r in report.filter("blocked").collect()}
    issues = store.read_run("issue_log", Run().run_id)
    assert {r["export_id"] for r in issues.select("export_id").distinct().collect()} >= blocked
    if len(blocked) < report.count():
        bronze = store.read_run("bronze_household", Run().run_id)
        assert bronze.filter(F.col("export_id").isin(*blocked)).count() == 0
    else:
        assert store.current("gold_household") is None or store.current("gold_household").count() == 0


def test_flat_load_writes_layers(spark, sf):
    store = fresh_store(spark)
    report = P.flat_layered_load(spark, sf, Run(), store)
    loaded = {r["export_id"] for r in report.filter(~F.col("blocked")).collect()}
    gold = store.current("gold_pharmacy")
    restricted = store.current("restricted_pharmacy")
    assert gold.count() == restricted.count() > 0
    assert "pharmacist_name" not in gold.columns and "pharmacist_name" in restricted.columns
    assert dict(gold.dtypes)["pharmacy_number"] == "int"
    bronze = store.read_run("bronze_pharmacy", Run().run_id)
    assert {r["export_id"] for r in bronze.select("export_id").distinct().collect()} == loaded


def test_schema_guard_refuses_drift_before_writing(spark, sf):
    store = fresh_store(spark)
    first = Run(run_id="20260101T000000Z-000001")
    P.flat_layered_load(spark, sf, first, store)
    stored = store.current("gold_pharmacy")
    # shrink the stored gold table to provoke drift, as an older table version would be
    store.write_version(stored.drop("outlet_type"), "gold_pharmacy", "20260101T000000Z-000002")
    later = Run(run_id="20260102T000000Z-000003")
    with pytest.raises(ValueError, match="gold_pharmacy.outlet_type"):
        P.flat_layered_load(spark, sf, later, store)
    # nothing of the refused run was written
    for table in ("load_report", "issue_log", "bronze_pharmacy"):
        path = f"{store.path(table)}"
        assert not any("20260102T000000Z-000003" in p for p in os.listdir(path))


def test_merge_does_not_shuffle_the_stored_table(spark):
    from fieldcure.sinks.merge import upsert as merge_rows
    store = TableStore(spark, tempfile.mkdtemp(prefix="fieldcure-store-"), buckets=4)
    first = spark.createDataFrame([(str(i), i) for i in range(200)], "k string, v long")
    store.merge(first, "t", "20260101T000000Z-000001", ["k"])
    incoming = spark.createDataFrame([(str(i), -i) for i in range(150, 260)], "k string, v long")
    target = store.current("t", "20260102T000000Z-000002", ["k"])
    plan = merge_rows(target, incoming, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    merged = store.merge(incoming, "t", "20260102T000000Z-000002", ["k"])
    got = {r["k"]: r["v"] for r in merged.collect()}
    assert len(got) == 260 and got["10"] == 10 and got["200"] == -200
