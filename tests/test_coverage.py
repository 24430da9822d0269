"""Staging with audit, and the root-and-repeat coverage load."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fieldcure.operators.hierarchy import cascade_approval
from fieldcure.plans import coverage as P
from fieldcure.session import Run
from fieldcure.sinks.store import TableStore


def test_stage_and_audit(spark, sf):
    store = TableStore(spark, tempfile.mkdtemp(prefix="fieldcure-store-"))
    audit = P.stage_and_audit(spark, sf, Run(), store)
    kinds = {(r["sheet"], r["kind"]) for r in audit.select("sheet", "kind").distinct().collect()}
    assert ("household", "top_value") in kinds and ("household", "duplicate_code") in kinds
    staged = store.current("staged_child")
    assert {"mother_code", "mother_code_pull", "household_code"} <= set(staged.columns)
    assert staged.count() == spark.read.parquet(f"{sf}/children.parquet").count()
    assert audit.filter("rank > 50").count() == 0


def test_coverage_load_blocks_on_rules_and_loads_when_asked(spark, sf):
    store = TableStore(spark, tempfile.mkdtemp(prefix="fieldcure-store-"))
    out = {r["table"]: r["rows"] for r in P.star_coverage_load(spark, sf, Run(), store).collect()}
    assert out["rule_report"] > 0 and out["clean_household"] == 0
    store = TableStore(spark, tempfile.mkdtemp(prefix="fieldcure-store-"))
    out = {r["table"]: r["rows"] for r in P.star_coverage_load(spark, sf, Run(), store, block_on_rules=False).collect()}
    assert out["clean_household"] > 0 and out["clean_household"] == out["restricted_household"]
    gold = store.current("clean_household")
    assert "enumerator_phone_number" not in gold.columns
    assert dict(gold.dtypes)["household_size"] == "int"
    kids = store.current("clean_child")
    assert kids.join(gold, "root_uuid", "left_anti").count() == 0


def survey_folder(spark, tiny, **changed):
    """A folder with the tables of ``tiny``, some of them replaced."""
    folder = tempfile.mkdtemp(prefix="fieldcure-survey-")
    for name in os.listdir(tiny):
        if name.removesuffix(".parquet") not in changed:
            os.symlink(os.path.join(tiny, name), os.path.join(folder, name))
    for table, rows in changed.items():
        rows.write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_children_without_a_code_are_listed(spark, tiny):
    kids = spark.read.parquet(f"{tiny}/children.parquet").withColumn("dob", F.lit(""))
    homes = spark.read.parquet(f"{tiny}/households.parquet").withColumn("today", F.lit(""))
    folder = survey_folder(spark, tiny, households=homes, children=kids.withColumn("child_id", F.when(F.col("row_no") % 3 > 0, F.col("child_id"))))
    store = TableStore(spark, tempfile.mkdtemp(prefix="fieldcure-store-"))
    out = {r["table"]: r["rows"] for r in P.star_coverage_load(spark, folder, Run(), store, block_on_rules=False).collect()}
    listed = {(r.export_id, r.row_no) for r in store.current("key_issues").filter("column = 'child_code'").collect()}
    approved = cascade_approval(kids, homes).filter("row_no % 3 = 0")
    assert listed == {(r.export_id, r.row_no) for r in approved.collect()} and out["key_issues"] >= len(listed) > 0
    assert store.current("clean_child").filter("child_code is null").count() == 0


def made_up_rows(table, rows):
    """Rows for a survey table: blank answers but for the given columns."""
    types = {f.name: f.dataType.simpleString() for f in table.schema}
    blank = {c: "" if t == "string" else None for c, t in types.items()}
    return table.sparkSession.createDataFrame([tuple((blank | r)[c] for c in types) for r in rows], table.schema)


def test_clean_tables_hold_labels_ages_and_the_latest_row_of_each_key(spark, tiny):
    # Made-up submissions: u1 comes again in a later export under another index, u3 has an impossible date.
    good = {"_validation_status": "validation_status_approved", "states": "2", "unique_code": "C1-01x01-0001", "row_no": 1}
    export, other, bad = [r.export_id for r in spark.read.parquet(f"{tiny}/survey_exports.parquet")
                          .filter("survey = 'household' and status = 'complete'").orderBy("export_id").limit(3).collect()]
    frame = spark.read.parquet(f"{tiny}/place_frame.parquet").filter("lga_code = trim(lga_code) and lga_code not like '0%'").first()
    homes = made_up_rows(spark.read.parquet(f"{tiny}/households.parquet"), [
        good | {"export_id": export, "_id": 1, "_uuid": "u1", "_index": "1", "meta_root_uuid": "uuid:r1", "lgas": frame.lga_code, "household_size": "5.9", "today": "2026-04-30"},
        good | {"export_id": other, "_id": 1, "_uuid": "u1", "_index": "7", "meta_root_uuid": "uuid:r1", "lgas": frame.lga_code, "household_size": "6", "today": "30/04/2026"},
        good | {"export_id": other, "_id": 2, "_uuid": "u2", "_index": "8", "row_no": 2, "_validation_status": ""},
        good | {"export_id": bad, "_id": 3, "_uuid": "u3", "_index": "1", "today": "2026-02-30"}])
    repeat = {"_submission_validation_status": "validation_status_approved", "_submission_uuid": "u1", "export_id": other}
    kids = made_up_rows(spark.read.parquet(f"{tiny}/children.parquet"), [
        repeat | {"export_id": export, "row_no": 1, "child_id": "C1", "child_name": "Ada - 13 months"},
        repeat | {"row_no": 1, "child_id": "C1", "child_name": "Ada - 14 months", "dob": "1 March 2025"},
        repeat | {"row_no": 2, "child_id": "C2", "child_name": "Obi"},
        repeat | {"row_no": 3, "child_id": "C1", "_submission_uuid": "u2"},
        repeat | {"row_no": 4, "child_id": " "}])
    folder, store = survey_folder(spark, tiny, households=homes, children=kids), TableStore(spark, tempfile.mkdtemp(prefix="fieldcure-store-"))
    out = {r["table"]: r["rows"] for r in P.star_coverage_load(spark, folder, Run(), store, block_on_rules=False).collect()}

    assert [tuple(r) for r in store.current("clean_household").select("root_uuid", "household_size", F.col("visit_date").cast("string"), "export_id").collect()] == [("uuid:r1", 6, "2026-04-30", other)]
    labels = {r.lga_label.strip() for r in spark.read.parquet(f"{tiny}/place_frame.parquet").filter(F.trim("lga_code") == frame.lga_code).collect()}
    assert store.current("clean_household").first().lga in labels
    found = store.current("clean_child").select("root_uuid", "child_code", "age_months", F.col("date_of_birth").cast("string"), "lga")
    assert sorted(map(tuple, found.collect())) == [("uuid:r1", "C1", 14, "2025-03-01", store.current("clean_household").first().lga),
                                                   ("uuid:r1", "C2", None, None, store.current("clean_household").first().lga)]
    assert "child_name" not in store.current("clean_child").columns and store.current("restricted_child").filter("child_name = 'Ada'").count() == 1
    assert [tuple(r) for r in store.current("date_issues").collect()] == [("household", bad, 1, "today")]
    assert [tuple(r) for r in store.current("key_issues").collect()] == [("child", other, 4, "child_code")]
    # Rows counted while writing are those that a plain count finds.
    assert {t: store.current(t).count() for t in out if t != "partner_extract"} == {t: n for t, n in out.items() if t != "partner_extract"}
