"""The analysts' tables on exports made up for these tests, and the household loads' layers cell by cell."""

from __future__ import annotations

import pytest

from fieldcure.plans import loads, survey_tables
from fieldcure.session import Run
from fieldcure.sinks.store import TableStore

OK, HOLD = "validation_status_approved", "validation_status_on_hold"
TABLES = {
    "households": ("export_id long, row_no int, _uuid string, meta_root_uuid string, _validation_status string, _index string, "
                   "states string, lgas string, lga_confirm string, wards string, cycle string, head_name string, household_size string", [
                       (1, 1, "a1", "uuid:a", OK, "1", "2", "", "fika", "old_town", "", "Ada", "5.0"),
                       (1, 2, "b1", None, HOLD, "2", "", "203", "", "", "", "Bo", "x"),
                       (2, 1, "a2", "uuid:a", HOLD, "1", "2", "204", "", "", "", "Ada", "6"),
                       (2, 2, "c1", "uuid:c", OK, "2", None, " 205 ", "", "new", "", "Cy", "many")]),
    "mothers": ("export_id long, row_no int, _submission_uuid string, _submission_meta_root_uuid string, "
                "_submission_validation_status string, _index string, _parent_index string, unique_code1 string, mother_name string", [
                    (1, 1, "a1", "uuid:a", OK, "1", "1", "M1", "Mo"), (2, 1, "c1", "uuid:c", OK, "1", "2", "M1", "Mi")]),
    "children": ("export_id long, row_no int, _submission_uuid string, _submission_meta_root_uuid string, "
                 "_submission_validation_status string, _parent_index string, child_id string, motherid string, child_name string, "
                 "dob string, weight_kg string", [
                     (1, 1, "a1", "uuid:a", OK, "1", "C1", "M9", "Ki - 14 months", "2025-02-30", "9.5"),
                     (2, 1, "c1", "uuid:c", OK, "1", "C1", "M1", "Lu", "2025-02-03", "heavy")]),
    "survey_exports": ("export_id long, round_code string", [(1, "st4_c1"), (2, "st4_c2")]),
    "field_map": ("sheet string, kobo_name string, db_name string, action string, transform string, db_type string, identifier string", [
        ("household", "states", "state", "keep", "none", "STRING", ""), ("household", "head_name", "household_name", "keep", "none", "STRING", "yes"),
        ("household", "household_size", "household_size", "keep", "int_text", "INT", ""), ("household", "roof", "roof", "keep", "none", "STRING", ""),
        ("mother", "unique_code1", "mother_code", "keep", "none", "STRING", ""), ("mother", "mother_name", "mother_name", "keep", "none", "STRING", "yes"),
        ("child", "child_name", "child_name", "keep", "split_name_age", "STRING", "yes"),
        ("child", "", "age_months", "keep", "derived_from_name", "SMALLINT", ""), ("child", "weight_kg", "weight_kg", "keep", "none", "DOUBLE", "")]),
    "code_labels": ("dictionary string, code string, label string", []),
}


@pytest.fixture
def survey(spark, tmp_path):
    def write(**extra):
        for name, (schema, rows) in TABLES.items():
            spark.createDataFrame(rows + extra.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path), TableStore(spark, f"{tmp_path}/store")
    return write


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_recoded_load_writes_every_layer(spark, survey):
    folder, store = survey()
    report = loads.recoded_layered_load(spark, folder, Run(), store)
    assert _rows(report, "export_id", "repaired", "blocked") == [(1, 1, False), (2, 0, False)]
    assert _rows(store.read_run("bronze_household", Run().run_id), "_uuid", "household_size") == [
        ("a1", "5.0"), ("a2", "6"), ("b1", "x"), ("c1", "many")]
    home = ["root_uuid", "state", "lga", "ward", "cycle", "household_size"]
    assert _rows(store.current("silver_household"), *home) == [
        ("uuid:a", "2", "204", None, "2", "6"), ("uuid:b1", "4", "203", None, "1", "x"), ("uuid:c", "4", "205", "new", "2", "many")]
    # the household approved first and on hold later keeps its approved answers
    assert _rows(store.current("gold_household"), *home) == [
        ("uuid:a", "2", "Fika", "old town", "1", 5), ("uuid:c", "4", "205", "new", "2", None)]
    assert _rows(store.current("restricted_household"), "root_uuid", "household_name") == [("uuid:a", "Ada"), ("uuid:c", "Cy")]
    assert "household_name" not in store.current("gold_household").columns
    assert _rows(store.current("gold_mother"), "root_uuid", "mother_code", "state", "lga") == [
        ("uuid:a", "M1", "2", "Fika"), ("uuid:c", "M1", "4", "205")]
    assert _rows(store.current("gold_child"), "root_uuid", "child_code", "mother_code", "lga", "cycle", "age_months", "weight_kg") == [
        ("uuid:a", "C1", "M1", "Fika", "1", 14, 9.5), ("uuid:c", "C1", "M1", "205", "2", None, None)]
    issues = _rows(store.read_run("issue_log", Run().run_id), "table_name", "check_type", "column_name", "value")
    assert issues == [("child", "mother_code_from_parent", None, None), ("child", "type", "weight_kg", "heavy"),
                      ("household", "mapped_column_missing", "roof", None), ("household", "type", "household_size", "x")]


def test_hierarchy_load_refuses_only_the_faulty_export(spark, survey):
    # typed mother code M9 has no mother row in export 1
    folder, store = survey()
    report = loads.hierarchy_layered_load(spark, folder, Run(), store)
    assert _rows(report, "export_id", "orphans", "blocked") == [(1, 1, True), (2, 0, False)]
    assert _rows(store.current("silver_household"), "root_uuid") == [("uuid:a",), ("uuid:c",)]


def test_child_analysis_table(spark, survey):
    folder, store = survey(children=[(2, 2, "a2", "uuid:a", OK, "1", "C1", "M1", "Ki - 15", "2025-02-03", "10"),
                                     (2, 3, "c1", "uuid:c", OK, "1", " ", "M1", "No Code", "", "")])
    got = survey_tables.child_analysis_table(spark, folder, Run(), store)
    # in export 2 household a is on hold, so its row of export 1 stays the latest that counts
    assert _rows(got.withColumn("date_of_birth", got.date_of_birth.cast("string")), *got.columns) == [
        ("uuid:a", "C1", "M1", "2", "Fika", "old town", "1", 14, None, 9.5),
        ("uuid:c", "C1", "M1", "4", "205", "new", "2", None, "2025-02-03", None)]
    assert _rows(store.current("restricted_child"), "root_uuid", "child_name") == [("uuid:a", "Ki"), ("uuid:c", "Lu")]
    assert _rows(store.read_run("issue_log", Run().run_id), "check_type", "column_name", "value") == [
        ("blank_key", None, None), ("mapped_column_missing", "roof", None), ("mother_code_from_parent", None, None),
        ("type", "date_of_birth", "2025-02-30"), ("type", "weight_kg", "heavy")]


def test_coverage_merge_refuses_faulty_exports_whole(spark, tmp_path):
    homes = [(1, 1, "a1", "uuid:a", OK, "st1_c1", "101", "Ada", "1"), (1, 2, "b1", "", HOLD, "st1_c1", "999", "Bo", "2"),
             (2, 1, "a2", "uuid:a", OK, "st1_c1", "", "Ada", "3"),
             (3, 1, "d1", "uuid:d", OK, "st1_c1", "101", "Di", "4"), (3, 2, "d2", "uuid:d", HOLD, "st1_c1", "101", "Di", "4"),
             (4, 1, "e1", "uuid:e", OK, "st1_c1", "101", "Ed", "5"), (5, 1, "f1", "uuid:f", OK, "st1_c1", "101", "Fa", "6")]
    kids = [(1, 1, "a1", "", OK, "C1", "Ki - 7 months"), (1, 2, "b1", "", OK, "C1", "Lu - 8"), (2, 1, "a2", "uuid:a", HOLD, "C1", "Ki - 9"),
            (4, 1, "e1", "uuid:e", OK, " ", "No Code"), (5, 1, "gone", "uuid:gone", HOLD, "C1", "Orphan")]
    nets = [(2, 1, "a2", "uuid:a", OK, "N1")]
    system = "export_id long, row_no int, _submission_uuid string, _submission_meta_root_uuid string, _submission_validation_status string, "
    for name, rows, schema in (
            ("coverage_households", homes, "export_id long, row_no int, _uuid string, meta_root_uuid string, _validation_status string, "
             "round_code string, lgas string, household_name string, hh_phoneno string"),
            ("coverage_children", kids, system + "child_id string, child_name string"), ("coverage_nets", nets, system + "net_id string"),
            ("place_frame", [("st1_c1", "101", "Alpha"), ("st1_c1", "101", "Beta")], "round_code string, lga_code string, lga_label string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    store = TableStore(spark, f"{tmp_path}/store")
    got = survey_tables.coverage_round_merge(spark, str(tmp_path), Run(), store)
    assert _rows(got, *got.columns) == [
        ("child", "uuid:a", "C1", 1, None, 7), ("household", "uuid:a", None, 2, None, None), ("net", "uuid:a", "N1", 2, None, None)]
    assert _rows(store.read_run("issue_log", Run().run_id), "export_id", "table", "problem", "keys") == [
        (3, "household", "duplicate_key", 1), (4, "child", "blank_key", 1), (5, "child", "no_parent", 1)]
    assert _rows(store.current("restricted_household"), "root_uuid", "phone") == [("uuid:a", "3")]
