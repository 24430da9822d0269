"""Household reviews against SQL restatements and exports made up for these tests."""

from __future__ import annotations

import os

import pytest
from fieldcure.plans import household_reviews as R
from fieldcure.session import Run
from fieldcure.sinks.store import TableStore
from tests.oracle import assert_matches_sql

OK, NO = "validation_status_approved", "validation_status_not_approved"
CASES = [
    (R.load_dry_run, R.LOAD_DRY_RUN_SQL),
    (R.treatment_age_check, R.TREATMENT_AGE_CHECK_SQL),
    (R.repeated_households, R.REPEATED_HOUSEHOLDS_SQL),
    (R.household_history, R.HOUSEHOLD_HISTORY_SQL),
    (R.enumerator_scorecard, R.ENUMERATOR_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_restatement(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, path), path, sql)


def write(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_dry_run_lists_what_refuses_an_export(spark, tmp_path):
    write(spark, tmp_path, "households", "export_id long, _uuid string, meta_root_uuid string, _validation_status string, today string", [
        (1, "a", "uuid:a", OK, "2026-04-30"), (1, "a", "uuid:a", OK, "2026-04-30"), (1, "b", " ", OK, ""), (1, "x", "uuid:x", NO, "never"),
        (2, "c2", "uuid:c", OK, "30/4/2026"), (2, "a", "uuid:other", OK, "2026-04-30"), (3, "d", None, OK, "2026-02-30"), (4, "e", None, NO, "")])
    write(spark, tmp_path, "loaded_households", "root_uuid string, submission_uuid string", [("uuid:a", "a"), ("uuid:c", "c1")])
    store = TableStore(spark, f"{tmp_path}/store")
    report = R.load_dry_run(spark, str(tmp_path), Run(), store)
    assert rows_of(report) == [(1, 2, 1, 1, 0, 0, False), (2, 2, 0, 1, 1, 0, True), (3, 1, 1, 0, 0, 1, True), (4, 0, 0, 0, 0, 0, False)]
    assert rows_of(store.read_run("key_conflicts", Run().run_id).drop("_run_id")) == [(2, "a", "uuid:other", "uuid:a")]
    assert rows_of(store.read_run("unreadable_dates", Run().run_id).drop("_run_id")) == [(3, "uuid:d", "2026-02-30")]


def test_treated_children_outside_the_ages(spark, tmp_path):
    # Made-up children: 60 months by birth date, 59 a day earlier, 70 stated, not swallowed, and one whose later row was corrected.
    write(spark, tmp_path, "households", "export_id long, row_no int, _uuid string, today string", [
        (1, 1, "a", "2026-05-09"), (1, 2, "a", "2026-05-10"), (2, 1, "a", "2026-05-09")])
    kid = [(1, 1, "C1", "Ki", "5/10/2021", "Yes"), (1, 2, "C2", "Lu", "11 May 2021", "yes"), (1, 3, " C3 ", "Mo - 70 months", "", "yes"),
           (1, 4, "C4", "Nu - 70 months", "", "no"), (1, 5, "C5", "Ob - 0 months", "", "yes"), (2, 1, "C5", "Ob - 10 months", "", "yes"), (1, 6, "", "Pi - 99", "", "yes")]
    write(spark, tmp_path, "children", "export_id long, row_no int, child_id string, child_name string, dob string, swallow string, drug_offer string, "
          "_submission_uuid string, _submission_meta_root_uuid string, _submission_validation_status string", [(*k, "YES", "a", "", OK) for k in kid])
    assert rows_of(R.treatment_age_check(spark, str(tmp_path))) == [("uuid:a", "C1", None, 60), ("uuid:a", "C3", 70, None)]


@pytest.mark.parametrize("hot_rows", [None, "1"])
def test_households_registered_twice(spark, tmp_path, hot_rows):
    # Made-up households: a and b share a code, b and c a name in one place; d is in another round, e on hold, f and g have blanks only.
    rows = [("a", 1, "X1", "p", "Ada"), ("b", 1, "x1 ", "q", "Bo  Li"), ("c", 1, "", "q", "bo\tli"), ("d", 2, "X1", "q", "Bo Li"),
            ("f", 1, "", "", ""), ("g", 1, None, None, None), ("h", 9, "X1", "p", "Ada")]
    data = [(f"uuid:{u}", u, e, i, OK, c, p, n) for i, (u, e, c, p, n) in enumerate(rows)] + [("uuid:e", "e", 1, 90, NO, "X1", "p", "Ada")]
    write(spark, tmp_path, "households", "meta_root_uuid string, _uuid string, export_id long, row_no int, _validation_status string, unique_code string, "
          "community_name string, head_name string", data + data[:2])
    write(spark, tmp_path, "survey_exports", "export_id long, round_code string", [(1, "st1_c1"), (2, "st1_c2")])
    if hot_rows:
        spark.conf.set("fieldcure.hotKeyRows", hot_rows)
    try:
        got = rows_of(R.repeated_households(spark, str(tmp_path)))
    finally:
        spark.conf.unset("fieldcure.hotKeyRows")
    assert got == [(f"uuid:{u}", "st1_c1", "uuid:a", 3) for u in "abc"]


def test_only_shared_names_are_followed_between_codes(spark, tmp_path, monkeypatch):
    # Made-up households: 40 under four codes, two of which share one name.
    rows = [(f"uuid:{n:02}", f"{n:02}", 1, n, OK, f"X{n % 4}", "p", "Ada" if n in (4, 5) else f"N{n}") for n in range(40)]
    write(spark, tmp_path, "households", "meta_root_uuid string, _uuid string, export_id long, row_no int, _validation_status string, unique_code string, "
          "community_name string, head_name string", rows)
    write(spark, tmp_path, "survey_exports", "export_id long, round_code string", [(1, "st1_c1")])
    links, components = [], R.components
    monkeypatch.setattr(R, "components", lambda found: links.extend(found.collect()) or components(found))
    got = rows_of(R.repeated_households(spark, str(tmp_path)))
    assert got == [(f"uuid:{n:02}", "st1_c1", f"uuid:{(0, 0, 2, 3)[n % 4]:02}", (20, 20, 10, 10)[n % 4]) for n in range(40)]
    assert len(links) == 2


def test_history_keeps_states_that_return(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(R, "HISTORY_BLOCK", 2)
    rows = [(1, 1, "a", ""), (1, 2, "a", None), (1, 3, "a", OK), (1, 4, "a", OK), (1, 4, "a", OK), (3, 1, "a", OK), (4, 1, "b", OK), (6, 1, "a", OK)]
    write(spark, tmp_path, "households", "export_id long, row_no int, _uuid string, _validation_status string, meta_root_uuid string",
          [(*r, "uuid:a") for r in rows])
    assert rows_of(R.household_history(spark, str(tmp_path))) == [
        ("uuid:a", 1, "a", None, 1, 1), ("uuid:a", 2, "a", OK, 1, 4), ("uuid:a", 3, "b", OK, 4, 6), ("uuid:a", 4, "a", OK, 6, None)]


def test_scorecard_counts_interviews_once(spark, tmp_path):
    day = "2026-04-30T10:"
    rows = [("a", "a1", 1, 1, "Eno", OK, day + "00:00", day + "10:00", "1"), ("a", "a2", 2, 1, "Eno", NO, day + "00:00", day + "20:30", "1"),
            ("b", "b", 1, 2, "Eno ", OK, day + "00:00.900+01:00", "2026-04-30 10:10:00", " "), ("c", "c", 1, 3, "eno", OK, day + "10:00", day + "00:00", "1"),
            ("d", "d", 1, 4, " ", None, "", "", None)]
    write(spark, tmp_path, "households", "meta_root_uuid string, _uuid string, export_id long, row_no int, username string, _validation_status string, "
          "start string, end string, _gps_capture_latitude string, _gps_capture_longitude string", [(*r, "2") for r in rows + rows[:1]])
    assert rows_of(R.enumerator_scorecard(spark, str(tmp_path))) == [
        ("Eno", 2, 1, 1, 1, 15.25), ("eno", 1, 0, 0, 0, None), (None, 1, 0, 0, 1, None)]
