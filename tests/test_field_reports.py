"""Supervisors' reports against SQL restatements and hand-made rows."""

from __future__ import annotations

import os

import pytest

from fieldcure.plans import field_reports as R
from tests.oracle import assert_matches_sql

CASES = [
    (R.overlapping_interviews, R.OVERLAPPING_INTERVIEWS_SQL),
    (R.reconcile_stored_households, R.RECONCILE_STORED_HOUSEHOLDS_SQL),
    (R.sample_completion, R.SAMPLE_COMPLETION_SQL),
    (R.drug_stock_by_district, R.DRUG_STOCK_BY_DISTRICT_SQL),
    (R.treatment_coverage, R.TREATMENT_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_restatement(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, path), path, sql)


def test_answer_changes(spark, tmp_path):
    # Made-up answers: the second version edits the name and empties the ward; the third is unchanged
    # and landed twice; the other submission has one version only.
    rows = [("uuid:a", "1", 1, 1, "Ada", "north ", "3"), ("uuid:a", "2", 2, 1, "Ada B", " ", "3"),
            ("uuid:a", "2", 3, 4, "Ada B", None, " 3"), ("uuid:a", "2", 3, 4, "Ada B", None, " 3"),
            (" ", "b", 1, 2, "Bo", "south", "4")]
    spark.createDataFrame(rows, "meta_root_uuid string, _uuid string, export_id long, row_no int, head_name string, "
                                "wards string, remarks string").write.parquet(f"{tmp_path}/households.parquet")
    spec = [("household", "head_name", "household_name", "keep", "none", "STRING", "yes"),
            ("household", "wards", "ward", "drop", "none", "STRING", ""),
            ("household", "wards", "ward_again", "keep", "none", "STRING", ""),
            ("household", "remarks", "remarks", "keep", "none", "STRING", ""),
            ("household", "absent", "absent", "keep", "none", "STRING", "")]
    spark.createDataFrame(spec, "sheet string, kobo_name string, db_name string, action string, transform string, "
                                "db_type string, identifier string").write.parquet(f"{tmp_path}/field_map.parquet")
    got = sorted(tuple(r) for r in R.answer_change_log(spark, str(tmp_path)).collect())
    assert got == [("uuid:a", 2, 1, "head_name", "***", "***"), ("uuid:a", 2, 1, "wards", "north", None)]
