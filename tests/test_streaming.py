"""Streaming jobs: SQL restatements, and a restart from checkpoint without loss or doubling."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldcure.plans import streams as P
from fieldcure.sinks.store import TableStore
from fieldcure.streaming import exports as S
from tests.oracle import assert_matches_sql, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_restatement(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_matches_sql(P.streaming_submission_upsert(spark, path), path, P.STREAMING_SUBMISSION_UPSERT_SQL)
    assert_matches_sql(P.streaming_district_counts(spark, path), path, P.STREAMING_DISTRICT_COUNTS_SQL)


def test_restart_from_checkpoint(spark, sf):
    households = spark.read.parquet(f"{sf}/households.parquet")
    landing = tempfile.mkdtemp(prefix="fieldcure-landing-")
    base = tempfile.mkdtemp(prefix="fieldcure-stream-")
    # Land the early exports first, run, then land the rest and resume from the checkpoint.
    households.filter(F.col("export_id") <= 5).write.parquet(f"{landing}/part1")
    rows = S.export_stream(spark, f"{landing}/*", households.schema, files_per_batch=2)
    store = TableStore(spark, base)
    S.run_submission_upsert(rows, store, f"{base}/ck_latest")
    S.run_district_counts(rows, store, f"{base}/ck_district")
    households.filter(F.col("export_id") > 5).write.parquet(f"{landing}/part2")
    latest = S.run_submission_upsert(rows, store, f"{base}/ck_latest")
    counts = S.run_district_counts(rows, store, f"{base}/ck_district")
    got = latest.filter("approved").select("root_uuid", "submission_uuid", "export_id", "row_no")
    assert_matches_sql(got, sf, P.STREAMING_SUBMISSION_UPSERT_SQL)
    assert_matches_sql(counts, sf, P.STREAMING_DISTRICT_COUNTS_SQL)
    # a third run with nothing new changes nothing
    again = S.run_district_counts(rows, store, f"{base}/ck_district")
    assert rows_of_spark(again) == rows_of_spark(counts)


def test_batches_are_bounded_by_bytes(spark, tiny):
    households = spark.read.parquet(f"{tiny}/households.parquet")
    landing, base = tempfile.mkdtemp(prefix="fieldcure-landing-"), tempfile.mkdtemp(prefix="fieldcure-stream-")
    households.repartition(6).write.parquet(f"{landing}/part")
    sizes = [e.stat().st_size for e in os.scandir(f"{landing}/part") if e.name.endswith(".parquet")]
    store = TableStore(spark, base)
    found = []
    for name, limit in (("all", sum(sizes)), ("each", 1)):
        rows = S.export_stream(spark, f"{landing}/*", households.schema, bytes_per_batch=limit)
        found.append(rows_of_spark(S.run_submission_upsert(rows, store, f"{base}/ck_{name}", name)))
        batches = [d for d in os.listdir(f"{base}/{name}") if d.startswith("_run_id=")]
        assert len(batches) == (1 if name == "all" else len(sizes))
    assert found[0] == found[1]
