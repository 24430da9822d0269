"""Cast jobs against their SQL restatement, plus cases written out by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from fieldcure.plans import casts as P
from tests.oracle import assert_matches_sql

CASES = [
    (P.cast_strict, P.CAST_STRICT_SQL),
    (P.cast_temporal, P.CAST_TEMPORAL_SQL),
    (P.cast_lenient, P.CAST_LENIENT_SQL),
    (P.cast_by_declared_type, P.CAST_BY_DECLARED_TYPE_SQL),
    (P.fit_varchar, P.FIT_VARCHAR_SQL),
    (P.cast_failures, P.CAST_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_restatement(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, path), path, sql)
