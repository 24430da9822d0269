"""Lookup and profiling jobs against their SQL restatement and brute-force checks."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from fieldcure.plans import audit as A
from fieldcure.plans import lookups as L
from tests.oracle import assert_matches_sql, duck

CASES = [
    (L.scan_lookup_frame, L.SCAN_LOOKUP_FRAME_SQL),
    (L.decode_codes, L.DECODE_CODES_SQL),
    (L.decode_by_prefix, L.DECODE_BY_PREFIX_SQL),
    (L.unresolved_codes, L.UNRESOLVED_CODES_SQL),
    (L.recode_counts, L.RECODE_COUNTS_SQL),
    (A.value_frequencies, A.VALUE_FREQUENCIES_SQL),
    (A.duplicate_codes, A.DUPLICATE_CODES_SQL),
    (A.status_counts, A.STATUS_COUNTS_SQL),
    (A.infer_cycle, A.INFER_CYCLE_SQL),
    (A.run_summary, A.RUN_SUMMARY_SQL),
    (A.sample_issues, A.SAMPLE_ISSUES_SQL),
    (A.export_by_round, A.EXPORT_BY_ROUND_SQL),
    (A.approx_distinct_households, A.APPROX_DISTINCT_HOUSEHOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_restatement(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_value_frequencies_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {(r["column"], r["value"]): r["rows"] for r in A.approx_value_frequencies(spark, path).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(path).sql(
        A.VALUE_FREQUENCIES_SQL.replace("WHERE rank <= 50", "")).fetchall()}
    nonblank = Counter()
    for (c, _), n in exact.items():
        nonblank[c] += n
    for (c, v), n in got.items():
        assert n <= exact[(c, v)]
        assert n >= exact[(c, v)] - 0.01 * nonblank[c]
    for c in nonblank:
        counts = sorted((n for (cc, _), n in exact.items() if cc == c), reverse=True)
        fiftieth = counts[49] if len(counts) >= 50 else 0
        for (cc, v), n in exact.items():
            if cc == c and n > fiftieth + 0.01 * nonblank[c]:
                assert (c, v) in got, (c, v)
        assert sum(1 for (cc, _) in got if cc == c) <= 50


def test_approx_distinct_households(spark, sf):
    got = {r["username"]: r["households"] for r in A.approx_distinct_households(spark, sf).collect()}
    from fieldcure.plans import sqltext as Q
    exact = dict(duck(sf).sql(
        f"SELECT {Q.strip('username')}, count(DISTINCT {Q.HH_KEY}) FROM households GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for u, n in exact.items():
        assert abs(got[u] - n) <= 0.05 * n
