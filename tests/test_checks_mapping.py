"""Validation and mapping jobs against SQL restatements and brute-force Python versions."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fieldcure.plans import checks as C
from fieldcure.plans import mapping as M
from tests.oracle import assert_matches_sql

WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                              0x2028, 0x2029, 0x202F, 0x205F, 0x3000])

CASES = [
    (C.blank_keys, C.BLANK_KEYS_SQL),
    (C.duplicate_keys, C.DUPLICATE_KEYS_SQL),
    (C.mask_issues, C.MASK_ISSUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_restatement(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, path), path, sql)


def _records(path, table):
    return pq.read_table(os.path.join(path, f"{table}.parquet")).to_pylist()


def _s(v):
    return None if v is None else v.strip(WS)


def _blank(v):
    return v is None or _s(v).lower() in ("", "nan", "none", "na")


def _choices(x):
    """The whole answer, unquoted and in lower case, and each of its options."""
    text = re.sub('^"+|"+$', "", _s(x or "")).lower()
    return {text, *text.split()}


def _num(x):
    s = "" if x is None else _s(x)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def _cond(rule, row):
    x = row.get(rule["cond_column"], "") if rule["cond_column"] in row else ""
    op = rule["cond_op"]
    if op == "eq":
        return not _choices(x).isdisjoint(rule["cond_values"])
    if op == "filled":
        return not _blank(x)
    n = _num(x)
    return n is not None and {"gt0": n > 0, "eq0": n == 0, "eq1": n == 1}[op]


def brute_rule_checks(path):
    out = Counter()
    rules = _records(path, "rule_specs")
    for sheet, table in C.SURVEY_SHEETS.items():
        rows = _records(path, table)
        mine = [r for r in rules if r["sheet"] == sheet and r["kind"] != "standardize"]
        for row in rows:
            for r in mine:
                for t in r["targets"]:
                    if t not in row:
                        continue
                    y = row[t]
                    k = r["kind"]
                    if k == "required":
                        bad = _blank(y)
                    elif k == "not_integer":
                        bad = _blank(y) or bool(re.fullmatch(r"[0-9]+", _s(y)))
                    elif k == "blank_if":
                        bad = _cond(r, row) and not _blank(y)
                    elif k == "blank_unless":
                        bad = not _cond(r, row) and not _blank(y)
                    else:
                        bad = _cond(r, row) and _blank(y)
                    if bad:
                        out[(r["rule_id"], sheet, row["export_id"], row["row_no"], t)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rule_checks_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = Counter(tuple(r) for r in C.rule_checks(spark, path).collect())
    assert got == brute_rule_checks(path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_standardize_flags_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rules = _records(path, "rule_specs")
    want = Counter()
    for sheet in ("household", "child"):
        cols = [t for r in rules if r["sheet"] == sheet and r["kind"] == "standardize" for t in r["targets"]]
        for row in _records(path, C.SURVEY_SHEETS[sheet]):
            for c in cols:
                if c not in row or row[c] is None:
                    continue
                s = _s(row[c])
                v = {"1": "yes", "1.0": "yes", "0": "no", "0.0": "no"}.get(s, s)
                if v.lower() in ("yes", "no"):
                    v = v.lower()
                if v != "" and v.lower() not in ("yes", "no", "nan", "none"):
                    want[(sheet, row["export_id"], row["row_no"], c, s)] += 1
    got = Counter(tuple(r) for r in C.standardize_flags(spark, path).collect())
    assert got == want


def test_select_and_conform(spark, sf):
    fm = [r for r in _records(sf, "field_map") if r["sheet"] == "household"]
    rows = _records(sf, "households")
    headers = set(rows[0])
    sel = M.select_mapped(spark, sf)
    kept = {}
    for r in fm:
        if r["action"] == "keep" and r["kobo_name"].strip() and r["kobo_name"] in headers:
            kept[r["db_name"]] = r["kobo_name"]
    assert sorted(sel.columns) == sorted(kept)
    want = Counter(tuple(row[kept[c]] for c in sel.columns) for row in rows)
    assert Counter(tuple(r) for r in sel.collect()) == want
    conf = M.conform_to_mapping(spark, sf)
    assert "toilet_facility" in conf.columns and "lga" in conf.columns
    assert conf.filter("toilet_facility IS NOT NULL").count() == 0
    assert "lga_confirm" not in conf.columns


def test_headers(spark, sf):
    s = {(r["table"], r["source"]): (r["target"], r["collides"]) for r in M.sanitize_headers(spark, sf).collect()}
    assert s[("households", "_gps_capture_latitude")] == ("_gps_capture_latitude", False)
    assert len(M.drop_unnamed(spark, sf).collect()) == len(s)
    d = M.dedupe_headers(spark, sf).collect()
    assert all(r["source"].replace(".", "_") == r["name"] for r in d)
    warn = {(r["sheet"], r["kobo_name"]) for r in M.mapping_warnings(spark, sf).collect()}
    assert ("household", "toilet_type") in warn


def test_dedupe_rule():
    from fieldcure.operators.mapping import dedupe_headers
    assert dedupe_headers(["index", "Index", "a.b", "INDEX"]) == ["index", "Index_1", "a_b", "INDEX_2"]


@pytest.mark.parametrize("job,sql", [(M.sanitize_headers, M.SANITIZE_HEADERS_SQL), (M.drop_unnamed, M.DROP_UNNAMED_SQL),
                                     (M.dedupe_headers, M.DEDUPE_HEADERS_SQL),
                                     (M.mapping_warnings, M.MAPPING_WARNINGS_SQL)],
                         ids=["sanitize_headers", "drop_unnamed", "dedupe_headers", "mapping_warnings"])
def test_headers_match_sql_restatement(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sf, sql)
