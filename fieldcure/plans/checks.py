"""Validation jobs: rules, flag standardisation, key checks and issue masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions.text import clean, is_blank, repeat_root_key, strip
from fieldcure.operators import checks as K
from fieldcure.operators import rules as V
from fieldcure.plans import sqltext as Q
from fieldcure.session import Run
from fieldcure.sources.tables import read_spec, read_table

ROW = ["export_id", "row_no"]
# Sheets of the household survey and the tables holding them.
SURVEY_SHEETS = {"household": "households", "mother": "mothers", "child": "children"}


def survey_rules(spark: SparkSession, folder: str) -> list[V.Rule]:
    return V.rules_from_rows(read_spec(spark, folder, "rule_specs"))


def rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per failing (rule, row, target) over households, mothers and children."""
    rules = survey_rules(spark, folder)
    parts = []
    for sheet, table in SURVEY_SHEETS.items():
        mine = [r for r in rules if r.sheet == sheet]
        df = read_table(spark, folder, table)
        hits = V.evaluate_rules(df, mine, ROW)
        parts.append(hits.select("rule_id", F.lit(sheet).alias("sheet"), *ROW, "column"))
    return K.union_issues(parts)


def standardize_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag values that are neither yes nor no after standardising, on households and children."""
    rules = survey_rules(spark, folder)
    parts = []
    for sheet in ("household", "child"):
        cols = [t for r in rules if r.sheet == sheet and r.kind == "standardize" for t in r.targets]
        df = read_table(spark, folder, SURVEY_SHEETS[sheet])
        hits = V.standardize_issues(df, cols, ROW)
        parts.append(hits.select(F.lit(sheet).alias("sheet"), *ROW, "column", "value"))
    return K.union_issues(parts)


def blank_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows with a blank key part, counted per export (blocking)."""
    kids = read_table(spark, folder, "children")
    blank = is_blank(repeat_root_key()) | is_blank("child_id")
    return kids.filter(blank).groupBy("export_id").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Mother keys on several rows of one export (blocking)."""
    moms = read_table(spark, folder, "mothers")
    return K.duplicate_key_rows(moms, {"root_uuid": clean(repeat_root_key()), "mother_code": clean("unique_code1")})


def mask_issues(spark: SparkSession, folder: str, run: Run = Run()) -> DataFrame:
    """Type issues on identifier columns, masked before logging."""
    hh = read_table(spark, folder, "households")
    phone = strip("phonenumber")
    name = strip("head_name")
    bad_phone = hh.filter(~is_blank("phonenumber") & ~phone.rlike("^[0-9]+$"))
    bad_name = hh.filter(name.rlike("^[0-9]+$"))
    parts = [
        K.issues(bad_phone, run, "households", "silver", "type", F.col("row_no"), F.lit("phonenumber"), phone,
                 F.concat(F.lit("[phonenumber] is not a phone number (got: '"), phone, F.lit("')")),
                 export=F.col("export_id")).withColumn("row_no", F.col("row_key").cast("int")),
        K.issues(bad_name, run, "households", "silver", "type", F.col("row_no"), F.lit("head_name"), name,
                 F.concat(F.lit("[head_name] is a number (got: '"), name, F.lit("')")),
                 export=F.col("export_id")).withColumn("row_no", F.col("row_key").cast("int")),
    ]
    masked = K.mask_issues(K.union_issues(parts), ["phonenumber", "head_name"])
    return masked.select("export_id", "row_no", F.col("column_name").alias("column"), "value", "value_masked")


def union_issues(spark: SparkSession, folder: str, run: Run = Run()) -> DataFrame:
    """Key issues (layered shape) and rule issues (rule shape) stacked in one table."""
    dup = duplicate_keys(spark, folder)
    layered = K.issues(dup, run, "mother", "silver", "duplicate_key",
                       F.concat_ws(" | ", "root_uuid", "mother_code"),
                       text=F.format_string("key on %d rows", F.col("rows")), export=F.col("export_id"))
    hits = rule_checks(spark, folder)
    ruled = hits.select(
        F.lit(run.run_id).alias("_run_id"), F.lit(run.ingested_at).cast("timestamp").alias("logged_at"),
        "sheet", F.col("row_no").cast("bigint").alias("row_index"),
        F.concat_ws("|", F.col("export_id").cast("string"), F.col("row_no").cast("string")).alias("row_id"),
        F.col("rule_id").cast("string").alias("rule"), F.lit("completeness").alias("check_type"),
        F.col("column").alias("column_name"), F.lit(None).cast("string").alias("value"),
        F.lit(False).alias("value_masked"),
        F.format_string("[%s] breaks rule %d", F.col("column"), F.col("rule_id")).alias("issue"), "export_id")
    return K.union_issues([layered, ruled])


# The same results restated as SQL (DuckDB dialect), for the tests.
BLANK_KEYS_SQL = f"""
SELECT export_id, count(*) AS rows FROM children
WHERE coalesce({Q.strip(Q.REPEAT_KEY)}, '') = '' OR coalesce({Q.strip('child_id')}, '') = ''
GROUP BY export_id"""

DUPLICATE_KEYS_SQL = f"""
SELECT export_id, {Q.REPEAT_KEY} AS root_uuid, {Q.clean('unique_code1')} AS mother_code, count(*) AS rows
FROM mothers WHERE {Q.clean('unique_code1')} IS NOT NULL AND {Q.REPEAT_KEY} IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1"""

MASK_ISSUES_SQL = f"""
SELECT export_id, row_no, 'phonenumber' AS "column", '***' AS value, true AS value_masked FROM households
WHERE coalesce({Q.strip('phonenumber')}, '') <> '' AND NOT regexp_matches({Q.strip('phonenumber')}, '^[0-9]+$')
UNION ALL
SELECT export_id, row_no, 'head_name', '***', true FROM households
WHERE regexp_matches({Q.strip('head_name')}, '^[0-9]+$')"""
