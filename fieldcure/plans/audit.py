"""Profiling and summary jobs for the people who check each export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions.text import clean, household_root_key, is_all_digits, strip
from fieldcure.operators import audit as A
from fieldcure.operators import hierarchy as H
from fieldcure.plans import sqltext as Q
from fieldcure.session import work_dir
from fieldcure.sources.tables import read_table

# Columns left out of answer profiles: identifiers of the row itself and free text.
PROFILE_SKIP = ("_uuid", "meta_root_uuid", "_index", "_submission_time", "remarks")


def value_frequencies(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """The most common non-blank values of every household answer column."""
    hh = read_table(spark, folder, "households")
    return A.value_frequencies(hh, A.answer_columns(hh, PROFILE_SKIP), top)


def approx_value_frequencies(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """Approximate top household answers per column in one pass, for very wide exports."""
    hh = read_table(spark, folder, "households")
    return A.approx_value_frequencies(hh, A.answer_columns(hh, PROFILE_SKIP), top, max_error=0.005)


def duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Household codes on more than one row (a warning)."""
    return A.duplicate_codes(read_table(spark, folder, "households"), strip("unique_code"))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pharmacy rows per review status."""
    return A.status_counts(read_table(spark, folder, "pharmacy_visits"))


def infer_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each household export's survey cycle, from its first household code."""
    return A.infer_cycle(read_table(spark, folder, "households"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per sheet, before and after approval."""
    return A.run_summary({
        "household": (read_table(spark, folder, "households"), "_validation_status"),
        "mother": (read_table(spark, folder, "mothers"), "_submission_validation_status"),
        "child": (read_table(spark, folder, "children"), "_submission_validation_status"),
    })


def sample_issues(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """At most k example duplicate-code rows per district, plus how many more there are."""
    hh = (read_table(spark, folder, "households")
          .select("export_id", "row_no", strip("unique_code").alias("unique_code"), strip("lgas").alias("district"))
          .filter(F.col("unique_code").isNotNull() & (F.col("unique_code") != "")))
    dups = A.duplicate_codes(hh, F.col("unique_code")).select(F.col("code").alias("unique_code"))
    issues = H.salted_join(hh, dups, ["unique_code"], "left_semi")
    first = A.top_per_group(issues, ["district"], [F.col("unique_code"), F.col("export_id"), F.col("row_no")], k)
    totals = issues.groupBy("district").agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed("district", "_d")
    out = first.join(totals, first.district.eqNullSafe(totals._d), "left")
    return out.select("district", "unique_code", "export_id", "row_no",
                      F.greatest(F.col("_n") - k, F.lit(0)).alias("more"))


def approx_distinct_households(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct submissions per enumerator, within 5% for every enumerator.

    A HyperLogLog sketch loses whole units to register collisions on
    enumerators with a handful of submissions, which is already more than 5%,
    so the count is exact: (enumerator, root key) pairs are de-duplicated
    map-side, then counted per enumerator. The shared team login is split
    across tasks by root key in the first step, so it does not pin one task.
    """
    hh = read_table(spark, folder, "households")
    pairs = hh.select(strip("username").alias("username"), household_root_key().alias("root_uuid")).distinct()
    return pairs.groupBy("username").agg(F.count("root_uuid").alias("households"))


def export_names(households: DataFrame, frame: DataFrame) -> DataFrame:
    """(export_id, state, cycle) naming each export's staging and partner outputs."""
    s = clean("states")
    firsts = households.groupBy("export_id").agg(
        F.min(F.when(s.isNotNull(), F.struct(F.col("row_no"), s.alias("v")))).alias("fs"),
        F.min(F.when(clean("unique_code").isNotNull(),
                     F.struct(F.col("row_no"), clean("unique_code").alias("v")))).alias("fc"))
    labels = (frame.select(clean("state_code").alias("_code"), clean("state_label").alias("_label"))
              .filter(F.col("_code").isNotNull() & F.col("_label").isNotNull())
              .groupBy("_code").agg(F.max("_label").alias("_label")))
    named = firsts.withColumn("_code", F.when(is_all_digits(F.col("fs.v")), F.col("fs.v")))
    named = named.join(labels, "_code", "left")
    state = F.coalesce(F.col("_label"), F.col("fs.v"))
    state = F.when(state.isNull(), F.lit("UNKNOWN_STATE")).otherwise(F.regexp_replace(F.upper(state), " ", "_"))
    cycle = A.cycle_label(F.col("fc.v"), A.CYCLE_FILE_NAMES, "UNKNOWN_CYCLE")
    return named.select("export_id", state.alias("state"), cycle.alias("cycle"))


def export_by_round(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Names each household export by state and cycle and stages the rows partitioned by them.

    Returns the naming table; the staged rows land under ``out_dir`` (a fresh
    folder in the shared work area by default), partitioned by state and cycle.
    """
    hh = read_table(spark, folder, "households")
    names = export_names(hh, read_table(spark, folder, "place_frame"))
    target = out_dir or work_dir(spark, "export_by_round")
    staged = hh.join(names.withColumnsRenamed({"state": "export_state", "cycle": "export_cycle"}), "export_id")
    staged.write.mode("overwrite").partitionBy("export_state", "export_cycle").parquet(f"{target}/households")
    return names


# The same results restated as SQL (DuckDB dialect), for the tests.
VALUE_FREQUENCIES_SQL = f"""
WITH long AS (UNPIVOT (SELECT * EXCLUDE ({", ".join(PROFILE_SKIP)}) FROM households) ON COLUMNS(* EXCLUDE (_id, export_id, row_no))
         INTO NAME "column" VALUE raw),
v AS (SELECT "column", {Q.strip('raw')} AS value FROM long),
c AS (SELECT "column", value, count(*) AS rows FROM v WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2)
SELECT "column", value, rows, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) AS INTEGER) AS rank FROM c)
WHERE rank <= 50"""

DUPLICATE_CODES_SQL = f"""
SELECT {Q.strip('unique_code')} AS code, count(*) AS rows FROM households
WHERE {Q.strip('unique_code')} <> '' GROUP BY 1 HAVING count(*) > 1"""

STATUS_COUNTS_SQL = f"""
SELECT coalesce({Q.clean('_validation_status')}, '(blank)') AS status, count(*) AS rows FROM pharmacy_visits GROUP BY 1"""

_CYCLE = """CASE WHEN code IS NULL THEN '' WHEN p IN ('B', 'C1') THEN 'Baseline' WHEN p = 'C2' THEN 'Second'
  WHEN p = 'C3' THEN 'Third' WHEN p = 'C4' THEN 'Fourth' ELSE p END"""

INFER_CYCLE_SQL = f"""
WITH f AS (SELECT export_id, arg_min({Q.clean('unique_code')}, row_no) FILTER (WHERE {Q.clean('unique_code')} IS NOT NULL)
           AS code FROM households GROUP BY export_id)
SELECT export_id, {_CYCLE} AS cycle
FROM (SELECT export_id, code, upper(regexp_extract(code, '^([A-Za-z]+[0-9]*)', 1)) AS p FROM f)"""

RUN_SUMMARY_SQL = """
SELECT 'household' AS sheet, count(*) AS rows,
       count(*) FILTER (WHERE _validation_status = 'validation_status_approved') AS approved_rows FROM households
UNION ALL SELECT 'mother', count(*),
       count(*) FILTER (WHERE _submission_validation_status = 'validation_status_approved') FROM mothers
UNION ALL SELECT 'child', count(*),
       count(*) FILTER (WHERE _submission_validation_status = 'validation_status_approved') FROM children"""

SAMPLE_ISSUES_SQL = f"""
WITH h AS (SELECT export_id, row_no, {Q.strip('unique_code')} AS unique_code, {Q.strip('lgas')} AS district
           FROM households WHERE {Q.strip('unique_code')} <> ''),
i AS (SELECT * FROM h WHERE unique_code IN (SELECT unique_code FROM h GROUP BY 1 HAVING count(*) > 1)),
r AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY unique_code, export_id, row_no) AS rn,
             count(*) OVER (PARTITION BY district) AS n FROM i)
SELECT district, unique_code, export_id, row_no, greatest(n - 20, 0) AS more FROM r WHERE rn <= 20"""

EXPORT_BY_ROUND_SQL = f"""
WITH f AS (SELECT export_id,
    arg_min({Q.clean('states')}, row_no) FILTER (WHERE {Q.clean('states')} IS NOT NULL) AS s,
    arg_min({Q.clean('unique_code')}, row_no) FILTER (WHERE {Q.clean('unique_code')} IS NOT NULL) AS code
  FROM households GROUP BY export_id),
l AS (SELECT {Q.clean('state_code')} AS c, max({Q.clean('state_label')}) AS label FROM place_frame GROUP BY 1),
g AS (SELECT f.*, upper(regexp_extract(code, '^([A-Za-z]+[0-9]*)', 1)) AS p,
             coalesce(CASE WHEN regexp_matches(s, '^[0-9]+$') THEN l.label END, s) AS st
      FROM f LEFT JOIN l ON l.c = f.s)
SELECT export_id, CASE WHEN st IS NULL THEN 'UNKNOWN_STATE' ELSE replace(upper(st), ' ', '_') END AS state,
  CASE WHEN code IS NULL THEN 'UNKNOWN_CYCLE' WHEN p IN ('B', 'C1') THEN 'BASELINE'
       WHEN p IN ('C2', 'C3', 'C4') THEN p ELSE p END AS cycle
FROM g"""

APPROX_DISTINCT_HOUSEHOLDS_SQL = f"""
SELECT {Q.strip('username')} AS username, count(DISTINCT {Q.HH_KEY}) AS households FROM households GROUP BY 1"""
