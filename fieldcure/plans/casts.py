"""Jobs that type survey text and report what does not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions import casts as C
from fieldcure.functions.recode import TIMESTAMP_TEXT, local_timestamp, split_name_age
from fieldcure.functions.text import is_approved, strip
from fieldcure.operators.casting import cast_failures as failures_of
from fieldcure.plans import sqltext as Q
from fieldcure.sources.tables import read_table

ROW = ["export_id", "row_no"]


def cast_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Household size as a whole 32-bit integer; misfits are NULL with ok = false."""
    value, ok = C.strict_integer("household_size", "int")
    return read_table(spark, folder, "households").select(*ROW, value.alias("household_size"), ok.alias("ok"))


def cast_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Visit date and interview start as a date and a local timestamp."""
    return read_table(spark, folder, "households").select(
        *ROW, C.to_date("today", first_ten=True).alias("visit_date"),
        local_timestamp("start").alias("start_time"))


def cast_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Child weight and age in months, cast leniently: bad numbers become NULL silently."""
    _, age = split_name_age("child_name")
    return read_table(spark, folder, "children").select(
        *ROW, C.to_double("weight_kg", plain_only=True).alias("weight_kg"),
        F.when(age.rlike("^[0-9]+$"), age).try_cast("int").alias("age_months"))


def cast_by_declared_type(spark: SparkSession, folder: str, sheet: str = "household") -> DataFrame:
    """Storage type of each household target from its declared type name.

    A target declared twice keeps the greatest type name.
    """
    fm = read_table(spark, folder, "field_map")
    typed = (fm.filter((F.col("sheet") == sheet) & (strip("db_name") != ""))
             .select(strip("db_name").alias("db_name"), strip("db_type").alias("declared"))
             .withColumn("spark_type", C.storage_type_column(F.col("declared"))))
    best = F.max(F.struct("spark_type", "declared"))
    return typed.groupBy("db_name").agg(best.alias("b")).select(
        "db_name", F.col("b.declared").alias("declared"), F.col("b.spark_type").alias("spark_type"))


def fit_varchar(spark: SparkSession, folder: str, n: int = 255) -> DataFrame:
    """Remarks cut to a declared length, flagging the cut rows."""
    text, cut = C.fit_text("remarks", n)
    return read_table(spark, folder, "households").select(*ROW, text.alias("remarks"), cut.alias("truncated"))


HOUSEHOLD_TYPES = {"household_size": "int", "net_count": "int",
                   "_gps_capture_latitude": "double", "today": "date_exact"}


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Approved household values that do not fit their declared type, per column."""
    hh = read_table(spark, folder, "households").filter(is_approved())
    return failures_of(hh, HOUSEHOLD_TYPES, ROW)


# The same results restated as SQL (DuckDB dialect), for the tests.
_FITS_INT = (f"(regexp_matches({{v}}, '{Q.PLAIN_DECIMAL}') "
             f"AND regexp_replace(regexp_extract({{v}}, '\\.([0-9]*)$', 1), '0', '', 'g') = '' "
             f"AND try_cast({Q.int_part('{v}')} AS INTEGER) IS NOT NULL)")


def _fits_int(v: str) -> str:
    return _FITS_INT.replace("{v}", v)


CAST_STRICT_SQL = f"""
SELECT export_id, row_no,
  CASE WHEN {_fits_int('s')} THEN try_cast({Q.int_part('s')} AS INTEGER) END AS household_size,
  (s IS NULL OR {_fits_int('s')}) AS ok
FROM (SELECT export_id, row_no, {Q.clean('household_size')} AS s FROM households)"""

CAST_TEMPORAL_SQL = f"""
SELECT export_id, row_no,
  CASE WHEN regexp_matches(substring(d, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
       THEN try_cast(substring(d, 1, 10) AS DATE) END AS visit_date,
  CASE WHEN regexp_matches(s, '{TIMESTAMP_TEXT}') THEN try_cast(
    regexp_extract(s, '{TIMESTAMP_TEXT}', 1) || ' ' || regexp_extract(s, '{TIMESTAMP_TEXT}', 2)
    || substring(regexp_extract(s, '{TIMESTAMP_TEXT}', 3) || '.000', 1, 4) AS TIMESTAMP) END AS start_time
FROM (SELECT export_id, row_no, {Q.clean('today')} AS d, {Q.clean('start')} AS s FROM households)"""

CAST_LENIENT_SQL = f"""
SELECT export_id, row_no,
  CASE WHEN regexp_matches(w, '{Q.PLAIN_DECIMAL}') THEN try_cast(w AS DOUBLE) END AS weight_kg,
  try_cast(CASE WHEN instr(child_name, '-') > 0
       THEN nullif(regexp_extract(substring(child_name, instr(child_name, '-') + 1), '([0-9]+)', 1), '') END
       AS INTEGER) AS age_months
FROM (SELECT export_id, row_no, child_name, {Q.clean('weight_kg')} AS w FROM children)"""

CAST_BY_DECLARED_TYPE_SQL = f"""
WITH t AS (
  SELECT {Q.strip('db_name')} AS db_name, {Q.strip('db_type')} AS declared,
    CASE upper({Q.strip('db_type')}) WHEN 'INT' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
      WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date'
      WHEN 'TIMESTAMP_NTZ' THEN 'timestamp_ntz' ELSE 'string' END AS spark_type
  FROM field_map WHERE sheet = 'household' AND {Q.strip('db_name')} <> '')
SELECT db_name, max(declared) FILTER (WHERE spark_type = top) AS declared, top AS spark_type
FROM (SELECT *, max(spark_type) OVER (PARTITION BY db_name) AS top FROM t)
GROUP BY db_name, top"""

FIT_VARCHAR_SQL = """
SELECT export_id, row_no, substring(remarks, 1, 255) AS remarks, coalesce(length(remarks) > 255, false) AS truncated
FROM households"""

CAST_FAILURES_SQL = f"""
WITH a AS (
  SELECT export_id, row_no, {Q.clean('household_size')} AS hs, {Q.clean('net_count')} AS nc,
         {Q.clean('_gps_capture_latitude')} AS lat, {Q.clean('today')} AS td
  FROM households WHERE _validation_status = 'validation_status_approved'),
f AS (
  SELECT 'household_size' AS "column", export_id, row_no, hs AS v FROM a WHERE hs IS NOT NULL AND NOT {_fits_int('hs')}
  UNION ALL
  SELECT 'net_count', export_id, row_no, nc FROM a WHERE nc IS NOT NULL AND NOT {_fits_int('nc')}
  UNION ALL
  SELECT '_gps_capture_latitude', export_id, row_no, lat FROM a
  WHERE lat IS NOT NULL AND NOT coalesce(regexp_matches(lat, '{C.DOUBLE_TEXT}') AND try_cast(lat AS DOUBLE) IS NOT NULL, false)
  UNION ALL
  SELECT 'today', export_id, row_no, td FROM a
  WHERE td IS NOT NULL AND NOT coalesce(regexp_matches(td, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                                        AND try_cast(td AS DATE) IS NOT NULL, false))
SELECT "column", count(*) AS failures,
  first(export_id || '|' || row_no ORDER BY export_id, row_no) AS first_row,
  first(v ORDER BY export_id, row_no) AS first_value
FROM f GROUP BY "column" """
