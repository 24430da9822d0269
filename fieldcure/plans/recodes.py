"""Per-row recode jobs over the raw survey sheets.

Every job here is one narrow projection of a landed sheet: no shuffle, one
scan that reads only the columns it needs, and native expressions inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcure.functions import recode as R
from fieldcure.functions.text import clean, household_root_key, strip
from fieldcure.operators.mapping import dictionaries_from_rows
from fieldcure.operators.keys import add_lineage as lineage_columns
from fieldcure.operators.keys import composite_key as composite_key_expr
from fieldcure.operators.filters import filter_approved as approved_rows
from fieldcure.plans import sqltext as Q
from fieldcure.session import Run
from fieldcure.sources.tables import read_spec, read_table

ROW = ["export_id", "row_no"]


def _per_row(spark: SparkSession, folder: str, table: str, **cols) -> DataFrame:
    return read_table(spark, folder, table).select(*ROW, *[c.alias(n) for n, c in cols.items()])


def int_text(spark: SparkSession, folder: str) -> DataFrame:
    """Household size as whole-number text."""
    return _per_row(spark, folder, "households", household_size=R.int_text("household_size"))


def int_or_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Head age as whole-number text, 99 read as don't know."""
    return _per_row(spark, folder, "households", household_age=R.int_or_unknown("head_age"))


def flag_to_yes_no(spark: SparkSession, folder: str) -> DataFrame:
    """The borehole option flag of the water question as Yes/No."""
    return _per_row(spark, folder, "households", water_borehole=R.flag_to_yes_no("water_source_borehole"))


def yes_no_case(spark: SparkSession, folder: str) -> DataFrame:
    """Consent answers in title case."""
    return _per_row(spark, folder, "households", consent=R.yes_no_case("consent"))


def capitalize_first(spark: SparkSession, folder: str) -> DataFrame:
    """The confirmed district label with its first letter capitalised."""
    return _per_row(spark, folder, "households", lga=R.capitalize_first("lga_confirm"))


def label_recode(spark: SparkSession, folder: str, dictionary: str = "sex") -> DataFrame:
    """Children's sex codes recoded to labels by the named dictionary."""
    dicts = dictionaries_from_rows(read_spec(spark, folder, "code_labels"))
    return _per_row(spark, folder, "children", sex=R.label_recode("sex", dicts.get(dictionary, {})))


def underscore_to_space(spark: SparkSession, folder: str) -> DataFrame:
    """Ward names with spaces for underscores."""
    return _per_row(spark, folder, "households", ward=R.underscore_to_space("wards"))


def date_only(spark: SparkSession, folder: str) -> DataFrame:
    """The local date of the interview start."""
    return _per_row(spark, folder, "households", visit_date=R.date_only("start"))


def wall_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The interview start as local wall-clock text to the second."""
    return _per_row(spark, folder, "households", start_time=R.wall_clock("start"))


def wall_clock_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """The interview end rounded to the second, in the older '+00' form."""
    return _per_row(spark, folder, "households", end_time=R.wall_clock_rounded("end"))


def time_short_offset(spark: SparkSession, folder: str) -> DataFrame:
    """The time of day of the interview start with its hour offset."""
    return _per_row(spark, folder, "households", start_timme=R.time_short_offset("start"))


def range_label(spark: SparkSession, folder: str) -> DataFrame:
    """The household number range code as a padded label."""
    return _per_row(spark, folder, "households", household_no_category=R.range_label("hh_category"))


def first_non_blank(spark: SparkSession, folder: str) -> DataFrame:
    """District from the first filled form-version column, capitalised."""
    return _per_row(spark, folder, "households",
                    lga=R.capitalize_first(R.first_non_blank("lgas", "lga_confirm")))


def split_name_age(spark: SparkSession, folder: str) -> DataFrame:
    """Child name field split into name and months of age."""
    name, age = R.split_name_age("child_name")
    return _per_row(spark, folder, "children", name=name, age=age)


def normalize_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Every household answer stripped, blank tokens turned into NULL."""
    df = read_table(spark, folder, "households")
    return df.select(*[clean(f.name, "layer").alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def derive_root_key(spark: SparkSession, folder: str) -> DataFrame:
    """The stable root key of each household row."""
    return _per_row(spark, folder, "households",
                    root_uuid=household_root_key("layer", blank_uuid_is_null=True))


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mother rows' text key from submission uuid and parent index."""
    return _per_row(spark, folder, "mothers",
                    concatenated_id=composite_key_expr("_submission_uuid", "_parent_index"))


def add_lineage(spark: SparkSession, folder: str, run: Run = Run()) -> DataFrame:
    """Every household row with the run's lineage columns."""
    return lineage_columns(read_table(spark, folder, "households"), run)


def fill_defaults(spark: SparkSession, folder: str, default_state: str = "Unknown",
                  cycle: str = "Baseline") -> DataFrame:
    """Blank states take the round default; every row gets the round's cycle."""
    return _per_row(spark, folder, "households",
                    state=F.coalesce(clean("states"), F.lit(default_state)), cycle=F.lit(cycle))


def verification_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Review copies of the child and mother codes; the load drops the copies."""
    df = read_table(spark, folder, "children")
    return df.select(*ROW, "child_id", "motherid",
                     F.col("child_id").alias("child_id_pull"), F.col("motherid").alias("motherid_pull"))


def filter_approved(spark: SparkSession, folder: str, blank_ok: bool = False) -> DataFrame:
    """Approved pharmacy visits; optionally a blank status passes too."""
    df = approved_rows(read_table(spark, folder, "pharmacy_visits"), blank_ok=blank_ok)
    return df.select("_id", "_uuid", *ROW, strip("_validation_status").alias("status"))


# The same results restated as SQL (DuckDB dialect), for the tests.
_TS = R.TIMESTAMP_TEXT


def _ts_sql(c: str, fmt: str) -> str:
    s = Q.clean(c)
    t = f"try_cast(regexp_extract({s}, '{_TS}', 1) || ' ' || regexp_extract({s}, '{_TS}', 2) AS TIMESTAMP)"
    return f"CASE WHEN regexp_matches({s}, '{_TS}') THEN strftime({t}, '{fmt}') END"


INT_TEXT_SQL = f"SELECT export_id, row_no, {Q.int_text('household_size')} AS household_size FROM households"
INT_OR_UNKNOWN_SQL = (
    f"SELECT export_id, row_no, CASE WHEN v = '99' THEN 'Don''t know' ELSE v END AS household_age "
    f"FROM (SELECT export_id, row_no, {Q.int_text('head_age')} AS v FROM households)")
FLAG_TO_YES_NO_SQL = (
    f"SELECT export_id, row_no, CASE WHEN s IN ('1', '1.0') THEN 'Yes' WHEN s IN ('0', '0.0') THEN 'No' "
    f"ELSE s END AS water_borehole FROM (SELECT export_id, row_no, {Q.clean('water_source_borehole')} AS s "
    f"FROM households)")
YES_NO_CASE_SQL = (
    f"SELECT export_id, row_no, CASE WHEN lower(s) = 'yes' THEN 'Yes' WHEN lower(s) = 'no' THEN 'No' "
    f"ELSE s END AS consent FROM (SELECT export_id, row_no, {Q.clean('consent')} AS s FROM households)")
CAPITALIZE_FIRST_SQL = (
    f"SELECT export_id, row_no, upper(substring(s, 1, 1)) || substring(s, 2) AS lga "
    f"FROM (SELECT export_id, row_no, {Q.clean('lga_confirm')} AS s FROM households)")
LABEL_RECODE_SQL = f"""
WITH d AS (SELECT code, max(label) AS label FROM code_labels WHERE dictionary = 'sex' GROUP BY code),
c AS (SELECT export_id, row_no, {Q.clean('sex')} AS s FROM children)
SELECT export_id, row_no,
       coalesce((SELECT label FROM d WHERE d.code = lower(c.s)), (SELECT label FROM d WHERE d.code = c.s), c.s) AS sex
FROM c"""
UNDERSCORE_TO_SPACE_SQL = f"SELECT export_id, row_no, replace({Q.clean('wards')}, '_', ' ') AS ward FROM households"
DATE_ONLY_SQL = f"SELECT export_id, row_no, {_ts_sql('start', '%Y-%m-%d')} AS visit_date FROM households"
WALL_CLOCK_SQL = f"SELECT export_id, row_no, {_ts_sql('start', '%Y-%m-%d %H:%M:%S')} AS start_time FROM households"
WALL_CLOCK_ROUNDED_SQL = f"""
SELECT export_id, row_no,
  CASE WHEN regexp_matches(s, '{_TS}') THEN
    strftime(try_cast(regexp_extract(s, '{_TS}', 1) || ' ' || regexp_extract(s, '{_TS}', 2) AS TIMESTAMP)
      + CASE WHEN coalesce(try_cast('0' || regexp_extract(s, '{_TS}', 3) AS DOUBLE), 0) >= 0.5
             THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END, '%Y-%m-%d %H:%M:%S') || '+00'
  END AS end_time
FROM (SELECT export_id, row_no, {Q.clean('"end"')} AS s FROM households)"""
TIME_SHORT_OFFSET_SQL = f"""
SELECT export_id, row_no,
  CASE WHEN regexp_matches(s, '{_TS}') THEN regexp_extract(s, '{_TS}', 2) ||
    CASE WHEN regexp_extract(s, '{_TS}', 4) = 'Z' THEN '+00' ELSE substring(regexp_extract(s, '{_TS}', 4), 1, 3) END
  END AS start_timme
FROM (SELECT export_id, row_no, {Q.clean('start')} AS s FROM households)"""
RANGE_LABEL_SQL = f"""
SELECT export_id, row_no,
  CASE WHEN regexp_matches(right(s, 3), '^[+-]?[0-9]+$')
       THEN format('{{:03d}} - {{:d}}', CAST(right(s, 3) AS INTEGER) - 99, CAST(right(s, 3) AS INTEGER))
       ELSE s END AS household_no_category
FROM (SELECT export_id, row_no, {Q.clean('hh_category')} AS s FROM households)"""
FIRST_NON_BLANK_SQL = f"""
SELECT export_id, row_no, upper(substring(s, 1, 1)) || substring(s, 2) AS lga
FROM (SELECT export_id, row_no, coalesce({Q.clean('lgas')}, {Q.clean('lga_confirm')}) AS s FROM households)"""
SPLIT_NAME_AGE_SQL = f"""
SELECT export_id, row_no,
  {Q.strip("CASE WHEN instr(child_name, '-') > 0 THEN split_part(child_name, '-', 1) ELSE child_name END")} AS name,
  CASE WHEN child_name IS NULL THEN NULL
       WHEN instr(child_name, '-') > 0
       THEN coalesce(regexp_extract(substring(child_name, instr(child_name, '-') + 1), '([0-9]+)', 1), '')
       ELSE '' END AS age
FROM children"""
DERIVE_ROOT_KEY_SQL = f"""
SELECT export_id, row_no,
  coalesce({Q.clean('meta_root_uuid', 'layer')},
           CASE WHEN {Q.clean('_uuid', 'layer')} IS NOT NULL THEN 'uuid:' || {Q.strip('_uuid')} END) AS root_uuid
FROM households"""
COMPOSITE_KEY_SQL = f"""
SELECT export_id, row_no, {Q.clean('_submission_uuid')} || '_' || {Q.clean('_parent_index')} AS concatenated_id
FROM mothers"""
FILL_DEFAULTS_SQL = f"""
SELECT export_id, row_no, coalesce({Q.clean('states')}, 'Unknown') AS state, 'Baseline' AS cycle FROM households"""
VERIFICATION_COLUMNS_SQL = """
SELECT export_id, row_no, child_id, motherid, child_id AS child_id_pull, motherid AS motherid_pull FROM children"""
FILTER_APPROVED_SQL = f"""
SELECT _id, _uuid, export_id, row_no, {Q.strip('_validation_status')} AS status
FROM pharmacy_visits WHERE {Q.strip('_validation_status')} = 'validation_status_approved'"""

_NUMERIC = "'_id', 'export_id', 'row_no'"
NORMALIZE_BLANKS_SQL = (
    "SELECT _id, export_id, row_no, "
    "nullif(nullif(nullif(" + Q.strip("COLUMNS(lambda c: c NOT IN (" + _NUMERIC + "))") + ", ''), 'nan'), 'None') "
    "FROM households")
ADD_LINEAGE_SQL = """
SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _ingested_at, '20260101T000000Z-a1b2c3' AS _run_id,
       'kobo' AS _source_system, 'survey-export' AS _source_asset, '1.0.0' AS _pipeline_version
FROM households"""
