"""Jobs driven by the column-mapping spec and by sheet headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.operators import mapping as M
from fieldcure.sources.tables import read_spec, read_table

ROW = ["export_id", "row_no"]
# Raw tables of every sheet, and the sheet name the mapping spec uses for each.
SHEET_TABLES = {"household": "households", "mother": "mothers", "child": "children", "pharmacy": "pharmacy_visits"}


def _headers_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def sheet_mapping(spark: SparkSession, folder: str, sheet: str) -> list[M.FieldMapping]:
    return M.mappings_from_rows(read_spec(spark, folder, "field_map"), sheet)


def select_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """Kept household columns renamed to their targets, unchanged text."""
    return M.select_mapped(read_table(spark, folder, "households"), sheet_mapping(spark, folder, "household"))


def conform_to_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Household rows shaped to the full target column list, absent targets NULL."""
    return M.conform_to_mapping(read_table(spark, folder, "households"), sheet_mapping(spark, folder, "household"))


def apply_transforms(spark: SparkSession, folder: str, sheet: str = "household") -> DataFrame:
    """Each mapping row's named recode applied from source to target in one projection."""
    dicts = M.dictionaries_from_rows(read_spec(spark, folder, "code_labels"))
    df = read_table(spark, folder, SHEET_TABLES[sheet])
    return M.apply_transforms(df, sheet_mapping(spark, folder, sheet), dicts, keep=ROW)


def sanitize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Storage-safe names for every raw column, with collisions flagged."""
    rows = []
    for table in SHEET_TABLES.values():
        cols = read_table(spark, folder, table).columns
        rows += [(table, s, t, c) for s, t, c in M.sanitize_headers(cols)]
    return _headers_frame(spark, rows, "table string, source string, target string, collides boolean")


def drop_unnamed(spark: SparkSession, folder: str) -> DataFrame:
    """Columns kept per raw sheet once spreadsheet placeholder columns are dropped."""
    rows = []
    for table in SHEET_TABLES.values():
        rows += [(table, h, p) for p, h in M.kept_headers(read_table(spark, folder, table).columns)]
    return _headers_frame(spark, rows, "table string, column string, position int")


def dedupe_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Unique header names per raw sheet, ignoring case."""
    rows = []
    for table in SHEET_TABLES.values():
        cols = read_table(spark, folder, table).columns
        rows += [(table, i + 1, s, n) for i, (s, n) in enumerate(zip(cols, M.dedupe_headers(cols)))]
    return _headers_frame(spark, rows, "table string, position int, source string, name string")


def mapping_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped source columns that the exports lack: one warning each."""
    headers = [(sheet, c) for sheet, table in SHEET_TABLES.items() for c in read_table(spark, folder, table).columns]
    present = _headers_frame(spark, headers, "sheet string, kobo_name string")
    fm = read_table(spark, folder, "field_map")
    wanted = (fm.filter(F.col("action").isin("keep", "review") & (F.trim("kobo_name") != ""))
              .select("sheet", "kobo_name", "db_name"))
    return wanted.join(present, ["sheet", "kobo_name"], "left_anti")


# The same results restated as SQL (DuckDB dialect), for the tests.
def _per_table(select: str) -> str:
    return "\nUNION ALL\n".join(select.format(table=t) for t in SHEET_TABLES.values())


_COLUMNS = ("(SELECT column_name, ordinal_position FROM information_schema.columns "
            "WHERE table_name = '{table}')")
SANITIZE_HEADERS_SQL = _per_table(
    "SELECT '{table}' AS \"table\", column_name AS source, "
    "regexp_replace(lower(column_name), '[/.-]', '_', 'g') AS target, "
    "count(*) OVER (PARTITION BY regexp_replace(lower(column_name), '[/.-]', '_', 'g')) > 1 AS collides "
    "FROM " + _COLUMNS)
DROP_UNNAMED_SQL = _per_table(
    "SELECT '{table}' AS \"table\", column_name AS \"column\", CAST(ordinal_position AS INTEGER) AS position "
    "FROM " + _COLUMNS + " WHERE NOT starts_with(column_name, 'Unnamed:')")
DEDUPE_HEADERS_SQL = _per_table(
    "SELECT '{table}' AS \"table\", CAST(ordinal_position AS INTEGER) AS position, column_name AS source, "
    "CASE WHEN k = 0 THEN replace(column_name, '.', '_') ELSE replace(column_name, '.', '_') || '_' || k END AS name "
    "FROM (SELECT *, row_number() OVER (PARTITION BY lower(replace(column_name, '.', '_')) "
    "ORDER BY ordinal_position) - 1 AS k FROM " + _COLUMNS + ")")
MAPPING_WARNINGS_SQL = """
SELECT sheet, kobo_name, db_name FROM field_map f
WHERE action IN ('keep', 'review') AND trim(kobo_name) <> ''
  AND NOT EXISTS (
    SELECT 1 FROM information_schema.columns c
    WHERE c.column_name = f.kobo_name
      AND c.table_name = CASE f.sheet WHEN 'household' THEN 'households' WHEN 'mother' THEN 'mothers'
                                      WHEN 'child' THEN 'children' WHEN 'pharmacy' THEN 'pharmacy_visits' END)"""
