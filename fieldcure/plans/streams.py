"""Streaming jobs over the household export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.plans import sqltext as Q
from fieldcure.session import work_dir
from fieldcure.sinks.store import TableStore
from fieldcure.sources.tables import read_table
from fieldcure.streaming import exports as S


def _households_stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = read_table(spark, folder, "households").schema
    # A one-name glob so the stream picks up the households file only.
    return S.export_stream(spark, f"{folder.rstrip('/')}/household[s].parquet", schema)


def streaming_submission_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each household's latest version, kept up to date as export rows stream in; approved ones returned."""
    base = root or work_dir(spark, "streaming_submission_upsert")
    table = S.run_submission_upsert(_households_stream(spark, folder), TableStore(spark, base), f"{base}/_checkpoint")
    return table.filter(F.col("approved")).select("root_uuid", "submission_uuid", "export_id", "row_no")


def streaming_district_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Distinct approved households per district code, maintained as export rows stream in."""
    base = root or work_dir(spark, "streaming_district_counts")
    return S.run_district_counts(_households_stream(spark, folder), TableStore(spark, base), f"{base}/_checkpoint")


STREAMING_SUBMISSION_UPSERT_SQL = f"""
SELECT root_uuid, submission_uuid, export_id, row_no FROM (
  SELECT {Q.HH_KEY} AS root_uuid, {Q.strip('_uuid')} AS submission_uuid, export_id, row_no,
         _validation_status = 'validation_status_approved' AS ok,
         row_number() OVER (PARTITION BY {Q.HH_KEY} ORDER BY export_id DESC, row_no DESC,
                            {Q.strip('_uuid')} DESC, coalesce(_validation_status = 'validation_status_approved', false) DESC) AS rn
  FROM households)
WHERE rn = 1 AND ok"""

STREAMING_DISTRICT_COUNTS_SQL = f"""
SELECT {Q.clean('lgas')} AS district, count(DISTINCT {Q.HH_KEY}) AS households FROM households
WHERE _validation_status = 'validation_status_approved' GROUP BY 1"""
