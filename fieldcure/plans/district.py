"""Headline report: approved child rows per district and vaccination answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions.text import clean
from fieldcure.operators import hierarchy as H
from fieldcure.operators import lookup as L
from fieldcure.operators.rules import standardized_flag
from fieldcure.plans import sqltext as Q
from fieldcure.sources.tables import read_table


def approved_children_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """How many approved child rows each district has, by vaccination answer.

    Children of approved submissions (by root key) take the district of their
    submission's household row, decoded with the sampling frame; answers are
    standardised to yes/no. Filters run before the joins.
    """
    kids = read_table(spark, folder, "children").select("export_id", "_submission_uuid",
                                                       "_submission_meta_root_uuid", "vaccinated")
    hh = read_table(spark, folder, "households")
    approved = H.cascade_approval(kids, hh)
    located = H.inherit_attributes(approved, hh, {"lgas": "lga_code"}, H.hot_keys(kids, H.SUBMISSION))
    decoded = L.decode(located, F.col("lga_code"), L.level_lookup(read_table(spark, folder, "place_frame"), "lga"),
                       "district")
    answer = clean(standardized_flag(F.col("vaccinated"))).alias("vaccinated")
    return decoded.groupBy("district", answer).agg(F.count(F.lit(1)).alias("children"))


APPROVED_CHILDREN_BY_DISTRICT_SQL = f"""
WITH ok AS (SELECT DISTINCT {Q.HH_KEY} AS k FROM households WHERE _validation_status = 'validation_status_approved'),
hh AS (SELECT export_id, _uuid, {Q.clean('lgas')} AS code FROM households
       QUALIFY row_number() OVER (PARTITION BY export_id, _uuid ORDER BY row_no) = 1),
l AS (SELECT {Q.clean('lga_code')} AS code, max({Q.clean('lga_label')}) AS label FROM place_frame
      WHERE {Q.clean('lga_code')} IS NOT NULL AND {Q.clean('lga_label')} IS NOT NULL GROUP BY 1),
c AS (SELECT c.*, coalesce(l.label, hh.code) AS district,
        nullif(CASE WHEN {Q.strip('vaccinated')} IN ('1', '1.0') THEN 'yes'
                    WHEN {Q.strip('vaccinated')} IN ('0', '0.0') THEN 'no'
                    WHEN lower({Q.strip('vaccinated')}) IN ('yes', 'no') THEN lower({Q.strip('vaccinated')})
                    ELSE {Q.strip('vaccinated')} END, '') AS answer
      FROM children c LEFT JOIN hh ON hh.export_id = c.export_id AND hh._uuid = c._submission_uuid
      LEFT JOIN l ON l.code = hh.code
      WHERE {Q.REPEAT_KEY} IN (SELECT k FROM ok))
SELECT district, answer AS vaccinated, count(*) AS children FROM c GROUP BY 1, 2"""
