"""Jobs that decode location codes with the sampling frame and district lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions.text import clean, is_all_digits, strip
from fieldcure.operators import lookup as L
from fieldcure.operators.audit import recode_counts as count_changes
from fieldcure.plans import sqltext as Q
from fieldcure.sources.tables import read_table

ROW = ["export_id", "row_no"]
WATER_FLAGS = ["water_source_borehole", "water_source_covered_well", "water_source_public_tap",
               "water_source_surface_water", "water_source_others"]


def scan_lookup_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling frame as a clean (round, level, code) -> label lookup."""
    return L.frame_lookup(read_table(spark, folder, "place_frame"))


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """District and settlement codes of household rows decoded to labels; unknown codes kept."""
    frame = read_table(spark, folder, "place_frame")
    hh = read_table(spark, folder, "households").select(*ROW, "lgas", "community_name")
    hh = L.decode(hh, F.col("lgas"), L.level_lookup(frame, "lga"), "lga")
    hh = L.decode(hh, F.col("community_name"), L.level_lookup(frame, "settlement"), "settlement")
    return hh.select(*ROW, "lga", "settlement")


def decode_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """State labels from the state code, else from the district code's prefix."""
    lookup = L.state_lookup(read_table(spark, folder, "place_frame"))
    lgas = clean("lgas")
    prefix = F.when(is_all_digits(lgas) & (F.length(lgas) >= 3), F.substring(lgas, F.lit(1), F.length(lgas) - 2))
    hh = read_table(spark, folder, "households").select(*ROW, clean("states").alias("_s"), prefix.alias("_p"))
    hh = L.decode(hh, F.col("_s"), lookup, "_by_state", keep_unknown=False)
    hh = L.decode(hh, F.col("_p"), lookup, "_by_prefix", keep_unknown=False)
    return hh.select(*ROW, F.coalesce("_by_state", "_by_prefix", "_s").alias("state"))


def unresolved_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Pharmacy district codes still numeric after decoding: they need a lookup fix."""
    known = L.district_code_lookup(read_table(spark, folder, "district_codes"))
    return L.unresolved_codes(read_table(spark, folder, "pharmacy_visits"), "lgas", known)


def recode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells changed by decoding district codes and by standardising water flags."""
    frame = read_table(spark, folder, "place_frame")
    hh = read_table(spark, folder, "households")
    hh = L.decode(hh, F.col("lgas"), L.level_lookup(frame, "lga"), "_lga_label", keep_unknown=False)
    pairs = {"lgas": (strip("lgas"), F.coalesce("_lga_label", strip("lgas")))}
    for c in WATER_FLAGS:
        before = strip(c)
        after = (F.when(before.isin("1", "1.0"), F.lit("yes")).when(before.isin("0", "0.0"), F.lit("no"))
                 .otherwise(before))
        pairs[c] = (before, after)
    return count_changes(pairs, hh)


# The same results restated as SQL (DuckDB dialect), for the tests.
SCAN_LOOKUP_FRAME_SQL = f"""
WITH p AS (
  SELECT round_code, 'state' AS level, {Q.clean('state_code')} AS code, {Q.clean('state_label')} AS label FROM place_frame
  UNION ALL SELECT round_code, 'lga', {Q.clean('lga_code')}, {Q.clean('lga_label')} FROM place_frame
  UNION ALL SELECT round_code, 'ward', {Q.clean('ward_code')}, {Q.clean('ward_label')} FROM place_frame
  UNION ALL SELECT round_code, 'settlement', {Q.clean('settlement_code')}, {Q.clean('settlement_label')} FROM place_frame)
SELECT round_code, level, code, max(label) AS label FROM p
WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY round_code, level, code"""

DECODE_CODES_SQL = f"""
WITH l AS (SELECT {Q.clean('lga_code')} AS code, max({Q.clean('lga_label')}) AS label FROM place_frame
           WHERE {Q.clean('lga_code')} IS NOT NULL AND {Q.clean('lga_label')} IS NOT NULL GROUP BY 1),
s AS (SELECT {Q.clean('settlement_code')} AS code, max({Q.clean('settlement_label')}) AS label FROM place_frame
      WHERE {Q.clean('settlement_code')} IS NOT NULL AND {Q.clean('settlement_label')} IS NOT NULL GROUP BY 1)
SELECT h.export_id, h.row_no, coalesce(l.label, {Q.clean('h.lgas')}) AS lga,
       coalesce(s.label, {Q.clean('h.community_name')}) AS settlement
FROM households h LEFT JOIN l ON l.code = {Q.clean('h.lgas')} LEFT JOIN s ON s.code = {Q.clean('h.community_name')}"""

_LGA = Q.clean("lga_code")
DECODE_BY_PREFIX_SQL = f"""
WITH d AS (
  SELECT substring({_LGA}, 1, length({_LGA}) - 2) AS code, {Q.clean('state_label')} AS label, 1 AS priority
  FROM place_frame WHERE regexp_matches({_LGA}, '^[0-9]+$') AND length({_LGA}) >= 3
  UNION ALL
  SELECT {Q.clean('state_code')}, {Q.clean('state_label')}, 2 FROM place_frame),
k AS (SELECT code, arg_max(label, (priority, label)) AS label FROM d
      WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY code),
h AS (SELECT export_id, row_no, {Q.clean('states')} AS s, {Q.clean('lgas')} AS g FROM households)
SELECT h.export_id, h.row_no, coalesce(a.label, b.label, h.s) AS state
FROM h LEFT JOIN k a ON a.code = h.s
LEFT JOIN k b ON b.code = CASE WHEN regexp_matches(h.g, '^[0-9]+$') AND length(h.g) >= 3
                               THEN substring(h.g, 1, length(h.g) - 2) END"""

UNRESOLVED_CODES_SQL = f"""
SELECT DISTINCT {Q.strip('lgas')} AS code FROM pharmacy_visits
WHERE regexp_matches({Q.strip('lgas')}, '^[0-9]+$')
  AND {Q.strip('lgas')} NOT IN (SELECT {Q.clean('lga_code')} FROM district_codes WHERE {Q.clean('lga_code')} IS NOT NULL)"""


def _flag_change(c: str) -> str:
    return (f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {Q.strip(c)} IN ('1', '1.0', '0', '0.0')) "
            f"AS changed FROM households")


RECODE_COUNTS_SQL = f"""
WITH l AS (SELECT {Q.clean('lga_code')} AS code, max({Q.clean('lga_label')}) AS label FROM place_frame
           WHERE {Q.clean('lga_code')} IS NOT NULL AND {Q.clean('lga_label')} IS NOT NULL GROUP BY 1)
SELECT 'lgas' AS "column", count(*) FILTER (WHERE l.label IS DISTINCT FROM {Q.strip('h.lgas')} AND l.label IS NOT NULL)
  AS changed
FROM households h LEFT JOIN l ON l.code = {Q.clean('h.lgas')}
""" + "".join(f"UNION ALL {_flag_change(c)}\n" for c in WATER_FLAGS)
