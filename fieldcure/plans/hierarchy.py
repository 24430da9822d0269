"""Jobs that link repeat rows to their parents and submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions.text import clean, household_root_key, strip
from fieldcure.operators import hierarchy as H
from fieldcure.plans import sqltext as Q
from fieldcure.sources.tables import read_table

ROW = ["export_id", "row_no"]


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def inherit_root_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every mother row's root key, its own or its submission's."""
    out = H.inherit_root_key(_t(spark, folder, "mothers"), _t(spark, folder, "households"))
    return out.select(*ROW, "root_uuid")


def inherit_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Location and cycle of each child's submission row."""
    cols = {"states": "state", "lgas": "lga", "wards": "ward", "cycle": "cycle"}
    out = H.inherit_attributes(_t(spark, folder, "children"), _t(spark, folder, "households"), cols)
    return out.select(*ROW, "state", "lga", "ward", "cycle")


def inherit_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Household location on mother rows via the typed household code, flagging misses."""
    hh = _t(spark, folder, "households").select(
        clean("unique_code").alias("_code"), "export_id", "row_no",
        strip("states").alias("state"), strip("lgas").alias("lga"))
    hh = H.first_per_key(hh.filter(F.col("_code").isNotNull()), ["_code"], ["export_id", "row_no"],
                         ["state", "lga"]).withColumn("matched", F.lit(True))
    mothers = _t(spark, folder, "mothers").select(*ROW, clean("household_code").alias("_code"))
    out = H.left_join_keyed(mothers, hh, ["_code"])
    return out.select(*ROW, "state", "lga",
                      F.coalesce("matched", F.lit(False)).alias("matched"))


def link_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Each child linked to its mother by position and to its household, replacing typed codes."""
    children = _t(spark, folder, "children")
    hot = H.hot_keys(children, H.SUBMISSION)
    kids = H.structural_parent(children, _t(spark, folder, "mothers"), {"mother_code": clean("unique_code1")}, hot)
    hh = _t(spark, folder, "households").select(
        "export_id", F.col("_uuid").alias("_submission_uuid"), "row_no", clean("unique_code").alias("household_code"))
    hh = H.first_per_key(hh, ["export_id", "_submission_uuid"], ["row_no"], ["household_code"])
    return H.salted_join(kids, hh, H.SUBMISSION, "left", hot).select(
        *ROW, "mother_code", "household_code")


def repair_parent_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each child's mother code taken from its structural parent where one exists."""
    out = H.repair_parent_code(_t(spark, folder, "children"), _t(spark, folder, "mothers"))
    return out.select(*ROW, "mother_code", "changed")


def flatten_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Partner extract: approved children with their approved household's code and district."""
    kids = _t(spark, folder, "children")
    hh = _t(spark, folder, "households")
    if kids.isEmpty() or hh.isEmpty():
        raise ValueError("partner extract needs household and child rows; an input is empty")
    out = H.flatten_repeat(kids, hh, ["unique_code", "lgas"])
    return out.select(*ROW, "unique_code", "lgas", "child_id", "child_name")


def cascade_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Mother rows of approved submissions."""
    out = H.cascade_approval(_t(spark, folder, "mothers"), _t(spark, folder, "households"))
    return out.select(*ROW, "root_uuid")


def rebuild_parent_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each child's household foreign key rebuilt from its submission's row index."""
    out = H.rebuild_parent_key(_t(spark, folder, "children"), _t(spark, folder, "households"))
    return out.select(*ROW, "household_fk")


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Children's mother keys with no mother row in the same export; each blocks the load."""
    return H.find_orphans(_t(spark, folder, "children"), _t(spark, folder, "mothers"),
                          clean("motherid"), clean("unique_code1"))


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming submissions whose uuid is stored under another root key."""
    return H.identity_conflicts(_t(spark, folder, "households"), _t(spark, folder, "loaded_households"))


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Children's mother foreign keys that no mother row carries."""
    return H.missing_keys(_t(spark, folder, "children"), _t(spark, folder, "mothers"))


def orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed mother codes of children with no mother row of that code in their export and submission."""
    kids = _t(spark, folder, "children").select("export_id", "_submission_uuid", clean("motherid").alias("code"))
    moms = _t(spark, folder, "mothers").select("export_id", "_submission_uuid", clean("unique_code1").alias("code"))
    keys = ["export_id", "_submission_uuid", "code"]
    return (kids.filter(F.col("code").isNotNull()).join(moms.filter(F.col("code").isNotNull()).distinct(),
                                                       keys, "left_anti")
            .select("code").distinct())


def sorted_examples(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five smallest orphan mother codes and how many more there are."""
    codes = orphan_codes(spark, folder)
    total = codes.select(F.count(F.lit(1))).scalar()
    return codes.orderBy("code").limit(k).select("code", F.greatest(total - k, F.lit(0)).alias("remainder"))


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One household row per root key, the first in file order."""
    hh = _t(spark, folder, "households").withColumn("root_uuid", household_root_key())
    return H.first_per_key(hh, ["root_uuid"], ["export_id", "row_no"], ["export_id", "row_no", "_uuid"])


# The same results restated as SQL (DuckDB dialect), for the tests.
INHERIT_ROOT_KEY_SQL = f"""
WITH p AS (SELECT export_id, _uuid, arg_max({Q.HH_KEY}, row_no) AS k FROM households GROUP BY export_id, _uuid)
SELECT m.export_id, m.row_no, coalesce({Q.clean('m._submission_meta_root_uuid')}, p.k) AS root_uuid
FROM mothers m LEFT JOIN p ON p.export_id = m.export_id AND p._uuid = m._submission_uuid"""

INHERIT_ATTRIBUTES_SQL = f"""
WITH p AS (
  SELECT export_id, _uuid, {Q.clean('states')} AS state, {Q.clean('lgas')} AS lga,
         {Q.clean('wards')} AS ward, {Q.clean('cycle')} AS cycle
  FROM households QUALIFY row_number() OVER (PARTITION BY export_id, _uuid ORDER BY row_no) = 1)
SELECT c.export_id, c.row_no, p.state, p.lga, p.ward, p.cycle
FROM children c LEFT JOIN p ON p.export_id = c.export_id AND p._uuid = c._submission_uuid"""

INHERIT_BY_CODE_SQL = f"""
WITH h AS (SELECT code, state, lga FROM (
  SELECT {Q.clean('unique_code')} AS code, {Q.strip('states')} AS state, {Q.strip('lgas')} AS lga,
         row_number() OVER (PARTITION BY {Q.clean('unique_code')} ORDER BY export_id, row_no) AS rn
  FROM households WHERE {Q.clean('unique_code')} IS NOT NULL) WHERE rn = 1)
SELECT m.export_id, m.row_no, h.state, h.lga, h.code IS NOT NULL AS matched
FROM mothers m LEFT JOIN h ON h.code = {Q.clean('m.household_code')}"""

LINK_HIERARCHY_SQL = f"""
WITH mo AS (SELECT export_id, _submission_uuid, link, code FROM (
  SELECT export_id, _submission_uuid, {Q.clean('_index')} AS link, {Q.clean('unique_code1')} AS code,
         row_number() OVER (PARTITION BY export_id, _submission_uuid, {Q.clean('_index')} ORDER BY row_no) AS rn
  FROM mothers WHERE {Q.clean('_index')} IS NOT NULL) WHERE rn = 1),
hh AS (SELECT export_id, _uuid, code FROM (
  SELECT export_id, _uuid, {Q.clean('unique_code')} AS code,
         row_number() OVER (PARTITION BY export_id, _uuid ORDER BY row_no) AS rn FROM households) WHERE rn = 1)
SELECT c.export_id, c.row_no, mo.code AS mother_code, hh.code AS household_code
FROM children c
LEFT JOIN mo ON mo.export_id = c.export_id AND mo._submission_uuid = c._submission_uuid
            AND mo.link = {Q.clean('c._parent_index')}
LEFT JOIN hh ON hh.export_id = c.export_id AND hh._uuid = c._submission_uuid"""

REPAIR_PARENT_CODE_SQL = f"""
WITH mo AS (SELECT export_id, _submission_uuid, link, code FROM (
  SELECT export_id, _submission_uuid, {Q.clean('_index')} AS link, {Q.clean('unique_code1')} AS code,
         row_number() OVER (PARTITION BY export_id, _submission_uuid, {Q.clean('_index')} ORDER BY row_no) AS rn
  FROM mothers WHERE {Q.clean('_index')} IS NOT NULL) WHERE rn = 1)
SELECT c.export_id, c.row_no,
  CASE WHEN mo.link IS NOT NULL THEN mo.code ELSE {Q.clean('c.motherid')} END AS mother_code,
  (mo.link IS NOT NULL AND NOT coalesce(mo.code = {Q.clean('c.motherid')}, false)) AS changed
FROM children c
LEFT JOIN mo ON mo.export_id = c.export_id AND mo._submission_uuid = c._submission_uuid
            AND mo.link = {Q.clean('c._parent_index')}"""

FLATTEN_REPEAT_SQL = """
SELECT c.export_id, c.row_no, h.unique_code, h.lgas, c.child_id, c.child_name
FROM children c JOIN households h ON h.export_id = c.export_id AND h._uuid = c._submission_uuid
WHERE c._submission_validation_status = 'validation_status_approved'
  AND h._validation_status = 'validation_status_approved'"""

CASCADE_APPROVAL_SQL = f"""
SELECT export_id, row_no, {Q.REPEAT_KEY} AS root_uuid FROM mothers
WHERE {Q.REPEAT_KEY} IN (SELECT {Q.HH_KEY} FROM households WHERE _validation_status = 'validation_status_approved')"""

REBUILD_PARENT_KEY_SQL = f"""
WITH hh AS (SELECT export_id, _uuid, idx FROM (
  SELECT export_id, _uuid, {Q.strip('_index')} AS idx,
         row_number() OVER (PARTITION BY export_id, _uuid ORDER BY row_no) AS rn FROM households) WHERE rn = 1)
SELECT c.export_id, c.row_no, {Q.strip('c._submission_uuid')} || '_' || coalesce(hh.idx, '') AS household_fk
FROM children c LEFT JOIN hh ON hh.export_id = c.export_id AND hh._uuid = c._submission_uuid"""

FIND_ORPHANS_SQL = f"""
WITH k AS (SELECT export_id, {Q.REPEAT_KEY} AS root_uuid, {Q.clean('motherid')} AS mother_code FROM children),
p AS (SELECT DISTINCT export_id, {Q.REPEAT_KEY} AS root_uuid, {Q.clean('unique_code1')} AS mother_code FROM mothers)
SELECT export_id, root_uuid, mother_code, count(*) AS rows FROM k
WHERE mother_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p WHERE p.export_id = k.export_id AND p.root_uuid = k.root_uuid AND p.mother_code = k.mother_code)
GROUP BY export_id, root_uuid, mother_code"""

IDENTITY_CONFLICTS_SQL = f"""
SELECT DISTINCT i.submission_uuid, i.incoming_key, l.root_uuid AS stored_key
FROM (SELECT DISTINCT {Q.strip('_uuid')} AS submission_uuid, {Q.HH_KEY} AS incoming_key FROM households) i
JOIN loaded_households l ON l.submission_uuid = i.submission_uuid
WHERE l.root_uuid IS DISTINCT FROM i.incoming_key"""

MISSING_KEYS_SQL = f"""
SELECT DISTINCT {Q.strip('_submission_uuid')} AS submission_uuid, {Q.strip('motherid')} AS mother_code
FROM children c WHERE NOT EXISTS (
  SELECT 1 FROM mothers m WHERE {Q.strip('m._submission_uuid')} = {Q.strip('c._submission_uuid')}
    AND {Q.strip('m.unique_code1')} = {Q.strip('c.motherid')})"""

SORTED_EXAMPLES_SQL = f"""
WITH o AS (SELECT DISTINCT {Q.clean('motherid')} AS code FROM children c
  WHERE {Q.clean('motherid')} IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM mothers m WHERE m.export_id = c.export_id AND m._submission_uuid = c._submission_uuid
      AND {Q.clean('m.unique_code1')} = {Q.clean('c.motherid')}))
SELECT code, greatest((SELECT count(*) FROM o) - 5, 0) AS remainder FROM o ORDER BY code LIMIT 5"""

FIRST_PER_KEY_SQL = f"""
SELECT root_uuid, export_id, row_no, _uuid FROM (
  SELECT {Q.HH_KEY} AS root_uuid, export_id, row_no, _uuid,
         row_number() OVER (PARTITION BY {Q.HH_KEY} ORDER BY export_id, row_no, _uuid) AS rn FROM households)
WHERE rn = 1"""
