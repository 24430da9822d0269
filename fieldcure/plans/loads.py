"""Load jobs: layered loads per export, upserts, guarded appends and the issue log.

Every job writes into a :class:`TableStore` under the shared work folder
(``spark.checkpoint.dir``) unless a store is passed in, and returns what it
wrote, read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions.casts import strict_integer
from fieldcure.functions.recode import capitalize_first, yes_no_case
from fieldcure.functions.text import clean, household_root_key, is_approved, repeat_root_key, strip
from fieldcure.operators import checks as K
from fieldcure.operators import hierarchy as H
from fieldcure.operators.keys import add_lineage
from fieldcure.operators import rules as V
from fieldcure.operators.layers import Sheet, check_exports, identifiers_of, layered_load, sheet_warnings
from fieldcure.operators.mapping import dictionaries_from_rows, mappings_from_rows, rename_to_storage
from fieldcure.plans import sqltext as Q
from fieldcure.session import Run, work_dir
from fieldcure.sinks.merge import new_rows_only
from fieldcure.sinks.store import TableStore
from fieldcure.sources.tables import read_spec, read_table

ROW = ["export_id", "row_no"]


def _store(spark: SparkSession, job: str, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, work_dir(spark, job))


def _approved_roots(households: DataFrame) -> DataFrame:
    return (households.filter(is_approved()).select(household_root_key("layer", True).alias("root_uuid"))
            .distinct().withColumn("_root_ok", F.lit(True)))


def located(households: DataFrame, exports: DataFrame) -> DataFrame:
    """Household rows with ``state``, ``lga``, ``ward`` and ``cycle``.

    The district comes from the first filled of the columns that form versions
    used for it; a blank state is that of the export's round, as is the cycle.
    """
    rounds = exports.select("export_id", F.regexp_extract("round_code", "^st(.+)_c(.+)$", 1).alias("_round_state"),
                            F.regexp_extract("round_code", "^st(.+)_c(.+)$", 2).alias("_round_cycle"))
    return (households.join(rounds, "export_id", "left")
            .withColumns({"state": F.coalesce(clean("states", "layer"), clean("_round_state")),
                          "lga": capitalize_first(F.coalesce(clean("lgas", "layer"), clean("lga_confirm", "layer"))),
                          "ward": F.translate(clean("wards", "layer"), "_", " "), "cycle": clean("_round_cycle")})
            .drop("_round_state", "_round_cycle"))


LOCATION = ["state", "lga", "ward", "cycle"]


def household_sheets(spark: SparkSession, folder: str, repair: bool = False) -> tuple[dict[str, Sheet], DataFrame]:
    """The household survey's three sheets keyed for loading, and (if ``repair``) per-export repair counts.

    Keys: household = root key; mother = (root key, mother code); child =
    (root key, child code) pointing at (root key, mother code). With
    ``repair`` a child's mother code comes from the mother row of its export
    that its parent index names, when one exists. Loaded mothers and children are
    approved with their household, and take its location and cycle.
    """
    hh = read_table(spark, folder, "households")
    mo = read_table(spark, folder, "mothers")
    ch = read_table(spark, folder, "children")
    exports = read_table(spark, folder, "survey_exports")
    fm = read_spec(spark, folder, "field_map")
    keyed_homes = hh.withColumn("root_uuid", household_root_key("layer", blank_uuid_is_null=True))

    mo_keyed = (mo.withColumn("root_uuid", repeat_root_key("layer"))
                .withColumn("mother_code", clean("unique_code1", "layer")))
    ch_keyed = ch.withColumn("root_uuid", repeat_root_key("layer")).withColumn("child_code", clean("child_id", "layer"))
    repaired = None
    if repair:
        linked = H.structural_parent(ch_keyed, mo, {"_parent_code": strip("unique_code1")}, scope=["export_id"])
        code = F.when(F.col("has_parent"), F.col("_parent_code")).otherwise(strip("motherid"))
        linked = (linked.withColumn("_repaired", ~code.eqNullSafe(strip("motherid")))
                  .withColumn("mother_code", clean(code, "layer")).drop("_parent_code", "has_parent"))
        # Written once: the checks, the report and the load all read the repaired codes.
        linked.write.parquet(path := work_dir(spark, "repaired_children"))
        linked = spark.read.schema(linked.schema).parquet(path)
        repaired = linked.groupBy("export_id").agg(F.count_if("_repaired").cast("bigint").alias("repaired"))
        ch_keyed = linked.drop("_repaired")
    else:
        ch_keyed = ch_keyed.withColumn("mother_code", clean("motherid", "layer"))

    roots = _approved_roots(hh)
    homes = H.first_per_key(located(keyed_homes, exports).select(
        "export_id", "root_uuid", "row_no", *[F.col(c).alias(f"_{c}") for c in LOCATION]),
        ["export_id", "root_uuid"], ["row_no"], [f"_{c}" for c in LOCATION])

    def with_household(repeats: DataFrame) -> Callable[[DataFrame], DataFrame]:
        hot = H.hot_keys(repeats, ["root_uuid"])

        def prepare(rows: DataFrame) -> DataFrame:
            rows = H.salted_join(rows, roots, ["root_uuid"], "left", hot)
            return H.salted_join(rows, homes, ["export_id", "root_uuid"], "left", hot)
        return prepare

    household_approved = F.coalesce(F.col("_root_ok"), F.lit(False))
    inherited = {c: F.col(f"_{c}") for c in LOCATION}
    sheets = {
        "household": Sheet("household", keyed_homes, hh.columns, ["root_uuid"], is_approved(),
                           mapping=mappings_from_rows(fm, "household"), overrides=inherited,
                           prepare=lambda rows: located(rows.withColumnRenamed("cycle", "_own_cycle"), exports)
                           .withColumnsRenamed({c: f"_{c}" for c in LOCATION}).withColumnRenamed("_own_cycle", "cycle")),
        "mother": Sheet("mother", mo_keyed, mo.columns, ["root_uuid", "mother_code"], household_approved,
                        parent="household", parent_fk=["root_uuid"], mapping=mappings_from_rows(fm, "mother"),
                        overrides=inherited, prepare=with_household(mo_keyed)),
        "child": Sheet("child", ch_keyed, ch.columns, ["root_uuid", "child_code"], household_approved,
                       parent="mother", parent_fk=["root_uuid", "mother_code"], mapping=mappings_from_rows(fm, "child"),
                       overrides=inherited, prepare=with_household(ch_keyed)),
    }
    return sheets, repaired


def _hierarchy_report(report: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return report.select(
        "export_id", F.col("household_rows").cast("bigint"), F.col("mother_rows").cast("bigint"),
        F.col("child_rows").cast("bigint"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in extra],
        "blank_keys", "duplicate_keys", "orphans", "blocked")


def hierarchy_layered_load(spark: SparkSession, folder: str, run: Run = Run(),
                           store: TableStore | None = None, dry_run: bool = False) -> DataFrame:
    """Loads each household export with its mother and child repeats; reports per export whether it loaded."""
    sheets, _ = household_sheets(spark, folder)
    dicts = dictionaries_from_rows(read_spec(spark, folder, "code_labels"))
    result = layered_load(sheets, _store(spark, "hierarchy_layered_load", store), run, dicts, dry_run)
    return _hierarchy_report(result.report)


def recoded_layered_load(spark: SparkSession, folder: str, run: Run = Run(),
                         store: TableStore | None = None, dry_run: bool = False) -> DataFrame:
    """As the hierarchy load, with per-column recodes and children's mother codes repaired from their parents."""
    sheets, repaired = household_sheets(spark, folder, repair=True)
    dicts = dictionaries_from_rows(read_spec(spark, folder, "code_labels"))
    warn = K.issues(repaired.filter(F.col("repaired") > 0), run, "child", "silver", "mother_code_from_parent",
                    F.col("export_id").cast("string"),
                    text=F.format_string("%d child rows took their mother code from the parent row",
                                         F.col("repaired")),
                    export=F.col("export_id"))
    result = layered_load(sheets, _store(spark, "recoded_layered_load", store), run, dicts, dry_run,
                          extra_report=repaired, extra_issues=[warn])
    return _hierarchy_report(result.report, ("repaired",))


def _pharmacy_sheet(spark: SparkSession, folder: str, cycle: str) -> tuple[Sheet, DataFrame, DataFrame]:
    pv = read_table(spark, folder, "pharmacy_visits")
    codes = read_table(spark, folder, "district_codes").select(
        clean("state_code").alias("_st"), clean("lga_code").alias("_lga"), clean("lga_label").alias("_lga_label"))
    codes = (codes.filter(F.col("_st").isNotNull() & F.col("_lga").isNotNull())
             .groupBy("_st", "_lga").agg(F.max("_lga_label").alias("_lga_label")))
    keyed = (pv.withColumn("root_uuid", household_root_key("layer", blank_uuid_is_null=True))
             .withColumn("_st", clean("states")).withColumn("_lga", clean("lgas"))
             .join(codes, ["_st", "_lga"], "left"))
    fm = read_spec(spark, folder, "field_map")
    sheet = Sheet("pharmacy", keyed, pv.columns, ["root_uuid"], is_approved(),
                  mapping=mappings_from_rows(fm, "pharmacy"),
                  overrides={"lga": F.coalesce("_lga_label", "_lga"), "cycle": F.lit(cycle)})
    unresolved_rows = keyed.filter(F.col("_lga").rlike("^[0-9]+$") & F.col("_lga_label").isNull())
    unresolved = (unresolved_rows.select("export_id", "_lga").distinct().groupBy("export_id")
                  .agg(F.count(F.lit(1)).alias("unresolved")))
    approved = keyed.groupBy("export_id").agg(F.count_if(is_approved()).alias("approved_rows"))
    return sheet, unresolved.join(approved, "export_id", "full_outer"), unresolved_rows


def flat_layered_load(spark: SparkSession, folder: str, run: Run = Run(), store: TableStore | None = None,
                      cycle: str = "Baseline", dry_run: bool = False) -> DataFrame:
    """Loads each flat pharmacy export with district decoding and the approval filter."""
    st = _store(spark, "flat_layered_load", store)
    sheet, extra, unresolved_rows = _pharmacy_sheet(spark, folder, cycle)
    dicts = dictionaries_from_rows(read_spec(spark, folder, "code_labels"))
    warn = K.issues(unresolved_rows.select("export_id", "_lga").distinct(), run, "pharmacy", "silver",
                    "lga_code_unknown", F.col("_lga"), F.lit("lgas"), F.col("_lga"),
                    text=F.concat(F.lit("district code not in the lookup: "), F.col("_lga")),
                    export=F.col("export_id"))
    result = layered_load({"pharmacy": sheet}, st, run, dicts, dry_run, extra_report=extra, extra_issues=[warn])
    status = (read_table(spark, folder, "pharmacy_visits")
              .groupBy(F.coalesce(clean("_validation_status"), F.lit("(blank)")).alias("status"))
              .agg(F.count(F.lit(1)).alias("rows")))
    st.write_version(status, "status_counts", run.run_id)
    return result.report.select(
        "export_id", F.col("pharmacy_rows").cast("bigint").alias("rows"),
        F.coalesce("approved_rows", F.lit(0)).cast("bigint").alias("approved_rows"), "blank_keys",
        "duplicate_keys", F.coalesce("unresolved", F.lit(0)).cast("bigint").alias("unresolved"), "blocked")


# --- single-table loads ------------------------------------------------------

def incoming_gold_households(households: DataFrame, run: Run) -> DataFrame:
    """Per root key the latest approved household row, shaped as the stored gold columns."""
    approved = households.filter(is_approved()).withColumn("root_uuid", household_root_key())
    size, _ = strict_integer("household_size", "int")
    shaped = approved.select("root_uuid", *ROW, strip("_uuid").alias("submission_uuid"),
                             clean("unique_code").alias("household_code"),
                             F.when(F.lower(strip("consent")).isin("yes", "no"), yes_no_case("consent"))
                             .alias("consent"),
                             size.alias("household_size"), F.lit(run.run_id).alias("_run_id"))
    latest = H.first_per_key(shaped, ["root_uuid"], ROW,
                             ["submission_uuid", "household_code", "consent", "household_size", "_run_id"],
                             last=True)
    return latest


def upsert_gold_households(spark: SparkSession, folder: str, run: Run = Run(),
                           store: TableStore | None = None) -> DataFrame:
    """Merges this batch's approved household rows into the stored gold table by root key.

    The stored table is the landed ``loaded_households`` unless the store
    already holds an earlier version; the merged table is written as this
    run's version and returned as read back.
    """
    st = _store(spark, "upsert_gold_households", store)
    incoming = incoming_gold_households(read_table(spark, folder, "households"), run)
    return st.merge(incoming, "gold_household", run.run_id, ["root_uuid"],
                    base=read_table(spark, folder, "loaded_households"))


def load_households(spark: SparkSession, folder: str, run: Run, store: TableStore,
                    stop_after: str | None = None) -> DataFrame:
    """A restartable household load: checks, bronze append, then the gold merge.

    Every check runs before the first write. Bronze replaces the run's own
    partition and gold is written as the run's own version from the previous
    version, so rerunning after a failure at any step gives the tables of one
    uninterrupted run. ``stop_after`` ends the run early after the named step
    ('checks' or 'bronze'), as an interruption would.
    """
    hh = read_table(spark, folder, "households")
    conflicts = H.identity_conflicts(hh, read_table(spark, folder, "loaded_households"))
    store.write_version(conflicts, "identity_conflicts", run.run_id)
    if stop_after == "checks":
        return None
    store.append(add_lineage(rename_to_storage(hh), run), "bronze_household", run.run_id)
    if stop_after == "bronze":
        return None
    return upsert_gold_households(spark, folder, run, store)


def restart_after_failed_load(spark: SparkSession, folder: str, run: Run = Run(),
                              store: TableStore | None = None) -> DataFrame:
    """Reruns an interrupted household load with the same run id; the tables equal one clean run.

    The first attempt stops after the bronze append; the rerun completes.
    """
    st = _store(spark, "restart_after_failed_load", store)
    load_households(spark, folder, run, st, stop_after="bronze")
    gold = load_households(spark, folder, run, st)
    return gold.select("root_uuid", "submission_uuid", "household_code", "consent", "household_size", "_run_id")


def append_raw_bronze(spark: SparkSession, folder: str, run: Run = Run(),
                      store: TableStore | None = None) -> DataFrame:
    """Appends every household export row unchanged as text with lineage; returns the run's rows."""
    st = _store(spark, "append_raw_bronze", store)
    hh = read_table(spark, folder, "households")
    return st.append(add_lineage(rename_to_storage(hh), run), "bronze_household", run.run_id)


def staged_append_load(spark: SparkSession, folder: str, run: Run = Run(),
                       store: TableStore | None = None) -> DataFrame:
    """Appends reviewed approved household rows whose root key is not stored yet.

    Stored keys are read back from the landed target plus every earlier
    append, so a rerun adds nothing for keys now stored.
    """
    st = _store(spark, "staged_append_load", store)
    rows = (read_table(spark, folder, "households").filter(is_approved())
            .select(household_root_key().alias("root_uuid"), strip("_uuid").alias("submission_uuid"), *ROW))
    stored = read_table(spark, folder, "loaded_households").select("root_uuid")
    earlier = st.read_appended("staged_households")
    if earlier is not None:
        stored = stored.unionByName(earlier.filter(F.col("_run_id") != run.run_id).select("root_uuid"))
    new = new_rows_only(rows, stored, ["root_uuid"])
    return st.append(new, "staged_households", run.run_id).drop("_run_id")


def append_new_only(spark: SparkSession, folder: str, run: Run = Run(),
                    store: TableStore | None = None) -> DataFrame:
    """Appends child rows whose submission is not stored yet; a missing target counts as empty."""
    st = _store(spark, "append_new_only", store)
    kids = read_table(spark, folder, "children").select(
        repeat_root_key().alias("root_uuid"), clean("child_id").alias("child_code"), *ROW)
    stored = read_table(spark, folder, "loaded_households").select("root_uuid")
    earlier = st.read_appended("staged_children")
    if earlier is not None:
        stored = stored.unionByName(earlier.filter(F.col("_run_id") != run.run_id).select("root_uuid"))
    return st.append(new_rows_only(kids, stored, ["root_uuid"]), "staged_children", run.run_id).drop("_run_id")


def gated_load(spark: SparkSession, folder: str, run: Run = Run(), store: TableStore | None = None,
               dry_run: bool = False) -> DataFrame:
    """Per pharmacy export: duplicated root keys block it, warnings do not, a dry run loads nothing.

    Issues are logged for every export, blocked or not.
    """
    st = _store(spark, "gated_load", store)
    pv = read_table(spark, folder, "pharmacy_visits").withColumn(
        "root_uuid", F.coalesce(clean("meta_root_uuid"), F.concat(F.lit("uuid:"), F.col("_uuid"))))
    dup = pv.groupBy("export_id", "root_uuid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    found = K.issues(dup, run, "pharmacy", "silver", "duplicate_key", F.col("root_uuid"),
                     text=F.format_string("key on %d rows", F.col("n")), export=F.col("export_id"))
    st.append(found, "issue_log", run.run_id, csv_copy=True)
    per = (pv.select("export_id").distinct()
           .join(dup.groupBy("export_id").agg(F.count(F.lit(1)).alias("blocking")), "export_id", "left")
           .select("export_id", F.coalesce("blocking", F.lit(0)).cast("bigint").alias("blocking")))
    decision = st.write_version(per.withColumn("loaded", (F.col("blocking") == 0) & F.lit(not dry_run)),
                                "gate", run.run_id)
    if not dry_run:
        ok = decision.filter("loaded").select("export_id")
        st.append(add_lineage(pv.drop("root_uuid").join(ok, "export_id", "left_semi"), run),
                  "bronze_pharmacy", run.run_id)
    return decision


def schema_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped household columns the stored gold table lacks; any row refuses the load."""
    target = {c.lower() for c in read_table(spark, folder, "loaded_households").columns}
    fm = read_table(spark, folder, "field_map")
    incoming = (fm.filter((F.col("sheet") == "household") & F.col("action").isin("keep", "review")
                          & (strip("db_name") != ""))
                .groupBy(strip("db_name").alias("column")).agg(F.max(strip("db_type")).alias("declared_type")))
    return (incoming.filter(~F.lower("column").isin(*target))
            .withColumn("problem", F.lit("missing_in_target")))


def issue_log_for_run(spark: SparkSession, folder: str, run: Run = Run()) -> DataFrame:
    """The run's issue table over both surveys: keys, parents, types, mapping, codes and rules, identifiers masked."""
    sheets, repaired = household_sheets(spark, folder, repair=True)
    pharmacy, _, unresolved_rows = _pharmacy_sheet(spark, folder, "")
    dicts = dictionaries_from_rows(read_spec(spark, folder, "code_labels"))
    rules = V.rules_from_rows(read_spec(spark, folder, "rule_specs"))
    frames = [check_exports(sheets, run)[1], check_exports({"pharmacy": pharmacy}, run)[1]]
    sheets["pharmacy"] = pharmacy
    for name, sheet in sheets.items():
        frames += sheet_warnings(sheet, run, dicts)
        mine = [r for r in rules if r.sheet == name]
        if mine:
            broken = V.evaluate_rules(sheet.keyed.select(*sheet.raw_columns), mine, ROW)
            frames.append(K.issues(broken, run, name, "silver", "completeness",
                                   F.concat_ws("|", *ROW), F.col("column"), export=F.col("export_id"),
                                   text=F.format_string("[%s] breaks rule %d", F.col("column"), F.col("rule_id"))))
    frames.append(K.issues(unresolved_rows, run, "pharmacy", "silver", "lga_code_unknown", F.col("root_uuid"),
                           F.lit("lgas"), F.col("_lga"), export=F.col("export_id")))
    frames.append(K.issues(repaired.filter(F.col("repaired") > 0), run, "child", "silver", "mother_code_from_parent",
                           F.col("export_id").cast("string"),
                           text=F.format_string("%d child rows took their mother code from the parent row",
                                                F.col("repaired")), export=F.col("export_id")))
    return K.mask_issues(K.union_issues(frames), identifiers_of(sheets))


def append_issues(spark: SparkSession, folder: str, run: Run = Run(), store: TableStore | None = None) -> DataFrame:
    """Appends the household survey's issues to the issue log (and a CSV copy), blocked exports included."""
    sheets, _ = household_sheets(spark, folder)
    _, found = check_exports(sheets, run)
    st = _store(spark, "append_issues", store)
    return st.append(K.mask_issues(found, identifiers_of(sheets)), "issue_log", run.run_id, csv_copy=True)


def split_identifiers(spark: SparkSession, folder: str, run: Run = Run(),
                      store: TableStore | None = None) -> DataFrame:
    """Approved households split into gold (no identifiers) and restricted (key + identifiers), 1:1 by key.

    Both tables are written; the restricted table is returned.
    """
    st = _store(spark, "split_identifiers", store)
    hh = read_table(spark, folder, "households").filter(is_approved()).withColumn("root_uuid", household_root_key())
    identifiers = {"enumerator_name": "username", "enumerator_phone_number": "phonenumber",
                   "household_name": "head_name", "latitude": "_gps_capture_latitude",
                   "longitude": "_gps_capture_longitude"}
    shaped = hh.select("root_uuid", *ROW, *[clean(src).alias(dst) for dst, src in identifiers.items()],
                       clean("unique_code").alias("household_code"), clean("states").alias("state"),
                       clean("lgas").alias("lga"), clean("wards").alias("ward"), F.lit(run.run_id).alias("_run_id"))
    latest = H.first_per_key(shaped, ["root_uuid"], ROW, [c for c in shaped.columns if c != "root_uuid"], last=True)
    gold = latest.select("root_uuid", "export_id", "row_no", "household_code", "state", "lga", "ward", "_run_id")
    st.write_version(gold, "gold_household", run.run_id)
    restricted = latest.select("root_uuid", *identifiers, "_run_id")
    return st.write_version(restricted, "restricted_household", run.run_id)


def latest_export_per_round(spark: SparkSession, folder: str, lang: str = "_xml", export_type: str = "xls",
                            group_sep: str = "/") -> DataFrame:
    """Per survey and round, the newest finished export with the expected settings."""
    ex = read_table(spark, folder, "survey_exports")
    ok = ex.filter((F.col("status") == "complete") & F.col("completed_at").isNotNull() & (F.col("lang") == lang)
                   & (F.col("export_type") == export_type) & (F.col("group_sep") == group_sep))
    best = F.max(F.struct("created_at", "export_id"))
    return (ok.groupBy("survey", "round_code").agg(best.alias("b"))
            .select("survey", "round_code", F.col("b.export_id").alias("export_id"),
                    F.col("b.created_at").alias("created_at")))


# The same results restated as SQL (DuckDB dialect), for the tests.
UPSERT_GOLD_HOUSEHOLDS_SQL = f"""
WITH inc AS (
  SELECT {Q.HH_KEY} AS root_uuid, {Q.strip('_uuid')} AS submission_uuid,
         {Q.clean('unique_code')} AS household_code,
         CASE lower({Q.strip('consent')}) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS consent,
         CASE WHEN regexp_matches({Q.clean('household_size')}, '^[+-]?[0-9]+(\\.0*)?$')
              THEN try_cast(regexp_extract({Q.clean('household_size')}, '^([+-]?[0-9]+)', 1) AS INTEGER) END
           AS household_size
  FROM households WHERE _validation_status = 'validation_status_approved'
  QUALIFY row_number() OVER (PARTITION BY {Q.HH_KEY} ORDER BY export_id DESC, row_no DESC) = 1)
SELECT coalesce(i.root_uuid, t.root_uuid) AS root_uuid,
  CASE WHEN i.root_uuid IS NOT NULL THEN i.submission_uuid ELSE t.submission_uuid END AS submission_uuid,
  CASE WHEN i.root_uuid IS NOT NULL THEN i.household_code ELSE t.household_code END AS household_code,
  t.state, t.lga,
  CASE WHEN i.root_uuid IS NOT NULL THEN i.consent ELSE t.consent END AS consent,
  CASE WHEN i.root_uuid IS NOT NULL THEN i.household_size ELSE t.household_size END AS household_size,
  t.start_time, t.latitude,
  CASE WHEN i.root_uuid IS NOT NULL THEN '{Run().run_id}' ELSE t._run_id END AS _run_id,
  t._ingested_at
FROM loaded_households t FULL OUTER JOIN inc i ON i.root_uuid = t.root_uuid"""

RESTART_AFTER_FAILED_LOAD_SQL = f"""
SELECT root_uuid, submission_uuid, household_code, consent, household_size, _run_id
FROM ({UPSERT_GOLD_HOUSEHOLDS_SQL})"""

STAGED_APPEND_LOAD_SQL = f"""
SELECT {Q.HH_KEY} AS root_uuid, {Q.strip('_uuid')} AS submission_uuid, export_id, row_no FROM households
WHERE _validation_status = 'validation_status_approved'
  AND {Q.HH_KEY} NOT IN (SELECT root_uuid FROM loaded_households)"""

APPEND_NEW_ONLY_SQL = f"""
SELECT {Q.REPEAT_KEY} AS root_uuid, {Q.clean('child_id')} AS child_code, export_id, row_no FROM children
WHERE {Q.REPEAT_KEY} NOT IN (SELECT root_uuid FROM loaded_households)"""

GATED_LOAD_SQL = f"""
WITH k AS (SELECT export_id, coalesce({Q.clean('meta_root_uuid')}, 'uuid:' || _uuid) AS root_uuid FROM pharmacy_visits),
d AS (SELECT export_id, count(*) AS blocking FROM (
        SELECT export_id, root_uuid FROM k GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT e.export_id, coalesce(d.blocking, 0) AS blocking, coalesce(d.blocking, 0) = 0 AS loaded
FROM (SELECT DISTINCT export_id FROM k) e LEFT JOIN d USING (export_id)"""

SCHEMA_GUARD_SQL = f"""
SELECT "column", declared_type, 'missing_in_target' AS problem FROM (
  SELECT {Q.strip('db_name')} AS "column", max({Q.strip('db_type')}) AS declared_type FROM field_map
  WHERE sheet = 'household' AND action IN ('keep', 'review') AND {Q.strip('db_name')} <> '' GROUP BY 1)
WHERE lower("column") NOT IN (SELECT lower(column_name) FROM (DESCRIBE loaded_households))"""

SPLIT_IDENTIFIERS_SQL = f"""
SELECT root_uuid, enumerator_name, enumerator_phone_number, household_name, latitude, longitude,
       '{Run().run_id}' AS _run_id FROM (
  SELECT {Q.HH_KEY} AS root_uuid, {Q.clean('username')} AS enumerator_name,
         {Q.clean('phonenumber')} AS enumerator_phone_number, {Q.clean('head_name')} AS household_name,
         {Q.clean('_gps_capture_latitude')} AS latitude, {Q.clean('_gps_capture_longitude')} AS longitude,
         row_number() OVER (PARTITION BY {Q.HH_KEY} ORDER BY export_id DESC, row_no DESC) AS rn
  FROM households WHERE _validation_status = 'validation_status_approved')
WHERE rn = 1"""

LATEST_EXPORT_PER_ROUND_SQL = """
SELECT survey, round_code, arg_max(export_id, (created_at, export_id)) AS export_id, max(created_at) AS created_at
FROM survey_exports WHERE status = 'complete' AND completed_at IS NOT NULL AND lang = '_xml'
  AND export_type = 'xls' AND group_sep = '/'
GROUP BY survey, round_code"""


def _layer_clean(c: str) -> str:
    return Q.clean(c, "layer")


_HH_LAYER_KEY = (f"coalesce({_layer_clean('meta_root_uuid')}, "
                 f"CASE WHEN {_layer_clean('_uuid')} IS NOT NULL THEN 'uuid:' || {Q.strip('_uuid')} END)")
_REPEAT_LAYER_KEY = f"coalesce({_layer_clean('_submission_meta_root_uuid')}, 'uuid:' || _submission_uuid)"


def _hierarchy_sql(child_code_sql: str, with_repair: bool) -> str:
    repaired = ", coalesce(cr.repaired, 0) AS repaired" if with_repair else ""
    return f"""
WITH h AS (SELECT export_id, {_HH_LAYER_KEY} AS k FROM households),
m AS (SELECT export_id, row_no, _submission_uuid, {_REPEAT_LAYER_KEY} AS k, {_layer_clean('unique_code1')} AS code,
             {Q.clean('_index')} AS link, {Q.strip('unique_code1')} AS raw_code FROM mothers),
p AS (SELECT export_id, link, raw_code FROM m WHERE link IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY export_id, link ORDER BY row_no) = 1),
c0 AS (SELECT c.export_id, {_REPEAT_LAYER_KEY.replace('_submission', 'c._submission')} AS k,
              {_layer_clean('c.child_id')} AS code, {Q.strip('c.motherid')} AS typed, p.link IS NOT NULL AS has_parent,
              p.raw_code AS parent_code
       FROM children c LEFT JOIN p ON p.export_id = c.export_id
            AND p.link = {Q.clean('c._parent_index')}),
c AS (SELECT export_id, k, code, {child_code_sql} AS mref,
             CASE WHEN has_parent THEN parent_code ELSE typed END AS new_code, typed, has_parent
      FROM c0),
hr AS (SELECT export_id, count(*) AS household_rows, count(*) FILTER (WHERE k IS NULL) AS b FROM h GROUP BY 1),
hd AS (SELECT export_id, count(*) AS d FROM (SELECT export_id, k FROM h WHERE k IS NOT NULL GROUP BY 1, 2
       HAVING count(*) > 1) GROUP BY 1),
mr AS (SELECT export_id, count(*) AS mother_rows, count(*) FILTER (WHERE k IS NULL OR code IS NULL) AS b
       FROM m GROUP BY 1),
md AS (SELECT export_id, count(*) AS d FROM (SELECT export_id, k, code FROM m WHERE k IS NOT NULL AND code IS NOT NULL
       GROUP BY 1, 2, 3 HAVING count(*) > 1) GROUP BY 1),
mo AS (SELECT export_id, count(*) AS o FROM m WHERE k IS NOT NULL AND NOT EXISTS (
       SELECT 1 FROM h WHERE h.export_id = m.export_id AND h.k = m.k) GROUP BY 1),
cr AS (SELECT export_id, count(*) AS child_rows, count(*) FILTER (WHERE k IS NULL OR code IS NULL) AS b,
              count(*) FILTER (WHERE new_code IS DISTINCT FROM typed) AS repaired FROM c GROUP BY 1),
cd AS (SELECT export_id, count(*) AS d FROM (SELECT export_id, k, code FROM c WHERE k IS NOT NULL AND code IS NOT NULL
       GROUP BY 1, 2, 3 HAVING count(*) > 1) GROUP BY 1),
co AS (SELECT export_id, count(*) AS o FROM c WHERE k IS NOT NULL AND mref IS NOT NULL AND NOT EXISTS (
       SELECT 1 FROM m WHERE m.export_id = c.export_id AND m.k = c.k AND m.code = c.mref) GROUP BY 1),
e AS (SELECT export_id FROM hr UNION SELECT export_id FROM mr UNION SELECT export_id FROM cr),
r AS (SELECT e.export_id, coalesce(hr.household_rows, 0) AS household_rows, coalesce(mr.mother_rows, 0) AS mother_rows,
        coalesce(cr.child_rows, 0) AS child_rows{repaired},
        coalesce(hr.b, 0) + coalesce(mr.b, 0) + coalesce(cr.b, 0) AS blank_keys,
        coalesce(hd.d, 0) + coalesce(md.d, 0) + coalesce(cd.d, 0) AS duplicate_keys,
        coalesce(mo.o, 0) + coalesce(co.o, 0) AS orphans
      FROM e LEFT JOIN hr USING (export_id) LEFT JOIN hd USING (export_id) LEFT JOIN mr USING (export_id)
      LEFT JOIN md USING (export_id) LEFT JOIN mo USING (export_id) LEFT JOIN cr USING (export_id)
      LEFT JOIN cd USING (export_id) LEFT JOIN co USING (export_id))
SELECT *, blank_keys + duplicate_keys + orphans > 0 AS blocked FROM r"""


_TYPED_MREF = "CASE WHEN typed IN ('', 'nan', 'None') THEN NULL ELSE typed END"

HIERARCHY_LAYERED_LOAD_SQL = _hierarchy_sql(_TYPED_MREF, False)
RECODED_LAYERED_LOAD_SQL = _hierarchy_sql(
    "CASE WHEN (CASE WHEN has_parent THEN parent_code ELSE typed END) IN ('', 'nan', 'None') THEN NULL "
    "ELSE (CASE WHEN has_parent THEN parent_code ELSE typed END) END", True)

FLAT_LAYERED_LOAD_SQL = f"""
WITH v AS (SELECT export_id, _validation_status, {_HH_LAYER_KEY} AS k, {Q.clean('states')} AS st,
                  {Q.clean('lgas')} AS lga FROM pharmacy_visits),
d AS (SELECT DISTINCT {Q.clean('state_code')} AS st, {Q.clean('lga_code')} AS lga FROM district_codes
      WHERE {Q.clean('state_code')} IS NOT NULL AND {Q.clean('lga_code')} IS NOT NULL),
r AS (SELECT export_id, count(*) AS rows,
        count(*) FILTER (WHERE _validation_status = 'validation_status_approved') AS approved_rows,
        count(*) FILTER (WHERE k IS NULL) AS blank_keys FROM v GROUP BY 1),
dk AS (SELECT export_id, count(*) AS duplicate_keys FROM (SELECT export_id, k FROM v WHERE k IS NOT NULL
       GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1),
u AS (SELECT export_id, count(DISTINCT lga) AS unresolved FROM v
      WHERE regexp_matches(lga, '^[0-9]+$') AND NOT EXISTS (SELECT 1 FROM d WHERE d.st = v.st AND d.lga = v.lga)
      GROUP BY 1)
SELECT r.export_id, rows, approved_rows, blank_keys, coalesce(duplicate_keys, 0) AS duplicate_keys,
       coalesce(unresolved, 0) AS unresolved, blank_keys + coalesce(duplicate_keys, 0) > 0 AS blocked
FROM r LEFT JOIN dk USING (export_id) LEFT JOIN u USING (export_id)"""

# The run's bronze rows: every household row unchanged (its headers are already storage-safe) plus lineage.
APPEND_RAW_BRONZE_SQL = f"""
SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _ingested_at, '{Run().run_id}' AS _run_id,
       'kobo' AS _source_system, 'survey-export' AS _source_asset, '1.0.0' AS _pipeline_version
FROM households"""
