"""Multi-step survey jobs composed from the operators: staging with an audit, and the
root-and-repeat coverage load (partner extract, rule report, keyed typed tables)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions.casts import storage_type
from fieldcure.functions.text import clean, household_root_key, is_approved, repeat_root_key
from fieldcure.operators import audit as A
from fieldcure.operators import checks as K
from fieldcure.operators import hierarchy as H
from fieldcure.operators import lookup as L
from fieldcure.operators import rules as V
from fieldcure.operators.casting import cast_table
from fieldcure.operators.mapping import FieldMapping, apply_transforms, conform_to_mapping, dictionaries_from_rows, mappings_from_rows, select_mapped
from fieldcure.plans.audit import export_names
from fieldcure.session import Run, work_dir
from fieldcure.sinks.store import TableStore
from fieldcure.sources.tables import read_spec, read_table

ROW = ["export_id", "row_no"]


def _store(spark: SparkSession, job: str, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, work_dir(spark, job))


def stage_and_audit(spark: SparkSession, folder: str, run: Run = Run(), store: TableStore | None = None,
                    top: int = 50, examples: int = 25) -> DataFrame:
    """Stages each sheet with the mapping and parent joins, and audits it for human review.

    Staged households carry their export's state and cycle; mothers take the
    household location by typed household code; children take mother and
    household codes from their structural parents, with review copies of the
    typed codes. The audit lists the top answers per staged column and the
    codes used on more than one row (with the first ``examples`` in order).
    Staged tables and the audit are written; the audit is returned.
    """
    st = _store(spark, "stage_and_audit", store)
    fm = read_spec(spark, folder, "field_map")
    hh = read_table(spark, folder, "households")
    mo = read_table(spark, folder, "mothers")
    ch = read_table(spark, folder, "children")

    names = export_names(hh, read_table(spark, folder, "place_frame"))
    names = names.withColumnsRenamed({"state": "export_state", "cycle": "export_cycle"})
    staged_hh = conform_to_mapping(hh, mappings_from_rows(fm, "household"), keep=ROW).join(names, "export_id", "left")
    by_code = H.first_per_key(hh.select(clean("unique_code").alias("household_code"), *ROW,
                                        clean("states").alias("hh_state"), clean("lgas").alias("hh_lga"))
                              .filter(F.col("household_code").isNotNull()),
                              ["household_code"], ROW, ["hh_state", "hh_lga"])
    staged_mo = conform_to_mapping(mo, mappings_from_rows(fm, "mother"), keep=ROW)
    # Hot keys are counted in the raw rows, once for both joins of the children.
    hot_codes = H.hot_keys(mo.select(clean("household_code").alias("household_code")), ["household_code"])
    staged_mo = H.left_join_keyed(staged_mo, by_code, ["household_code"], hot_codes)
    hot = H.hot_keys(ch, H.SUBMISSION)
    linked = H.structural_parent(ch, mo, {"linked_mother_code": clean("unique_code1")}, hot)
    hh_codes = H.first_per_key(hh.select("export_id", F.col("_uuid").alias("_submission_uuid"), "row_no",
                                         clean("unique_code").alias("linked_household_code")),
                               ["export_id", "_submission_uuid"], ["row_no"], ["linked_household_code"])
    linked = H.salted_join(linked, hh_codes, H.SUBMISSION, "left", hot)
    staged_ch = conform_to_mapping(linked, mappings_from_rows(fm, "child"),
                                   keep=[*ROW, "linked_mother_code", "linked_household_code"])
    staged_ch = staged_ch.withColumns({"mother_code_pull": F.col("mother_code"),
                                       "mother_code": F.col("linked_mother_code"),
                                       "household_code": F.col("linked_household_code")}) \
        .drop("linked_mother_code", "linked_household_code")

    staged = {"household": staged_hh, "mother": staged_mo, "child": staged_ch}
    audits = []
    for sheet, df in staged.items():
        written = st.write_version(df, f"staged_{sheet}", run.run_id)
        answers = [c for c in A.answer_columns(written, ()) if not c.endswith("_pull")]
        freq = A.value_frequencies(written, answers, top)
        audits.append(freq.select(F.lit(sheet).alias("sheet"), F.lit("top_value").alias("kind"), "column",
                                  "value", "rows", "rank"))
    code_cols = {"household": F.col("household_code"),
                 "mother": F.concat("household_code", F.lit(" | "), "mother_code"),
                 "child": F.concat("household_code", F.lit(" | "), "child_code")}
    for sheet, code in code_cols.items():
        dups = A.duplicate_codes(st.current(f"staged_{sheet}"), code)
        first = A.top_per_group(dups.withColumn("_g", F.lit(sheet)), ["_g"], [F.col("code")], examples)
        audits.append(first.select(F.lit(sheet).alias("sheet"), F.lit("duplicate_code").alias("kind"),
                                   F.lit("code").alias("column"), F.col("code").alias("value"), "rows", "rank"))
    audit = K.union_issues(audits)
    return st.write_version(audit, "audit", run.run_id)


# --- root-and-repeat coverage load ------------------------------------------------

def _decoded_households(spark: SparkSession, folder: str) -> DataFrame:
    """Households with district, ward and settlement labels from their own round's frame,
    and the state from the state code or the district code's prefix."""
    frame = read_table(spark, folder, "place_frame")
    exports = read_table(spark, folder, "survey_exports")
    hh = read_table(spark, folder, "households")
    hh = L.decode_by_round(hh, F.col("lgas"), exports, frame, "lga", "lga_label")
    hh = L.decode_by_round(hh, F.col("wards"), exports, frame, "ward", "ward_label")
    hh = L.decode_by_round(hh, F.col("community_name"), exports, frame, "settlement", "settlement_label")
    lgas = clean("lgas")
    prefix = F.when(lgas.rlike("^[0-9]{3,}$"), F.substring(lgas, F.lit(1), F.length(lgas) - 2))
    states = L.state_lookup(frame)
    hh = L.decode(hh, F.col("states"), states, "_by_state", keep_unknown=False)
    hh = L.decode(hh.withColumn("_prefix", prefix), F.col("_prefix"), states, "_by_prefix", keep_unknown=False)
    return (hh.withColumn("state_label", F.coalesce("_by_state", "_by_prefix", clean("states")))
            .drop("_by_state", "_by_prefix", "_prefix"))


#: Where a clean table's location comes from: target column and decoded column.
PLACE = {"state": "state_label", "lga": "lga_label", "ward": "ward_label", "community": "settlement_label"}


def date_problems(rows: DataFrame, mapping: Sequence[FieldMapping], sheet: str) -> DataFrame:
    """Rows with a date or time that is none: sheet, export_id, row_no, column."""
    dated = [m for m in mapping if m.source in rows.columns and m.action != "drop" and storage_type(m.db_type) in ("date", "timestamp_ntz")]
    bad = [F.when(clean(m.source).isNotNull() & m.recoded(F.col(m.source), {}).isNull(), F.lit(m.source)) for m in dated]
    return rows.select(F.lit(sheet).alias("sheet"), *ROW, F.explode(F.array_compact(F.array(F.lit(None).cast("string"), *bad))).alias("column"))


def star_coverage_load(spark: SparkSession, folder: str, run: Run = Run(), store: TableStore | None = None,
                       block_on_rules: bool = True) -> DataFrame:
    """Root-and-repeat coverage exports to partner extracts, a rule report and keyed typed tables.

    1. Location codes are decoded with the sampling frame of each export's
       round (from the export log) and child names split into name and age.
    2. The partner extract joins approved children to their approved
       households, renamed by the mapping, and is written partitioned by the
       export's state and cycle.
    3. Rules and flag standardisation run on every household and child row;
       an export with any rule issue is blocked (unless ``block_on_rules`` is
       false, when the report only informs).
    4. An export with an approved row whose date or time is impossible is
       refused whole; ``date_issues`` tells why.
    5. The others give clean tables: approved households by root key, and
       their children by root key and child code, with location labels, recoded
       answers and ages, numbers cast leniently, identifiers split off. Of
       several rows of a key the latest is merged into the store. A child without
       a code has no key: ``key_issues`` lists it instead.

    Returns (table, rows) for every table written, counted while writing.
    """
    st = _store(spark, "star_coverage_load", store)
    fm = read_spec(spark, folder, "field_map")
    maps = {sheet: mappings_from_rows(fm, sheet) for sheet in ("household", "child")}
    dictionaries = dictionaries_from_rows(read_spec(spark, folder, "code_labels"))
    rules = V.rules_from_rows(read_spec(spark, folder, "rule_specs"))
    # Written once: the extract, the rules and the clean tables all read the decoded rows.
    hh = st.write_version(_decoded_households(spark, folder).withColumn("root_uuid", household_root_key(blank_uuid_is_null=True)),
                          "decoded_household", run.run_id)
    ch = read_table(spark, folder, "children")
    names = export_names(read_table(spark, folder, "households"), read_table(spark, folder, "place_frame"))

    decoded = ["lga_label", "ward_label", "settlement_label", "state_label"]
    partner = H.flatten_repeat(ch, hh, ["unique_code", *decoded, "_id", "_index"])
    partner = select_mapped(partner, maps["child"], keep=[*ROW, "unique_code", *decoded])
    partner = partner.join(names.withColumnsRenamed({"state": "export_state", "cycle": "export_cycle"}), "export_id")
    extracted = Observation()
    partner.observe(extracted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy("export_state", "export_cycle").parquet(
        f"{st.path('partner_extract')}/version={run.run_id}")

    report_parts = []
    for sheet, df in (("household", hh), ("child", ch)):
        mine = [r for r in rules if r.sheet == sheet]
        hits = V.evaluate_rules(df, mine, ROW).select(F.lit(sheet).alias("sheet"), *ROW, "rule_id", "column")
        flags = [t for r in mine if r.kind == "standardize" for t in r.targets]
        std = V.standardize_issues(df, flags, ROW).select(F.lit(sheet).alias("sheet"), *ROW,
                                                          F.lit(None).cast("bigint").alias("rule_id"), "column")
        report_parts += [hits, std]
    rule_report = st.write_version(K.union_issues(report_parts), "rule_report", run.run_id)
    dates = K.union_issues([date_problems(hh.filter(is_approved()), maps["household"], "household"),
                            date_problems(ch.filter(is_approved("_submission_validation_status")), maps["child"], "child")])
    blocked = st.write_version(dates, "date_issues", run.run_id).select("export_id").distinct()
    if block_on_rules:
        blocked = blocked.union(rule_report.select("export_id")).distinct()

    approved = hh.filter(is_approved() & F.col("root_uuid").isNotNull()).join(blocked, "export_id", "left_anti")
    homes = apply_transforms(approved, maps["household"], dictionaries, keep=[*ROW, "root_uuid", *PLACE.values()])
    homes = (homes.withColumns({target: F.col(label) for target, label in PLACE.items()}).drop(*PLACE.values())
             .join(A.infer_cycle(approved).withColumnRenamed("cycle", "survey_cycle"), "export_id", "left"))
    homes = _load_clean(st, run, "household", homes, ["root_uuid"], maps["household"])

    # Children take the root key of their submission, and the location of the household that was loaded under it.
    hot_roots = H.hot_keys(ch.select(repeat_root_key().alias("root_uuid")), ["root_uuid"])
    kids = H.inherit_root_key(ch.join(blocked, "export_id", "left_anti"), hh, H.hot_keys(ch, H.SUBMISSION))
    kids = apply_transforms(kids, maps["child"], dictionaries, keep=[*ROW, "root_uuid"])
    kids = H.salted_join(kids, homes.select("root_uuid", *PLACE), ["root_uuid"], "inner", hot_roots)
    kids = _load_clean(st, run, "child", kids, ["root_uuid", "child_code"], maps["child"])

    rows = {table: n for table, n in st.rows_written(run.run_id).items() if not table.startswith(("decoded_", "incoming_"))}
    return spark.createDataFrame(sorted({**rows, "partner_extract": extracted.get["rows"]}.items()), "table string, rows bigint")


def _load_clean(st: TableStore, run: Run, sheet: str, rows: DataFrame, key: list[str], mapping: Sequence[FieldMapping]) -> DataFrame:
    """Merges the latest row of each key into the sheet's clean and restricted tables; returns those rows, still as text."""
    rows = st.write_version(rows, f"incoming_{sheet}", run.run_id)
    if len(key) > 1:
        no_code = rows.filter(F.col(key[-1]).isNull()).select(F.lit(sheet).alias("sheet"), *ROW, F.lit(key[-1]).alias("column"))
        st.write_version(no_code, "key_issues", run.run_id)
        rows = rows.filter(F.col(key[-1]).isNotNull())
    latest = H.first_per_key(rows, key, ROW, [c for c in rows.columns if c not in key], last=True)
    identifiers = [m.target for m in mapping if m.identifier and m.target in rows.columns]
    types = {m.target: storage_type(m.db_type) for m in mapping if m.target not in key}
    st.merge(cast_table(latest.drop(*identifiers), types, strict=False).withColumn("_run_id", F.lit(run.run_id)), f"clean_{sheet}", run.run_id, key)
    st.merge(latest.select(*key, *identifiers).withColumn("_run_id", F.lit(run.run_id)), f"restricted_{sheet}", run.run_id, key)
    return latest
