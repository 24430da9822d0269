"""Tables that analysts read: approved children with their household's location, and the
coverage survey's households, children and nets merged export by export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions.recode import split_name_age
from fieldcure.functions.text import clean, is_approved, is_blank, root_key
from fieldcure.operators import checks as K
from fieldcure.operators import hierarchy as H
from fieldcure.operators.casting import cast_table
from fieldcure.operators.keys import row_key_text
from fieldcure.operators.layers import mapping_warnings, type_warnings
from fieldcure.operators.mapping import mappings_from_rows
from fieldcure.plans.field_reports import district_labels
from fieldcure.plans.loads import LOCATION, located
from fieldcure.session import Run, work_dir
from fieldcure.sinks.store import TableStore
from fieldcure.sources.tables import read_spec, read_table

ROW = ["export_id", "row_no"]
CHILD_TYPES = {"age_months": "smallint", "date_of_birth": "date_exact", "weight_kg": "double"}


def child_analysis_table(spark: SparkSession, folder: str, run: Run = Run(), store: TableStore | None = None) -> DataFrame:
    """The latest version of every approved child, typed, with its mother's code and its household's location.

    A child row counts when its export holds an approved household row of its root
    key. Its mother's code is that of the mother row its parent index names, or
    the typed one. Rows without a child code, replaced mother codes, values that do
    not fit their type and mapped columns that a sheet lacks go to the issue log;
    names go to a restricted table with the same key.
    """
    st = store or TableStore(spark, work_dir(spark, "child_analysis_table"))
    hh, mo, ch = (read_table(spark, folder, t) for t in ("households", "mothers", "children"))
    homes = (located(hh.withColumn("root_uuid", root_key("meta_root_uuid", "_uuid", "layer", blank_uuid_is_null=True)),
                     read_table(spark, folder, "survey_exports"))
             .groupBy("export_id", "root_uuid")
             .agg(F.min(F.struct("row_no", *LOCATION)).alias("home"), F.max(is_approved()).alias("approved"))
             .filter("approved").select("export_id", "root_uuid", *[f"home.{c}" for c in LOCATION]))
    name, age = split_name_age("child_name")
    typed_code = clean("motherid", "layer")
    kids = ch.select(
        *ROW, "_parent_index", root_key("_submission_meta_root_uuid", "_submission_uuid", "layer", blank_uuid_is_null=True)
        .alias("root_uuid"), clean("child_id", "layer").alias("child_code"), typed_code.alias("typed_code"),
        clean(name, "layer").alias("child_name"), clean(age).alias("age_months"),
        clean("dob", "layer").alias("date_of_birth"), clean("weight_kg", "layer").alias("weight_kg"))
    coded = mo.filter(~is_blank("unique_code1", "layer") & ~is_blank("_index", "layer"))
    linked = H.structural_parent(kids, coded, {"parent_code": clean("unique_code1", "layer")}, scope=["export_id"], last=True)
    rows = H.salted_join(linked, homes, ["export_id", "root_uuid"], "inner", H.hot_keys(kids, ["export_id", "root_uuid"]))
    rows = st.write_version(rows.withColumn("mother_code", F.coalesce("parent_code", "typed_code")).drop("_parent_index"),
                            "approved_child_rows", run.run_id)

    latest = H.first_per_key(rows.filter(F.col("child_code").isNotNull()), ["root_uuid", "child_code"], ROW,
                             [*ROW, "mother_code", *LOCATION, "child_name", *CHILD_TYPES], last=True)

    def per_export(which: Column, check: str, text: str, example: Column) -> DataFrame:
        found = rows.filter(which).groupBy("export_id").agg(F.count(F.lit(1)).alias("n"), F.min(example).alias("example"))
        return K.issues(found, run, "child", "silver", check, F.col("example"), export=F.col("export_id"),
                        text=F.format_string(text, F.col("n"), F.col("example")))

    replaced = F.col("has_parent") & ~F.col("parent_code").eqNullSafe(F.col("typed_code"))
    warnings = [type_warnings(latest, CHILD_TYPES, "child", run, masked=["age_months"]),
                per_export(replaced, "mother_code_from_parent", "%d mother codes taken from the parent row, such as %s",
                           row_key_text("typed_code", "parent_code")),
                per_export(F.col("child_code").isNull(), "blank_key", "%d child rows without a code, such as row %s",
                           F.col("row_no").cast("string"))]
    spec = read_spec(spark, folder, "field_map")
    for sheet, df in (("household", hh), ("mother", mo), ("child", ch)):
        warnings += mapping_warnings(spark, mappings_from_rows(spec, sheet), df.columns, sheet, run)
    st.append(K.union_issues(warnings), "issue_log", run.run_id)

    key = ["root_uuid", "child_code"]
    st.merge(latest.select(*key, "child_name"), "restricted_child", run.run_id, key)
    return st.merge(cast_table(latest.select(*key, "mother_code", *LOCATION, *CHILD_TYPES), CHILD_TYPES),
                    "child_analysis", run.run_id, key)


def _key_problems(rows: DataFrame, key: list[str], table: str, homes: DataFrame | None) -> DataFrame:
    """(export_id, table, problem, keys, first, last) of a sheet's blank, repeated and dangling keys."""
    by_key = rows.groupBy("export_id", *key).agg(F.count(F.lit(1)).alias("n"))
    if homes is not None:
        by_key = by_key.join(homes.select("export_id", "root_uuid", F.lit(True).alias("home")).distinct(),
                             ["export_id", "root_uuid"], "left")
    blank = F.col(key[0]).isNull() | F.col(key[-1]).isNull()
    problems = F.array_compact(F.array(
        F.when(blank, F.lit("blank_key")), F.when(~blank & (F.col("n") > 1), F.lit("duplicate_key")),
        F.when(F.col("root_uuid").isNotNull() & F.col("home").isNull(), F.lit("no_parent")) if homes is not None
        else F.lit(None).cast("string")))
    return (by_key.select("export_id", F.explode(problems).alias("problem"), row_key_text(*key).alias("k"))
            .groupBy("export_id", "problem").agg(F.count(F.lit(1)).alias("keys"), F.min("k").alias("first"), F.max("k").alias("last"))
            .withColumn("table", F.lit(table)))


def coverage_round_merge(spark: SparkSession, folder: str, run: Run = Run(), store: TableStore | None = None) -> DataFrame:
    """Merges coverage exports in order into household, child and net tables.

    An export with any blank, repeated or dangling key, approved or not, is refused
    whole: the issue log, written first, tells why. Of the others each approved row
    replaces the stored row of its key; since keys are unique within an export, the
    latest export's row is what merging them one after another leaves.
    Names and phones are kept in restricted tables with the same keys.
    """
    st = store or TableStore(spark, work_dir(spark, "coverage_round_merge"))
    homes = read_table(spark, folder, "coverage_households").select(
        *ROW, root_key("meta_root_uuid", "_uuid", blank_uuid_is_null=True).alias("root_uuid"), clean("_uuid").alias("uuid"),
        is_approved().alias("approved"), clean("round_code").alias("round_code"), clean("lgas").alias("lga_code"),
        clean("household_name").alias("household_name"), clean("hh_phoneno").alias("phone"))
    by_uuid = H.first_per_key(homes.filter("uuid IS NOT NULL").withColumnRenamed("root_uuid", "home_root"),
                              ["export_id", "uuid"], ["row_no"], ["home_root"], last=True)

    def repeats(table: str, code: str, **values: Column) -> DataFrame:
        rows = read_table(spark, folder, table).select(
            *ROW, clean("_submission_meta_root_uuid").alias("own_root"), clean("_submission_uuid").alias("uuid"),
            clean(code).alias("code"), is_approved("_submission_validation_status").alias("row_approved"),
            *[v.alias(k) for k, v in values.items()])
        return (H.left_join_keyed(rows, by_uuid, ["export_id", "uuid"])
                .withColumn("root_uuid", F.coalesce("own_root", "home_root")).drop("own_root", "home_root", "uuid"))

    name, age = split_name_age("child_name")
    kids = repeats("coverage_children", "child_id", child_name=name, age_months=clean(age).try_cast("smallint"))
    nets = repeats("coverage_nets", "net_id")
    problems = K.union_issues([_key_problems(homes, ["root_uuid"], "household", None),
                               _key_problems(kids, ["root_uuid", "code"], "child", homes),
                               _key_problems(nets, ["root_uuid", "code"], "net", homes)])
    text = F.format_string("%d keys of %s, such as %s and %s", "keys", "table", "first", "last")
    logged = st.append(problems.select("export_id", "table", "problem", "keys", text.alias("issue")), "issue_log", run.run_id)
    refused = logged.select("export_id").distinct()

    labels = district_labels(read_table(spark, folder, "place_frame"), "round_code")
    approved_homes = homes.filter("approved").join(refused, "export_id", "left_anti")
    home_keys = approved_homes.select("export_id", "root_uuid")
    merged = []

    def merge(table: str, rows: DataFrame, key: list[str], values: list[str], restricted: list[str]) -> None:
        latest = st.write_version(H.first_per_key(rows, key, ROW, [*ROW, *values, *restricted], last=True).drop("row_no"),
                                  f"incoming_{table}", run.run_id)
        stored = st.merge(latest.drop(*restricted), table, run.run_id, key)
        if restricted:
            st.merge(latest.select(*key, *restricted), f"restricted_{table}", run.run_id, key)
        merged.append(stored.withColumn("table_name", F.lit(table)))

    merge("household", approved_homes.join(labels, ["round_code", "lga_code"], "left")
          .withColumn("lga", F.coalesce("lga_label", "lga_code")), ["root_uuid"], ["lga"], ["household_name", "phone"])
    for table, rows, values, restricted in (("child", kids, ["age_months"], ["child_name"]), ("net", nets, [], [])):
        approved = H.salted_join(rows.filter("row_approved"), home_keys, ["export_id", "root_uuid"], "left_semi")
        merge(table, approved, ["root_uuid", "code"], values, restricted)
    return K.union_issues(merged).select("table_name", "root_uuid", "code", "export_id", "lga", "age_months")
