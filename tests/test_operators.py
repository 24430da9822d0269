"""Operators on small rows built here, including odd ones (blanks, NULLs, repeats)."""

from __future__ import annotations

from pyspark.sql import functions as F
from fieldcure.functions.casts import storage_type, storage_type_column
from fieldcure.operators import audit as A
from fieldcure.operators import checks as K
from fieldcure.operators import hierarchy as H
from fieldcure.operators import lookup as L
from fieldcure.operators import rules as V
from fieldcure.session import Run
from fieldcure.sinks.store import TableStore


def test_state_from_district_prefix(spark):
    frame = spark.createDataFrame(
        [("r1", "", "North", "201", "Alpha", "", "", "", ""), ("r1", "3", "East", "301", "Beta", "", "", "", "")],
        "round_code string, state_code string, state_label string, lga_code string, lga_label string, "
        "ward_code string, ward_label string, settlement_code string, settlement_label string")
    got = {r["code"]: r["label"] for r in L.state_lookup(frame).collect()}
    assert got["2"] == "North" and got["3"] == "East"


def test_multi_select_condition(spark):
    df = spark.createDataFrame([("a other", "NA"), ('"Other"', "x"), ("another", "")], "x string, y string")
    rule = V.Rule(1, "s", "required_if", ("y",), "x", "eq", ("other",))
    hits = V.evaluate_rules(df.withColumn("row_no", F.monotonically_increasing_id()), [rule], ["x"]).collect()
    assert [r["x"] for r in hits] == ["a other"]


def test_numeric_conditions_ignore_non_numbers(spark):
    df = spark.createDataFrame([("2", ""), ("NaN", ""), ("12d", ""), ("0", "")], "n string, y string")
    gt0 = V.Rule(1, "s", "required_if_number", ("y",), "n", "gt0")
    eq0 = V.Rule(2, "s", "required_if_number", ("y",), "n", "eq0")
    hits = sorted((r["n"], r["rule_id"]) for r in V.evaluate_rules(df, [gt0, eq0], ["n"]).collect())
    assert hits == [("0", 2), ("2", 1)]


def test_mask_bracketed_identifier(spark):
    df = spark.createDataFrame([("[child_name] must not be a number (got: '12')", "12", "child_name"),
                                ("[weight_kg] must be a number (got: 'x')", "x", "weight_kg")],
                               "issue string, value string, column_name string").withColumn("value_masked", F.lit(False))
    got = {r["column_name"]: r for r in K.mask_issues(df, ["child_name"]).collect()}
    assert got["child_name"]["issue"] == "[child_name] must not be a number (got: '***')"
    assert got["child_name"]["value"] == "***" and got["child_name"]["value_masked"]
    assert got["weight_kg"]["value"] == "x" and not got["weight_kg"]["value_masked"]


def test_condition_matches_whole_answers_and_options(spark):
    cases = [("others", True), (' "Others" ', True), ("well others", True), ("others_too", False), ("", False), (None, False)]
    df = spark.createDataFrame(cases, "answer string, matches boolean")
    assert df.filter(V.condition(V.Rule(1, "x", "blank_if", ("t",), "answer", "eq", ("others",)), F.col("answer"), V.answers(F.col("answer"))) != F.col("matches")).count() == 0


def test_storage_types(spark):
    cases = [("INT", "int"), (" smallint ", "smallint"), ("Date", "date"), ("timestamp_ntz", "timestamp_ntz"), ("money", "string")]
    assert [storage_type(declared) for declared, _ in cases] == [want for _, want in cases]
    df = spark.createDataFrame(cases, "declared string, want string")
    assert df.filter(storage_type_column(F.col("declared")) != F.col("want")).count() == 0


def test_cycle_labels(spark):
    df = spark.createDataFrame([(1, 1, "c2-x-001"), (1, 2, "B-9"), (2, 1, ""), (2, 2, None), (3, 5, "zz7-1")],
                               "export_id long, row_no int, unique_code string")
    got = {r["export_id"]: r["cycle"] for r in A.infer_cycle(df).collect()}
    assert got == {1: "Second", 2: "", 3: "ZZ7"}


def test_repair_with_blank_typed_code(spark):
    mothers = spark.createDataFrame([(1, "u", "1", 1, " M1 "), (1, "u", "2", 2, "M2")],
                                    "export_id long, _submission_uuid string, _index string, row_no int, "
                                    "unique_code1 string")
    kids = spark.createDataFrame([(1, "u", "1", 1, ""), (1, "u", "2", 2, "M2"), (1, "u", "9", 3, "M9")],
                                 "export_id long, _submission_uuid string, _parent_index string, row_no int, "
                                 "motherid string")
    got = {r["row_no"]: (r["mother_code"], r["changed"])
           for r in H.repair_parent_code(kids, mothers).collect()}
    assert got == {1: ("M1", True), 2: ("M2", False), 3: ("M9", False)}


def test_first_per_key_with_a_hot_key(spark):
    rows = [(1, i, "hot") for i in range(5000)] + [(2, 1, "cold")]
    df = spark.createDataFrame(rows, "export_id long, row_no int, k string").repartition(8)
    got = {r["k"]: (r["export_id"], r["row_no"]) for r in
           H.first_per_key(df, ["k"], ["export_id", "row_no"], ["export_id", "row_no"], last=True).collect()}
    assert got == {"hot": (1, 4999), "cold": (2, 1)}


def test_issue_shapes_stack(spark):
    run = Run()
    a = K.issues(spark.createDataFrame([("k",)], "k string"), run, "t", "silver", "blank_key", F.col("k"))
    b = spark.createDataFrame([("s", 3)], "sheet string, row_index long")
    out = K.union_issues([a, b])
    assert {"table_name", "sheet", "row_index", "blocking"} <= set(out.columns) and out.count() == 2


def test_decode_by_round_uses_the_rows_round(spark):
    frame = spark.createDataFrame(
        [("r1", "1", "S", "203", "North r1", "", "", "", ""), ("r2", "1", "S", "203", "North r2", "", "", "", "")],
        "round_code string, state_code string, state_label string, lga_code string, lga_label string, "
        "ward_code string, ward_label string, settlement_code string, settlement_label string")
    exports = spark.createDataFrame([(1, "r1"), (2, "r2")], "export_id long, round_code string")
    rows = spark.createDataFrame([(1, " 203"), (2, "203"), (2, "999"), (3, "203")], "export_id long, lgas string")
    got = sorted(tuple(r) for r in L.decode_by_round(rows, F.col("lgas"), exports, frame, "lga", "lga")
                 .select("export_id", "lga").collect())
    assert got == [(1, "North r1"), (2, "999"), (2, "North r2"), (3, "203")]


def test_salted_join_matches_plain_join(spark):
    spark.conf.set("fieldcure.hotKeyRows", "50")
    try:
        rows = [("hot", i) for i in range(400)] + [("warm", i) for i in range(60)] + [("cold", 1), (None, 2)]
        left = spark.createDataFrame(rows, "k string, i int")
        right = spark.createDataFrame([("hot", "H"), ("warm", "W"), ("other", "O")], "k string, v string")
        for how in ("left", "left_semi", "inner"):
            got = sorted(map(tuple, H.salted_join(left, right, ["k"], how).collect()), key=str)
            want = sorted(map(tuple, left.join(right, ["k"], how).collect()), key=str)
            assert got == want, how
    finally:
        spark.conf.unset("fieldcure.hotKeyRows")


def test_salted_join_spreads_any_number_of_hot_keys(spark):
    spark.conf.set("fieldcure.hotKeyRows", "1")
    try:
        left = spark.range(6000).selectExpr("id % 3000 AS k", "id AS export_id", "1 AS row_no")
        right = spark.range(0, 3000, 2).selectExpr("id AS k", "id * 2 AS v")
        got = H.salted_join(left, right, ["k"]).selectExpr("count(*)", "count(v)", "count_if(v = k * 2)").first()
        assert tuple(got) == (6000, 3000, 3000)
    finally:
        spark.conf.unset("fieldcure.hotKeyRows")


def test_hot_keys_among_keys_of_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(H, "KEY_BUCKETS", 2)
    spark.conf.set("fieldcure.hotKeyRows", "5")
    try:
        rows = spark.createDataFrame([(k, n) for k, times in (("a", 6), ("b", 5), ("c", 4), ("d", 9), (None, 20)) for n in range(times)], "k string, n int")
        assert sorted(r.k for r in H.hot_keys(rows, ["k"])) == ["a", "d"]
    finally:
        spark.conf.unset("fieldcure.hotKeyRows")


def test_only_empty_appends_read_as_no_table(spark, tmp_path):
    store = TableStore(spark, f"file:{tmp_path}")
    store.append(spark.range(0), "rows", "run1")
    assert store.read_appended("rows") is None


def test_decode_is_the_same_by_broadcast_and_by_shuffle(spark, sf):
    frame = spark.read.parquet(f"{sf}/place_frame.parquet")
    rows = spark.read.parquet(f"{sf}/households.parquet").select("export_id", "row_no", "lgas")
    lookup = L.level_lookup(frame, "lga")
    small = sorted(map(tuple, L.decode(rows, F.col("lgas"), lookup, "lga").collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = L.decode(rows, F.col("lgas"), lookup, "lga").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert small == sorted(map(tuple, shuffled), key=str)
