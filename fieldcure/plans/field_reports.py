"""Reports for fieldwork supervisors: changed answers, overlapping interviews, stored
households to review, sample progress, drug stock and drug coverage.

Survey rows come again whenever a round is exported again, so every report first
settles on one row per submission (its latest), and a repeated export changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcure.functions.recode import local_timestamp
from fieldcure.functions.text import clean, household_root_key, is_approved, strip
from fieldcure.operators.hierarchy import first_per_key, hot_keys, salted_join
from fieldcure.operators.mapping import mappings_from_rows
from fieldcure.plans import sqltext as Q
from fieldcure.sources.tables import read_spec, read_table

ROW = ["export_id", "row_no"]


def latest_rows(df: DataFrame, order: list[str], **values: Column) -> DataFrame:
    """The named values of each submission's latest row, with its root key."""
    keyed = df.select(household_root_key().alias("root_uuid"), *order,
                      *[v.alias(k) for k, v in values.items() if k not in order])
    return first_per_key(keyed, ["root_uuid"], order, list(values), last=True)


def district_labels(places: DataFrame, area: str) -> DataFrame:
    """(area, lga_code, lga_label): the greatest label of each district code in its round or state."""
    return (places.select(clean(area).alias(area), clean("lga_code").alias("lga_code"), clean("lga_label").alias("lga_label"))
            .groupBy(area, "lga_code").agg(F.max("lga_label").alias("lga_label")))


def answer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Household answers that differ between one exported version of a submission and the next.

    Versions follow export and row order; copies of a row count once. All mapped
    answers are compared in one pass over the versions, and identifying answers
    show as '***'.
    """
    hh = read_table(spark, folder, "households")
    spec = [m for m in mappings_from_rows(read_spec(spark, folder, "field_map"), "household") if m.source in hh.columns]
    answers = list(dict.fromkeys(m.source for m in spec))
    masked = {m.source for m in spec if m.identifier}
    versions = (hh.select(household_root_key().alias("root_uuid"), *ROW,
                          F.struct(*[clean(c).alias(c) for c in answers]).alias("new"))
                .dropDuplicates(["root_uuid", *ROW]))
    pairs = versions.withColumn("old", F.lag("new").over(Window.partitionBy("root_uuid").orderBy(*ROW)))

    def shown(side: str, c: str) -> Column:
        value = F.col(side)[c]
        return F.when(value.isNotNull(), F.lit("***")) if c in masked else value

    changes = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]),
                      F.struct(F.lit(c).alias("column"), shown("old", c).alias("old_value"),
                               shown("new", c).alias("new_value"))) for c in answers]
    return (pairs.filter(F.col("old").isNotNull())
            .select("root_uuid", *ROW, F.explode(F.array_compact(F.array(*changes))).alias("change"))
            .select("root_uuid", *ROW, "change.*"))


def overlapping_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews whose times overlap others under the same enumerator login, with the number of those.

    An interview overlaps all that start before its end, less those that end by
    its start. Both numbers are running totals over the login's distinct seconds,
    first within a day and then over days, so no pair of interviews is ever formed
    and a shared login puts at most a day's seconds into one group.
    """
    latest = latest_rows(read_table(spark, folder, "households"), ROW, username=clean("username"),
                         start_time=local_timestamp("start", keep_fraction=False),
                         end_time=local_timestamp("end", keep_fraction=False))
    interviews = latest.filter(F.col("username").isNotNull() & (F.col("end_time") > F.col("start_time")))
    ticks = F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                    F.struct(F.col("end_time").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    seconds = (interviews.select("username", F.explode(ticks).alias("t")).select("username", "t.*")
               .groupBy("username", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
               .withColumn("day", F.to_date("at")))
    earlier_days = Window.partitionBy("username").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (seconds.groupBy("username", "day").agg(F.sum("starts").alias("s"), F.sum("ends").alias("e"))
            .select("username", "day", F.coalesce(F.sum("s").over(earlier_days), F.lit(0)).alias("starts_earlier"),
                    F.coalesce(F.sum("e").over(earlier_days), F.lit(0)).alias("ends_earlier")))
    today = Window.partitionBy("username", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = (seconds.withColumn("started", F.sum("starts").over(today) - F.col("starts"))
              .withColumn("ended", F.sum("ends").over(today)).join(days, ["username", "day"])
              .select("username", "at", (F.col("started") + F.col("starts_earlier")).alias("started_before"),
                      (F.col("ended") + F.col("ends_earlier")).alias("ended_by")))
    counted = (interviews
               .join(totals.select("username", F.col("at").alias("end_time"), "started_before"), ["username", "end_time"])
               .join(totals.select("username", F.col("at").alias("start_time"), "ended_by"), ["username", "start_time"])
               .withColumn("overlaps", F.col("started_before") - F.col("ended_by") - 1))
    return counted.filter("overlaps > 0").select("root_uuid", "username", "start_time", "end_time", "overlaps")


def reconcile_stored_households(spark: SparkSession, folder: str) -> DataFrame:
    """Stored households that the exports no longer hold, no longer approve, or have since edited.

    Loads never delete, so these rows stay in the stored table until someone decides.
    """
    latest = latest_rows(read_table(spark, folder, "households"), ROW, export_id=F.col("export_id"),
                         uuid=strip("_uuid"), status=F.col("_validation_status")).withColumn("found", F.lit(True))
    stored = read_table(spark, folder, "loaded_households").select("root_uuid", "submission_uuid")
    finding = (F.when(F.col("found").isNull(), "missing").when(~is_approved("status"), "withdrawn")
               .when(~F.col("uuid").eqNullSafe(F.col("submission_uuid")), "outdated"))
    return (stored.join(latest, "root_uuid", "left").withColumn("finding", finding)
            .filter(F.col("finding").isNotNull()).select("root_uuid", "finding", "export_id", "status"))


def sample_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Planned against approved households for every sampled settlement of a round.

    Settlements with interviews but outside the round's frame are listed with nothing planned.
    """
    latest = latest_rows(read_table(spark, folder, "households"), ROW, export_id=F.col("export_id"),
                         status=F.col("_validation_status"), settlement_code=clean("community_name"))
    done = (latest.filter(is_approved("status")).groupBy("export_id", "settlement_code").count()
            .join(read_table(spark, folder, "survey_exports").select("export_id", "round_code"), "export_id", "left")
            .groupBy("round_code", "settlement_code").agg(F.sum("count").alias("achieved")))
    frame = (read_table(spark, folder, "place_frame")
             .select("round_code", clean("settlement_code").alias("settlement_code"), "sample_count")
             .filter(F.col("settlement_code").isNotNull()).groupBy("round_code", "settlement_code")
             .agg(F.max("sample_count").cast("long").alias("planned")).withColumn("in_frame", F.lit(True)))
    return (frame.join(done, ["round_code", "settlement_code"], "full_outer")
            .select("round_code", "settlement_code", F.coalesce("planned", F.lit(0)).alias("planned"),
                    F.coalesce("achieved", F.lit(0)).alias("achieved"),
                    F.coalesce("in_frame", F.lit(False)).alias("in_frame")))


def drug_stock_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Approved outlets per district, how many stock azithromycin, and its median price."""
    price = F.regexp_replace(F.regexp_replace(strip("price_azithromycin"), "^N", ""), ",", "")
    latest = latest_rows(
        read_table(spark, folder, "pharmacy_visits"), [*ROW, "_id"], export_id=F.col("export_id"),
        status=F.col("_validation_status"), own_state=clean("states"), lga_code=clean("lgas"),
        stocks=F.coalesce(strip("stock_azithromycin").isin("1", "1.0"), F.lit(False)),
        price=F.when(price.rlike("^[0-9]+$"), price.cast("double")))
    rounds = read_table(spark, folder, "survey_exports").select(
        "export_id", F.nullif(F.regexp_extract("round_code", "^st([^_]+)_c", 1), F.lit("")).alias("round_state"))
    labels = district_labels(read_table(spark, folder, "district_codes"), "state_code")
    return (latest.filter(is_approved("status")).join(rounds, "export_id", "left")
            .withColumn("state_code", F.coalesce("own_state", "round_state"))
            .join(labels, ["state_code", "lga_code"], "left")
            .groupBy(F.col("state_code").alias("state"), F.coalesce("lga_label", "lga_code").alias("district"))
            .agg(F.count(F.lit(1)).alias("outlets"), F.count_if("stocks").alias("stocking"),
                 F.count("price").alias("priced"), F.median("price").alias("median_price")))


def treatment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of surveyed children per round and district who were offered the drug and swallowed it."""
    homes = read_table(spark, folder, "coverage_households").select(
        "export_id", "row_no", clean("_uuid").alias("uuid"), household_root_key().alias("root_uuid"),
        clean("round_code").alias("round_code"), clean("lgas").alias("lga_code"),
        is_approved().alias("home_approved"))
    homes = first_per_key(homes, ["export_id", "uuid"], ["row_no"],
                          ["root_uuid", "round_code", "lga_code", "home_approved"], last=True)
    offered = F.coalesce(F.lower(strip("drug_offer")) == "yes", F.lit(False))
    kids = read_table(spark, folder, "coverage_children").select(
        *ROW, clean("_submission_uuid").alias("uuid"), clean("child_id").alias("child_code"),
        is_approved("_submission_validation_status").alias("approved"), offered.alias("offered"),
        (offered & F.coalesce(F.lower(strip("swallow")) == "yes", F.lit(False))).alias("swallowed"))
    rows = salted_join(kids.filter(F.col("child_code").isNotNull()), homes, ["export_id", "uuid"], "inner",
                       hot_keys(kids, ["export_id", "uuid"]))
    latest = first_per_key(rows.withColumn("counts", F.col("approved") & F.col("home_approved")),
                           ["root_uuid", "child_code"], ROW,
                           ["counts", "round_code", "lga_code", "offered", "swallowed"], last=True)
    labels = district_labels(read_table(spark, folder, "place_frame"), "round_code")
    return (latest.filter("counts").join(labels, ["round_code", "lga_code"], "left")
            .groupBy("round_code", F.coalesce("lga_label", "lga_code").alias("district"))
            .agg(F.count(F.lit(1)).alias("children"), F.count_if("offered").alias("offered"),
                 F.count_if("swallowed").alias("swallowed"))
            .withColumn("coverage", F.col("swallowed") / F.col("children")))


# The same results restated as SQL (DuckDB dialect), for the tests.
_LATEST = f"""latest AS (SELECT *, {Q.HH_KEY} AS root_uuid FROM households
  QUALIFY row_number() OVER (PARTITION BY {Q.HH_KEY} ORDER BY export_id DESC, row_no DESC) = 1)"""


def _wall_clock(c: str) -> str:
    return (f"CASE WHEN regexp_matches({Q.strip(c)}, '^[0-9-]{{10}}[T ][0-9:]{{8}}') "
            f"THEN try_cast(replace(substr({Q.strip(c)}, 1, 19), 'T', ' ') AS TIMESTAMP) END")


OVERLAPPING_INTERVIEWS_SQL = f"""
WITH {_LATEST}, i AS (SELECT * FROM (SELECT root_uuid, {Q.clean('username')} AS username,
    {_wall_clock('"start"')} AS start_time, {_wall_clock('"end"')} AS end_time FROM latest)
  WHERE username IS NOT NULL AND end_time > start_time)
SELECT a.root_uuid, a.username, a.start_time, a.end_time, count(*) AS overlaps
FROM i a JOIN i b ON a.username = b.username AND a.root_uuid <> b.root_uuid
  AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL"""

RECONCILE_STORED_HOUSEHOLDS_SQL = f"""
WITH {_LATEST}
SELECT s.root_uuid, CASE WHEN l.root_uuid IS NULL THEN 'missing'
    WHEN l._validation_status IS DISTINCT FROM 'validation_status_approved' THEN 'withdrawn' ELSE 'outdated' END AS finding,
  l.export_id, l._validation_status AS status
FROM loaded_households s LEFT JOIN latest l USING (root_uuid)
WHERE l.root_uuid IS NULL OR l._validation_status IS DISTINCT FROM 'validation_status_approved'
  OR {Q.strip('l._uuid')} <> s.submission_uuid"""

SAMPLE_COMPLETION_SQL = f"""
WITH {_LATEST}, done AS (
  SELECT e.round_code, {Q.clean('community_name')} AS settlement_code, count(*) AS achieved
  FROM latest LEFT JOIN survey_exports e USING (export_id)
  WHERE _validation_status = 'validation_status_approved' GROUP BY ALL),
frame AS (SELECT round_code, {Q.clean('settlement_code')} AS settlement_code, max(sample_count) AS planned
  FROM place_frame WHERE {Q.clean('settlement_code')} IS NOT NULL GROUP BY ALL)
SELECT coalesce(f.round_code, d.round_code) AS round_code, coalesce(f.settlement_code, d.settlement_code) AS settlement_code,
  coalesce(planned, 0) AS planned, coalesce(achieved, 0) AS achieved, f.round_code IS NOT NULL AS in_frame
FROM frame f FULL JOIN done d ON f.round_code = d.round_code AND f.settlement_code = d.settlement_code"""

DRUG_STOCK_BY_DISTRICT_SQL = f"""
WITH latest AS (SELECT * FROM pharmacy_visits
  QUALIFY row_number() OVER (PARTITION BY {Q.HH_KEY} ORDER BY export_id DESC, row_no DESC, _id DESC) = 1),
v AS (SELECT coalesce({Q.clean('states')}, regexp_extract(e.round_code, '^st(.+)_c', 1)) AS state, {Q.clean('lgas')} AS lga,
    {Q.strip('stock_azithromycin')} IN ('1', '1.0') AS stocks,
    replace(ltrim({Q.strip('price_azithromycin')}, 'N'), ',', '') AS price
  FROM latest LEFT JOIN survey_exports e USING (export_id) WHERE _validation_status = 'validation_status_approved')
SELECT state, coalesce((SELECT max({Q.clean('lga_label')}) FROM district_codes d
    WHERE {Q.strip('d.state_code')} = state AND {Q.strip('d.lga_code')} = lga), lga) AS district,
  count(*) AS outlets, count(*) FILTER (WHERE stocks) AS stocking,
  count(*) FILTER (WHERE regexp_matches(price, '^[0-9]+$')) AS priced,
  median(CASE WHEN regexp_matches(price, '^[0-9]+$') THEN price::DOUBLE END) AS median_price
FROM v GROUP BY 1, 2"""

TREATMENT_COVERAGE_SQL = f"""
WITH h AS (SELECT *, {Q.HH_KEY} AS root_uuid FROM coverage_households
  QUALIFY row_number() OVER (PARTITION BY export_id, {Q.strip('_uuid')} ORDER BY row_no DESC) = 1),
c AS (SELECT h.*, c._submission_validation_status AS child_status, lower({Q.strip('c.drug_offer')}) AS offer,
    lower({Q.strip('c.swallow')}) AS swallow
  FROM coverage_children c JOIN h ON c.export_id = h.export_id AND {Q.strip('c._submission_uuid')} = {Q.strip('h._uuid')}
  WHERE {Q.clean('c.child_id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY root_uuid, {Q.strip('c.child_id')} ORDER BY c.export_id DESC, c.row_no DESC) = 1),
d AS (SELECT {Q.clean('round_code')} AS round_code, coalesce((SELECT max({Q.clean('lga_label')}) FROM place_frame p
    WHERE p.round_code = c.round_code AND {Q.strip('p.lga_code')} = {Q.strip('c.lgas')}), {Q.clean('lgas')}) AS district,
    offer = 'yes' AS offered, offer = 'yes' AND swallow = 'yes' AS swallowed
  FROM c WHERE child_status = 'validation_status_approved' AND _validation_status = 'validation_status_approved')
SELECT round_code, district, count(*) AS children, count(*) FILTER (WHERE offered) AS offered,
  count(*) FILTER (WHERE swallowed) AS swallowed, count(*) FILTER (WHERE swallowed) / count(*) AS coverage
FROM d GROUP BY 1, 2"""
