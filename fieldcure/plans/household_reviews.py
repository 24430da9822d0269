"""Reviews of households across exports: what a load would do, doubtful treatments, households
registered twice, their history of versions and decisions, and each enumerator's record.

The same rows come again with every export of a round, so repeated rows change no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcure.functions.recode import local_timestamp, split_name_age, typed_day
from fieldcure.functions.text import clean, household_root_key, is_approved, is_blank, root_key, strip
from fieldcure.operators.components import components, saved, with_group
from fieldcure.operators.hierarchy import first_per_key, hot_key_rows, hot_keys, salted_join
from fieldcure.plans import sqltext as Q
from fieldcure.plans.field_reports import ROW, latest_rows
from fieldcure.session import Run, work_dir
from fieldcure.sinks.store import TableStore
from fieldcure.sources.tables import read_table


def load_dry_run(spark: SparkSession, folder: str, run: Run = Run(), store: TableStore | None = None) -> DataFrame:
    """Per household export, what loading it would do: households that are new, stored or in conflict.

    A household is in conflict if one of its submissions is stored under another root key.
    Conflicts and dates that name no real day would refuse the export. They are listed in the
    store's tables ``key_conflicts`` and ``unreadable_dates``; the stored households stay as they are.
    """
    st = store or TableStore(spark, work_dir(spark, "load_dry_run"))
    households = read_table(spark, folder, "households")
    bad_date = F.when(~is_blank("today") & typed_day("today").isNull(), strip("today"))
    incoming = saved(households.filter(is_approved())
                     .select("export_id", household_root_key().alias("root_uuid"), strip("_uuid").alias("submission_uuid"), bad_date.alias("today"))
                     .groupBy("export_id", "root_uuid", "submission_uuid").agg(F.min("today").alias("today")))
    stored = read_table(spark, folder, "loaded_households").select(strip("root_uuid").alias("stored_key"), strip("submission_uuid").alias("submission_uuid"))

    conflicts = st.append(incoming.join(stored.distinct(), "submission_uuid").filter("root_uuid != stored_key")
                          .select("export_id", "submission_uuid", F.col("root_uuid").alias("incoming_key"), "stored_key"), "key_conflicts", run.run_id)
    st.append(incoming.filter("today IS NOT NULL").select("export_id", "root_uuid", "today"), "unreadable_dates", run.run_id)

    homes = incoming.groupBy("export_id", "root_uuid").agg(F.count("today").alias("bad"))
    clashing = conflicts.select("export_id", F.col("incoming_key").alias("root_uuid"), F.lit(True).alias("clashes")).distinct()
    known = stored.select(F.col("stored_key").alias("root_uuid"), F.lit(True).alias("is_stored")).distinct()
    state = F.when(F.col("clashes"), "conflicting").when(F.col("is_stored"), "existing").otherwise("new")
    counts = (homes.join(clashing, ["export_id", "root_uuid"], "left").join(known, "root_uuid", "left").withColumn("state", state)
              .groupBy("export_id").agg(F.count("*").alias("households"), *[F.count_if(F.col("state") == s).alias(s) for s in ("new", "existing", "conflicting")],
                                        F.count_if(F.col("bad") > 0).alias("bad_dates")))
    return (households.select("export_id").distinct().join(counts, "export_id", "left").fillna(0)
            .withColumn("refused", F.expr("conflicting > 0 OR bad_dates > 0")))


def treatment_age_check(spark: SparkSession, folder: str, youngest: int = 1, oldest: int = 59) -> DataFrame:
    """Children who took the drug although their stated age or their birth date makes them too young or too old.

    Ages are in months. The birth date counts up to the day of the interview; an age that is not known is never outside.
    """
    def says_yes(c: str):
        return F.coalesce(F.lower(strip(c)) == "yes", F.lit(False))

    children = read_table(spark, folder, "children").withColumn("_submission_uuid", clean("_submission_uuid"))
    rows = children.select(
        root_key("_submission_meta_root_uuid", "_submission_uuid").alias("root_uuid"), clean("child_id").alias("child_code"), *ROW, "_submission_uuid",
        (is_approved("_submission_validation_status") & says_yes("drug_offer") & says_yes("swallow")).alias("treated"),
        clean(split_name_age("child_name")[1]).try_cast("int").alias("stated_months"), typed_day("dob").alias("born"))
    treated = first_per_key(rows.filter("child_code IS NOT NULL"), ["root_uuid", "child_code"], ROW,
                            ["treated", "export_id", "_submission_uuid", "stated_months", "born"], last=True).filter("treated")
    visits = read_table(spark, folder, "households").select("export_id", "row_no", clean("_uuid").alias("_submission_uuid"), typed_day("today").alias("seen"))
    visits = first_per_key(visits, ["export_id", "_submission_uuid"], ["row_no"], ["seen"], last=True)
    months = F.expr("(year(seen) - year(born)) * 12 + month(seen) - month(born) - IF(day(seen) < day(born), 1, 0)")
    aged = salted_join(treated, visits, ["export_id", "_submission_uuid"], "left", hot_keys(children, ["export_id", "_submission_uuid"]))
    outside = [~F.col(c).between(youngest, oldest) for c in ("stated_months", "birth_months")]
    return aged.withColumn("birth_months", months).filter(outside[0] | outside[1]).select("root_uuid", "child_code", "stated_months", "birth_months")


def repeated_households(spark: SparkSession, folder: str) -> DataFrame:
    """Approved households of one round that look like one household registered twice or more.

    Two are linked by the same household code, or by the same head's name in the same
    settlement; chains of links make a group. Households that share a code are first taken
    together under the smallest of them, so chains are only followed between codes, by the
    names that several households have.
    """
    counts = is_approved()
    latest = latest_rows(read_table(spark, folder, "households"), ROW, export_id=F.col("export_id"), counts=counts,
                         code=F.when(counts, F.lower(clean("unique_code"))), place=F.when(counts, clean("community_name")),
                         head=F.when(counts, F.lower(F.regexp_replace(clean("head_name"), r"(?U)\s+", " "))))
    rounds = read_table(spark, folder, "survey_exports").select("export_id", "round_code")
    homes = saved(latest.filter("counts").join(rounds, "export_id").filter("round_code IS NOT NULL").select("root_uuid", "round_code", "code", "place", "head"))
    rows = homes.count()
    same_code = F.struct(F.min("root_uuid").alias("first"), F.count("*").alias("sharing")).alias("same")
    coded = with_group(homes.filter("code IS NOT NULL"), ["round_code", "code"], same_code, rows).select("root_uuid", "round_code", "place", "head", "same.*")
    homes = saved(coded.unionAll(homes.filter("code IS NULL").select("root_uuid", "round_code", "place", "head", F.col("root_uuid").alias("first"), F.lit(1).cast("long").alias("sharing"))))
    named = homes.filter("place IS NOT NULL AND head IS NOT NULL").select("round_code", "place", "head", "first")
    alike = with_group(named, ["round_code", "place", "head"], F.min("first").alias("least"), rows, least=2)
    chained = components(alike.select(F.col("first").alias("a"), F.col("least").alias("b"))).withColumnRenamed("id", "first")
    sizes = chained.join(homes.filter("root_uuid = first").select("first", "sharing"), "first")
    groups = with_group(sizes, ["component"], F.sum("sharing").alias("chained"), rows).select("first", "component", "chained")
    return (salted_join(homes.select("root_uuid", "round_code", "first", "sharing"), groups, ["first"], "left", None if rows > hot_key_rows(spark) else [])
            .select("root_uuid", "round_code", F.coalesce("component", "first").alias("group_id"), F.coalesce("chained", "sharing").alias("households"))
            .filter("households > 1"))


# Rows of one export whose versions one task compares at most.
HISTORY_BLOCK = 1_000_000


def household_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every household's versions and review decisions, with the exports between which each held.

    A period lasts from its first export until the next period's first. Rows that change nothing
    are dropped within blocks of an export first, so that a household exported very often is
    spread over several tasks; what is left of it is about as long as its history.
    """
    rows = read_table(spark, folder, "households").select(
        household_root_key().alias("root_uuid"), *ROW, F.struct(clean("_uuid").alias("submission_uuid"), F.nullif("_validation_status", F.lit("")).alias("status")).alias("state"))

    def changes(df: DataFrame, *scope) -> DataFrame:
        """Rows whose state is not that of the row before them in their scope."""
        before = F.lag("state").over(Window.partitionBy("root_uuid", *scope).orderBy(*ROW))
        return df.withColumn("before", before).filter("NOT state <=> before").drop("before")

    periods = changes(changes(rows.distinct(), "export_id", F.floor(F.col("row_no") / HISTORY_BLOCK)))
    order = Window.partitionBy("root_uuid").orderBy(*ROW)
    return periods.select("root_uuid", F.row_number().over(order).alias("period"), "state.*", F.col("export_id").alias("from_export"),
                          F.lead("export_id").over(order).alias("to_export"))


def enumerator_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews per enumerator login, how many were rejected, edited or lack coordinates, and their median length.

    An interview is edited if its submission came under more than one uuid.
    """
    minutes = F.expr("timestampdiff(SECOND, started, ended)") / 60
    rows = read_table(spark, folder, "households").select(
        household_root_key().alias("root_uuid"), strip("_uuid").alias("uuid"), F.struct(
            *ROW, clean("username").alias("username"), F.coalesce(F.col("_validation_status") == "validation_status_not_approved", F.lit(False)).alias("rejected"),
            (is_blank("_gps_capture_latitude") | is_blank("_gps_capture_longitude")).alias("no_gps"),
            local_timestamp("start", keep_fraction=False).alias("started"), local_timestamp("end", keep_fraction=False).alias("ended")).alias("row"))
    interviews = (rows.groupBy("root_uuid").agg(F.max("row").alias("row"), (F.min("uuid") != F.max("uuid")).alias("edited")).select("edited", "row.*")
                  .withColumn("minutes", F.when(F.col("ended") > F.col("started"), minutes)))
    return interviews.groupBy("username").agg(
        F.count("*").alias("interviews"), *[F.count_if(c).alias(c) for c in ("rejected", "edited", "no_gps")], F.median("minutes").alias("median_minutes"))


# The same results restated as SQL (DuckDB dialect), for the tests.
def _day(c: str) -> str:
    text = Q.strip(c)
    forms = {"%Y-%m-%d": r"^\d{4}-\d\d-\d\d", "%m/%d/%Y": r"^\d\d?/\d\d?/\d{4}", "%d/%m/%Y": r"^\d\d?/\d\d?/\d{4}", "%d %B %Y": r"^\d\d? [A-Za-z]+ \d{4}"}
    return "coalesce(" + ", ".join(
        f"CASE WHEN regexp_matches({text}, '{p}([T ]+\\d\\d?:\\d\\d.*)?$') THEN try_strptime(regexp_extract({text}, '{p}'), '{f}')::DATE END"
        for f, p in forms.items()) + ")"


_LATEST = f"""latest AS (SELECT *, {Q.HH_KEY} AS root_uuid FROM households
  QUALIFY row_number() OVER (PARTITION BY {Q.HH_KEY} ORDER BY export_id DESC, row_no DESC) = 1)"""

LOAD_DRY_RUN_SQL = f"""
WITH r AS (SELECT export_id, {Q.HH_KEY} AS k, bool_or(EXISTS (FROM loaded_households s
      WHERE s.submission_uuid = {Q.strip('h._uuid')} AND s.root_uuid <> {Q.HH_KEY})) AS clash,
    bool_or({Q.clean('today')} IS NOT NULL AND {_day('today')} IS NULL) AS bad
  FROM households h WHERE _validation_status = 'validation_status_approved' GROUP BY ALL),
c AS (SELECT *, k IN (SELECT root_uuid FROM loaded_households) AS held FROM r)
SELECT e.export_id, count(k) AS households, count(*) FILTER (WHERE NOT clash AND NOT held) AS new,
  count(*) FILTER (WHERE NOT clash AND held) AS existing, count(*) FILTER (WHERE clash) AS conflicting,
  count(*) FILTER (WHERE bad) AS bad_dates, coalesce(bool_or(clash OR bad), false) AS refused
FROM (SELECT DISTINCT export_id FROM households) e LEFT JOIN c USING (export_id) GROUP BY 1"""

TREATMENT_AGE_CHECK_SQL = f"""
WITH k AS (SELECT *, {Q.root_key('_submission_meta_root_uuid', '_submission_uuid')} AS root_uuid, {Q.strip('child_id')} AS child_code FROM children
  WHERE {Q.clean('child_id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY root_uuid, child_code ORDER BY export_id DESC, row_no DESC) = 1),
v AS (SELECT export_id, {Q.strip('_uuid')} AS uuid, max_by({_day('today')}, row_no) AS seen FROM
  (SELECT *, max(row_no) OVER (PARTITION BY export_id, {Q.strip('_uuid')}) AS m FROM households) WHERE row_no = m GROUP BY ALL),
a AS (SELECT root_uuid, child_code, try_cast(nullif(regexp_extract(child_name, '^[^-]*-[^0-9]*([0-9]+)', 1), '') AS INT) AS stated_months,
    {_day('dob')} AS b, seen AS s, date_diff('month', b, s) - CASE WHEN day(s) < day(b) THEN 1 ELSE 0 END AS birth_months
  FROM k LEFT JOIN v ON k.export_id = v.export_id AND {Q.strip('k._submission_uuid')} = v.uuid
  WHERE _submission_validation_status = 'validation_status_approved' AND lower({Q.strip('drug_offer')}) = 'yes' AND lower({Q.strip('swallow')}) = 'yes')
SELECT root_uuid, child_code, stated_months, birth_months FROM a
WHERE stated_months NOT BETWEEN 1 AND 59 OR birth_months NOT BETWEEN 1 AND 59"""

REPEATED_HOUSEHOLDS_SQL = f"""
WITH RECURSIVE {_LATEST},
h AS (SELECT root_uuid, round_code, lower({Q.clean('unique_code')}) AS code, {Q.clean('community_name')} AS place,
    lower(regexp_replace({Q.clean('head_name')}, '[' || {Q.WS} || ']+', ' ', 'g')) AS head
  FROM latest JOIN survey_exports USING (export_id) WHERE _validation_status = 'validation_status_approved'),
links AS MATERIALIZED (SELECT a.root_uuid AS a, b.root_uuid AS b FROM h a JOIN h b ON a.round_code = b.round_code AND a.code = b.code
  UNION SELECT a.root_uuid, b.root_uuid FROM h a JOIN h b ON a.round_code = b.round_code AND a.place = b.place AND a.head = b.head),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS root_uuid, any_value(round_code) AS round_code, min(b) AS group_id, count(*) AS households
FROM reach JOIN h ON a = root_uuid GROUP BY a HAVING count(*) > 1"""

HOUSEHOLD_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT {Q.HH_KEY} AS root_uuid, export_id, row_no, {Q.clean('_uuid')} AS submission_uuid, nullif(_validation_status, '') AS status
  FROM households),
p AS (SELECT * FROM r WINDOW w AS (PARTITION BY root_uuid ORDER BY export_id, row_no)
  QUALIFY row_number() OVER w = 1 OR submission_uuid IS DISTINCT FROM lag(submission_uuid) OVER w OR status IS DISTINCT FROM lag(status) OVER w)
SELECT root_uuid, row_number() OVER w AS period, submission_uuid, status, export_id AS from_export, lead(export_id) OVER w AS to_export
FROM p WINDOW w AS (PARTITION BY root_uuid ORDER BY export_id, row_no)"""


def _clock(c: str) -> str:
    return (f"CASE WHEN regexp_matches({Q.strip(c)}, '^[0-9-]{{10}}[T ][0-9:]{{8}}') "
            f"THEN try_cast(replace(substr({Q.strip(c)}, 1, 19), 'T', ' ') AS TIMESTAMP) END")


ENUMERATOR_SCORECARD_SQL = f"""
WITH {_LATEST}, i AS (SELECT *, {_clock('"start"')} AS s, {_clock('"end"')} AS e FROM latest),
u AS (SELECT {Q.HH_KEY} AS root_uuid, count(DISTINCT {Q.strip('_uuid')}) AS uuids FROM households GROUP BY ALL)
SELECT {Q.clean('username')} AS username, count(*) AS interviews, count(*) FILTER (WHERE _validation_status = 'validation_status_not_approved') AS rejected,
  count(*) FILTER (WHERE uuids > 1) AS edited,
  count(*) FILTER (WHERE {Q.clean('_gps_capture_latitude')} IS NULL OR {Q.clean('_gps_capture_longitude')} IS NULL) AS no_gps,
  median(CASE WHEN e > s THEN date_diff('second', s, e) / 60 END) AS median_minutes
FROM i JOIN u USING (root_uuid) GROUP BY 1"""
