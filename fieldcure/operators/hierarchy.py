"""Joins between a submission and its repeat groups.

Exports hold a root sheet (one row per submission) and repeat sheets linked
to it by the submission uuid, and to their direct parent by ``_parent_index``
= the parent's ``_index`` within the same export. Every operator here is an
equi-join that Spark plans itself (sort-merge, or broadcast when AQE sees a
small side). "First row per key" is a partial aggregate (``min`` of a struct
led by the row position), never a window over a whole key, so one hot key
cannot pin a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions.text import clean, household_root_key, is_approved, repeat_root_key, strip


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  last: bool = False) -> DataFrame:
    """One row per key: the values of the first (or last) row by ``order``.

    A partial aggregate of ``struct(order..., values...)``: map-side combining
    keeps shuffle volume at one row per key per task, so skewed keys are cheap.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in values])
    agg = F.max(packed) if last else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values])


# Rows per key above which a key counts as hot, read from the session (``fieldcure.hotKeyRows``),
# and how many salts a hot key is spread over.
HOT_KEY_ROWS = 1_000_000
SALTS = 32
# Keys are first counted together by hash in so many buckets.
KEY_BUCKETS = 1 << 16

# The columns by which repeat rows name their submission's row.
SUBMISSION = ["export_id", "_submission_uuid"]


def hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get("fieldcure.hotKeyRows", str(HOT_KEY_ROWS)))


def hot_keys(rows: DataFrame, on: Sequence[str]) -> list[Row]:
    """Keys held by more than ``fieldcure.hotKeyRows`` of the rows.

    A key can only be hot if its hash bucket is. Buckets are few, so counting them shuffles
    next to nothing; single keys are counted in the full buckets alone, mostly none.
    They number at most all rows divided by that setting. Joins of one table on
    one key share the list: take it from the table's raw rows and pass it on.
    """
    threshold = hot_key_rows(rows.sparkSession)
    keyed = rows.select(*on).dropna()
    bucket = F.pmod(F.xxhash64(*on), F.lit(KEY_BUCKETS))
    full = [r.bucket for r in keyed.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > threshold).collect()]
    if not full:
        return []
    counts = keyed.filter(bucket.isin(full)).groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > threshold).select(*on).collect()


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left",
                hot: list[Row] | None = None) -> DataFrame:
    """Joins ``left`` with ``right`` (one row per key) without sending a hot key to one task.

    ``hot`` is the result of :func:`hot_keys` over ``on`` or some of its columns;
    without it the keys of ``left`` are counted. Left rows of hot keys get a salt, by a
    hash of the row so that a repeated task gives the same one, and their
    ``right`` rows are replicated once per salt. Every left row still meets its
    one match, so the result is that of the plain join, which is used when no key
    is hot. AQE alone cannot split these joins: the one-row-per-key side is an
    aggregate already partitioned by the key.
    """
    hot = hot_keys(left, on) if hot is None else hot
    if not hot:
        return left.join(right, list(on), how)
    keys = hot[0].__fields__
    listed = F.broadcast(left.sparkSession.createDataFrame(hot, left.select(*keys).schema).withColumn("_hot", F.lit(True)))
    row = [c for c in ("export_id", "row_no") if c in left.columns]
    salt = F.pmod(F.xxhash64(*(row if len(row) == 2 else left.columns)), F.lit(SALTS)).cast("int")
    salted_left = (left.join(listed, keys, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0)))
                   .drop("_hot"))
    spread = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.join(listed, keys, "left").withColumn("_salt", F.explode(spread)).drop("_hot")
    return salted_left.join(salted_right, [*on, "_salt"], how).drop("_salt")


def left_join_keyed(left: DataFrame, right: DataFrame, on: Sequence[str], hot: list[Row] | None = None) -> DataFrame:
    """Left join with a one-row-per-key side where rows with a NULL key skip the shuffle.

    NULL keys never match, and shuffling them would send them all to one task;
    they bypass the join and come back with NULL right-hand columns. Keyed rows
    go through :func:`salted_join`.
    """
    has_key = F.lit(True)
    for k in on:
        has_key = has_key & F.col(k).isNotNull()
    extra = [c for c in right.columns if c not in on]
    keyed = salted_join(left.filter(has_key), right, on, "left", hot)
    unkeyed = left.filter(~has_key).select(*left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c)
                                                             for c in extra])
    return keyed.unionByName(unkeyed)


def household_keys(households: DataFrame, mode: str = "empty") -> DataFrame:
    """Root key of each household row, with export, uuid and row position."""
    return households.select("export_id", "row_no", "_uuid", household_root_key(mode).alias("root_uuid"))


def inherit_root_key(repeats: DataFrame, households: DataFrame, hot: list[Row] | None = None) -> DataFrame:
    """Repeat rows with ``root_uuid``: their own root id, else their submission's root key.

    The submission is the household row with the same export and uuid; when it
    appears twice the latest row wins.
    """
    own = clean("_submission_meta_root_uuid")
    parents = first_per_key(household_keys(households).withColumnRenamed("_uuid", "_submission_uuid"),
                            ["export_id", "_submission_uuid"], ["row_no"], ["root_uuid"], last=True)
    parents = parents.withColumnRenamed("root_uuid", "_parent_root")
    needs = repeats.withColumn("_own_root", own)
    joined = salted_join(needs, parents, SUBMISSION, "left", hot)
    return joined.withColumn("root_uuid", F.coalesce("_own_root", "_parent_root")).drop("_own_root", "_parent_root")


def inherit_attributes(repeats: DataFrame, households: DataFrame, columns: dict[str, str],
                       hot: list[Row] | None = None) -> DataFrame:
    """Copies cleaned root columns (source -> new name) onto repeat rows.

    The root row is the first household row of the same export and uuid; rows
    without one get NULLs.
    """
    roots = households.select("export_id", F.col("_uuid").alias("_submission_uuid"), "row_no",
                              *[clean(src).alias(dst) for src, dst in columns.items()])
    firsts = first_per_key(roots, ["export_id", "_submission_uuid"], ["row_no"], list(columns.values()))
    return salted_join(repeats, firsts, SUBMISSION, "left", hot)


def structural_parent(children: DataFrame, mothers: DataFrame, values: dict[str, Column],
                      hot: list[Row] | None = None, scope: Sequence[str] = SUBMISSION, last: bool = False) -> DataFrame:
    """Children with columns of their structural parent row.

    The parent is the mother row of the same submission (or other ``scope``) whose
    stripped ``_index`` equals the child's stripped ``_parent_index``, the first
    (or ``last``) by row position. ``has_parent`` tells whether one exists.
    """
    parents = mothers.select(*scope, clean("_index").alias("_link"), "row_no", *[c.alias(n) for n, c in values.items()])
    firsts = (first_per_key(parents.filter(F.col("_link").isNotNull()), [*scope, "_link"], ["row_no"], list(values), last)
              .withColumn("has_parent", F.lit(True)))
    kids = children.withColumn("_link", clean("_parent_index"))
    out = left_join_keyed(kids, firsts, [*scope, "_link"], hot)
    return out.withColumn("has_parent", F.coalesce("has_parent", F.lit(False))).drop("_link")


def repair_parent_code(children: DataFrame, mothers: DataFrame) -> DataFrame:
    """Children whose typed mother code is replaced by their structural parent's code.

    Without a parent the typed code stays. ``changed`` marks rows where a
    parent exists and its code differs from the typed one (a blank typed code
    differs).
    """
    out = structural_parent(children, mothers, {"_parent_code": clean("unique_code1")})
    typed = clean("motherid")
    changed = F.col("has_parent") & ~F.coalesce(F.col("_parent_code") == typed, F.lit(False))
    return (out.withColumn("mother_code", F.when(F.col("has_parent"), F.col("_parent_code")).otherwise(typed))
            .withColumn("changed", changed).drop("_parent_code"))


def cascade_approval(repeats: DataFrame, households: DataFrame) -> DataFrame:
    """Repeat rows whose submission's root key has an approved household row."""
    approved = (households.filter(is_approved())
                .select(household_root_key().alias("root_uuid")).distinct())
    return salted_join(repeats.withColumn("root_uuid", repeat_root_key()), approved, ["root_uuid"], "left_semi")


def flatten_repeat(repeats: DataFrame, households: DataFrame, root_columns: Sequence[str]) -> DataFrame:
    """Approved repeat rows joined to their approved submission rows, one row per pair.

    Submissions without repeats vanish. Root columns that clash with repeat
    columns get a ``_main`` suffix.
    """
    roots = households.filter(is_approved()).select(
        "export_id", F.col("_uuid").alias("_submission_uuid"),
        *[F.col(c).alias(c + "_main" if c in repeats.columns else c) for c in root_columns
          if c not in ("export_id", "_uuid")])
    kids = repeats.filter(is_approved("_submission_validation_status"))
    return kids.join(roots, ["export_id", "_submission_uuid"], "inner")


def rebuild_parent_key(repeats: DataFrame, households: DataFrame, hot: list[Row] | None = None) -> DataFrame:
    """``household_fk`` = submission uuid + '_' + the root row's index ('' when no root row).

    A repeat row without a root row thus gets a key that matches nothing.
    """
    roots = households.select("export_id", F.col("_uuid").alias("_submission_uuid"), "row_no",
                              strip("_index").alias("_root_index"))
    firsts = first_per_key(roots, ["export_id", "_submission_uuid"], ["row_no"], ["_root_index"])
    out = salted_join(repeats, firsts, SUBMISSION, "left", hot)
    fk = F.concat(strip("_submission_uuid"), F.lit("_"), F.coalesce("_root_index", F.lit("")))
    return out.withColumn("household_fk", fk).drop("_root_index")


def find_orphans(children: DataFrame, parents: DataFrame, child_fk: Column, parent_key: Column,
                 scope: Sequence[str] = ("export_id",)) -> DataFrame:
    """Child rows whose non-blank parent key has no parent row in the same scope.

    Returns (scope..., root_uuid, mother_code, rows): one row per missing key
    with the number of child rows pointing at it.
    """
    kids = children.select(*scope, repeat_root_key().alias("root_uuid"), child_fk.alias("mother_code"))
    kids = kids.filter(F.col("mother_code").isNotNull())
    keys = parents.select(*scope, repeat_root_key().alias("root_uuid"), parent_key.alias("mother_code"))
    keys = keys.filter(F.col("mother_code").isNotNull()).distinct()
    by_key = kids.groupBy(*scope, "root_uuid", "mother_code").agg(F.count(F.lit(1)).alias("rows"))
    return by_key.join(keys, [*scope, "root_uuid", "mother_code"], "left_anti")


def identity_conflicts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming (uuid, key) pairs whose uuid is stored under a different key.

    Any such row aborts a load: the same submission would be stored twice.
    """
    pairs = incoming.select(strip("_uuid").alias("submission_uuid"),
                            household_root_key().alias("incoming_key")).distinct()
    held = stored.select("submission_uuid", F.col("root_uuid").alias("stored_key")).distinct()
    return (pairs.join(held, "submission_uuid", "inner")
            .filter(~F.col("incoming_key").eqNullSafe(F.col("stored_key"))))


def missing_keys(children: DataFrame, mothers: DataFrame) -> DataFrame:
    """Distinct child foreign keys that no mother row carries; NULL parts never match."""
    fks = children.select(strip("_submission_uuid").alias("submission_uuid"),
                          strip("motherid").alias("mother_code")).distinct()
    pks = mothers.select(strip("_submission_uuid").alias("submission_uuid"),
                         strip("unique_code1").alias("mother_code")).distinct()
    cond = (fks.submission_uuid == pks.submission_uuid) & (fks.mother_code == pks.mother_code)
    return fks.join(pks, cond, "left_anti")
