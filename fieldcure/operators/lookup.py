"""Code-to-label lookups: sampling frames and district code lists.

Lookups are small dimension tables. Adaptive execution knows their bytes and
broadcasts those that fit (``spark.sql.autoBroadcastJoinThreshold``), so a frame
that grows never blows executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcure.functions.text import clean, is_all_digits, strip

LEVELS = ("state", "lga", "ward", "settlement")


def frame_lookup(frame: DataFrame) -> DataFrame:
    """(round_code, level, code, label) from a sampling frame with code/label pairs per level.

    Code and label are stripped, pairs with a blank side dropped, codes kept as
    text (leading zeros matter) and case kept. For a code listed with several
    labels the greatest label wins.
    """
    pairs = F.array(*[F.struct(F.lit(lv).alias("level"), clean(f"{lv}_code").alias("code"),
                               clean(f"{lv}_label").alias("label")) for lv in LEVELS])
    long = frame.select("round_code", F.explode(pairs).alias("p")).select("round_code", "p.*")
    return (long.filter(F.col("code").isNotNull() & F.col("label").isNotNull())
            .groupBy("round_code", "level", "code").agg(F.max("label").alias("label")))


def level_lookup(frame: DataFrame, level: str) -> DataFrame:
    """(code, label) of one level over all rounds, cleaned as in :func:`frame_lookup`;
    the greatest label wins. One aggregate over the level's two columns."""
    pairs = frame.select(clean(f"{level}_code").alias("code"), clean(f"{level}_label").alias("label"))
    return (pairs.filter(F.col("code").isNotNull() & F.col("label").isNotNull())
            .groupBy("code").agg(F.max("label").alias("label")))


def decode(df: DataFrame, column: Column, lookup: DataFrame, out: str, keep_unknown: bool = True) -> DataFrame:
    """Adds ``out`` = label of the stripped code, or the code itself when unknown (if asked)."""
    code = f"_{out}_code"
    lk = lookup.select(F.col("code").alias(code), F.col("label").alias(f"_{out}_label"))
    joined = df.withColumn(code, clean(column)).join(lk, code, "left")
    value = F.coalesce(F.col(f"_{out}_label"), F.col(code)) if keep_unknown else F.col(f"_{out}_label")
    return joined.withColumn(out, value).drop(code, f"_{out}_label")


def state_lookup(frame: DataFrame) -> DataFrame:
    """State code -> label: derived from all-digit district codes minus their last two digits,
    overridden by the frame's explicit state codes. The greatest label wins within each source.
    """
    lga = clean("lga_code")
    derived = (frame.filter(is_all_digits(lga) & (F.length(lga) >= 3))
               .select(F.substring(lga, F.lit(1), F.length(lga) - 2).alias("code"),
                       clean("state_label").alias("label"), F.lit(1).alias("priority")))
    explicit = frame.select(clean("state_code").alias("code"), clean("state_label").alias("label"),
                            F.lit(2).alias("priority"))
    both = derived.unionByName(explicit).filter(F.col("code").isNotNull() & F.col("label").isNotNull())
    best = F.max(F.struct("priority", "label"))
    return both.groupBy("code").agg(best.alias("b")).select("code", F.col("b.label").alias("label"))


def district_code_lookup(codes: DataFrame) -> DataFrame:
    """(state_code, lga_code) pairs of a district list, stripped; blank codes dropped."""
    return (codes.select(clean("state_code").alias("state_code"), clean("lga_code").alias("lga_code"),
                         clean("lga_label").alias("lga_label"))
            .filter(F.col("lga_code").isNotNull()))


def unresolved_codes(values: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Distinct all-digit stripped values that match no known code; they need a lookup fix."""
    v = values.select(strip(column).alias("code")).filter(F.col("code").rlike("^[0-9]+$")).distinct()
    k = known.select(F.col("lga_code").alias("code")).distinct()
    return v.join(k, "code", "left_anti")


def decode_by_round(df: DataFrame, column: Column, exports: DataFrame, frame: DataFrame, level: str, out: str) -> DataFrame:
    """Adds ``out`` = label of the stripped code in the sampling frame of the row's own round.

    The round comes from the export log (export_id -> round_code); codes the
    round's frame does not list are kept as they are.
    """
    rounds = exports.select("export_id", F.col("round_code").alias("_round")).distinct()
    lk = frame_lookup(frame).filter(F.col("level") == level).select(
        F.col("round_code").alias("_round"), F.col("code").alias(f"_{out}_code"), F.col("label").alias(f"_{out}_label"))
    joined = (df.join(rounds, "export_id", "left").withColumn(f"_{out}_code", clean(column))
              .join(lk, ["_round", f"_{out}_code"], "left"))
    return (joined.withColumn(out, F.coalesce(F.col(f"_{out}_label"), F.col(f"_{out}_code")))
            .drop("_round", f"_{out}_code", f"_{out}_label"))
