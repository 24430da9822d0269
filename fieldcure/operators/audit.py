"""Profiles and counts read by the people who check exports before a load.

Everything is a partial aggregate: values are counted where they sit and only
the per-task summaries cross the network. Top-k lists use ``row_number`` with
a filter, which Spark turns into a per-task group limit before the shuffle, so
a column with millions of distinct answers (names, phone numbers) never sends
more than k rows per task to the final ranking.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcure.functions.text import clean, is_approved, strip

CYCLE_NAMES = {"B": "Baseline", "C1": "Baseline", "C2": "Second", "C3": "Third", "C4": "Fourth"}
CYCLE_FILE_NAMES = {"B": "BASELINE", "C1": "BASELINE", "C2": "C2", "C3": "C3", "C4": "C4"}


def answer_columns(df: DataFrame, skip: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def long_answers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) per non-blank stripped answer.

    Values are cleaned in a projection first, then unpivoted with ``stack``
    (no per-row array of structs), and blanks dropped.
    """
    names = [f"_v{i}" for i in range(len(columns))]
    cleaned = df.select(*[clean(F.col(f"`{c}`")).alias(n) for c, n in zip(columns, names)])
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', {n}" for c, n in zip(columns, names))
    return (cleaned.selectExpr(f"stack({len(columns)}, {pairs}) AS (column, value)")
            .filter(F.col("value").isNotNull()))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank: str = "rank") -> DataFrame:
    """The first k rows per group by ``order``, numbered 1..k in ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def value_frequencies(df: DataFrame, columns: Sequence[str], top: int = 50) -> DataFrame:
    """Per column the ``top`` most common non-blank values: (column, value, rows, rank).

    Ties go to the smaller value; all-blank columns give no rows.
    """
    counts = long_answers(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return top_per_group(counts, ["column"], [F.desc("rows"), F.asc("value")], top)


def _frequent_items(counters: int):
    """Per-task frequent-item summaries (Misra-Gries), merged by summing.

    Each task keeps at most ``counters`` counters per column. Whenever more
    exist, the (counters+1)-th largest count is subtracted from all and
    non-positive ones are dropped. An estimate is therefore never above the true
    count and at most n/(counters+1) below it, n being the column's non-blank
    rows; summing the per-task summaries keeps both bounds.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[str, pd.Series] = {}
        for pdf in batches:
            for column in pdf.columns:
                values = pdf[column]
                values = values[values.notna() & (values != "")]
                if values.empty:
                    continue
                merged = values.value_counts()
                if column in kept:
                    merged = merged.add(kept[column], fill_value=0)
                if len(merged) > counters:
                    cut = merged.nlargest(counters + 1).iloc[-1]
                    merged = merged - cut
                    merged = merged[merged > 0]
                kept[column] = merged
        for column, counts in kept.items():
            yield pd.DataFrame({"column": column, "value": counts.index.astype(str),
                                "rows": counts.to_numpy().astype("int64")})
    return run


def approx_value_frequencies(df: DataFrame, columns: Sequence[str], top: int = 50,
                             max_error: float = 0.01) -> DataFrame:
    """Approximate top values per column in one scan: (column, value, rows).

    Counts may be low by at most ``max_error`` of the column's non-blank rows and
    never high. Only the per-task summaries (a few hundred rows per column) are
    shuffled, however many distinct answers a column holds.
    """
    counters = int(1 / max_error) + 1
    stripped = df.select(*[strip(F.col(f"`{c}`")).alias(c) for c in columns])
    schema = "column string, value string, rows long"
    summaries = stripped.mapInPandas(_frequent_items(counters), schema)
    merged = summaries.groupBy("column", "value").agg(F.sum("rows").alias("rows"))
    return top_per_group(merged, ["column"], [F.desc("rows"), F.asc("value")], top).drop("rank")


def duplicate_codes(df: DataFrame, code: Column) -> DataFrame:
    """Codes on more than one row, with their row count; NULL and empty codes are ignored."""
    return (df.select(code.alias("code")).filter(F.col("code").isNotNull() & (F.col("code") != ""))
            .groupBy("code").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


def status_counts(df: DataFrame, status: str = "_validation_status") -> DataFrame:
    """Rows per review status; blank shown as '(blank)'."""
    s = F.coalesce(clean(status), F.lit("(blank)"))
    return df.groupBy(s.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def first_code_per_export(df: DataFrame, code: str = "unique_code") -> DataFrame:
    """(export_id, first_code): the first non-blank stripped code of each export by row position."""
    c = clean(code)
    first = F.min(F.when(c.isNotNull(), F.struct(F.col("row_no"), c.alias("code"))))
    return df.groupBy("export_id").agg(first.alias("f")).select("export_id", F.col("f.code").alias("first_code"))


def cycle_prefix(code: Column) -> Column:
    """Leading letters and the digits after them, upper-cased ('c2-01x-1' -> 'C2')."""
    return F.upper(F.regexp_extract(code, r"^([A-Za-z]+[0-9]*)", 1))


def cycle_label(code: Column, names: dict[str, str], none: str) -> Column:
    prefix = cycle_prefix(code)
    out = F.lit(none)
    expr = F.when(code.isNull(), out)
    for k, v in names.items():
        expr = expr.when(prefix == k, F.lit(v))
    return expr.otherwise(prefix)


def infer_cycle(df: DataFrame) -> DataFrame:
    """(export_id, cycle): each export labelled by the prefix of its first household code."""
    firsts = first_code_per_export(df)
    return firsts.select("export_id", cycle_label(F.col("first_code"), CYCLE_NAMES, "").alias("cycle"))


def recode_counts(pairs: dict[str, tuple[Column, Column]], df: DataFrame) -> DataFrame:
    """(column, changed): rows whose new value differs from the original, NULL-safe."""
    aggs = [F.count_if(~before.eqNullSafe(after)).alias(name) for name, (before, after) in pairs.items()]
    wide = df.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(n).alias("column"), F.col(n).alias("changed")) for n in pairs])
    return wide.select(F.explode(stacked).alias("s")).select("s.*")


def run_summary(sheets: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(sheet, rows, approved_rows) per sheet, each sheet's own status column deciding approval."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_approved(status)).alias("approved_rows"))
             .select(F.lit(name).alias("sheet"), "rows", "approved_rows")
             for name, (df, status) in sheets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
