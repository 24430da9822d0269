"""Key checks, the issue table and identifier masking.

Issues come in two shapes: layered checks (keys, parents, types, mapping)
and rule checks. Both are DataFrames that are stacked by name; the load gate
reads the stacked table once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcure.session import Run

BLOCKING_CHECKS = ("blank_key", "duplicate_key", "no_parent", "completeness", "standardization")


def issues(df: DataFrame, run: Run, table: str, layer: str, check: str, row_key: Column,
           column: Column | None = None, value: Column | None = None, text: Column | None = None,
           export: Column | None = None) -> DataFrame:
    """Rows of ``df`` as layered issues of one check (blocking decided by the check type)."""
    cols = [
        F.lit(run.run_id).alias("_run_id"),
        F.lit(run.ingested_at).cast("timestamp").alias("logged_at"),
        F.lit(table).alias("table_name"),
        F.lit(layer).alias("layer"),
        F.lit(check).alias("check_type"),
        F.lit(check in BLOCKING_CHECKS).alias("blocking"),
        row_key.cast("string").alias("row_key"),
        (column if column is not None else F.lit(None)).cast("string").alias("column_name"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
        F.lit(False).alias("value_masked"),
        (text if text is not None else F.lit(check)).cast("string").alias("issue"),
    ]
    if export is not None:
        cols.append(export.alias("export_id"))
    return df.select(*cols)


def mask_issues(df: DataFrame, identifiers: Sequence[str]) -> DataFrame:
    """Issues with the values of the named columns shown as '***', in their text too."""
    hit = F.coalesce(F.col("column_name").isin(*identifiers), F.lit(False)) & F.col("value").isNotNull()
    return df.withColumns({
        "issue": F.when(hit, F.replace("issue", "value", F.lit("***"))).otherwise(F.col("issue")),
        "value": F.when(hit, F.lit("***")).otherwise(F.col("value")),
        "value_masked": F.col("value_masked") | hit,
    })


def union_issues(frames: Sequence[DataFrame]) -> DataFrame:
    """Stacks issue tables of either shape by column name, NULL where a shape lacks a column."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def duplicate_key_rows(df: DataFrame, keys: dict[str, Column], scope: Sequence[str] = ("export_id",)) -> DataFrame:
    """(scope..., key columns..., rows) for non-blank keys on more than one row."""
    keyed = df.select(*scope, *[c.alias(n) for n, c in keys.items()])
    filled = F.lit(True)
    for n in keys:
        filled = filled & F.col(n).isNotNull()
    return (keyed.filter(filled).groupBy(*scope, *keys).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))
