"""Lookup and mapping tables landed as CSV text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.functions.text import clean

BOM = "﻿"


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV read as text only (no type inference, so '0203' keeps its zero), headers
    stripped of a leading byte-order mark and white space."""
    df = spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8").csv(path)
    return df.toDF(*[c.lstrip(BOM).strip() for c in df.columns])


def read_code_map(spark: SparkSession, path: str, code: str, label: str,
                  extra: Sequence[str] = ()) -> DataFrame:
    """(code, label, extra...) pairs of a lookup CSV by header name; both sides stripped and
    rows with a blank side dropped."""
    df = read_text_csv(spark, path)
    out = df.select(clean(F.col(f"`{code}`")).alias("code"), clean(F.col(f"`{label}`")).alias("label"),
                    *[F.col(f"`{c}`") for c in extra])
    return out.filter(F.col("code").isNotNull() & F.col("label").isNotNull())


def read_rounds(spark: SparkSession, paths: dict[str, str], code: str, label: str) -> DataFrame:
    """Per-round lookups stacked with their round name; column order may differ by round."""
    frames = [read_code_map(spark, p, code, label).withColumn("round_code", F.lit(r)) for r, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
