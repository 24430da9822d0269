"""Relational sink: parents before children, appending only rows whose ids are new.

Needs a reachable database and its JDBC driver on the classpath; nothing here
starts one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldcure.sinks.merge import new_rows_only


def stored_ids(spark: SparkSession, url: str, table: str, key: Sequence[str], properties: dict) -> DataFrame:
    """The key columns already stored in ``table`` (read back through JDBC)."""
    cols = ", ".join(key)
    return spark.read.jdbc(url, f"(SELECT {cols} FROM {table}) stored", properties=properties)


def append_new(spark: SparkSession, df: DataFrame, url: str, table: str, key: Sequence[str], properties: dict,
               batch_size: int = 1000) -> None:
    """Appends the rows of ``df`` whose key is not stored yet, in JDBC batches."""
    new = new_rows_only(df, stored_ids(spark, url, table, key, properties), key)
    new.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def load_parents_first(spark: SparkSession, tables: Sequence[tuple[str, DataFrame, Sequence[str]]], url: str,
                       properties: dict, batch_size: int = 1000) -> None:
    """Writes (table, rows, key) in the given order, so parents land before their children."""
    for table, rows, key in tables:
        append_new(spark, rows, url, table, key, properties, batch_size)
