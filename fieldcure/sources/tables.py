"""Reading the landed tables of a survey folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, stored as ``<folder>/<name>.parquet``.

    The scan's own splits set the parallelism; land large tables with row groups
    well below ``spark.sql.files.maxPartitionBytes``.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_spec(spark: SparkSession, folder: str, name: str, max_rows: int = 100_000) -> list:
    """Rows of a small spec table (mapping, dictionary, rules) for building a plan.

    Specs shape the plan itself, so they are read on the driver; the row bound
    keeps a data table from being mistaken for one; raise ``max_rows`` for larger specs.
    """
    rows = read_table(spark, folder, name).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"spec table {name} has more than {max_rows} rows")
    return rows
