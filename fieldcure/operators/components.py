"""Connected components of very large graphs, and checkpoints in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcure.operators.hierarchy import hot_key_rows, hot_keys, salted_join
from fieldcure.session import shared_dir


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return rows.checkpoint()


def with_group(rows: DataFrame, keys: list[str], value: Column, most_rows: int, least: int = 1) -> DataFrame:
    """Rows with an aggregate over all that share their keys, if those are ``least`` or more.

    A group over ``fieldcure.hotKeyRows`` rows is spread over several tasks. No
    group can have over ``most_rows``; where that is less, none is looked for.
    """
    groups = rows.groupBy(*keys).agg(value, F.count("*").alias("_rows")).filter(F.col("_rows") >= least)
    hot = hot_keys(rows, keys) if most_rows > hot_key_rows(rows.sparkSession) else []
    return salted_join(rows, groups.drop("_rows"), keys, "inner", hot)


def components(links: DataFrame) -> DataFrame:
    """The component of every id in ``links`` (a, b): id, component (its smallest id).

    Ids hang themselves under smaller neighbours, in alternate rounds for larger
    and smaller ones, until every id hangs under the smallest of its component.
    Minima are aggregated before each join, and the links of an id with very many
    are spread over several tasks. Links of an id to itself and repeated links are allowed.
    """
    tree = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    most = tree.count()  # Links never become more.
    while not is_flat(tree):
        both = tree.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        tree = with_group(both, ["a"], F.least(F.min("b"), "a").alias("m"), most).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # The link of an id to its smallest neighbour stays, the others move on to that neighbour.
        moved = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        tree = saved(with_group(tree, ["a"], F.min("b").alias("m"), most).select(moved.alias("a"), F.col("m").alias("b")).distinct())
    return tree.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        tree.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def is_flat(tree: DataFrame) -> bool:
    """Whether every id hangs under one other at most, and none that has ids under it hangs under another."""
    ends = tree.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                        F.struct(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 and up > 0").isEmpty()
