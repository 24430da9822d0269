"""Streaming jobs over export rows as they land.

Rows arrive as Parquet files in a landing folder. State lives in Spark's state
store (keyed by submission, or by district and submission). Each micro-batch
appends only what it changed to its own partition of a :class:`TableStore`
table (``foreachBatch``), replacing that partition if the batch is re-run
after a failure; with the checkpoint, a restarted query neither loses nor
doubles rows. Reading merges the partitions with a partial aggregate, so a
batch costs in proportion to its own changes, not to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldcure.functions.text import clean, household_root_key, is_approved, strip
from fieldcure.sinks.store import TableStore


def _tag(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def export_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None,
                  bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Export rows read as a stream of landed Parquet files (a folder or a glob).

    A batch takes files up to ``bytes_per_batch``, one at least, or ``files_per_batch`` if that is given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def latest_submissions(rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per root key the latest row by (export_id, row_no) and whether it is approved."""
    latest = F.max(F.struct("export_id", "row_no", strip("_uuid").alias("submission_uuid"),
                            is_approved().alias("approved")))
    return rows.groupBy(household_root_key().alias("root_uuid")).agg(latest.alias("latest"))


def run_submission_upsert(rows: DataFrame, store: TableStore, checkpoint: str, table: str = "latest_submission"):
    """Keeps ``table`` as one row per root key with its latest row; returns the merged view."""
    def append(batch: DataFrame, batch_id: int) -> None:
        store.append(batch.select("root_uuid", "latest"), table, _tag(batch_id))

    query = (latest_submissions(rows).writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_view(store, table)


def latest_view(store: TableStore, table: str = "latest_submission") -> DataFrame:
    """One row per root key: the greatest (export_id, row_no) any batch reported."""
    log = store.read_appended(table)
    if log is None:
        return store.spark.createDataFrame(
            [], "root_uuid string, export_id bigint, row_no int, submission_uuid string, approved boolean")
    return log.groupBy("root_uuid").agg(F.max("latest").alias("latest")).select("root_uuid", "latest.*")


def district_pairs(rows: DataFrame) -> DataFrame:
    """Streaming: distinct (district, root key) pairs with at least one approved row."""
    approved = rows.filter(is_approved()).select(clean("lgas").alias("district"),
                                                 household_root_key().alias("root_uuid"))
    return approved.dropDuplicates(["district", "root_uuid"])


def run_district_counts(rows: DataFrame, store: TableStore, checkpoint: str, table: str = "district_households"):
    """Keeps ``table`` as the number of distinct approved households per district; returns the merged view."""
    def append(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("district").agg(F.count(F.lit(1)).alias("households"))
        store.append(counts, table, _tag(batch_id))

    query = (district_pairs(rows).writeStream.outputMode("append").foreachBatch(append)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    log = store.read_appended(table)
    if log is None:
        return store.spark.createDataFrame([], "district string, households bigint")
    return log.groupBy("district").agg(F.sum("households").cast("bigint").alias("households"))
