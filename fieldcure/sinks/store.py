"""Parquet tables in a shared folder, written so that reruns are safe.

* Appends go to a ``_run_id=<run>`` partition written with dynamic partition
  overwrite: rerunning a run replaces its own rows and nothing else, so every
  run's rows are present exactly once.
* Merged tables are written as a new version folder ``version=<run>``; a merge
  reads the newest finished version of an earlier run, so a table is never
  written over its own input and an interrupted run can simply be rerun.

* Tables merged by key are stored bucketed by that key (``bucketBy``), in
  ``version=<run>/buckets=<n>``. Registered as bucketed tables, they join with
  an incoming batch without shuffling the stored side: only the batch moves,
  and each merged bucket is written by the task that joined it.

Run ids start with a UTC time stamp, so their text order is their time order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldcure.sinks.merge import upsert


# Bytes that one bucket of a keyed table aims at: what one merge task reads and writes.
BUCKET_BYTES = 256 << 20


class TableStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets  # of keyed tables; by default from the table's bytes
        self._counts: dict[tuple[str, str], Observation] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _counted(self, df: DataFrame, table: str, run_id: str) -> DataFrame:
        """The rows, counted while they are written."""
        self._counts[table, run_id] = Observation()
        return df.observe(self._counts[table, run_id], F.count(F.lit(1)).alias("rows"))

    def rows_written(self, run_id: str) -> dict[str, int]:
        """Rows of every table as this store wrote it in the run, without reading any table again."""
        return {table: seen.get["rows"] for (table, run), seen in self._counts.items() if run == run_id}

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _finished_versions(self, table: str) -> dict[str, str]:
        """run id -> data folder of every finished version of the table."""
        p, fs = self._fs(self.path(table))
        if not fs.exists(p):
            return {}
        out = {}
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if not (st.isDirectory() and name.startswith("version=")):
                continue
            run = name[len("version="):]
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out[run] = st.getPath().toString()
                continue
            for sub in fs.listStatus(st.getPath()):
                if sub.isDirectory() and sub.getPath().getName().startswith("buckets=") \
                        and fs.exists(sub.getPath().suffix("/_SUCCESS")):
                    out[run] = sub.getPath().toString()
        return dict(sorted(out.items()))

    @staticmethod
    def _table_name(path: str) -> str:
        return "fieldcure_" + hashlib.sha1(path.encode()).hexdigest()[:20]

    def _bucketed(self, path: str, key: Sequence[str], schema) -> DataFrame:
        """The bucketed version at ``path`` as a catalog table (registered once per session)."""
        name = self._table_name(path)
        if not self.spark.catalog.tableExists(name):
            n = int(path.rsplit("buckets=", 1)[1])
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            keys = ", ".join(f"`{k}`" for k in key)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                           f"CLUSTERED BY ({keys}) INTO {n} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    def _current_path(self, table: str, before_run: str | None = None) -> str | None:
        versions = [p for v, p in self._finished_versions(table).items() if before_run is None or v < before_run]
        return versions[-1] if versions else None

    def current(self, table: str, before_run: str | None = None,
                key: Sequence[str] | None = None) -> DataFrame | None:
        """Newest finished version written by a run other than (and before) ``before_run``.

        A bucketed version is returned as a bucketed table when ``key`` names its key.
        """
        path = self._current_path(table, before_run)
        if path is None:
            return None
        df = self.spark.read.parquet(path)
        if key and "buckets=" in path:
            return self._bucketed(path, key, df.schema)
        return df

    def _bucket_count(self, path: str | None, *inputs: DataFrame | None) -> int:
        """Buckets for the next version: those of the version at ``path``, unless the bytes that
        ``inputs`` read would fill buckets to over twice ``BUCKET_BYTES``."""
        if self.buckets:
            return self.buckets
        leaves = [df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in inputs if df is not None]
        size = sum(int(seq.apply(i).stats().sizeInBytes()) for seq in leaves for i in range(seq.size()))
        stored = int(path.rsplit("buckets=", 1)[1]) if path and "buckets=" in path else 0
        return stored if stored and size <= 2 * BUCKET_BYTES * stored else max(1, -(-size // BUCKET_BYTES))

    def write_version(self, df: DataFrame, table: str, run_id: str,
                      key: Sequence[str] | None = None, buckets: int | None = None) -> DataFrame:
        """Writes ``df`` as the run's version of the table and returns the written rows.

        With ``key`` the version is bucketed by it. Rows already hash-partitioned
        by the key into as many buckets (a merge with a bucketed
        version) are written as they are, one file per bucket.
        """
        if not key:
            target = f"{self.path(table)}/version={run_id}"
            self._counted(df, table, run_id).write.mode("overwrite").parquet(target)
            return self.spark.read.schema(df.schema).parquet(target)
        buckets = buckets or self._bucket_count(None, df)
        target = f"{self.path(table)}/version={run_id}/buckets={buckets}"
        name = self._table_name(target)
        (self._counted(df, table, run_id).write.mode("overwrite").bucketBy(buckets, *key).sortBy(*key)
         .option("path", target).saveAsTable(name))
        return self.spark.table(name)

    def merge(self, incoming: DataFrame, table: str, run_id: str, key: Sequence[str],
              base: DataFrame | None = None) -> DataFrame:
        """Upserts ``incoming`` into the table's previous version (or ``base`` when the store
        holds none yet) and writes the run's version, bucketed by ``key``.

        Against a version with the same bucket count, only ``incoming`` is shuffled
        and the merge output is already laid out by bucket; otherwise the merged
        rows are hash-partitioned into the buckets once before writing.
        """
        path = self._current_path(table, run_id)
        stored = self.current(table, run_id, key) if path else base
        buckets = self._bucket_count(path, stored, incoming)
        merged = upsert(stored, incoming, key)
        if path is None or not path.endswith(f"buckets={buckets}"):
            merged = merged.repartition(buckets, *key)
        return self.write_version(merged, table, run_id, key, buckets)

    def append(self, df: DataFrame, table: str, run_id: str, csv_copy: bool = False) -> DataFrame:
        """Appends the run's rows (replacing any earlier attempt of the same run); returns them."""
        rows = df.withColumn("_run_id", F.lit(run_id))
        (self._counted(rows, table, run_id).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_run_id").parquet(self.path(table)))
        written = self.read_run(table, run_id, rows.schema)
        if csv_copy:
            # The text copy is made from the written rows, not by recomputing them.
            (written.drop("_run_id").write.mode("overwrite").option("header", True)
             .csv(f"{self.path(table)}_csv/_run_id={run_id}"))
        return written

    def read_run(self, table: str, run_id: str, schema=None) -> DataFrame:
        """The rows one run appended (the run may have appended none)."""
        reader = self.spark.read.option("basePath", self.path(table))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table)).filter(F.col("_run_id") == run_id)

    def read_appended(self, table: str) -> DataFrame | None:
        p, fs = self._fs(self.path(table))
        if not fs.exists(p):
            return None
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as e:
            if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # every append so far was empty
                return None
            raise
