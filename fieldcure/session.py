"""Session helpers: shared work folders and run parameters."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder); a
    job never falls back to a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for written tables")
    return path.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/fieldcure/{job}/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Run:
    """Lineage literals of one pipeline run, passed in so results are repeatable."""

    run_id: str = "20260101T000000Z-a1b2c3"
    ingested_at: dt.datetime = field(default=dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc))
    source_system: str = "kobo"
    source_asset: str = "survey-export"
    pipeline_version: str = "1.0.0"


def new_run_id(now: dt.datetime | None = None) -> str:
    """A run id: UTC stamp plus six hex digits."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%SZ") + "-" + uuid.uuid4().hex[:6]
