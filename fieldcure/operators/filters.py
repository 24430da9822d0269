"""Row filters on review status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcure.functions.text import APPROVED, is_blank, strip


def filter_approved(df: DataFrame, status: str = "_validation_status", blank_ok: bool = False,
                    exact: bool = False) -> DataFrame:
    """Approved rows; with ``blank_ok`` a blank status passes too. Rejected and on-hold never pass.

    Raises when the sheet has no status column, rather than keeping every row.
    """
    if status not in df.columns:
        raise ValueError(f"no review status column {status!r}")
    s = F.col(status) if exact else strip(status)
    keep = F.coalesce(s == F.lit(APPROVED), F.lit(False))
    if blank_ok:
        keep = keep | is_blank(status)
    return df.filter(keep)
