"""Upsert and append-if-new, computed as joins.

Parquet has no MERGE, so an upsert computes the merged table - a full outer
join of target and incoming rows on the key - and the store writes it as a
new version. A presence flag, not ``coalesce``, decides which side wins, so an
incoming NULL overwrites a stored value as it should.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcure.operators.hierarchy import salted_join


def upsert(target: DataFrame | None, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merged table: matched keys take every incoming non-key column (NULLs included),
    new keys are inserted, target-only columns and unmatched rows stay. Never deletes.

    Incoming values are cast to the target's column types.
    """
    if target is None:
        return incoming
    t_types = {f.name: f.dataType for f in target.schema.fields}
    inc = incoming.withColumn("_incoming", F.lit(True))
    joined = target.alias("t").join(inc.alias("i"), list(key), "full_outer")
    present = F.coalesce(F.col("i._incoming"), F.lit(False))
    cols = [F.col(k) for k in key]
    for name in target.columns:
        if name in key:
            continue
        if name in incoming.columns:
            cols.append(F.when(present, F.col(f"i.`{name}`").cast(t_types[name]))
                        .otherwise(F.col(f"t.`{name}`")).alias(name))
        else:
            cols.append(F.col(f"t.`{name}`").alias(name))
    for name in incoming.columns:
        if name not in key and name not in t_types:
            cols.append(F.col(f"i.`{name}`").alias(name))
    return joined.select(*cols)


def new_rows_only(incoming: DataFrame, stored_keys: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not stored yet; a missing target counts as empty.

    Rows inside the batch are not de-duplicated: repeats and several rows of
    one key all stay.
    """
    if stored_keys is None:
        return incoming
    return salted_join(incoming, stored_keys.select(*key).distinct(), key, "left_anti")
