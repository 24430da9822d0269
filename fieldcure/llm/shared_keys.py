"""Finds which of very many 64-bit keys occur in several places, with few bytes shuffled.

Documents are dealt to chunks of bounded size. A chunk sends its distinct keys,
sorted and packed, to buckets of the key space, and gets back those that other
chunks hold too. A key that one chunk holds many times is sent once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = "chunk int, keys binary"


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as their first value and the steps between them, each step in as few whole bytes as the largest needs."""
    if not len(keys):
        return b""
    steps = np.diff(keys)
    width = (int(steps.max()).bit_length() + 7) // 8 if len(steps) else 1
    return keys[:1].astype("<u8").tobytes() + bytes([width]) + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    if not packed:
        return np.empty(0, dtype=np.uint64)
    width = packed[8]
    steps = np.frombuffer(packed, dtype=np.uint8, offset=9)
    out = np.zeros((1 + (len(steps) // width if width else 0), 8), dtype=np.uint8)
    out[1:, :width] = steps.reshape(-1, width) if width else 0
    out = out.view("<u8").ravel()
    out[0] = np.frombuffer(packed, dtype="<u8", count=1)[0]
    return np.cumsum(out, dtype=np.uint64)


def in_chunks(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """doc_id, text, a key and a chunk number for each row, and the number of chunks; a chunk holds about ``chunk_bytes`` of text.

    The key is the doc_id; rows without one have larger keys, made from their text.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // chunk_bytes))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)))
    return rows.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")), n


def repeated_elsewhere(rows: DataFrame, chunks: int, keys_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """The keys of each chunk that other chunks hold too: chunk, keys (packed). A chunk has a row for each bucket of keys.

    ``keys_of`` gives a chunk's distinct keys in order.
    """

    def deal(group: pa.Table) -> pa.Table:
        keys = keys_of(group)
        bucket = ((keys >> np.uint64(32)) * np.uint64(chunks)) >> np.uint64(32)
        cuts = np.searchsorted(bucket, np.arange(chunks + 1))
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({"bucket": pa.array(full, pa.int32()), "chunk": pa.array([group["chunk"][0].as_py()] * len(full), pa.int32()),
                         "keys": pa.array([pack(keys[cuts[b]:cuts[b + 1]]) for b in full], pa.binary())})

    def meet(group: pa.Table) -> pa.Table:
        parts = [unpack(k.as_py()) for k in group["keys"]]
        every = np.sort(np.concatenate(parts))
        several = every[1:][every[1:] == every[:-1]]
        several = several[np.flatnonzero(np.diff(several, prepend=~several[:1]))]
        found = [p[member(p, several)] for p in parts]
        kept = np.array([n for n, k in enumerate(found) if len(k)], dtype=np.int64)
        return pa.table({"chunk": group["chunk"].take(kept).cast(pa.int32()), "keys": pa.array([pack(found[n]) for n in kept], pa.binary())})

    return (rows.groupBy("chunk").applyInArrow(deal, f"bucket int, {KEYS}")
            .groupBy("bucket").applyInArrow(meet, KEYS))


def member(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values are among the sorted keys."""
    if not len(keys):
        return np.zeros(len(values), dtype=bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def gathered(found: pa.Table) -> np.ndarray:
    """All keys that came back to a chunk, in order."""
    return np.sort(np.concatenate([np.empty(0, dtype=np.uint64), *(unpack(k.as_py()) for k in found["keys"])]))


def runs(covered: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0))
    return zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)
