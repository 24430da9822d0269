"""Removes passages that occur more than once anywhere in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash; hashes that
occur twice are found in Spark, and the windows they belong to merge into
maximal intervals of words to remove.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import shared_keys as sk
from fieldcure.llm import text_arrays as ta

TRIMMED = "doc_id long, n_words long, removed array<struct<start:int,end:int>>, kept string"


def windows(column: pa.ChunkedArray, size: int) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """By block of texts: the first word of each text, the words that start a window, and the windows' hashes."""
    firsts, starts, hashes = [], [], []
    for texts in ta.blocks(column):
        begin, end, first = ta.word_spans(texts, ta.NOT_SPACE)
        whole = np.flatnonzero(ta.within(first, size))
        firsts.append(first)
        starts.append(whole)
        hashes.append(ta.window_hashes(ta.hash_spans(texts.data, begin, end), size)[whole])
    return firsts, starts, hashes


def remove_repeats(docs: DataFrame, size: int = 35, chunk_bytes: int = 8_000_000) -> DataFrame:
    """Each document without its repeated passages: doc_id, n_words, removed (intervals of words), kept (other words joined by spaces).

    ``docs`` has doc_id and text; other columns are ignored. Words are separated
    by ASCII white space. Every word goes that lies in a window of ``size`` words
    whose sequence also starts anywhere else in the input, in the same document
    too, so no copy of a repeated passage stays. Null texts have no words;
    repeated rows count as copies. Tasks hold about ``chunk_bytes`` of text.
    """
    rows, chunks = sk.in_chunks(docs, chunk_bytes)

    def keys_of(group: pa.Table) -> np.ndarray:
        return np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *windows(group["text"], size)[2]]))

    def cut(group: pa.Table, found: pa.Table) -> pa.Table:
        firsts, starts, hashes = windows(group["text"], size)
        every = np.sort(np.concatenate([np.empty(0, dtype=np.uint64), *hashes]))
        repeated = np.union1d(sk.gathered(found), every[1:][every[1:] == every[:-1]])
        counts, removed, kept = [], [], []
        texts = iter(group["text"])
        for first, start, hashed in zip(firsts, starts, hashes, strict=True):
            hit = start[sk.member(hashed, repeated)]
            change = np.bincount(hit, minlength=first[-1] + 1) - np.bincount(np.minimum(hit + size, first[-1]), minlength=first[-1] + 1)
            covered = np.cumsum(change)[:first[-1]] > 0
            for a, b in zip(first[:-1], first[1:], strict=True):
                words = next(texts).as_py().encode().split()
                counts.append(len(words))
                removed.append([{"start": s, "end": e} for s, e in sk.runs(covered[a:b])])
                kept.append(b" ".join(compress(words, ~covered[a:b]) if removed[-1] else words))
        return pa.table({"doc_id": group["doc_id"], "n_words": pa.array(counts, pa.int64()),
                         "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    found = sk.repeated_elsewhere(rows, chunks, keys_of)
    return rows.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(cut, TRIMMED)


def trimmed_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of words, of those removed as repeated, and a digest of what is left."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
