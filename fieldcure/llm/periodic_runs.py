"""Finds passages that repeat themselves over and over, and cuts them down to one period.

Suffixes of a text that share a long beginning form classes. Classes are united
by decreasing length of what they share, as Kruskal's algorithm takes edges, and
each keeps its word numbers in order. Two numbers that become neighbours and lie
no further apart than what they share belong to a run with that distance as its
period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcure.llm import text_arrays as ta
from fieldcure.llm.repeated_passages import windows

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class Places:
    """Word numbers in order, held in short lists so that none is ever moved far."""

    def __init__(self, first: int):
        self.parts, self.keys, self.size = {first >> 9: [first]}, [first >> 9], 1

    def add(self, place: int) -> None:
        key = place >> 9
        if key not in self.parts:
            insort(self.keys, key)
            self.parts[key] = [place]
        else:
            insort(self.parts[key], place)
        self.size += 1

    def around(self, place: int) -> tuple[int | None, int | None]:
        """The nearest numbers on both sides of one that is not held."""
        key = place >> 9
        part = self.parts.get(key, [])
        at = bisect_left(part, place)
        before = part[at - 1] if at else None
        after = part[at] if at < len(part) else None
        if before is None or after is None:
            k = bisect_left(self.keys, key)
            if before is None and k:
                before = self.parts[self.keys[k - 1]][-1]
            k += bool(part)
            if after is None and k < len(self.keys):
                after = self.parts[self.keys[k]][0]
        return before, after

    def __iter__(self) -> Iterator[int]:
        for key in self.keys:
            yield from self.parts[key]


def suffix_order(ids: np.ndarray) -> np.ndarray:
    """The suffixes' starts in the suffixes' order, by ranks of doubling length."""
    n, step = len(ids), 1
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        key = rank * (n + 1)
        key[:max(0, n - step)] += rank[step:]
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        ranks = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        if ranks[-1] == n:
            return order
        rank[order] = ranks
        step *= 2


def shared_lengths(ids: list[int], order: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the next one in order (0 for the last)."""
    n = len(ids)
    following = np.full(n, -1, dtype=np.int64)
    following[order[:-1]] = order[1:]
    out, same = [0] * n, 0
    for i, j in enumerate(following.tolist()):
        if j < 0:
            same = 0
            continue
        end = n - max(i, j)
        while same < end and ids[i + same] == ids[j + same]:
            same += 1
        out[i] = same
        same -= same > 0
    return np.array(out)[order]


def least_shared(length: int, exponent: int) -> int:
    """The fewest words that a run's start shares with the place one period further."""
    return min(max(length - q, (exponent - 1) * q) for q in range(1, length + 1))


def find_runs(words: list, length: int = 6, exponent: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in order: at least ``length`` words and ``exponent`` (2 or more) periods long."""
    if not words:
        return []
    known: dict = {}
    ids = [known.setdefault(w, len(known)) for w in words]
    order = suffix_order(np.array(ids))
    shared = shared_lengths(ids, order)
    edges = np.flatnonzero(shared >= least_shared(length, exponent))
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    place, leader = order.tolist(), {}
    classes: dict[int, Places] = {}
    first: dict[tuple[int, int], int] = {}

    def lead(k: int) -> int:
        while (up := leader.get(k, k)) != k:
            leader[k] = k = leader.get(up, up)
        return k

    for edge, same in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        a, b = lead(edge), lead(edge + 1)
        small, large = classes.pop(a, None) or Places(place[a]), classes.pop(b, None) or Places(place[b])
        if small.size > large.size:
            small, large, a, b = large, small, b, a
        leader[a] = b
        classes[b] = large
        joined = list(small)
        for last, p, following in zip([-1, *joined], joined, [*joined[1:], len(ids)], strict=False):
            before, after = large.around(p)
            for i, j in ((before, p) if before is not None and before > last else (0, len(ids)),
                         (p, after) if after is not None and after < following else (0, len(ids))):
                if j - i <= same:
                    key = (j - i, j + same)
                    first[key] = min(i, first.get(key, i))
        for p in joined:
            large.add(p)
    found = [(i, end - i, period) for (period, end), i in first.items()]
    return sorted(r for r in found if r[1] >= max(length, exponent * r[2]))


def collapse_runs(docs: DataFrame, length: int = 6, exponent: int = 4) -> DataFrame:
    """Each document with its runs cut down to one period: doc_id, n_words, runs (start, length, period), collapsed.

    ``docs`` has doc_id and text; other columns are ignored. A run is a stretch of
    words, separated by ASCII white space, in which words one period apart are the
    same; it holds at least ``length`` words and ``exponent`` (2 or more) periods,
    and no neighbouring word extends it. Its period is the smallest one. Words are
    numbered from 0. ``collapsed`` joins by single spaces all words that lie in no
    run after its first period. Null and empty texts have no words and no runs;
    repeated rows each have their own result.
    """
    least = least_shared(length, exponent)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small(batches):
            counts, runs, collapsed = [], [], []
            for text, repeats in zip(batch["text"], repeating(batch["text"], least), strict=True):
                words = (text.as_py() or "").encode().split()
                found = find_runs(words, length, exponent) if repeats else []
                counts.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                if found:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    for start, size, period in found:
                        change[start + period] += 1
                        change[start + size] -= 1
                    words = compress(words, np.cumsum(change) == 0)
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, FOUND)


def repeating(texts: pa.Array, size: int) -> np.ndarray:
    """Which texts hold some ``size`` words twice; others have no runs."""
    out, row = np.zeros(len(texts), dtype=bool), 0
    for first, start, hashed in zip(*windows(texts, size), strict=True):
        owner = ta.of_text(first, start)
        keys = ta.mix(hashed + owner.astype(np.uint64))
        order = np.argsort(keys)
        out[row + owner[order[1:][keys[order[1:]] == keys[order[:-1]]]]] = True
        row += len(first) - 1
    return out


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    longer = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), longer)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
