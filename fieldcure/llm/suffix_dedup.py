"""Removes text that already occurred earlier in a corpus, byte by byte, with suffix arrays.

A repeat is a string of a fixed number of bytes that also starts earlier. Every
such string is sent, by the smallest hash among its short grams, to a part of
the string space, so equal strings meet. Strings next to each other mostly share
that gram and travel as one stretch of text; stretches whose gram occurs only
once in the corpus cannot repeat and stay where they are.

Within a part, batches in document order each get a suffix array. It is scanned
against the levels of an index, and then joins it: levels of like size merge, so
each suffix is merged a logarithmic number of times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import shared_keys as sk
from fieldcure.llm import text_arrays as ta

GRAM = 32
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
#: What is known of a stretch: its document, the document's row in its chunk, first string and number of strings, gram, and a number that equal stretches of the chunk share.
DOC, ROW, START, COUNT, KEY, SAME = range(6)
SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


def least_grams(texts: ta.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For the string of ``size`` bytes from each position, the smallest hash of its grams (0 where it leaves its text);
    and of every gram that is smallest in some string, its hash mixed anew (smallest hashes lie close together)."""
    n = int(texts.offsets[-1])
    if n < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    view = ta.loads(texts.data)
    grams = sum(view[8 * k:n - GRAM + 1 + 8 * k] * _MIX[k] for k in range(GRAM // 8))
    grams = ta.mix(grams) | np.uint64(1)
    width = size - GRAM + 1
    least = sliding(np.minimum, grams, width)
    for end in texts.offsets[1:]:
        least[max(0, end - size + 1):end] = 0
    return least, ta.mix(grams[grams == sliding(np.maximum, np.pad(least, width - 1), width)])


class SuffixLevels:
    """Sorted arrays of distinct strings, each level at least twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Takes a batch in document order; returns which of its strings occurred before, in the batch or in any level."""
        order = np.argsort(strings, kind="stable")
        suffixes = strings[order]
        seen = np.zeros(len(strings), dtype=bool)
        seen[1:] = suffixes[1:] == suffixes[:-1]
        first = np.flatnonzero(~seen)
        suffixes = suffixes[first]
        known = np.zeros(len(suffixes), dtype=bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, suffixes), len(level) - 1)
            known |= level[at] == suffixes
        seen[first] = known
        fresh = suffixes[~known]
        while len(fresh) and self.levels and len(self.levels[-1]) < 2 * len(fresh):
            fresh = np.concatenate([self.levels.pop(), fresh])
            fresh.sort(kind="stable")
        if len(fresh):
            self.levels.append(fresh)
        out = np.empty(len(strings), dtype=bool)
        out[order] = seen
        return out


def firsts(values: np.ndarray) -> np.ndarray:
    """Which values have not occurred further left."""
    out = np.zeros(len(values), dtype=bool)
    out[np.unique(values, return_index=True)[1]] = True
    return out


def in_order(group: pa.Table) -> pa.Table:
    return group.sort_by([("key", "ascending"), ("text", "ascending")])


def remove_seen(docs: DataFrame, size: int = 100, chunk_bytes: int = 8_000_000, batch: int = 100_000, most_indexed: int = 500_000) -> DataFrame:
    """Each document without text that occurred earlier: doc_id, n_bytes, removed (maximal runs of bytes), kept (the other bytes).

    ``docs`` has doc_id and text; other columns are ignored. Texts count as UTF-8
    bytes, null as empty, and strings never cross texts. Every byte goes that lies
    in a string of ``size`` bytes (over 39) which also starts earlier: in a smaller
    doc_id or further left in the same text. Of repeated rows the first stays. Rows
    without a doc_id come after all others, in an order that their texts decide.
    Tasks hold about ``chunk_bytes`` of text; they index ``most_indexed`` strings
    at a time, in batches of ``batch``.
    """
    rows, chunks = sk.in_chunks(docs, chunk_bytes)

    def keys_of(group: pa.Table) -> np.ndarray:
        return np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *(least_grams(t, size)[1] for t in ta.blocks(group["text"]))]))

    def stretches(group: pa.Table, found: pa.Table) -> pa.Table:
        """By part: the stretches whose gram is repeated. A stretch that the chunk already has is only noted as seen."""
        group = in_order(group)
        doc_ids = group["key"].to_numpy()
        blocks = [(t, *least_grams(t, size)) for t in ta.blocks(group["text"])]
        every = np.sort(np.concatenate([np.empty(0, dtype=np.uint64), *(b[2] for b in blocks)]))
        repeated = np.union1d(sk.gathered(found), every[1:][every[1:] == every[:-1]])
        places, texts, row, known = [], [], 0, {}
        for block, least, _ in blocks:
            cuts = np.flatnonzero(np.diff(least, prepend=np.uint64(0), append=np.uint64(0)))
            keys = ta.mix(least[cuts[:-1]])
            real = sk.member(keys, repeated) & (keys > 0)
            start, end, keys = cuts[:-1][real], cuts[1:][real], keys[real]
            owner = np.searchsorted(block.offsets, start, side="right") - 1
            held = block.data.tobytes()
            some = [held[a:b] for a, b in zip(start.tolist(), (end + size - 1).tolist(), strict=True)]
            same = np.array([known.setdefault(t, len(known)) for t in some], dtype=np.int64)
            places.append(np.stack([doc_ids[row + owner], row + owner, start - block.offsets[owner], end - start, keys.view(np.int64), same], axis=1))
            texts += some
            row += len(block)
        if not texts:
            return pa.table({"part": pa.array([], pa.int32()), "chunk": pa.array([], pa.int32()), "places": pa.array([], pa.binary()), "stretches": pa.array([], pa.list_(pa.binary()))})
        places = np.concatenate(places)
        # Of equal stretches only the first is sent: the others have occurred before.
        fresh = firsts(places[:, SAME])
        part = (((places[:, KEY].view(np.uint64) >> np.uint64(32)) * np.uint64(chunks)) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(part[order])) + 1)
        return pa.table({"part": pa.array([part[g[0]] for g in groups], pa.int32()),
                         "chunk": pa.array([group["chunk"][0].as_py()] * len(groups), pa.int32()),
                         "places": pa.array([places[g].tobytes() for g in groups], pa.binary()),
                         "stretches": pa.array([[texts[i] if fresh[i] else b"" for i in g] for g in groups], pa.list_(pa.binary()))})

    def scan(group: pa.Table) -> pa.Table:
        """Which strings occurred before, by chunk: row in the chunk, first start and number of starts."""
        tables = [np.frombuffer(p.as_py(), dtype=np.int64).reshape(-1, 6) for p in group["places"]]
        places = np.concatenate(tables)
        chunk = np.repeat(group["chunk"].to_numpy(), [len(t) for t in tables])
        texts, known, same = [], {}, []
        for table, sent in zip(tables, group["stretches"], strict=True):
            # Of equal stretches a chunk sends the first; the others share its number.
            sent, numbers = sent.as_py(), table[:, SAME].tolist()
            first = {n: known.setdefault(t, len(known)) for n, t in zip(numbers, sent, strict=True) if t}
            same += map(first.__getitem__, numbers)
            texts += sent
        same = np.array(same, dtype=np.int64)
        order = np.lexsort((places[:, START], places[:, ROW], places[:, DOC]))
        fresh = np.zeros(len(order), dtype=bool)
        fresh[order] = firsts(same[order])
        out = [np.column_stack([chunk, places[:, [ROW, START, COUNT]]])[~fresh]]
        order = order[fresh[order]]
        # Equal strings have equal grams, so an index need only cover some of the grams at a time.
        shares = 1 + int(places[order, COUNT].sum()) // most_indexed
        share = places[order, KEY].view(np.uint64) % np.uint64(shares)
        for n in range(shares):
            index, mine = SuffixLevels(), order[share == n]
            counts = np.cumsum(places[mine, COUNT])
            for some in np.split(mine, np.searchsorted(counts, np.arange(batch, counts[-1] if len(counts) else 0, batch))):
                if len(some):
                    at, first, length = seen_strings(index, [texts[i] for i in some], places[some, COUNT])
                    at = some[at]
                    out.append(np.column_stack([chunk[at], places[at, ROW], places[at, START] + first, length]))
        out = np.concatenate(out)
        out = out[np.argsort(out[:, 0], kind="stable")]
        groups = [g for g in np.split(out, np.flatnonzero(np.diff(out[:, 0])) + 1) if len(g)]
        return pa.table({"chunk": pa.array([g[0, 0] for g in groups], pa.int32()), "keys": pa.array([g[:, 1:].tobytes() for g in groups], pa.binary())})

    def seen_strings(index: SuffixLevels, some: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Adds a batch of stretches to the index; returns the runs of strings seen before: stretch, first string, length."""
        data = np.frombuffer(b"".join(some), dtype=np.uint8)
        which = np.repeat(np.arange(len(some)), counts)
        inner = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        strings = np.ndarray((len(data) - size + 1,), dtype=f"S{size}", buffer=data, strides=(1,))[which * (size - 1) + np.arange(len(which))]
        seen = index.add(strings)
        edges = np.flatnonzero(seen & ~(np.roll(seen, 1) & (inner > 0)))
        stops = np.flatnonzero(seen & ~(np.roll(seen, -1) & (np.roll(inner, -1) > 0)))
        return which[edges], inner[edges], stops - edges + 1

    def cut(group: pa.Table, found: pa.Table) -> pa.Table:
        group = in_order(group)
        seen = np.concatenate([np.empty((0, 3), dtype=np.int64), *(np.frombuffer(k.as_py(), dtype=np.int64).reshape(-1, 3) for k in found["keys"])])
        seen = seen[np.lexsort((seen[:, 1], seen[:, 0]))]
        cuts = np.searchsorted(seen[:, 0], np.arange(len(group) + 1))
        sizes, removed, kept = [], [], []
        for n, text in enumerate(group["text"]):
            text = text.as_py().encode()
            spans, left, at = [], [], 0
            for start, count in seen[cuts[n]:cuts[n + 1], 1:].tolist():
                end = start + count + size - 1
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
            for span in spans:
                left.append(text[at:span["start"]])
                at = span["end"]
            sizes.append(len(text))
            removed.append(spans)
            kept.append(b"".join([*left, text[at:]]))
        return pa.table({"doc_id": group["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(removed, SPAN), "kept": pa.array(kept, pa.binary())})

    shared = sk.repeated_elsewhere(rows, chunks, keys_of)
    parts = (rows.groupBy("chunk").cogroup(shared.groupBy("chunk"))
             .applyInArrow(stretches, "part int, chunk int, places binary, stretches array<binary>"))
    seen = parts.groupBy("part").applyInArrow(scan, sk.KEYS)
    return rows.groupBy("chunk").cogroup(seen.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def unseen_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of bytes, of those removed as seen earlier and of their runs, and a digest of the rest."""
    found = remove_seen(spark.read.parquet(f"{folder}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
