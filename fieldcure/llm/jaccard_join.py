"""Joins documents whose sets of word n-grams are alike, by chosen paths.

In a run, every set walks down a tree: at each node a fresh random order of all
n-grams picks the set's first one, and sets that pick the same n-gram go on
together. Nodes with few sets are leaves; there all sets are compared exactly.
Alike sets mostly take the same path, and runs repeat until a pair at the
threshold is missed no more often than allowed. Leaves send out counts and group
labels, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import shared_keys as sk
from fieldcure.llm import text_arrays as ta
from fieldcure.llm.embedding_dedup import group_labels
from fieldcure.operators.components import components, saved, with_group

FOUND = "rep long, links long, label long"


def gram_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By block of texts: their distinct n-grams' hashes, sorted by text, and where each text's begin (n + 1 entries).

    Words are lower-cased runs of letters and digits; a text of fewer than ``size`` words has one n-gram of them all.
    """
    for texts in ta.blocks(column):
        texts = texts.fold(ta.LOWER)
        starts, ends, first = ta.word_spans(texts, ta.WORD_BYTES)
        words = ta.hash_spans(texts.data, starts, ends)
        whole = np.flatnonzero(ta.within(first, size))
        grams, owner = ta.window_hashes(words, size)[whole], ta.of_text(first, whole)
        short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
        if len(short):
            only = [ta.window_hashes(words[first[n]:first[n + 1]], first[n + 1] - first[n])[0] for n in short]
            grams, owner = np.append(grams, np.array(only, dtype=np.uint64)), np.append(owner, short)
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        yield grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def walk(grams: np.ndarray, cuts: np.ndarray, run: int, depth: int) -> np.ndarray:
    """The node that each non-empty set reaches at every depth of a run (sets x depth)."""
    sizes = np.diff(cuts)
    node = np.full(len(sizes), ta.mix(np.array([run + 1], dtype=np.uint64))[0])
    out = np.empty((len(sizes), depth), dtype=np.uint64)
    for level in range(depth):
        ordered = ta.mix(grams ^ np.repeat(node, sizes))
        node = ta.mix(np.minimum.reduceat(ordered, cuts[:-1]) + node)
        out[:, level] = node
    return out


def walked(docs: DataFrame, size: int, runs: range, depth: int) -> DataFrame:
    """Each document's set: doc_id, k1 and k2 (equal for equal sets only, null for empty ones), grams (their number), paths (depths of all runs in a row)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small(batches):
            row = 0
            for grams, cuts in gram_sets(batch["text"], size):
                sizes, full = np.diff(cuts), np.diff(cuts) > 0
                cut = np.append(cuts[:-1][full], cuts[-1])
                keys, width = np.zeros((2, len(sizes)), dtype=np.int64), depth * len(runs)
                paths = np.empty((0, width), dtype=np.int64)
                if full.any():
                    keys[:, full] = [np.add.reduceat(ta.mix(grams + np.uint64(k)), cut[:-1]).view(np.int64) for k in (1, 2)]
                    paths = np.concatenate([walk(grams, cut, run, depth) for run in runs], axis=1).view(np.int64)
                places = np.append(0, np.cumsum(full * width)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sizes)), *(pa.array(k, mask=~full) for k in keys), pa.array(sizes),
                     pa.ListArray.from_arrays(places, pa.array(paths.ravel()))], names=["doc_id", "k1", "k2", "grams", "paths"])
                row += len(cuts) - 1

    return docs.mapInArrow(sign, "doc_id long, k1 long, k2 long, grams long, paths array<long>")


def leaves(sets: DataFrame, total: int, held: range, runs: range, depth: int, most: int) -> DataFrame:
    """Where each set's walks end, if not alone after one step: rep, run, leaf, depth, sets (in the leaf).

    ``sets``, ``total`` at most, hold the paths of the runs ``held``. A leaf has up to ``most`` sets, or the last depth.
    """
    paths = F.array(*[F.slice("paths", (run - held.start) * depth + 1, depth) for run in runs])
    on = sets.select("rep", F.posexplode(paths).alias("run", "nodes")).withColumn("run", F.col("run") + runs.start)
    ended = []
    for level in range(1, depth + 1):
        here = on.withColumn("leaf", F.element_at("nodes", level))
        # Most sets are alone at once and need no more care; one left alone further down may have lost a partner.
        here = saved(with_group(here, ["leaf"], F.count("*").alias("sets"), total, 1 + int(level == 1)))
        last = F.lit(level == depth) | (F.col("sets") <= most)
        ended.append(here.filter(last).select("rep", "run", "leaf", F.lit(level).alias("depth"), "sets"))
        on = here.filter(~last).select("rep", "run", "nodes")
        if on.isEmpty():
            break
    return together(ended)


def together(parts: list[DataFrame]) -> DataFrame:
    """All rows of several tables, in no more tasks than one shuffle has."""
    out = reduce(DataFrame.unionAll, parts)
    return out.coalesce(int(out.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def alike(grams: list[np.ndarray], similarity: float, columns: int = 4096) -> np.ndarray:
    """Which pairs of sets reach the Jaccard similarity, by products of blocks of their incidence matrix."""
    sizes = np.array([len(g) for g in grams])
    owner = np.repeat(np.arange(len(grams)), sizes)
    _, column, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = (np.cumsum(shared) - 1)[column]
    keep = shared[column]
    order = np.argsort(place[keep], kind="stable")
    owner, place = owner[keep][order], place[keep][order]
    common = np.zeros((len(grams), len(grams)), dtype=np.float32)
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(place, (start, start + columns))
        block = np.zeros((len(grams), min(columns, int(shared.sum()) - start)), dtype=np.float32)
        block[owner[a:b], place[a:b] - start] = 1
        common += block @ block.T
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-6


def parted(docs: DataFrame, sets: DataFrame, key: str = "doc_id", most_bits: int = 1 << 27) -> tuple[DataFrame, DataFrame]:
    """The documents whose key ``sets`` (rep) name and few others, and the rest; so hardly any text is shuffled in vain.

    A Bloom filter decides: 16 bits or more for each set up to 16 MB in all. With more sets than that it lets more of the others through.
    """
    bits = np.uint64(min(most_bits, 1 << (16 * sets.count()).bit_length()))

    def places(ids: pa.Array) -> np.ndarray:
        """Three bits for each id."""
        ids = ids.fill_null(-1).to_numpy(zero_copy_only=False).view(np.uint64)
        return np.stack([ta.mix(ids + np.uint64(k)) & (bits - np.uint64(1)) for k in (1, 2, 3)])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken = np.unique(places(batch["rep"]))
            words, first = np.unique(taken >> np.uint64(6), return_index=True)
            values = np.bitwise_or.reduceat(np.uint64(1) << (taken & np.uint64(63)), first) if len(taken) else taken
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(values.view(np.int64))], names=["word", "bits"])

    found = sets.select("rep").mapInArrow(fill, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    held = np.zeros(-(-int(bits) // 64), dtype=np.uint64)
    held[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def keep(named: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = places(batch[key])
                found = (held[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=0)
                yield batch.filter(pa.array(found == named))
        return some

    return docs.mapInArrow(keep(True), docs.schema), docs.mapInArrow(keep(False), docs.schema)


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.999, most: int = 1000, depth: int = 4) -> DataFrame:
    """Groups of documents with alike n-gram sets: doc_id, n_links (others linked directly), class_id (smallest doc_id of the group).

    ``docs`` has doc_id and text; other columns are ignored. Documents link where
    the Jaccard similarity of their sets of ``size`` words is ``similarity`` or
    more. Texts without words, null too, link with nothing. Copies are compared
    once and counted as often as they occur, repeated rows too. Each link of
    different texts is found with a chance of at least ``recall``. Leaves over
    ``most`` sets at the last depth are compared in blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # A pair in small nodes only is missed if no run's first step is shared; any other, if no run is shared to the
    # last depth. The two chances together stay within what recall allows.
    batch = math.ceil(math.log((1 - recall) / 2) / math.log(1 - similarity))
    enough = math.ceil(math.log(1 - recall - (1 - similarity) ** batch) / math.log(1 - similarity ** depth))
    # Paths of two more batches of runs are cheap now and save reading the texts again for sets that need them.
    runs, held = range(batch), range(min(enough, 3 * batch))
    signed = saved(walked(docs, size, held, depth))
    sets = signed.filter("k1 is not null").groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("grams").alias("grams"), F.first("paths").alias("paths"))
    sets = saved(sets)
    total = sets.count()
    ends = leaves(sets, total, held, runs, depth, most)
    # Runs go on for all sets that were in a large node: an early end there may mean that a partner was just left.
    deep, walking = saved(ends.filter("depth > 1").select("rep").distinct()), None
    while runs.stop < enough and not deep.isEmpty():
        runs = range(runs.stop, min(runs.stop + batch, enough))
        if runs.stop > held.stop:
            held = range(runs.start, min(runs.start + 3 * batch, enough))
            again = parted(docs, deep)[0].join(deep.withColumnRenamed("rep", "doc_id"), "doc_id", "left_semi")
            walking = saved(walked(again, size, held, depth).withColumnRenamed("doc_id", "rep").dropDuplicates(["rep"]))
        elif walking is None:  # Paths are long: those of the other sets are left out before the shuffle.
            walking = saved(parted(sets, deep, "rep")[0].join(deep, "rep", "left_semi"))
        ends = together([ends, leaves(walking, total, held, runs, depth, most)])
    found = saved(compared(docs, sets, ends, size, similarity, most, runs.stop))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("rep").alias("a"), F.col("label").alias("b"))).withColumnRenamed("id", "rep")
    classes = sets.select("k1", "k2", "rep", "copies").join(links, "rep", "left").join(groups, "rep", "left")
    return signed.select("doc_id", "k1", "k2").join(classes, ["k1", "k2"], "left").select(
        "doc_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "rep", "doc_id").alias("class_id"))


def compared(docs: DataFrame, sets: DataFrame, ends: DataFrame, size: int, similarity: float, most: int, runs: int) -> DataFrame:
    """Direct links and a group label per set and leaf: rep, links (weighted by copies), label."""
    ends = ends.filter("sets > 1")
    # Alike sets meet again and again: of leaves with the same sets only the first is compared.
    same = [F.bit_xor(F.xxhash64("rep", F.lit(k))).alias(f"s{k}") for k in (1, 2)]
    first = (ends.groupBy("leaf").agg(F.min("run").alias("run"), F.count("*").alias("n"), *same)
             .groupBy("n", "s1", "s2").agg(F.min(F.struct("run", "leaf"))["leaf"].alias("leaf")))
    walks = ends.join(first, "leaf", "left_semi").groupBy("rep").agg(F.collect_list(F.struct("run", "leaf", "sets")).alias("ends")).join(sets.select("rep", "copies", "grams"), "rep")
    walks = saved(walks)
    volume = walks.agg(F.sum(F.col("grams") * F.size("ends") * 8)).first()[0] or 0
    shares = max(1, volume // 8_000_000)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set once per leaf; in a leaf of several blocks once for every pair of blocks with its own."""
        for batch in ta.small(batches):
            row = 0
            for grams, cuts in gram_sets(batch["text"], size):
                out = []
                for n in range(len(cuts) - 1):
                    rep, ends = batch["doc_id"][row + n].as_py(), batch["ends"][row + n].as_py()
                    packed = sk.pack(grams[cuts[n]:cuts[n + 1]])
                    met = np.zeros(runs, dtype=np.int64)
                    for e in ends:
                        met[e["run"]] = e["leaf"]
                    for e in ends:
                        blocks = -(-e["sets"] // most)
                        own = int(ta.mix(np.array([rep], dtype=np.uint64))[0]) % blocks
                        out += [{"share": (e["leaf"] + min(own, b) * 7919 + max(own, b) * 104729) % shares, "leaf": e["leaf"], "pair": -1 - own if b == own else min(own, b) * blocks + max(own, b),
                                 "own": own, "run": e["run"], "rep": rep, "copies": batch["copies"][row + n].as_py(), "met": met.tobytes(), "grams": packed}
                                for b in range(blocks)]
                row += len(cuts) - 1
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=DEALT)

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("leaf", "ascending"), ("pair", "ascending"), ("rep", "ascending")])
        leaf, pair, own, run, rep, copies = (group[c].to_numpy() for c in ("leaf", "pair", "own", "run", "rep", "copies"))
        met = np.frombuffer(b"".join(group["met"].to_pylist()), dtype=np.int64).reshape(len(group), runs)
        packed = group["grams"].to_pylist()
        cuts = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(pair) != 0)) + 1
        out = [np.empty((0, 3), dtype=np.int64)]
        for a, b in zip([0, *cuts], [*cuts, len(group)], strict=True):
            if b - a < 2:
                continue
            hits = alike([sk.unpack(p) for p in packed[a:b]], similarity)
            np.fill_diagonal(hits, False)
            if pair[a] >= 0:  # two blocks: each is compared with itself elsewhere
                hits &= own[a:b, None] != own[a:b]
            if not hits.any():
                continue
            # A pair that meets in several runs counts in the first.
            fresh = hits.copy()
            for earlier in range(run[a]):
                fresh &= (met[a:b, earlier, None] != met[a:b, earlier]) | (met[a:b, earlier, None] == 0)
            label = group_labels(hits, rep[a:b], rep[a:b])[0]
            some = hits.any(axis=1)
            out.append(np.column_stack([rep[a:b], fresh @ copies[a:b], label])[some])
        out = np.concatenate(out)
        return pa.table({"rep": out[:, 0], "links": out[:, 1], "label": out[:, 2]})

    # The walks grow with the documents, so they are never broadcast.
    rows = parted(docs, walks)[0].join(walks.select(F.col("rep").alias("doc_id"), "copies", "ends").hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    return (rows.mapInArrow(deal, "share int, leaf long, pair long, own int, run int, rep long, copies long, met binary, grams binary")
            .groupBy("share").applyInArrow(compare, FOUND))


DEALT = pa.schema([("share", pa.int32()), ("leaf", pa.int64()), ("pair", pa.int64()), ("own", pa.int32()), ("run", pa.int32()),
                   ("rep", pa.int64()), ("copies", pa.int64()), ("met", pa.binary()), ("grams", pa.binary())])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of near duplicates and the group that it belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
