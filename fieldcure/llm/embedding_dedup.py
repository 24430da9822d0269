"""Groups near-duplicate embeddings and keeps one vector of each group.

Spherical k-means deals vectors to cells. Each vector is compared, by blocked
matrix products, with the members of its own cell and of all cells whose border
is near; what leaves a task is counts and group labels, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import text_arrays as ta
from fieldcure.operators.components import components, saved

FOUND = "rep long, links long, label long"
#: What goes to a cell: its members or its visitors from one slice of vectors, packed into one row.
DEALT = "cell int, part int, member boolean, reps binary, copies binary, homes binary, visits binary, vectors binary"
ROWS = 1024
#: Vectors without an id count under keys from here on, made from their values.
NO_ID = 1 << 62


def units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors in double precision, at length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Directions of ``cells`` groups of unit vectors, by k-means on the sphere."""
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        for start in range(0, len(vectors), ROWS):
            some = vectors[start:start + ROWS]
            np.add.at(sums, (some @ centres.T).argmax(axis=1), some)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def group_labels(hits: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches through true cells of ``hits``."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(hits, right, none).min(axis=1, initial=none))
        new_right = np.minimum(right, np.where(hits, new_left[:, None], none).min(axis=0, initial=none))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def near_duplicates(vectors: DataFrame, similarity: float = 0.9, margin: float | None = None, block: int = 4096) -> DataFrame:
    """Groups of vectors linked by cosine: vec_id, n_links (others linked directly), component_id (smallest id of the group), kept.

    ``vectors`` has vec_id and embedding; other columns are ignored. Vectors that
    are null, zero, or hold null or non-finite values link with nothing. Vectors
    of different lengths never link; each length is compared by itself. Equal
    vectors are compared once and counted as often as they occur; a repeated
    vec_id counts as one more copy. A vector without a vec_id links as others do,
    and is kept only if its group has no id at all (component_id is then null).

    There are about as many cells as the root of the number of vectors, learned
    from a sample of at least ten vectors each. A vector visits each cell whose
    border lies within ``margin`` and whose members may be near enough. By default
    the margin is half the distance of two vectors at ``similarity``,
    sqrt(2 - 2 * similarity) / 2, and no pair is missed; a smaller one visits fewer
    cells and misses pairs across borders. A task compares up to ``block`` members
    of a cell with up to 16 times as many visitors.
    """
    if margin is None:
        margin = max(0.0, 2 - 2 * similarity) ** 0.5 / 2
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"))
    real = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    keyed = rows.withColumn("vector", F.when(real, F.col("vector")))
    keyed = keyed.withColumns({"k1": F.xxhash64("vector"), "k2": F.xxhash64(F.lit(1), "vector")})
    keyed = keyed.withColumn("key", F.coalesce("vec_id", F.shiftrightunsigned("k1", 2) + F.lit(NO_ID)))
    distinct = saved(keyed.filter("vector is not null").groupBy("k1", "k2")
                     .agg(F.min("key").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                     .withColumn("size", F.size("vector")))
    found = distinct.select("rep", F.lit(0).cast("long").alias("links"), F.col("rep").alias("label")).limit(0)
    for size, total in distinct.groupBy("size").count().orderBy("size").collect():
        mine = distinct.filter(F.col("size") == size)
        cells = math.isqrt(total)
        share = min(1.0, max(20_000, 10 * cells) / total)
        picked = mine.filter(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) <= int(share * 1_000_000))
        learned = units(picked.select("vector").orderBy("rep").toArrow()["vector"])
        centres = spherical_centres(learned, max(1, min(cells, len(learned) // 10))) if len(learned) else np.eye(1, size)
        found = found.unionAll(compared(mine, centres, similarity, margin, block))
    found = saved(found)
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("rep").alias("a"), F.col("label").alias("b")))
    classes = (distinct.select("k1", "k2", "rep", "copies").join(links, "rep", "left")
               .join(groups.withColumnRenamed("id", "rep"), "rep", "left"))
    smallest = F.coalesce("component", "rep", "key")
    return (keyed.select("vec_id", "key", F.when(F.col("vector").isNotNull(), F.col("k1")).alias("k1"), "k2").join(classes, ["k1", "k2"], "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.when(smallest < NO_ID, smallest).alias("component_id"), (F.col("key") == smallest).alias("kept")))


def compared(distinct: DataFrame, centres: np.ndarray, similarity: float, margin: float, block: int) -> DataFrame:
    """Direct links and a group label per vector and task: rep, links (weighted by copies), label."""
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    reach = np.full(len(centres), np.pi)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Some vectors, each one's cell, how near it is to that cell's centre, and which cells it visits."""
        for batch in (b.slice(n, ROWS) for b in batches for n in range(0, len(b), ROWS)):
            near = units(batch["vector"]) @ centres.T
            home = near.argmax(axis=1)
            own = near[np.arange(len(near)), home]
            visited = (own[:, None] - near <= margin * apart[home] + 1e-9) & (np.arccos(np.clip(near, -1, 1)) <= reach + 1e-6)
            yield batch, home, own, visited

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, home, own, visited in slices(batches):
            widest = np.full(len(centres), 1.0)
            np.minimum.at(widest, home, own)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(len(centres)), np.bincount(home, minlength=len(centres)), visited.sum(axis=0), widest)],
                                             names=["cell", "members", "visitors", "widest"])

    def counted() -> np.ndarray:
        """Members, visitors and the cosine of the member farthest from the centre, for every cell."""
        sums = distinct.mapInArrow(count, "cell long, members long, visitors long, widest double").groupBy("cell")
        return np.array([r[1:] for r in sums.agg(F.sum("members"), F.sum("visitors"), F.min("widest")).orderBy("cell").collect()])

    # A vector can only be near a member if it is no further from the centre than the farthest one and the angle between them.
    reach = np.arccos(np.clip(counted()[:, 2], -1, 1)) + np.arccos(min(1.0, max(-1.0, similarity)))
    sizes = counted()
    member_parts, visitor_parts = (np.maximum(1, -(-n // b)).astype(int) for n, b in ((sizes[:, 0], block), (sizes[:, 1], 16 * block)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends members to every part of their cell's visitors, and visitors to every part of a cell's members."""
        for batch, home, _, visited in slices(batches):
            reps, copies, homes = batch["rep"].to_numpy(), batch["copies"].to_numpy(), home.astype(np.int32)
            held, bits = batch["vector"].flatten().to_numpy().reshape(len(batch), -1), np.packbits(visited, axis=1)
            out = []
            for cell in np.flatnonzero(visited.any(axis=0)).tolist():
                m, v = int(member_parts[cell]), int(visitor_parts[cell])
                for member, some, own, other in ((True, home == cell, m, v), (False, visited[:, cell], v, m)):
                    some = np.flatnonzero(some)
                    part = ta.mix(reps[some].view(np.uint64)) % np.uint64(own)
                    for mine in np.unique(part).tolist():
                        at = some[part == mine]
                        packed = [x[at].tobytes() for x in (reps, copies, homes)] + [bits[at].tobytes() if member else b"", held[at].tobytes()]
                        out += [(cell, mine * v + n if member else n * v + mine, member, *packed) for n in range(other)]
            types = [pa.int32(), pa.int32(), pa.bool_(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                                             names=["cell", "part", "member", "reps", "copies", "homes", "visits", "vectors"])

    def compare(group: pa.Table) -> pa.Table:
        def joined(rows: pa.Table, column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(rows[column].to_pylist()), dtype=kind)

        def normed(held: np.ndarray) -> np.ndarray:
            held = held.reshape(-1, centres.shape[1]).astype(np.float64)
            return held / np.linalg.norm(held, axis=1, keepdims=True)

        cell, member = group["cell"][0].as_py(), group["member"].to_numpy()
        members, visitors = group.filter(pa.array(member)), group.filter(pa.array(~member))
        own, own_rep, own_copies = normed(joined(members, "vectors", np.float32)), joined(members, "reps", np.int64), joined(members, "copies", np.int64)
        # Which cells the members visit: a pair from two cells counts for both vectors where only one visits the other.
        visits = joined(members, "visits", np.uint8).reshape(len(own), -(-len(centres) // 8))
        rough, out = own.astype(np.float32).T, [np.empty((0, 3), dtype=np.int64)]
        for n in range(len(visitors) if len(own) else 0):
            some = visitors.slice(n, 1)
            vectors, rep, copies, home = (joined(some, c, t) for c, t in (("vectors", np.float32), ("reps", np.int64), ("copies", np.int64), ("homes", np.int32)))
            vectors = normed(vectors)
            # Single precision finds the few vectors that may link; double precision decides.
            maybe = (vectors.astype(np.float32) @ rough >= similarity - 1e-4) & (rep[:, None] != own_rep)
            i, j = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
            hits = (vectors[i] @ own[j].T >= similarity) & (rep[i, None] != own_rep[j])
            if not hits.any():
                continue
            left, right = group_labels(hits, rep[i], own_rep[j])
            returned = (visits[j][:, home[i] >> 3] >> (7 - (home[i] & 7)) & 1).astype(bool).T
            back = hits & ~returned & (home[i] != cell)[:, None]
            out += [np.column_stack([ids, links, label])[found] for ids, links, label, found in
                    ((rep[i], hits @ own_copies[j], left, hits.any(axis=1)), (own_rep[j], copies[i] @ back, right, hits.any(axis=0)))]
        return pa.table(dict(zip(("rep", "links", "label"), np.concatenate(out).T, strict=True)))

    return distinct.select("rep", "copies", "vector").mapInArrow(deal, DEALT).groupBy("cell", "part").applyInArrow(compare, FOUND)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links at a cosine of 0.9 or more, its group, and whether it is the one that stays."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
