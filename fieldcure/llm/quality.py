"""Scores documents for quality with logistic regression over hashed word n-grams.

Features are n-grams of words as written in lower case, and of word shapes
(the kinds of characters a word starts and ends with, and whether it repeats
the word before), so unseen words still tell shouting, tables or symbol noise.
A feature's value is its share of the text's n-grams of its kind. Weights come
from follow-the-regularised-leader updates; a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import text_arrays as ta

SLOTS = 1 << 18
#: Character kinds in a word's shape: lower case and other letters 1, upper case 2, digits 3, punctuation itself.
SHAPE = np.array([3 if 48 <= b <= 57 else 2 if 65 <= b <= 90 else 1 if b >= 128 or 97 <= b <= 122 else b for b in range(256)], dtype=np.uint64)
KINDS = 4
#: A text's features of each kind sum to this, so that single texts move the weights enough.
SCALE = 8.0


def word_features(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every n-gram's text, slot and value: word 1- and 2-grams, shape 1- and 3-grams."""
    starts, ends, first = ta.word_spans(texts, ta.NOT_SPACE)
    data = texts.data
    words = ta.hash_spans(ta.LOWER[data], starts, ends)
    again = np.zeros(len(words), dtype=np.uint64)
    again[1:] = words[1:] == words[:-1]
    shapes = SHAPE[data[starts]] | SHAPE[data[np.minimum(starts + 1, ends - 1)]] << np.uint64(8) \
        | SHAPE[data[np.maximum(ends - 2, starts)]] << np.uint64(16) | SHAPE[data[ends - 1]] << np.uint64(24) | again << np.uint64(32)
    shapes = ta.mix(shapes + np.uint64(1))
    owners, slots, values = [], [], []
    for kind, (source, size) in enumerate(((words, 1), (words, 2), (shapes, 1), (shapes, 3))):
        grams = ta.window_hashes(source, size) + np.uint64(kind)
        whole = np.flatnonzero(ta.within(first, size))
        owner = ta.of_text(first, whole)
        owners.append(owner)
        slots.append((ta.mix(grams[whole]) & np.uint64(SLOTS - 1)).astype(np.int64))
        values.append(SCALE / np.bincount(owner, minlength=len(texts))[owner])
    return np.concatenate(owners), np.concatenate(slots), np.concatenate(values)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 4, alpha: float = 0.5, beta: float = 1.0,
                  l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """FTRL-proximal logistic regression over (slots, values, label) rows; the last weight is the bias."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        big = np.abs(z[at]) > l1
        return np.where(big, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            at, x, label = rows[i]
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def examples(column: pa.Array, labels: list[int]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """(slots, values, label) of each text, equal slots summed and the bias last."""
    out = []
    for texts in ta.blocks(column):
        owner, slot, value = word_features(texts)
        keys, place = np.unique(owner * SLOTS + slot, return_inverse=True)
        sums = np.bincount(place, weights=value, minlength=len(keys))
        cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * SLOTS)
        for n in range(len(texts)):
            part = slice(cuts[n], cuts[n + 1])
            out.append((np.append(keys[part] - n * SLOTS, SLOTS), np.append(sums[part], 1.0), labels[texts.first_row + n]))
    return out


def fit_weights(labelled: DataFrame, most_rows: int = 20_000, shards: int = 4) -> np.ndarray:
    """Learns from ``labelled`` (doc_id, text, label 0 or 1); rows without a label are left out.

    About ``most_rows`` rows are used, picked by a hash of doc_id. Each shard of
    them is learned by a task of its own, and the shards' weights are averaged.
    Without any such row all weights are zero, which scores every text 0.5.
    """
    labelled = labelled.select("doc_id", "text", F.col("label").cast("int").alias("label")).filter("label in (0, 1)")
    total = max(1, labelled.count())
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1.0, most_rows / total) * 1_000_000)

    def learn(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        weights = follow_leader(examples(group["text"], group["label"].to_pylist()))
        return pa.table({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})

    found = (labelled.filter(picked).withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)))
             .groupBy("shard").applyInArrow(learn, "weights binary").collect())
    if not found:
        return np.zeros(SLOTS + 1, dtype=np.float32)
    return np.mean([np.frombuffer(r.weights, dtype=np.float32) for r in found], axis=0)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Each document's chance of being good, from its whole text: doc_id, score.

    ``docs`` has doc_id and text; other columns are ignored. A null or wordless
    text gets the score of the bias alone; repeated rows are scored each for itself.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small(batches):
            scores = [np.empty(0)]
            for texts in ta.blocks(batch["text"]):
                owner, slot, value = word_features(texts)
                sums = np.bincount(owner, weights=weights[slot] * value, minlength=len(texts)) + weights[-1]
                scores.append(1 / (1 + np.exp(-np.clip(sums, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    found = score_quality(docs, fit_weights(labelled))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
