"""Predicts the language of documents with bit-sliced Bloom filters of letter n-grams.

Every slot of a filter holds one bit per language, so one lookup tells all
languages that contain an n-gram. A text's languages are scored by how many of
its n-grams they contain, less what the filter's false positives would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import text_arrays as ta

UNDETERMINED = "und"
GRAM_BYTES = 5
_KEY = np.uint64((1 << (8 * GRAM_BYTES)) - 1)
#: Non-ASCII bytes and a-z stay, all else separates words.
LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint8)
HASHES = 3
ASCII_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def letter_grams(column: pa.Array) -> Iterator[tuple[ta.Texts, np.ndarray]]:
    """Blocks of lower-cased texts with the n-gram that starts at each byte; words and texts are set apart by spaces."""
    spaced = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(column, "")), " " * GRAM_BYTES, " ")
    for texts in ta.blocks(spaced):
        texts = texts.fold(LETTERS)
        yield texts, ta.loads(texts.data)[:texts.offsets[-1]] & _KEY


@dataclass
class Filters:
    """Bloom filters of several languages: ``planes`` holds eight languages per byte."""

    languages: list[str]
    planes: list[np.ndarray]
    false_rate: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> Filters:
        names = sorted(grams)
        slots = 1 << max(16, int(np.ceil(np.log2(8 * max([1, *(len(g) for g in grams.values())])))))
        planes = [np.zeros(slots, dtype=np.uint8) for _ in range(-(-len(names) // 8))]
        rates = []
        for n, name in enumerate(names):
            plane, bit = planes[n // 8], np.uint8(1 << n % 8)
            for at in cls.places(grams[name], slots):
                plane[at] |= bit
            rates.append(((plane & bit) > 0).mean() ** HASHES)
        return cls(names, planes, np.array(rates))

    @staticmethod
    def places(grams: np.ndarray, slots: int) -> Iterator[np.ndarray]:
        hashed = ta.mix(grams)
        for n in range(HASHES):
            yield ((hashed >> np.uint64(n * 20)) & np.uint64(slots - 1)).astype(np.int64)

    def shares(self, texts: ta.Texts, grams: np.ndarray) -> np.ndarray:
        """Per text and language, the corrected share of the text's n-grams that the language contains."""
        real = np.flatnonzero((grams & np.uint64(0xFFFF)) != 0x2020)
        owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[real]
        at = list(self.places(grams[real], len(self.planes[0])))
        counts = []
        for plane in self.planes:
            held = plane[at[0]]
            for other in at[1:]:
                held &= plane[other]
            by_mask = np.bincount(owner * 256 + held, minlength=len(texts) * 256).reshape(-1, 256)
            counts.append(by_mask @ ((np.arange(256)[:, None] >> np.arange(8)) & 1))
        total = np.maximum(1, np.bincount(owner, minlength=len(texts)))[:, None]
        found = np.concatenate(counts, axis=1)[:, :len(self.languages)] / total
        return np.clip((found - self.false_rate) / (1 - self.false_rate), 0, 1)


def fit_filters(docs: DataFrame, sample_bytes: int = 4_000_000, least_share: float = 2e-5) -> Filters:
    """Learns filters from ``docs`` (doc_id, text, lang); rows without text or lang are left out.

    About ``sample_bytes`` of text are used per language, picked by a hash of
    doc_id. N-grams rarer than ``least_share`` of a language's text are left out.
    Without any such row no language is known.
    """
    docs = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    if not sizes:
        return Filters.build({})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_bytes / max(1, n)))])
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def profile(group: pa.Table) -> pa.Table:
        grams = [g for _, g in letter_grams(group["text"].combine_chunks())]
        found, counts = np.unique(np.concatenate(grams), return_counts=True)
        kept = found[(counts >= least_share * counts.sum()) & ((found & np.uint64(0xFFFF)) != 0x2020)]
        return pa.table({"lang": group["lang"][:1], "grams": pa.array([kept.tobytes()], pa.binary())})

    rows = sample.groupBy("lang").applyInArrow(profile, "lang string, grams binary").collect()
    return Filters.build({k: np.empty(0, dtype=np.uint64) for k in sizes} | {r.lang: np.frombuffer(r.grams, dtype=np.uint64) for r in rows})


def best_languages(column: pa.Array, filters: Filters) -> tuple[list[str], np.ndarray]:
    """The language and score of each text."""
    names, scores = [], np.zeros(len(column))
    for texts, grams in letter_grams(column) if filters.languages else ():
        shares = filters.shares(texts, grams)
        best = shares.argmax(axis=1)
        plain = np.add.reduceat(ASCII_LETTERS[texts.data].astype(np.int64), texts.offsets[:-1]) > 0
        for n, has_letter in enumerate(plain):
            known = has_letter or any(map(str.isalpha, column[texts.first_row + n].as_py() or ""))
            names.append(filters.languages[best[n]] if known else UNDETERMINED)
            scores[texts.first_row + n] = shares[n, best[n]] if known else 0
    return names or [UNDETERMINED] * len(column), scores


def identify_languages(docs: DataFrame, filters: Filters) -> DataFrame:
    """Each document's language by whole text: doc_id, lang_pred, score (0 to 1: share of its n-grams that the language contains).

    ``docs`` has doc_id and text; other columns are ignored. A text that is null
    or has no letter is ``und`` with score 0, and so is every text if no language
    is known. On a tie the first language in alphabetical order wins. Repeated
    rows are predicted each for itself.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small(batches):
            names, scores = best_languages(batch["text"], filters)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def in_known_languages(docs: DataFrame, filters: Filters, least_score: float = 0.1) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is in a known language with at least ``least_score``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small(batches):
            names, scores = best_languages(batch["text"], filters)
            yield batch.filter(pa.array((np.array(names, dtype=object) != UNDETERMINED) & (scores >= least_score), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, fit_filters(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
