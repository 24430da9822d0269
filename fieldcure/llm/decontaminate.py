"""Finds benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words joined by single spaces. The automaton
holds every window of ten words of every benchmark item and reads each document
once; hits are word numbers, which map back to places in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import text_arrays as ta

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Bytes of words in lower case, spaces for all others.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))



def words(text: str) -> list[bytes]:
    """The text's words in lower case (A-Z only), as UTF-8."""
    return text.encode().translate(_FOLD).split()


def original_spans(text: str, hit_words: list[int]) -> list[tuple[int, int]]:
    """Where runs of hit words lie in the original text, in code points."""
    places = [m.span() for m in WORD.finditer(text.translate({c: c + 32 for c in range(65, 91)}))]
    out: list[tuple[int, int]] = []
    last = None
    for w in hit_words:
        out[-1 if last == w - 1 else len(out):] = [(out[-1][0] if last == w - 1 else places[w][0], places[w][1])]
        last = w
    return out


def automata(items: DataFrame, size: int, most_words: int) -> Iterator[dict[str, list[int]]]:
    """The items' windows with the items that hold them, in parts of about ``most_words`` windows."""
    windows: dict[str, set[int]] = defaultdict(set)
    for row in items.select("item_id", "text").filter("item_id is not null and text is not null").toLocalIterator():
        found = words(row.text)
        for i in range(max(1, len(found) - size + 1) if found else 0):
            windows[b" ".join([b"", *found[i:i + size], b""]).decode("latin-1")].add(row.item_id)
        if len(windows) >= most_words:
            yield {w: sorted(i) for w, i in windows.items()}
            windows.clear()
    yield {w: sorted(i) for w, i in windows.items()}


def scan_for(windows: dict[str, list[int]]):
    """A task function that adds the hits of these windows to scanned rows."""
    built = []

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not built:
            machine = ahocorasick.Automaton()
            for window, items in windows.items():
                machine.add_word(window, (window.count(" ") - 1, items))
            machine.make_automaton()
            built.append(machine if windows else None)
        for batch in ta.small(batches):
            counts, hits, items = [], batch["hit_words"].to_pylist(), batch["items"].to_pylist()
            for n, text in enumerate(batch["text"]):
                found = words(text.as_py() or "")
                counts.append(len(found))
                line = b" ".join([b"", *found, b""]).decode("latin-1")
                ends = list(built[0].iter(line)) if built[0] else []
                if ends:
                    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
                    after = np.searchsorted(spaces, [e for e, _ in ends])
                    hits[n] = sorted({*hits[n], *(w for a, (_, (size, _)) in zip(after.tolist(), ends, strict=True) for w in range(a - size, a))})
                    items[n] = sorted({*items[n], *(i for _, (_, held) in ends for i in held)})
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["text"], pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.int64()))],
                names=["row", "text", "n_words", "hit_words", "items"])

    return scan


def scanned(docs: DataFrame, items: DataFrame, size: int, most_words: int) -> DataFrame:
    """Each document as a struct, with its text, words and hits."""
    rows = docs.select(F.struct("*").alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<long>").alias("items"))
    for windows in automata(items, size, most_words):
        rows = rows.mapInArrow(scan_for(windows), rows.schema)
    return rows


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 10, most_words: int = 200_000) -> DataFrame:
    """Benchmark passages in each document: doc_id, text, n_words, hit_words (numbers of the words hit), items (their item_ids).

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns
    are ignored. An item shorter than ``size`` words is searched as a whole. Null
    texts have no words; repeated rows are scanned each for itself, repeated items
    count once. An automaton holds about ``most_words`` windows; larger benchmarks
    are searched by several automata in a row, so executors need bounded memory.
    """
    found = scanned(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), items, size, most_words)
    return found.select("row.doc_id", "text", "n_words", "hit_words", "items")


def without_leaks(docs: DataFrame, items: DataFrame, size: int = 10, most_words: int = 200_000) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold no passage of ``items``; searched as by ``find_leaks``."""
    return scanned(docs, items, size, most_words).filter(F.size("hit_words") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and a digest of those items' ids."""
    found = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
