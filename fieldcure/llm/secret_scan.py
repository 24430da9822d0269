"""Finds passwords, access keys and other secrets in documents.

Three patterns with known forms are joined by a statistical one: over every
long unbroken string, a window slides along and its Shannon entropy follows
from running character counts. Windows that look random for the string's
character class are reported, unless an allow-list entry covers the string.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import text_arrays as ta

#: Order in which kinds are listed where spans start together.
KINDS = ("assign", "access", "hex", "entropy")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
HEXADECIMAL = re.compile(r"[0-9A-Fa-f]{20,}")
#: Least bits per character in a window, by the string's character class.
LEAST_BITS = {"mixed": 3.8, "one case": 3.6, "hexadecimal": 3.0}
ALLOWED = ("example", "placeholder", "abcdefghij", "0123456789")

SPANS = "array<struct<start:int,end:int,kind:string>>"


def entropy_spans(text: str, window: int = 20) -> Iterator[tuple[int, int]]:
    """Merged windows of ``text`` whose characters look random for their class; only strings with letters and digits count."""
    lower, upper = any(c.islower() for c in text), any(c.isupper() for c in text)
    if not any(c.isdigit() for c in text) or not (lower or upper) or len(text) < window:
        return
    least = LEAST_BITS["hexadecimal" if HEXADECIMAL.fullmatch(text) else "mixed" if lower and upper else "one case"]
    part = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts: dict[str, int] = {}
    total, begin, end = 0.0, None, 0
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += part[n + 1] - part[n] if n < window else 0.0
        counts[c] = n + 1
        if i + 1 > window:
            old = text[i - window]
            total += part[counts[old] - 1] - part[counts[old]] if counts[old] <= window else 0.0
            counts[old] -= 1
        if i + 1 >= window and math.log2(window) - total / window >= least:
            if begin is not None and i + 1 - window > end:
                yield begin, end
                begin = None
            begin, end = (i + 1 - window if begin is None else begin), i + 1
    if begin is not None:
        yield begin, end


def random_spans(text: str) -> list[tuple[int, int]]:
    """Merged spans that look random in ``text`` as a whole or in a hexadecimal stretch of it."""
    spans = [*entropy_spans(text), *((m.start() + a, m.start() + b) for m in HEXADECIMAL.finditer(text) for a, b in entropy_spans(m[0]))]
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def find_secrets(text: str, allowed: Sequence[str] = ALLOWED) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and kind; offsets count code points."""
    found = []
    folded = text.lower()
    if any(k in folded for k in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        if not any(a in m[0].lower() for a in allowed):
            found += [(m.start() + a, m.start() + b, "entropy") for a, b in random_spans(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Each document's secrets: doc_id, secrets (start, end, kind of each).

    ``docs`` has doc_id and text; other columns are ignored. Whole texts are
    searched. A null or empty text has none, repeated rows are scanned each for
    itself. ``allowed`` suppresses statistical finds in strings that contain one
    of its entries in any case; the three known forms are always reported.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in ta.small(batches):
            found = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_secrets(t.as_py() or "", allowed)]
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "secrets"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, f"doc_id long, secrets {SPANS}")


def redact(text: str, mask: str = "[secret]") -> str:
    """The text with every secret replaced; overlapping finds are replaced together."""
    out, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mask``; null texts stay null."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small(batches):
            at = batch.schema.get_field_index("text")
            texts = pa.array([None if t.as_py() is None else redact(t.as_py(), mask) for t in batch["text"]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1:]], names=batch.schema.names)

    return docs.mapInArrow(clean, docs.schema)


def of_kinds(secrets: str, kinds: Sequence[str]) -> F.Column:
    return F.filter(secrets, lambda s: s["kind"].isin(list(kinds)))


def listed(secrets: str, kinds: Sequence[str]) -> F.Column:
    """The spans of some kinds as text: kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(of_kinds(secrets, kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of secrets of each known form, a digest of their places, and all places found."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.size(of_kinds("secrets", [k])).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed("secrets", KINDS[:3]).cast("binary"), 256).alias("base_sha256"),
                        listed("secrets", KINDS).alias("spans"))
