"""Byte-pair encoding and decoding of whole documents, long texts in parallel.

A text longer than ``piece_chars`` is cut into pieces that Spark encodes as
rows of their own. Neighbours are then joined pairwise up a tree: a window
around each join is encoded anew and grows until its tokens agree with both
sides, so the ids equal those of encoding the text in one go.

Shorter texts are encoded by their blank-separated stretches, which no token
spans; frequent stretches are looked up instead of encoded again.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import text_arrays as ta

ENCODED = "doc_id long, ids binary"
#: Consecutive tokens that must agree on each side of a join.
AGREE = 4


class Codec:
    """A tokenizer file of the tokenizers library, with a bounded memory of encoded stretches: the latest and those before."""

    _open: dict[str, Codec] = {}

    def __init__(self, path: str, most_known: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.most_known = most_known
        self.plain = self.tokenizer.decoder is None
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]

    @classmethod
    def of(cls, path: str) -> Codec:
        """The file's codec in this process, opened once."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        parts = text.replace("\n", " ").split(" ")
        if len(self.known) > self.most_known:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = [p for p in set(parts) if p not in known]
        known.update((p, older[p]) for p in new if p in older)
        new = [p for p in new if p not in known]
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[part] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        out = b"".join(map(known.__getitem__, parts))
        for part in new:
            if len(part) > 64:
                del known[part]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included."""
        held = np.frombuffer(ids, dtype="<u4").tolist()
        if self.plain:
            return " ".join(map(self.tokens.__getitem__, held))
        return self.tokenizer.decode(held, skip_special_tokens=False)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(id, start, end) of each token."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, *at) for i, at in zip(found.ids, found.offsets, strict=True)]

    def join(self, a: tuple[str, np.ndarray], b: tuple[str, np.ndarray], width: int = 64) -> tuple[str, np.ndarray]:
        """Two encoded neighbours as one: re-encodes a growing window around the join until both sides agree."""
        (left, left_ids), (right, right_ids) = a, b
        while width < max(len(left), len(right)):
            head, tail = left[-width:], right[:width]
            window = self.spans(head + tail)
            before = after = (0, 0)
            if width < len(left):
                before = self._meet(window, self.spans(head), left_ids)
            if width < len(right):
                back = [(i, -e, -s) for i, s, e in reversed(window)]
                own = [(i, -e - len(head), -s - len(head)) for i, s, e in reversed(self.spans(tail))]
                after = self._meet(back, own, right_ids[::-1])
            if before and after and before[0] + after[0] <= len(window):
                middle = np.array([i for i, _, _ in window[before[0]:len(window) - after[0]]], dtype="<u4")
                kept = left_ids[:before[1]], middle, right_ids[len(right_ids) - after[1]:]
                return left + right, np.concatenate(kept)
            width *= 2
        return left + right, np.frombuffer(self.encode(left + right), dtype="<u4")

    @staticmethod
    def _meet(window: list, own: list, ids: np.ndarray) -> tuple[int, int] | None:
        """Where the window's tokens first agree with a side's own: the place in the window and in the side's ids.

        ``own`` are the tokens of the side's stretch in the window. Only those that
        the side's ids end with stand for them. None if too few agree.
        """
        same = 0
        while same < min(len(own), len(ids)) and own[-1 - same][0] == ids[-1 - same]:
            same += 1
        at = {t[1:]: n for n, t in reversed(list(enumerate(window)))}
        for j in range(len(own) - same, len(own) - AGREE + 1):
            i = at.get(own[j][1:])
            if i is not None and window[i:i + AGREE] == own[j:j + AGREE]:
                return i, len(ids) - len(own) + j
        return None


def encode_documents(docs: DataFrame, tokenizer: str, piece_chars: int = 20_000) -> DataFrame:
    """Each document's token ids: doc_id, ids (little-endian unsigned 32-bit integers).

    ``docs`` has doc_id and text; other columns are ignored. ``tokenizer`` is the
    path of a tokenizers file that every executor can open. A null or empty text
    has no ids. Every row has its own result, whether its doc_id is null,
    repeated or shared by different texts.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > piece_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(tokenizer)
        for batch in ta.small(batches):
            ids = [codec.encode(t.as_py()) for t in batch["text"]]
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), pa.array(ids, pa.binary())], names=[*kept, "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                parts = [text[i:i + piece_chars] for i in range(0, len(text), piece_chars)]
                n, whole = len(parts), hashlib.blake2b(text.encode(), digest_size=16).digest()
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc] * n, pa.int64()), "whole": pa.array([whole] * n, pa.binary()),
                                                  "piece": pa.array(range(n), pa.int32()), "text": parts})

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(tokenizer)
        for batch in ta.small(batches):
            ids = [codec.encode(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "ids"])

    def join(group: pa.Table) -> pa.Table:
        codec = Codec.of(tokenizer)
        group = group.sort_by("piece")
        parts = [(t, np.frombuffer(i, dtype="<u4")) for t, i in zip(group["text"].to_pylist(), group["ids"].to_pylist(), strict=True)]
        while len(parts) > 1:
            parts = [codec.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return pa.table({"doc_id": group["doc_id"][:1], "ids": pa.array([parts[0][1].tobytes()], pa.binary()), "copies": group["copies"][:1]})

    # Equal rows are encoded once and given out as often as they occur.
    piece = "doc_id long, whole binary, piece int, text string"
    pieces = (rows.filter(long).mapInArrow(cut, piece)
              .groupBy("doc_id", "whole", "piece", "text").agg(F.count("*").alias("copies"))
              .mapInArrow(encode_pieces, f"{piece}, copies long, ids binary"))
    joined = pieces.groupBy("doc_id", "whole").applyInArrow(join, f"{ENCODED}, copies long")
    each = joined.select("doc_id", "ids", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc_id", "ids")
    return rows.filter(~long).mapInArrow(encode, ENCODED).unionAll(each)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The text that each row's ids stand for: doc_id, decoded. Null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(tokenizer)
        for batch in ta.small(batches):
            texts = [None if i is None else codec.decode(i) for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, decoded string")


def round_trip(docs: DataFrame, tokenizer: str, piece_chars: int = 20_000) -> DataFrame:
    """Encodes every document, decodes its ids again and returns digests of both."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(tokenizer)
        for batch in ta.small(batches):
            ids = batch["ids"].to_pylist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids]})

    return encode_documents(docs, tokenizer, piece_chars).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text that they decode to."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
