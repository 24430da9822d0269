"""Aligns the tokens that two tokenizers cut the same text into, and counts which tokens stand for each other.

Both lists of tokens end at some common byte offsets. These come from
intersecting the keys of two dictionaries from end offset to token number;
between them the lists are cut into groups, in which overlapping tokens are
linked. Texts are aligned by stretches that neither tokenizer's tokens cross,
so frequent stretches are looked up instead of encoded again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcure.llm import shared_keys as sk
from fieldcure.llm import text_arrays as ta
from fieldcure.operators.components import saved

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, pairs binary, times binary"
#: One blank before a visible character and behind anything but a blank: no token of either kind crosses it.
BORDER = re.compile(r"(?<=[^ ])(?= \S)")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Aligner:
    """A byte-level tokenizer file (A) and a sentence piece model (B), with a bounded memory of aligned stretches."""

    _open: dict[tuple[str, str], Aligner] = {}

    def __init__(self, byte_level: str, pieces: str, most_known: int = 300_000):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        # Byte-level vocabularies write visible Latin-1 characters as themselves and the other bytes, in order, from 256 on.
        visible = {b for b in range(256) if chr(b).isprintable() and b != 32}
        hidden = [b for b in range(256) if b not in visible]
        letters = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
        self.a_bytes = [bytes(letters.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("\u2581", " ").encode()
                        for p in map(self.b.id_to_piece, range(self.b.get_piece_size()))]
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}
        self.most_known = most_known

    @classmethod
    def of(cls, byte_level: str, pieces: str) -> Aligner:
        """The files' aligner in this process, opened once."""
        if (byte_level, pieces) not in cls._open:
            cls._open[byte_level, pieces] = cls(byte_level, pieces)
        return cls._open[byte_level, pieces]

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """Of a blank and the text: A tokens, B tokens, groups, the groups as text, and the linked pairs."""
        stretches = BORDER.split(" " + text) if text else []
        long = self.learn(stretches)
        found = list(map(self.known.__getitem__, stretches))
        for stretch in long:
            del self.known[stretch]
        if not found or None in found:
            return 0, 0, 0, "", np.empty(0, dtype="<u8")
        a, b, n, groups, links = zip(*found, strict=True)
        return sum(a), sum(b), sum(n), ";".join(groups), np.frombuffer(b"".join(links), dtype="<u8")

    def learn(self, stretches: list[str]) -> list[str]:
        """Aligns the stretches that are not known yet; returns those too long to be kept."""
        if len(self.known) > self.most_known:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = set(stretches).difference(known)
        known.update((s, older[s]) for s in new if s in older)
        new = new.difference(known)
        # In the text's order, as only its first and last stretch may have more blanks at that end.
        new = [s for s in dict.fromkeys(stretches) if s in new]
        if new:
            known.update(zip(new, self.groups(new), strict=True))
        return [s for s in new if len(s) > 64]

    def groups(self, stretches: list[str]) -> list[tuple[int, int, int, str, bytes] | None]:
        """Each stretch's alignment, or None where its tokens' bytes are not its own. All are encoded as one text, which costs less."""
        text = "".join(stretches)
        a, b = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.b.encode(text[1:])
        a_parts, b_parts = [self.a_bytes[x] for x in a], [self.b_bytes[y] for y in b]
        if not b"".join(a_parts) == b"".join(b_parts) == text.encode():
            half = len(stretches) // 2
            return self.groups(stretches[:half]) + self.groups(stretches[half:]) if half else [None]
        a_ends = dict(zip(accumulate(map(len, a_parts)), count(1), strict=False))
        b_ends = dict(zip(accumulate(map(len, b_parts)), count(1), strict=False))
        borders = accumulate(len(s.encode()) for s in stretches)
        found, out, links, i, j, width = [], [], [], 0, 0, len(self.b_bytes)
        first_a, first_b, border = 0, 0, next(borders)
        for end in sorted(a_ends.keys() & b_ends.keys()):
            k, m = a_ends[end], b_ends[end]
            if k - i == m - j == 1:
                links.append(a[i] * width + b[j])
                out.append(f"{a[i]}|{b[j]}")
            else:
                left, right = a[i:k], b[j:m]
                links += self.overlapping(left, right)
                out.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
            i, j = k, m
            if end == border:
                found.append((i - first_a, j - first_b, len(out), ";".join(out), array("Q", links).tobytes()))
                out, links, first_a, first_b, border = [], [], i, j, next(borders, None)
        return found

    def overlapping(self, left: list[int], right: list[int]) -> list[int]:
        """The linked pairs of one group, both sides of which cover the same bytes. A pair is A's id times B's vocabulary plus B's id."""
        width = len(self.b_bytes)
        if len(left) == 1 or len(right) == 1:
            return [x * width + y for x in left for y in right]
        out, i, j = [], 0, 0
        a_end, b_end = len(self.a_bytes[left[0]]), len(self.b_bytes[right[0]])
        while True:
            out.append(left[i] * width + right[j])
            a_done, b_done = a_end <= b_end, b_end <= a_end
            if a_done:
                i += 1
                if i == len(left):
                    return out
                a_end += len(self.a_bytes[left[i]])
            if b_done:
                j += 1
                b_end += len(self.b_bytes[right[j]])



def align_tokens(docs: DataFrame, byte_level: str, pieces: str, block_bytes: int = 16 << 20) -> DataFrame:
    """Each document's aligned tokens: doc_id, n_a, n_b, n_groups, n_links and groups (``a1,a2|b1;a3|b2,b3``).

    ``docs`` has doc_id and text; other columns are ignored. ``byte_level`` is the
    path of a byte-level tokenizers file and ``pieces`` that of a sentence piece
    model that puts a blank before each text, so both read a blank and the text.
    Special tokens' strings in a text are plain text. Null and empty texts, and
    those whose tokens do not spell them, have no tokens. Repeated rows each have
    their own result. Three more columns serve ``with_link_counts``: the linked
    pairs, how often each occurs, and a block of about ``block_bytes`` of text.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, read = Aligner.of(byte_level, pieces), 0
        for batch in ta.small(batches, 1 << 20):
            out = []
            for text in batch["text"]:
                n_a, n_b, n, groups, links = aligner.align(text.as_py() or "")
                pairs, times = np.unique(links, return_counts=True)
                times = times.astype(np.min_scalar_type(times.max(initial=0)))
                out.append((n_a, n_b, n, len(links), groups, (TaskContext.get().partitionId() << 32) + read // block_bytes, sk.pack(pairs), times.tobytes()))
            read += batch.nbytes
            columns = [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), [*[pa.int64()] * 4, pa.string(), pa.int64(), pa.binary(), pa.binary()], strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def with_link_counts(aligned: DataFrame, b_ids: int) -> DataFrame:
    """Adds how common the documents' links are in the corpus, and drops the columns that served to count them.

    A pair's count is the number of documents that hold it linked. ``count_sum``
    adds it up over a document's links; ``n_best`` counts links whose pair is the
    commonest of its A id, ties included. ``aligned`` comes from ``align_tokens``
    and may have lost or gained columns; ``b_ids`` is the size of B's vocabulary.
    Blocks of documents send each pair once, so common pairs make no large group.
    """
    aligned = saved(aligned)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small(batches):
            blocks = batch["block"].to_numpy()
            cuts = np.flatnonzero(np.diff(blocks)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                pairs, docs = np.unique(np.concatenate([sk.unpack(p.as_py()) for p in batch["pairs"].slice(start, end - start)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), blocks[start])), pa.array(pairs.astype(np.int64)), pa.array(docs)], names=["block", "pair", "docs"])

    def add(group: pa.Table, counts: pa.Table) -> pa.Table:
        keys, at = np.unique(counts["pair"].to_numpy(), return_index=True)
        count, best = counts["count"].to_numpy()[at], counts["best"].to_numpy()[at]
        sums, n_best = [], []
        for pairs, times in zip(group["pairs"], group["times"], strict=True):
            pairs, times = sk.unpack(pairs.as_py()), times.as_py()
            times = np.frombuffer(times, dtype=f"u{len(times) // max(1, len(pairs)) or 1}").astype(np.int64)
            place = np.searchsorted(keys, pairs.astype(np.int64))
            sums.append(int(times @ count[place]))
            n_best.append(int(times @ best[place]))
        return group.select(kept).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))

    held = aligned.select("block", "pairs").mapInArrow(tally, "block long, pair long, docs long")
    counts = held.groupBy("pair").agg(F.sum("docs").alias("count"))
    # An A id has no more partners than B has ids.
    of_a = Window.partitionBy(F.floor(F.col("pair") / b_ids))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(of_a)).cast("int"))
    kept = [c for c in aligned.columns if c not in ("block", "pairs", "times")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    back = held.select("block", "pair").join(counts, "pair")
    return aligned.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(add, f"{schema}, n_best long, count_sum long")


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document how a byte-level and a sentence piece tokenizer's tokens line up, and how common its links are.

    ``tokenizers`` is the folder of the tokenizer files, by default TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    byte_level, pieces = (os.path.join(tokenizers, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), byte_level, pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    counted = with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"), len(Aligner.of(byte_level, pieces).b_bytes))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
