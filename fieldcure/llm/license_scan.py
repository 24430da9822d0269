"""Finds license wording in documents by templates with optional and replaceable regions.

Every template is compiled into an automaton over words. One Aho-Corasick search
finds where the fixed openings of all templates stand; from there the template's
automaton reads on and accepts only if all mandatory wording follows exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcure.llm import text_arrays as ta
from fieldcure.llm.decontaminate import words
from fieldcure.llm.license_templates import MENTIONS, NOTICES, TEXTS

MATCH = pa.struct([("kind", pa.string()), ("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
FOUND = "doc_id long, n_words long, n_covered long, matches array<struct<kind:string,label:string,start:int,end:int>>"
REGION = re.compile(r"(\[|\]|\{\d+\})")


@dataclass
class Template:
    """Wording to look for. ``kind`` says what a match is (a mention, a notice, a text), ``label`` names the license.

    Sets of states are bits of one integer: bit ``n`` says that ``n`` elements of
    the template have been read.
    """

    kind: str
    label: str
    markup: str
    opening: list[bytes] = field(init=False, default_factory=list)
    #: For each word, the states that it leads on from; and the states that any word leads on from.
    steps: dict[bytes, int] = field(init=False, default_factory=lambda: defaultdict(int))
    free: int = field(init=False, default=0)
    #: States from which a region may be left out, and the state behind it, from left to right.
    skips: list[tuple[int, int]] = field(init=False, default_factory=list)
    skipping: int = field(init=False, default=0)

    def __post_init__(self) -> None:
        size, opened, skips, fixed = 0, [], [], True
        for part in REGION.split(self.markup):
            fixed &= not REGION.fullmatch(part)
            if part == "[":
                opened.append(size)
            elif part == "]":
                if not opened:
                    raise ValueError(f"a bracket is closed but not opened: {self.markup}")
                skips.append((1 << opened.pop(), 1 << size))
            elif REGION.fullmatch(part):
                region = ((1 << int(part[1:-1])) - 1) << size
                self.free |= region
                size += int(part[1:-1])
                skips.append((region, 1 << size))
            else:
                for word in words(part):
                    self.steps[word] |= 1 << size
                    size += 1
                    if fixed:
                        self.opening.append(word)
        if opened or not self.opening:
            raise ValueError(f"a template needs closed brackets and begins with mandatory words: {self.markup}")
        self.skips = sorted(skips, key=lambda s: (s[0] & -s[0], s[1]))
        self.skipping = sum(1 << n for n in range(size) if any(s >> n & 1 for s, _ in skips))
        self.done = 1 << size

    def reached(self, states: int) -> int:
        """The states and all that follow by leaving out regions."""
        if states & self.skipping:
            for begin, end in self.skips:
                if states & begin:
                    states |= end
        return states

    def match(self, text: list[bytes], start: int) -> int | None:
        """Where the longest match that begins at word ``start`` ends, if there is one."""
        states, end = self.reached(1), None
        for n, word in enumerate(islice(text, start, None), start + 1):
            states = self.reached((states & (self.steps.get(word, 0) | self.free)) << 1)
            if states & self.done:
                end = n
            if not states:
                break
        return end


def default_templates() -> list[Template]:
    return [*(Template("mention", label, phrase) for phrase, label in MENTIONS.items()),
            *(Template("notice", label, markup) for label, markup in NOTICES),
            *(Template("text", label, markup) for label, markup in TEXTS)]


def find_licenses(docs: DataFrame, templates: Sequence[Template] | None = None) -> DataFrame:
    """License wording in each document: doc_id, n_words, n_covered (words that lie in matches), matches (kind, label, start, end).

    ``docs`` has doc_id and text; other columns are ignored. Words are runs of
    letters and digits, A-Z in lower case, numbered from 0; ``end`` is exclusive.
    Every place where a template matches counts, overlapping ones too, with the
    longest match from there. Whole texts are searched; null and empty ones have
    no words, repeated rows are scanned each for itself.
    """
    templates = default_templates() if templates is None else list(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openings = defaultdict(list)
        for template in templates:
            openings[b" ".join([b"", *template.opening, b""]).decode("latin-1")].append(template)
        machine = ahocorasick.Automaton()
        for opening, held in openings.items():
            machine.add_word(opening, held)
        machine.make_automaton()
        for batch in ta.small(batches):
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = words(text.as_py() or "")
                line = b" ".join([b"", *found, b""]).decode("latin-1")
                hits = list(machine.iter(line)) if templates else []
                matches, covered = [], np.zeros(len(found) if hits else 0, dtype=bool)
                if hits:
                    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
                    for after, (_, held) in zip(np.searchsorted(spaces, [e for e, _ in hits]).tolist(), hits, strict=True):
                        for template in held:
                            start = after - len(template.opening)
                            end = template.match(found, start)
                            if end is not None:
                                matches.append({"kind": template.kind, "label": template.label, "start": start, "end": end})
                                covered[start:end] = True
                matches.sort(key=lambda m: (m["start"], m["end"], m["kind"], m["label"]))
                out.append((doc, len(found), int(covered.sum()), matches))
            columns = zip(*out, strict=True)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(MATCH))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_words", "n_covered", "matches"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, FOUND)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the licenses that it names or holds, where they are named, and the share of its words that is license wording."""
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    mentions = F.filter("matches", lambda m: m["kind"] == "mention")
    starts = F.transform(mentions, lambda m: m["start"].cast("long"))
    return found.select("doc_id", "n_words", F.size(mentions).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(mentions).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.when(F.col("n_words") > 0, F.col("n_covered") / F.col("n_words")).otherwise(0.0).alias("score"))


def labels(matches: F.Column) -> F.Column:
    """The distinct labels in order, comma-joined."""
    return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))))
