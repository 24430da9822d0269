"""Column-mapping specs turned into single projections.

A mapping spec lists, per sheet, a source header, a target name, an action
(keep, review or drop), a named recode, a declared type and whether the
column identifies a person. Each operator here turns the spec into one
``select`` - never a loop of ``withColumn`` - so a 300-column sheet is one
projection in the plan.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcure.functions import recode as R
from fieldcure.functions.text import clean


@dataclass(frozen=True)
class FieldMapping:
    sheet: str
    source: str          # export header; '' when the job fills the target
    target: str
    action: str          # keep, review or drop
    transform: str       # a name in functions.recode.BY_NAME
    dictionary: str      # of a label recode
    db_type: str
    identifier: bool

    def recoded(self, value: Column, dictionaries: Mapping[str, Mapping[str, str]]) -> Column:
        extra = [dictionaries.get(self.dictionary, {})] if self.transform == "label_recode" else []
        return R.BY_NAME[self.transform](value, *extra)


def mappings_from_rows(rows: Iterable, sheet: str | None = None) -> list[FieldMapping]:
    """Mapping rows of one sheet (or all), in spec order; a recode that does not exist is an error."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        transform, _, dictionary = (d.get("transform") or "none").strip().partition(":")
        if transform not in R.BY_NAME:
            raise ValueError(f"mapping of {d.get('db_name')} names an unknown recode: {transform}")
        m = FieldMapping(
            sheet=(d.get("sheet") or "").strip(),
            source=(d.get("kobo_name") or "").strip(),
            target=(d.get("db_name") or "").strip(),
            action=(d.get("action") or "").strip().lower(),
            transform=transform,
            dictionary=dictionary,
            db_type=(d.get("db_type") or "STRING").strip(),
            identifier=(d.get("identifier") or "").strip().lower() == "yes",
        )
        if sheet is None or m.sheet == sheet:
            out.append(m)
    return out


def identifier_columns(mapping: Iterable[FieldMapping]) -> list[str]:
    """Source and target names of the columns that identify a person."""
    return sorted({name for m in mapping if m.identifier for name in (m.source, m.target) if name})


def dictionaries_from_rows(rows: Iterable) -> dict[str, dict[str, str]]:
    """Recode dictionaries by name; for a code listed twice the greatest label wins."""
    out: dict[str, dict[str, str]] = {}
    for r in rows:
        d, code, label = r["dictionary"], r["code"], r["label"]
        if d is None or code is None or label is None:
            continue
        cur = out.setdefault(d, {})
        if code not in cur or label > cur[code]:
            cur[code] = label
    return out


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _last_source_per_target(mapping: Sequence[FieldMapping], present: set[str],
                            actions: tuple[str, ...]) -> dict[str, FieldMapping]:
    chosen: dict[str, FieldMapping] = {}
    for m in mapping:
        if m.action in actions and m.target and m.source and m.source in present:
            chosen[m.target] = m
    return chosen


def _targets_in_order(mapping: Sequence[FieldMapping], actions: tuple[str, ...]) -> list[str]:
    seen: list[str] = []
    for m in mapping:
        if m.action in actions and m.target and m.target not in seen:
            seen.append(m.target)
    return seen


def select_mapped(df: DataFrame, mapping: Sequence[FieldMapping], keep: Sequence[str] = ()) -> DataFrame:
    """Mapped columns renamed to their targets, unchanged text; absent sources are skipped.

    A target named twice takes its last present source.
    """
    chosen = _last_source_per_target(mapping, set(df.columns), ("keep",))
    targets = [t for t in _targets_in_order(mapping, ("keep",)) if t in chosen]
    return df.select(*[_q(k) for k in keep], *[_q(chosen[t].source).alias(t) for t in targets])


def conform_to_mapping(df: DataFrame, mapping: Sequence[FieldMapping], keep: Sequence[str] = (),
                       actions: tuple[str, ...] = ("keep", "review")) -> DataFrame:
    """Every target of the spec in spec order; absent or source-less targets are NULL text.

    Values are stripped with blanks as NULL; dropped sources never appear.
    """
    chosen = _last_source_per_target(mapping, set(df.columns), actions)
    cols = []
    for t in _targets_in_order(mapping, actions):
        if t in chosen:
            cols.append(clean(_q(chosen[t].source)).alias(t))
        else:
            cols.append(F.lit(None).cast("string").alias(t))
    return df.select(*[_q(k) for k in keep], *cols)


def apply_transforms(df: DataFrame, mapping: Sequence[FieldMapping],
                     dictionaries: Mapping[str, Mapping[str, str]], keep: Sequence[str] = (),
                     actions: tuple[str, ...] = ("keep", "review"),
                     fill_absent: bool = True) -> DataFrame:
    """Each mapping row goes source -> named recode -> target, in one projection.

    A row without a source whose recode derives from another field (the age in
    a child's name field) reads the source of the sheet's name-splitting row.
    The last present source wins a shared target; targets without any present
    source are NULL when ``fill_absent``.
    """
    present = set(df.columns)
    derived_from = {m.transform: m.source for m in mapping if m.transform == "split_name_age" and m.source}
    exprs: dict[str, Column] = {}
    for m in mapping:
        if m.action not in actions or not m.target:
            continue
        source = m.source
        if not source and m.transform == "derived_from_name":
            source = derived_from.get("split_name_age", "")
        if source and source in present:
            exprs[m.target] = m.recoded(_q(source), dictionaries)
    cols = []
    for t in _targets_in_order(mapping, actions):
        if t in exprs:
            cols.append(exprs[t].alias(t))
        elif fill_absent:
            cols.append(F.lit(None).cast("string").alias(t))
    return df.select(*[_q(k) for k in keep], *cols)


def missing_sources(mapping: Sequence[FieldMapping], headers: Iterable[str]) -> list[FieldMapping]:
    """Kept or reviewed mapping rows whose source header the sheet lacks."""
    present = set(headers)
    return [m for m in mapping if m.source and m.action in ("keep", "review") and m.source not in present]


# --- header rules -----------------------------------------------------------

def storage_name(header: str, style: str = "separators") -> str:
    """A storage-safe column name.

    ``separators``: lower-cased, with '/', '-' and '.' as '_'.
    ``strict``: lower-cased, anything outside [0-9a-z_] as '_'.
    """
    h = header.lower()
    if style == "strict":
        return re.sub(r"[^0-9a-z_]", "_", h)
    return re.sub(r"[/\-.]", "_", h)


def sanitize_headers(headers: Sequence[str], style: str = "separators") -> list[tuple[str, str, bool]]:
    """(source, target, collides) per header; collides when two headers share a target."""
    targets = [storage_name(h, style) for h in headers]
    counts: dict[str, int] = {}
    for t in targets:
        counts[t] = counts.get(t, 0) + 1
    return [(h, t, counts[t] > 1) for h, t in zip(headers, targets)]


def rename_to_storage(df: DataFrame, style: str = "separators") -> DataFrame:
    """Renames every column to its storage name; a collision is an error."""
    rows = sanitize_headers(df.columns, style)
    clashes = sorted({t for _, t, c in rows if c})
    if clashes:
        raise ValueError(f"headers collide after sanitising: {clashes}")
    return df.toDF(*[t for _, t, _ in rows])


def dedupe_headers(headers: Sequence[str]) -> list[str]:
    """Headers with '_' for '.', the k-th repeat of a name (in any case) ending in '_k'."""
    names = [h.replace(".", "_") for h in headers]
    repeats = defaultdict(itertools.count)
    return [f"{name}_{k}" if (k := next(repeats[name.lower()])) else name for name in names]


def kept_headers(headers: Sequence[str]) -> list[tuple[int, str]]:
    """(1-based position, header) of columns not named 'Unnamed:...' by a spreadsheet reader."""
    return [(i + 1, h) for i, h in enumerate(headers) if not h.startswith("Unnamed:")]


def drop_unnamed(df: DataFrame) -> DataFrame:
    return df.select(*[_q(h) for _, h in kept_headers(df.columns)])
