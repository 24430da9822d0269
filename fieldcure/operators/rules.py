"""Structured validation rules evaluated over whole sheets.

A rule names a kind, target columns and an optional condition on another
column (operator ``eq`` with values, ``gt0``, ``eq0``, ``eq1`` or
``filled``). Blank means NULL or, lower-cased after stripping, '', 'nan',
'none' or 'na'. ``X = v`` ignores case and surrounding double quotes, and also
holds when ``v`` is one of X's space-separated choices (multi-select answers).
An absent target is skipped and an absent condition column reads as ''.

All rules of a sheet become one projection that emits an array of failures
per row, exploded once: a single scan with no shuffle, however many rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcure.functions.casts import DOUBLE_TEXT
from fieldcure.functions.text import is_blank, strip

KINDS = ("required", "not_integer", "required_if", "required_if_any", "required_if_number",
         "blank_if", "blank_unless", "required_if_present", "standardize")
OPS = ("eq", "gt0", "eq0", "eq1", "filled")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    sheet: str
    kind: str
    targets: tuple[str, ...]
    cond_column: str | None = None
    cond_op: str | None = None
    cond_values: tuple[str, ...] = ()

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"rule {self.rule_id}: unknown kind {self.kind!r}")
        if self.cond_op is not None and self.cond_op not in OPS:
            raise ValueError(f"rule {self.rule_id}: unknown condition {self.cond_op!r}")
        conditional = self.kind not in ("required", "not_integer", "standardize")
        if conditional and (not self.cond_column or not self.cond_op):
            raise ValueError(f"rule {self.rule_id}: {self.kind} needs a condition")


def rules_from_rows(rows: Iterable) -> list[Rule]:
    out = []
    for r in rows:
        out.append(Rule(int(r["rule_id"]), r["sheet"], r["kind"], tuple(r["targets"] or ()),
                        r["cond_column"], r["cond_op"], tuple(r["cond_values"] or ())))
    return out


def fold(answer: Column) -> Column:
    """Lower-cased, without white space and double quotes around it."""
    return F.lower(F.btrim(strip(answer), F.lit('"')))


def answers(x: Column) -> Column:
    """All that a cell says: the whole answer and, for a multi-select, each of its options."""
    whole = fold(x)
    return F.array_prepend(F.split(strip(whole), r"\s+"), whole)


def _number(x: Column) -> Column:
    s = strip(x)
    return F.when(s.rlike(DOUBLE_TEXT), s).try_cast("double")


def condition(rule: Rule, x: Column, said: Column) -> Column:
    """The rule's condition on the value ``x`` of its condition column, which says ``said`` (see :func:`answers`)."""
    if rule.cond_op == "filled":
        return ~is_blank(x, "rule")
    if rule.cond_op == "eq":
        test = F.arrays_overlap(said, F.array(*[fold(F.lit(v)) for v in rule.cond_values])) if rule.cond_values else F.lit(False)
    else:
        n = _number(x)
        test = {"gt0": n > 0, "eq0": n == 0, "eq1": n == 1}[rule.cond_op]
    return F.coalesce(test, F.lit(False))


def _prepared(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, dict, dict]:
    """Adds, once per row, everything the rules share: the blank flag of each target,
    and each distinct condition (built from what the condition column says or its
    number). Referenced more than once, these stay materialised columns instead of
    being recomputed inside every rule's branch.
    """
    targets = sorted({t for r in rules for t in r.targets if t in df.columns})
    blank = {t: f"_blank_{i}" for i, t in enumerate(targets)}
    digits = {t: f"_digits_{i}" for i, t in enumerate(targets)}
    cond_cols = sorted({r.cond_column for r in rules if r.cond_op and r.cond_column in df.columns})
    said = {c: f"_said_{i}" for i, c in enumerate(cond_cols)}
    base = df.select("*",
                     *[is_blank(F.col(f"`{t}`"), "rule").alias(blank[t]) for t in targets],
                     *[F.coalesce(strip(F.col(f"`{t}`")).rlike("^[0-9]+$"), F.lit(False)).alias(digits[t])
                       for t in targets],
                     *[answers(F.col(f"`{c}`")).alias(said[c]) for c in cond_cols])
    conds: dict[tuple, str] = {}
    exprs = []
    for r in rules:
        if not r.cond_op:
            continue
        key = (r.cond_column, r.cond_op, r.cond_values)
        if key in conds:
            continue
        conds[key] = f"_cond_{len(conds)}"
        held = r.cond_column in df.columns
        test = condition(r, F.col(f"`{r.cond_column}`"), F.col(said[r.cond_column])) if held else condition(r, F.lit(""), answers(F.lit("")))
        exprs.append(test.alias(conds[key]))
    prepared = base.select("*", *exprs) if exprs else base
    return prepared, {"blank": blank, "digits": digits}, conds


def evaluate_rules(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """One row per failing (rule, row, target): ``keep`` columns, rule_id, column."""
    rules = [r for r in rules if r.kind != "standardize"]
    prepared, flags, conds = _prepared(df, rules)
    checks = []
    for rule in rules:
        cond = F.col(conds[(rule.cond_column, rule.cond_op, rule.cond_values)]) if rule.cond_op else None
        for target in rule.targets:
            if target not in df.columns:
                continue
            blank = F.col(flags["blank"][target])
            kind = rule.kind
            if kind == "required":
                bad = blank
            elif kind == "not_integer":
                bad = blank | F.col(flags["digits"][target])
            elif cond is None:
                raise ValueError(f"rule {rule.rule_id}: {kind} needs a condition")
            elif kind in ("required_if", "required_if_any", "required_if_number", "required_if_present"):
                bad = cond & blank
            elif kind == "blank_if":
                bad = cond & ~blank
            elif kind == "blank_unless":
                bad = ~cond & ~blank
            else:
                raise ValueError(f"rule {rule.rule_id}: {kind} is not a row check")
            checks.append(F.when(bad, F.struct(F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                                               F.lit(target).alias("column"))))
    if not checks:
        return df.select(*keep, F.lit(None).cast("bigint").alias("rule_id"),
                         F.lit(None).cast("string").alias("column")).limit(0)
    hits = prepared.select(*keep, F.explode(F.array_compact(F.array(*checks))).alias("hit"))
    return hits.select(*keep, "hit.rule_id", "hit.column")


def standardized_flag(c: Column) -> Column:
    """'1', '1.0' -> 'yes'; '0', '0.0' -> 'no'; yes/no in any case -> lower case; else stripped."""
    s = strip(c)
    low = F.lower(s)
    return (F.when(s.isin("1", "1.0"), F.lit("yes")).when(s.isin("0", "0.0"), F.lit("no"))
            .when(low.isin("yes", "no"), low).otherwise(s))


def standardize_issues(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Values of flag columns that are neither yes, no nor blank after standardising.

    One row per issue: ``keep`` columns, column, value (stripped).
    """
    checks = []
    for c in columns:
        if c not in df.columns:
            continue
        v = standardized_flag(F.col(f"`{c}`"))
        ok = F.coalesce(F.lower(v).isin("yes", "no", "nan", "none", ""), F.lit(True))
        checks.append(F.when(~ok, F.struct(F.lit(c).alias("column"), strip(F.col(f"`{c}`")).alias("value"))))
    if not checks:
        return df.select(*keep, F.lit(None).cast("string").alias("column"),
                         F.lit(None).cast("string").alias("value")).limit(0)
    hits = df.select(*keep, F.explode(F.array_compact(F.array(*checks))).alias("hit"))
    return hits.select(*keep, "hit.column", "hit.value")
