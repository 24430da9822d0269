"""Typed casts of survey text.

Two policies exist. The strict cast accepts an integer only when its value is
whole ('3.0' fits, '3.7' does not) and reports every misfit; the lenient cast
truncates integers and turns bad numbers into NULL silently. Both go through
the text's digits rather than a double, so long values keep every digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldcure.functions.recode import PLAIN_DECIMAL, integer_part, local_timestamp
from fieldcure.functions.text import clean, strip

DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Declared types of mapping specs and the Spark types that store them; any other is text.
STORAGE_TYPES = {
    "INT": "int",
    "SMALLINT": "smallint",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP_NTZ": "timestamp_ntz",
}


def storage_type(declared: str) -> str:
    return STORAGE_TYPES.get(declared.strip().upper(), "string")


def storage_type_column(declared: Column) -> Column:
    """:func:`storage_type` of every row."""
    table = F.create_map(*[F.lit(x) for pair in STORAGE_TYPES.items() for x in pair])
    return F.coalesce(F.try_element_at(table, F.upper(strip(declared))), F.lit("string"))


def _whole_text(s: Column) -> Column:
    """Integer text of a plain decimal whose fraction is zero, else NULL."""
    return F.when(s.rlike(r"^[+-]?([0-9]+(\.0*)?|\.0+)$"), integer_part(s))


def strict_integer(c: str | Column, spark_type: str = "int") -> tuple[Column, Column]:
    """(value, ok): whole numbers that fit the type; blank gives (NULL, true)."""
    s = clean(c, "empty")
    value = _whole_text(s).try_cast(spark_type)
    return value, s.isNull() | value.isNotNull()


def lenient_integer(c: str | Column, spark_type: str = "int") -> Column:
    """Integer part of any plain decimal; anything else NULL."""
    s = clean(c, "empty")
    return F.when(s.rlike(PLAIN_DECIMAL), integer_part(s)).try_cast(spark_type)


def to_double(c: str | Column, plain_only: bool = True) -> Column:
    s = clean(c, "empty")
    return F.when(s.rlike(PLAIN_DECIMAL if plain_only else DOUBLE_TEXT), s).try_cast("double")


def to_date(c: str | Column, first_ten: bool = True) -> Column:
    """A valid calendar date yyyy-MM-dd, from the first ten characters if asked."""
    s = clean(c, "empty")
    d = F.substring(s, 1, 10) if first_ten else s
    return F.when(d.rlike(DATE_TEXT), d.try_cast("date"))


def cast_value(c: str | Column, spark_type: str, strict: bool = True) -> tuple[Column, Column]:
    """(typed value, fits) for a text column and a Spark type name.

    ``fits`` is true for blanks and for values the type accepts.
    """
    s = clean(c, "empty")
    if spark_type in ("smallint", "int", "bigint"):
        if strict:
            return strict_integer(c, spark_type)
        v = lenient_integer(c, spark_type)
    elif spark_type == "double":
        v = to_double(c, plain_only=False)
    elif spark_type == "date":
        v = to_date(c, first_ten=True)
    elif spark_type == "date_exact":
        v = to_date(c, first_ten=False)
    elif spark_type == "timestamp_ntz":
        v = local_timestamp(c)
    else:
        return s, F.lit(True)
    return v, s.isNull() | v.isNotNull()


def fit_text(c: str | Column, n: int) -> tuple[Column, Column]:
    """(text cut to n characters, whether it was longer)."""
    v = F.col(c) if isinstance(c, str) else c
    return F.substring(v, 1, n), F.coalesce(F.length(v) > n, F.lit(False))
