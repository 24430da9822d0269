"""Property checks of the text expressions against plain-Python versions of the same rules.

Each example is a batch of generated strings checked in one Spark job.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from fieldcure.functions.text import WHITESPACE, clean, strip

ALPHABET = st.sampled_from(list("0123456789.+-eE_ aAbBx\t\n") + [" ", " ", "　", "é"])
VALUES = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=8)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_strip(v):
    return None if v is None else v.strip(WHITESPACE)


def py_int_text(v):
    s = py_strip(v)
    if not s:
        return None
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        sign = "-" if s.startswith("-") else ""
        digits = re.match(r"[+-]?([0-9]*)", s).group(1).lstrip("0")
        return sign + digits if digits else "0"
    return s


def py_strict(v):
    s = py_strip(v)
    if not s:
        return None, True
    m = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s)
    if not m or not re.fullmatch(r"[+-]?[0-9]*(\.0*)?", s):
        return None, False
    n = int(py_int_text(s))
    return (n, True) if -2**31 <= n < 2**31 else (None, False)


def run(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [tuple(r) for r in df.select(*exprs).collect()]


@SETTINGS
@given(values=VALUES)
def test_strip_and_clean(spark, values):
    got = run(spark, values, strip("v"), clean("v"), clean("v", "layer"))
    for v, (s, c, layer) in zip(values, got):
        assert s == py_strip(v)
        assert c == (py_strip(v) or None)
        assert layer == (None if py_strip(v) in (None, "", "nan", "None") else py_strip(v))
