"""CSV lookups read as text: BOM headers, leading zeros, blank sides dropped."""

from __future__ import annotations

import os
import tempfile

from fieldcure.sources.lookups import read_code_map, read_rounds


def test_lookup_csv(spark):
    folder = tempfile.mkdtemp(prefix="fieldcure-csv-")
    path = os.path.join(folder, "frame.csv")
    # made-up lookup rows for the test, with a byte-order mark and a blank label
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿lga_Name,lga_Label\n0203, North \n203,South\n204,\n")
    got = sorted(tuple(r) for r in read_code_map(spark, path, "lga_Name", "lga_Label").collect())
    assert got == [("0203", "North"), ("203", "South")]
    other = os.path.join(folder, "frame2.csv")
    with open(other, "w", encoding="utf-8") as f:
        f.write("lga_Label,lga_Name\nEast,301\n")
    rounds = read_rounds(spark, {"r1": path, "r2": other}, "lga_Name", "lga_Label")
    assert ("301", "East", "r2") in [tuple(r) for r in rounds.collect()]
