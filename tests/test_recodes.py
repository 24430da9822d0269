"""Per-row recode jobs against their SQL restatement, on regular and odd tables."""

from __future__ import annotations

import os

import pytest
from fieldcure.plans import recodes as P
from tests.oracle import assert_matches_sql

CASES = [
    (P.int_text, P.INT_TEXT_SQL),
    (P.int_or_unknown, P.INT_OR_UNKNOWN_SQL),
    (P.flag_to_yes_no, P.FLAG_TO_YES_NO_SQL),
    (P.yes_no_case, P.YES_NO_CASE_SQL),
    (P.capitalize_first, P.CAPITALIZE_FIRST_SQL),
    (P.label_recode, P.LABEL_RECODE_SQL),
    (P.underscore_to_space, P.UNDERSCORE_TO_SPACE_SQL),
    (P.date_only, P.DATE_ONLY_SQL),
    (P.wall_clock, P.WALL_CLOCK_SQL),
    (P.wall_clock_rounded, P.WALL_CLOCK_ROUNDED_SQL),
    (P.time_short_offset, P.TIME_SHORT_OFFSET_SQL),
    (P.range_label, P.RANGE_LABEL_SQL),
    (P.first_non_blank, P.FIRST_NON_BLANK_SQL),
    (P.split_name_age, P.SPLIT_NAME_AGE_SQL),
    (P.derive_root_key, P.DERIVE_ROOT_KEY_SQL),
    (P.composite_key, P.COMPOSITE_KEY_SQL),
    (P.fill_defaults, P.FILL_DEFAULTS_SQL),
    (P.verification_columns, P.VERIFICATION_COLUMNS_SQL),
    (P.filter_approved, P.FILTER_APPROVED_SQL),
    (P.normalize_blanks, P.NORMALIZE_BLANKS_SQL),
    (P.add_lineage, P.ADD_LINEAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_restatement(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, path), path, sql)
