"""Join jobs against their SQL restatement, on regular and odd tables."""

from __future__ import annotations

import os

import pytest

from fieldcure.plans import hierarchy as P
from tests.oracle import assert_matches_sql

CASES = [
    (P.inherit_root_key, P.INHERIT_ROOT_KEY_SQL),
    (P.inherit_attributes, P.INHERIT_ATTRIBUTES_SQL),
    (P.inherit_by_code, P.INHERIT_BY_CODE_SQL),
    (P.link_hierarchy, P.LINK_HIERARCHY_SQL),
    (P.repair_parent_code, P.REPAIR_PARENT_CODE_SQL),
    (P.flatten_repeat, P.FLATTEN_REPEAT_SQL),
    (P.cascade_approval, P.CASCADE_APPROVAL_SQL),
    (P.rebuild_parent_key, P.REBUILD_PARENT_KEY_SQL),
    (P.find_orphans, P.FIND_ORPHANS_SQL),
    (P.identity_conflicts, P.IDENTITY_CONFLICTS_SQL),
    (P.missing_keys, P.MISSING_KEYS_SQL),
    (P.sorted_examples, P.SORTED_EXAMPLES_SQL),
    (P.first_per_key, P.FIRST_PER_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_restatement(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, path), path, sql)
