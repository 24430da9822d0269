"""Building blocks for the SQL restatement kept beside each job.

The SQL restates what a job returns in plain DuckDB SQL over the same tables
(registered as views under their table names); tests run both and compare.
"""

from __future__ import annotations

from fieldcure.functions.text import WHITESPACE

# The white-space set as a DuckDB string expression.
WS = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def strip(c: str) -> str:
    return f"trim({c}, {WS})"


def clean(c: str, mode: str = "empty") -> str:
    s = strip(c)
    if mode == "layer":
        return f"CASE WHEN {s} IN ('', 'nan', 'None') THEN NULL ELSE {s} END"
    return f"nullif({s}, '')"


def root_key(root: str = "meta_root_uuid", uuid: str = "_uuid", mode: str = "empty",
             strip_uuid: bool = True) -> str:
    u = strip(uuid) if strip_uuid else uuid
    return f"coalesce({clean(root, mode)}, 'uuid:' || {u})"


HH_KEY = root_key()
REPEAT_KEY = root_key("_submission_meta_root_uuid", "_submission_uuid", strip_uuid=False)
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def int_part(s: str) -> str:
    digits = f"regexp_replace(regexp_extract({s}, '^[+-]?([0-9]*)', 1), '^0+', '')"
    sign = f"CASE WHEN regexp_extract({s}, '^([+-]?)', 1) = '-' THEN '-' ELSE '' END"
    return f"CASE WHEN {digits} = '' THEN '0' ELSE {sign} || {digits} END"


def int_text(c: str) -> str:
    s = clean(c)
    return f"CASE WHEN regexp_matches({s}, '{PLAIN_DECIMAL}') THEN {int_part(s)} ELSE {s} END"
