"""Text cleaning expressions shared by every job.

Survey exports deliver every answer as text. Cleaning means stripping all
Unicode white space (tabs, newlines and no-break spaces included, which
Spark's ``trim`` leaves behind) and deciding what counts as "blank". Four
notions of blank are in use, chosen per job:

* ``empty``  - NULL, or nothing left after stripping.
* ``layer``  - NULL, or the stripped text is ``''``, ``'nan'`` or ``'None'``
  (case-sensitive), as written by spreadsheet tools.
* ``recode`` - NULL, empty, or ``nan`` in any case.
* ``rule``   - NULL, or the lower-cased stripped text is ``''``, ``'nan'``,
  ``'none'`` or ``'na'``.

All helpers build native Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space, en quad to hair space, line
# and paragraph separators, narrow no-break space, medium mathematical space
# and ideographic space.
WHITESPACE = "".join(
    chr(c)
    for c in [
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
        *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    ]
)

# Stripped tokens that count as blank in each mode.
BLANK_TOKENS = {
    "empty": ("",),
    "layer": ("", "nan", "None"),
    "audit": ("",),
}
RULE_BLANK_TOKENS = ("", "nan", "none", "na")

APPROVED = "validation_status_approved"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def is_blank(c: str | Column, mode: str = "empty") -> Column:
    """True when the value is blank in the given mode; never NULL."""
    s = strip(c)
    if mode == "rule":
        test = F.lower(s).isin(*RULE_BLANK_TOKENS)
    elif mode == "recode":
        test = (s == "") | (F.lower(s) == "nan")
    else:
        test = s.isin(*BLANK_TOKENS[mode])
    return F.coalesce(test, F.lit(True))


def clean(c: str | Column, mode: str = "empty") -> Column:
    """Stripped text, or NULL when blank in the given mode."""
    return F.when(~is_blank(c, mode), strip(c))


def is_all_digits(c: Column) -> Column:
    """True for a non-empty run of ASCII digits (NULL for NULL)."""
    return c.rlike("^[0-9]+$")


def root_key(root: str | Column, uuid: str | Column, mode: str = "empty",
             strip_uuid: bool = True, blank_uuid_is_null: bool = False) -> Column:
    """Stable submission key: the root id when filled, else ``'uuid:' + uuid``.

    The root id survives edits of a submission; the uuid does not, so it is
    only the fallback for older form versions that carried no root id.
    """
    own = clean(root, mode)
    u = strip(uuid) if strip_uuid else as_col(uuid)
    fallback = F.concat(F.lit("uuid:"), u)
    if blank_uuid_is_null:
        fallback = F.when(~is_blank(uuid, mode), fallback)
    return F.coalesce(own, fallback)


def household_root_key(mode: str = "empty", blank_uuid_is_null: bool = False) -> Column:
    return root_key("meta_root_uuid", "_uuid", mode, True, blank_uuid_is_null)


def repeat_root_key(mode: str = "empty") -> Column:
    """Root key of a repeat row, from the submission columns copied onto it."""
    return root_key("_submission_meta_root_uuid", "_submission_uuid", mode, strip_uuid=False)


def is_approved(status: str | Column = "_validation_status") -> Column:
    """Exact match with the approved review status; NULL counts as not approved."""
    return F.coalesce(as_col(status) == F.lit(APPROVED), F.lit(False))
