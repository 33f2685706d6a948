"""Clean-up rules for typed inbox request fields (part, WBS, plant, quantity).

Requests are typed or read off a screen, so they carry stray punctuation,
look-alike characters and broken WBS prefixes.  Two rule sets exist: the
per-kind rules (character deletion, then a part rule and a WBS rule) and the
full rules applied alike to every field.  All rules are built-in string
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerfline.functions.keys import col_of

# Characters deleted from every field by the per-kind rules:
# slash, bar, underscore, comma, dot, straight quote, U+FFFD and U+2018.
KIND_DELETED = "/|_,.'�‘"
# The full rules delete these as well: backslash, degree sign and "(".
FULL_DELETED = KIND_DELETED + "\\°("
# Whole plant values the full rules rename.
PLANT_RENAMES = (("HSO1", "HS01"), ("4501", "HS01"), ("HSO2", "HS02"), ("4502", "HS02"))


def delete_chars(c: Column | str, chars: str, keep: str = "") -> Column:
    """``c`` without any character of ``chars`` (except those in ``keep``)."""
    gone = "".join(ch for ch in chars if ch not in keep)
    return F.translate(col_of(c), gone, "")


def part_by_rule(c: Column | str) -> Column:
    """First 8 characters plus everything from the first ``-``; its last character when it has none."""
    p = col_of(c)
    dash = F.instr(p, "-")
    tail = F.when(dash > 0, p.substr(dash, F.length(p) + 1)).otherwise(F.substring(p, -1, 1))
    return F.concat(F.substring(p, 1, 8), tail)


def wbs_by_rule(c: Column | str) -> Column:
    """Backslashes dropped, then every ``s1`` and then every ``S1`` made ``S-1``."""
    w = F.translate(col_of(c), "\\", "")
    w = F.replace(w, F.lit("s1"), F.lit("S-1"))
    return F.replace(w, F.lit("S1"), F.lit("S-1"))


def clean_by_kind(part: Column | str, wbs: Column | str, qty: Column | str) -> tuple[Column, Column, Column]:
    """The per-kind rules: (part, wbs, qty) after deletion and the part and WBS rules.

    Quantities keep their dots; nothing is trimmed or re-cased.
    """
    return (
        part_by_rule(delete_chars(part, KIND_DELETED)),
        wbs_by_rule(delete_chars(wbs, KIND_DELETED)),
        delete_chars(qty, KIND_DELETED, keep="."),
    )


def clean_full(c: Column | str, is_qty: bool = False) -> Column:
    """The full rules for one field; every repair applies to every kind of field.

    Surrounding white space stripped, characters of ``FULL_DELETED`` removed
    (a quantity keeps its dots), upper-cased, ``$`` and ``§`` made ``S``, then
    ``S1`` made ``S-1`` and ``D1`` made ``D-1``; a whole value naming a plant
    by an old code is renamed.  Null stays null.
    """
    v = F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")
    v = F.upper(delete_chars(v, FULL_DELETED, keep="." if is_qty else ""))
    v = F.translate(v, "$§", "SS")
    v = F.replace(v, F.lit("S1"), F.lit("S-1"))
    v = F.replace(v, F.lit("D1"), F.lit("D-1"))
    out = None
    for old, new in PLANT_RENAMES:
        out = (out if out is not None else F).when(v == F.lit(old), F.lit(new))
    return out.otherwise(v)


def parsed_qty(c: Column | str) -> Column:
    """A cleaned quantity read as a number and truncated toward zero.

    Null when the text is not a plain decimal number, is negative or is too large.
    """
    plain = F.trim(col_of(c)).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    number = F.trim(col_of(c)).try_cast("decimal(38,10)")
    return F.when(plain & (number >= 0), number.try_cast("bigint"))
