"""Column expressions for part names, order numbers and quantities.

A part is ``<job>-<mark>`` where the job is seven digits and a letter.  The
plate-cutting archive stores a part under its *nest name* (first ``-`` made
``_``) or, for older rows, under its *short name* (last four characters of the
job, ``-``, the mark).  Everything here is a built-in Spark expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order numbers: ten leading digits is a confirmed (posted) order, seven an
# open one.  Only the start is tested, so 11 digits count as confirmed and
# 8 or 9 digits as open.
CONFIRMED_ORDER_PATTERN = "^[0-9]{10}"
OPEN_ORDER_PATTERN = "^[0-9]{7}"

CONFIRMED = "confirmed"
OPEN = "open"
UNMATCHED = "unmatched"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_form(part: Column | str) -> Column:
    """Canonical part key: surrounding spaces removed, upper-cased."""
    return F.upper(F.trim(col_of(part)))


def nest_name(part: Column | str) -> Column:
    """The part with its first ``-`` replaced by ``_``."""
    return F.regexp_replace(col_of(part), "^([^-]*)-", "$1_")


def job_of(part: Column | str) -> Column:
    """First eight characters of a part: the job."""
    return F.substring(col_of(part), 1, 8)


def short_name(part: Column | str) -> Column:
    """Last four characters of the text before the first ``-``, ``-``, the rest.

    Null when the part has no ``-``.
    """
    p = col_of(part)
    dash = F.instr(p, "-")
    head = F.substring_index(p, "-", 1)
    return F.when(
        dash > 0,
        F.concat(F.substring(head, -4, 4), F.lit("-"), p.substr(dash + 1, F.length(p))),
    )


def wbs_prefix(part: Column | str) -> Column:
    """Project prefix of a part's WBS elements: ``D-`` + first seven characters + ``-``."""
    return F.concat(F.lit("D-"), F.substring(col_of(part), 1, 7), F.lit("-"))


def is_confirmed_order(order_no: Column | str) -> Column:
    """True when the order number starts with ten digits; false for null."""
    return F.coalesce(col_of(order_no).rlike(CONFIRMED_ORDER_PATTERN), F.lit(False))


def is_open_order(order_no: Column | str) -> Column:
    """True when the order number starts with seven digits but not ten."""
    o = col_of(order_no)
    return F.coalesce(o.rlike(OPEN_ORDER_PATTERN) & ~o.rlike(CONFIRMED_ORDER_PATTERN), F.lit(False))


def order_class(order_no: Column | str) -> Column:
    """``confirmed``, ``open`` or ``unmatched`` (null order numbers included)."""
    o = col_of(order_no)
    return (
        F.when(o.rlike(CONFIRMED_ORDER_PATTERN), F.lit(CONFIRMED))
        .when(o.rlike(OPEN_ORDER_PATTERN), F.lit(OPEN))
        .otherwise(F.lit(UNMATCHED))
    )


def truncated_qty(qty: Column | str) -> Column:
    """A quantity truncated toward zero as a whole number (null stays null)."""
    return col_of(qty).cast("bigint")


def qty_or_zero(qty: Column | str) -> Column:
    """Truncated quantity with null read as 0."""
    return F.coalesce(truncated_qty(qty), F.lit(0).cast("bigint"))
