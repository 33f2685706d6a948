"""Burned (cut) quantities from the plate-cutting archive.

The archive is the largest table and one nest name may hold a large share of
it.  Every job here filters the archive first (the filters reach the Parquet
scan), drops repeated deliveries of an archive row, and sums per nest name
before any join, so a hot name becomes one row before it meets the parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.cutoff import cutoff_literal
from kerfline.functions.keys import key_form, nest_name
from kerfline.sources.tables import BURNED

# Work orders whose burns do not count toward a part: extra plates cut for
# stock, and remakes of scrapped plates.
NOT_PRODUCTION = ("REMAKES", "EXTRAS")
# The catch-up job only leaves out extras; remakes count there.
EXTRAS_ONLY = ("EXTRAS",)


def counted_burns(
    burn_archive: DataFrame,
    excluded_wo: tuple[str, ...] = NOT_PRODUCTION,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Burned archive rows, one per ``arc_id``: (arc_id, part_name, qty, arc_ts).

    ``excluded_wo`` lists work orders whose rows do not count (a null work
    order always counts); ``cutoff`` keeps rows strictly before it.
    """
    cond = F.col("trans_type") == F.lit(BURNED)
    if excluded_wo:
        cond = cond & (F.col("wo").isNull() | ~F.col("wo").isin(*excluded_wo))
    if cutoff is not None:
        cond = cond & (F.col("arc_ts") < cutoff_literal(cutoff))
    rows = burn_archive.select("arc_id", "part_name", "wo", "qty", "trans_type", "arc_ts").filter(cond)
    # Rows with the same arc_id are copies, so a distinct that keeps arc_id
    # collapses them like a per-arc_id pick, but as a hash aggregate with no sort.
    return rows.select("arc_id", key_form("part_name").alias("part_name"), "qty", "arc_ts").distinct()


def burned_by_name(
    burn_archive: DataFrame,
    excluded_wo: tuple[str, ...] = NOT_PRODUCTION,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Total burned quantity per key-form nest name: (part_name, qty)."""
    return (
        counted_burns(burn_archive, excluded_wo, cutoff)
        .groupBy("part_name")
        .agg(F.sum("qty").alias("qty"))
    )


def burned_qty(parts: DataFrame, burn_archive: DataFrame, excluded_wo: tuple[str, ...] = NOT_PRODUCTION) -> DataFrame:
    """Burned quantity per part matched by exact nest name; 0 when nothing matches.

    ``parts`` has one row per key-form ``part``.  Output: (part, burned).
    """
    return qty_by_nest(parts, burned_by_name(burn_archive, excluded_wo))


def qty_by_nest(parts: DataFrame, by_name: DataFrame) -> DataFrame:
    """The same from totals per nest name, (part_name, qty), wherever they come from."""
    keyed = parts.select("part", nest_name("part").alias("_nest"))
    joined = keyed.join(by_name, keyed["_nest"] == by_name["part_name"], "left")
    return joined.select("part", F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("burned"))


# ----------------------------------------------------------------- fuzzy match

_WILDCARDS = "[_%]"


def fuzzy_pattern(part) -> F.Column:
    """LIKE pattern of a part: ``%`` + the part without its first four characters,
    its first ``-`` made ``%``.  It matches full nest names, short names and the
    variants the cutting software writes.  A backslash stands for itself."""
    rest = F.replace(F.substring(part, 5, 1 << 20), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), F.regexp_replace(rest, "^([^-]*)-", "$1%"))


def _pattern_keys(parts: DataFrame) -> DataFrame:
    """Split each part's pattern into an equi-join key and its residual.

    The pattern is ``%A%B`` (or ``%B`` when the part has no ``-`` after its
    fourth character).  A matching name contains ``A`` somewhere and, after it,
    at least ``b_min`` characters whose last ``t`` characters are ``T``, the
    literal tail of ``B`` after its last wildcard.  (A, T) is the join key; the
    LIKE itself is applied afterwards, so wildcards in a part stay exact.
    """
    rest = F.substring("part", 5, 1 << 20)
    has_dash = F.instr(rest, "-") > 0
    a_raw = F.when(has_dash, F.substring_index(rest, "-", 1)).otherwise(F.lit(""))
    b = F.when(has_dash, rest.substr(F.instr(rest, "-") + 1, F.lit(1 << 20))).otherwise(rest)
    return (
        parts.select("part", a_raw.alias("_a_raw"), b.alias("_b"))
        .select(
            "part",
            F.when(F.col("_a_raw").rlike(_WILDCARDS), F.lit("")).otherwise(F.col("_a_raw")).alias("key_a"),
            (F.length("_b") - F.length(F.regexp_replace("_b", "%", ""))).alias("_pcts"),
            F.regexp_extract("_b", "([^_%]*)$", 1).alias("key_t"),
            "_b",
        )
        .select(
            "part",
            "key_a",
            "key_t",
            F.length("key_a").alias("len_a"),
            (F.length("_b") - F.col("_pcts")).alias("b_min"),
            F.length("key_t").alias("len_t"),
            fuzzy_pattern(F.col("part")).alias("pattern"),
        )
    )


def burned_qty_fuzzy(
    parts: DataFrame,
    burn_archive: DataFrame,
    cutoff: dt.datetime | None,
    excluded_wo: tuple[str, ...] = EXTRAS_ONLY,
) -> DataFrame:
    """Burned quantity per part by the LIKE rule of :func:`fuzzy_pattern`: (part, burned), 0 when nothing matches."""
    return qty_by_pattern(parts, burned_by_name(burn_archive, excluded_wo, cutoff))


def qty_by_pattern(parts: DataFrame, by_name: DataFrame) -> DataFrame:
    """The same from totals per nest name, (part_name, qty), wherever they come from.

    A LIKE with a leading wildcard has no equality to join on, and Spark would
    compare every part with every name.  Instead each distinct archive name
    (after summing its burns) proposes the keys a pattern could match it by:
    every substring that could be ``A`` and its suffix that could be ``T``, for
    the few (len A, min len B, len T) shapes the parts actually have.  Names are
    short, so a name proposes a bounded number of keys; the equi-join on the
    key finds the candidates and the LIKE confirms them.  A burn may count for
    several parts.  Output: (part, burned), 0 when nothing matches.
    """
    keyed = _pattern_keys(parts)
    # The distinct shapes are bounded by the longest part name (a few dozen
    # small integers); they become literals of the name-side expansion.
    shapes = [tuple(r) for r in keyed.select("len_a", "b_min", "len_t").distinct().collect()]
    if not shapes:
        return parts.select("part", F.lit(0).cast("bigint").alias("burned"))

    shape_arr = F.array(
        *[
            F.struct(F.lit(a).alias("len_a"), F.lit(bm).alias("b_min"), F.lit(t).alias("len_t"))
            for a, bm, t in shapes
        ]
    )
    name_len = F.length("part_name")
    proposals = (
        by_name.select("part_name", "qty", F.explode(shape_arr).alias("shape"))
        .select("part_name", "qty", "shape.len_a", "shape.b_min", "shape.len_t")
        # Positions (1-based) where A may start: A must end before the last b_min characters.
        .withColumn("_last", name_len - F.col("b_min") - F.col("len_a") + 1)
        .filter(F.col("_last") >= 1)
        .withColumn(
            "_pos",
            F.explode(
                F.when(F.col("len_a") == 0, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.col("_last")))
            ),
        )
        .select(
            "part_name",
            "qty",
            "len_a",
            "b_min",
            "len_t",
            F.when(F.col("len_a") == 0, F.lit("")).otherwise(F.expr("substring(part_name, _pos, len_a)")).alias("key_a"),
            F.when(F.col("len_t") == 0, F.lit("")).otherwise(F.expr("right(part_name, len_t)")).alias("key_t"),
        )
    )
    keys = ["len_a", "b_min", "len_t", "key_a", "key_t"]
    matched = (
        keyed.join(proposals, keys, "inner")
        .filter(F.expr("part_name LIKE pattern"))
        .dropDuplicates(["part", "part_name"])
        .groupBy("part")
        .agg(F.sum("qty").alias("burned"))
    )
    return parts.select("part").join(matched, "part", "left").select(
        "part", F.coalesce(F.col("burned"), F.lit(0)).cast("bigint").alias("burned")
    )


# ---------------------------------------------------------------- burn times


def burn_times(parts: DataFrame, burn_archive: DataFrame) -> DataFrame:
    """One row per burned archive row under each part's nest name: (part, arc_ts).

    Every burn counts, whatever its work order.  A part without burns gets one
    row with a null ``arc_ts``.  The rows stay flat, so a hot part spreads
    over many tasks; the archive side is the streamed side of an inner join
    (Spark may split its skewed partitions), and the parts without burns are
    found against the distinct burned names.
    """
    keyed = parts.select("part", nest_name("part").alias("_nest"))
    burned = counted_burns(burn_archive, excluded_wo=())
    matched = burned.join(keyed, burned["part_name"] == keyed["_nest"], "inner").select("part", "arc_ts")
    names = burned.select(F.col("part_name").alias("_nest")).distinct()
    unburned = keyed.join(names, "_nest", "left_anti").select("part", F.lit(None).cast("timestamp_ntz").alias("arc_ts"))
    return matched.unionByName(unburned)


def burn_days(parts: DataFrame, burn_archive: DataFrame) -> DataFrame:
    """Pieces burned per part and calendar day, whatever the work order: (part, burn_date, pieces).

    A part without burns gets one row with a null day and 0 pieces.  Burns are summed per
    name and day before they meet the parts, so a hot part is a row a day.
    """
    days = counted_burns(burn_archive, excluded_wo=()).groupBy("part_name", F.to_date("arc_ts").alias("burn_date")).agg(F.sum("qty").alias("pieces"))
    return parts.select("part").join(days, nest_name("part") == F.col("part_name"), "left").select(
        "part", "burn_date", F.coalesce("pieces", F.lit(0).cast("bigint")).alias("pieces")
    )


def burn_time_lists(times: DataFrame) -> DataFrame:
    """(part, burn_times): the ascending burn times of each part, empty when it has none.

    This gathers all burns of a part into one row; use it only where a list
    per part is the required shape, and prefer the flat rows otherwise.
    """
    return times.groupBy("part").agg(
        F.sort_array(F.collect_list("arc_ts")).cast("array<timestamp_ntz>").alias("burn_times")
    )
