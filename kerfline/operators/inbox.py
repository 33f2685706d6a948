"""Typed inbox requests: clean-up, part aliases and WBS assignment.

Each request names a part, a WBS (whose last two characters are the
shipment) and a quantity.  It is served from the open WBS balances of its
part and shipment: the first candidate (by candidate order) whose current
balance is at most the requested quantity takes it, and its balance drops by
that quantity.

Served one by one, that rule is a loop with shared state.  It has a closed
form.  A candidate that served a request is left with a balance of at most 0,
so it qualifies for every later request (quantities are never negative).
Hence the candidate serving request i is the smallest candidate number among
all candidates whose *starting* balance is at most q_j, minimised over i and
every earlier request j of the group.  Both minimums are ordered running
minimums, computed with the block-wise scan of :mod:`kerfline.operators.scan`,
so a hot part is split across tasks instead of looping in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.inbox_fields import clean_by_kind, clean_full, parsed_qty
from kerfline.operators.scan import Running, running


def clean_fields_by_kind(items: DataFrame) -> DataFrame:
    """(item_id, part, wbs, qty) with the per-kind rules; qty stays text, plant is left out."""
    part, wbs, qty = clean_by_kind("part", "wbs", "qty")
    return items.select("item_id", part.alias("part"), wbs.alias("wbs"), qty.alias("qty"))


def clean_fields_full(items: DataFrame) -> DataFrame:
    """(item_id, part, wbs, plant, qty) with the full rules applied to every field."""
    return items.select(
        "item_id",
        clean_full("part").alias("part"),
        clean_full("wbs").alias("wbs"),
        clean_full("plant").alias("plant"),
        clean_full("qty", is_qty=True).alias("qty"),
    )


def apply_part_aliases(requests: DataFrame, aliases: DataFrame | None, order: str = "alias_no") -> DataFrame:
    """Replace ``part`` by its registered alias, one hop.

    ``aliases`` has (part, alias, ``order``); when a part has several alias
    rows the last by ``order`` wins.  An alias is not itself looked up again.
    The alias table is reduced to one row per part before the join.
    """
    if aliases is None:
        return requests
    last = aliases.groupBy(F.col("part").alias("_from")).agg(F.max_by("alias", order).alias("_alias"))
    joined = requests.join(last, requests["part"] == last["_from"], "left")
    return joined.select(
        *[F.coalesce(F.col("_alias"), requests["part"]).alias("part") if c == "part" else requests[c] for c in requests.columns]
    )


def parse_requests(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned requests into accepted (whole-number qty) and rejected (unreadable or negative)."""
    with_qty = cleaned.withColumn("_q", parsed_qty("qty"))
    accepted = with_qty.filter(F.col("_q").isNotNull()).select("item_id", "part", "wbs", F.col("_q").alias("qty"))
    rejected = with_qty.filter(F.col("_q").isNull()).drop("_q")
    return accepted, rejected


def assign_wbs(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Give each request the WBS of the candidate that serves it, or null.

    ``requests``: (item_id, part, wbs, qty >= 0), served in item_id order.
    ``candidates``: (row_no, part, qty, wbs, shipment), tried in row_no order.
    Output: (item_id, part, wbs, qty) with wbs the serving candidate's WBS.
    """
    served = serving_candidates(requests, candidates)
    chosen = served.join(candidates.select("row_no", F.col("wbs").alias("_wbs")), "row_no", "left")
    return requests.select("item_id", "part", "qty").join(chosen.select("item_id", "_wbs"), "item_id", "inner").select(
        "item_id", "part", F.col("_wbs").alias("wbs"), F.col("qty").cast("bigint").alias("qty")
    )


def serving_candidates(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """(item_id, row_no): the candidate that serves each request of :func:`assign_wbs`, or null."""
    group = ["_part", "_ship"]
    req = requests.select(
        "item_id", F.col("part").alias("_part"), F.expr("right(wbs, 2)").alias("_ship"), F.col("qty").alias("_q")
    )
    cand = candidates.select("row_no", F.col("part").alias("_part"), F.col("shipment").alias("_ship"), F.col("qty").alias("_b"))

    # 1. For every request, the first candidate whose starting balance is at
    #    most its quantity: merge both sides by value and keep a running
    #    minimum of candidate numbers (candidates sort before requests on ties).
    events = cand.select(
        *group, F.col("_b").cast("bigint").alias("_v"), F.lit(0).alias("_kind"), F.col("row_no").alias("_id"), F.col("row_no").alias("_cand")
    ).unionByName(
        req.select(*group, F.col("_q").alias("_v"), F.lit(1).alias("_kind"), F.col("item_id").alias("_id"), F.lit(None).cast("bigint").alias("_cand"))
    )
    first_fit = (
        running(events, group, [F.col("_v"), F.col("_kind"), F.col("_id")], [Running("_fit", "min", "_cand")])
        .filter(F.col("_kind") == 1)
        .select(*group, F.col("_id").alias("item_id"), "_fit")
    )
    # 2. A candidate once used serves every later request: running minimum in request order.
    return running(first_fit, group, [F.col("item_id")], [Running("row_no", "min", "_fit")]).select("item_id", "row_no")


def resolve_requests(
    items: DataFrame, candidates: DataFrame, aliases: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Clean, alias and serve inbox items: (resolved, rejected).

    ``resolved`` has (item_id, part, wbs, qty) with wbs null for a request no
    candidate can serve; ``rejected`` has the cleaned items whose quantity is
    unreadable or negative.
    """
    accepted, rejected = parse_requests(clean_fields_by_kind(items))
    accepted = apply_part_aliases(accepted, aliases)
    return assign_wbs(accepted, candidates), rejected
