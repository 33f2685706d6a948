"""Ordered allocation rules expressed as running sums.

Each rule of the form "take from the next row until the need is met" becomes
a running total (see :mod:`kerfline.operators.scan`) plus a comparison, so no
row-by-row loop and no per-group gathering is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.operators.scan import Running, pair_overlaps, running


def allocate_fifo(rows: DataFrame, need: DataFrame, by: str, order: Sequence[Column], qty: str = "qty") -> DataFrame:
    """Spread each group's ``need`` over its rows in ``order``, first come first served.

    ``rows`` must have positive ``qty``; ``need`` has (by, need).  Each row
    takes min(qty, need - taken before it); rows after the need is met take
    nothing and are dropped, and need beyond all rows is dropped.  The taken
    amount replaces ``qty``.  Groups without a need leave before the rows are ordered.
    """
    joined = running(rows.join(need.select(by, "need"), by), [by], order, [Running("_hi", "sum", qty)])
    lo = F.col("_hi") - F.col(qty)
    taken = F.least(F.col(qty), F.col("need") - lo)
    return joined.filter(lo < F.col("need")).withColumn(qty, taken.cast("bigint")).drop("_hi", "need")


def consume_in_order(
    lines: DataFrame, budget: DataFrame, by: Sequence[str], order: Sequence[Column], qty: str = "qty"
) -> DataFrame:
    """What is left of each line after the group's ``budget`` is used up in order.

    ``budget`` has (by..., budget); a missing group has budget 0.  Output:
    ``lines`` with ``residual`` = min(qty, running qty - budget), kept where
    positive.
    """
    ranked = running(lines, list(by), order, [Running("_hi", "sum", qty)])
    cond = [ranked[c].eqNullSafe(budget[c]) for c in by]
    joined = ranked.join(budget, cond, "left").select(ranked["*"], F.coalesce(budget["budget"], F.lit(0)).alias("_budget"))
    residual = F.greatest(F.least(F.col(qty), F.col("_hi") - F.col("_budget")), F.lit(0))
    return (
        joined.withColumn("residual", residual.cast("bigint"))
        .filter(F.col("residual") > 0)
        .drop("_hi", "_budget")
    )


def fill_from_supply(
    demand: DataFrame,
    supply: DataFrame,
    by: str,
    demand_order: Sequence[Column],
    supply_order: Sequence[Column],
    demand_qty: str = "qty",
    supply_qty: str = "qty",
) -> DataFrame:
    """Pairs of (demand row, supply row) and the amount moved between them.

    Demand rows are filled in ``demand_order`` from supply rows taken in
    ``supply_order``; a supply row's remainder serves the next demand row.
    Both sides need positive quantities.  Output columns: ``d_<col>`` and
    ``s_<col>`` for the input columns, and ``qty``.
    """
    return pair_overlaps(demand, supply, [by], demand_order, supply_order, demand_qty, supply_qty)
