"""Ordered running aggregates that stay parallel when one key is hot.

Allocation rules ("fill demand rows in order from lots in order") are running
sums over an ordered group.  A plain ``Window.partitionBy(part)`` sends every
row of a part to one task, and one part may hold a third of all rows.  Here a
large group is cut into contiguous blocks at split points taken from a bounded
sample of the keys.  The split points become constants of the plan, so the
block of a row follows from the row alone, on a retry too.  Each block computes
its local running value in one exchange on (group, block).  What the earlier
blocks of a cut group add up to comes from a few block totals, no more than
twice the number of blocks, which are broadcast.  Groups that are not cut need
no totals.

The input is written once to the shared checkpoint folder and read from there
by the sample, the totals and the running values.  Pass narrow rows (keys,
order and values) and join texts back afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerfline.session import scratch_folder
from kerfline.sources.sinks import saved

BLOCK = "_blk"
SAMPLES_PER_BLOCK = 64


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``out`` = ``kind`` of ``value`` over preceding rows."""

    out: str
    kind: str  # "sum", "min" or "max"
    value: Column | str

    def expr(self, value: Column | None = None) -> Column:
        v = value if value is not None else F.col(self.value) if isinstance(self.value, str) else self.value
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](v)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def _split_points(keys: DataFrame, blocks: int) -> DataFrame | None:
    """The split points inside large groups: (_group, _cuts), or ``None`` if no group is large.

    ``keys`` has the structs _group and _key.  The sample is the rows of smallest hash,
    ``SAMPLES_PER_BLOCK`` a block, whatever the size of the table.  A group that fewer than
    two split points fall into is at most about two blocks long and stays whole.  _cuts
    holds a group's split points in order, in lists of equal length.
    """
    sample = keys.orderBy(F.xxhash64("_group", "_key")).limit(blocks * SAMPLES_PER_BLOCK)
    rows = sample.sortWithinPartitions("_group", "_key").collect()
    step = max(1, math.ceil(len(rows) / blocks))
    width = math.ceil(math.sqrt(blocks))
    large = []
    for group, found in groupby(rows[step::step], key=lambda row: row["_group"]):
        cuts = [row["_key"] for row in found]
        if len(cuts) > 1:
            large.append((group, [cuts[i : i + width] for i in range(0, len(cuts), width)]))
    if not large:
        return None
    schema = T.StructType(
        [T.StructField("_group", keys.schema["_group"].dataType), T.StructField("_cuts", T.ArrayType(T.ArrayType(keys.schema["_key"].dataType)))]
    )
    return keys.sparkSession.createDataFrame(large, schema, verifySchema=False)


def _with_block(keyed: DataFrame, cuts: DataFrame, how: str, blocks: int) -> DataFrame:
    """Add the number of the group's split points at or before each row; 0 in a group without any.

    Looks for the list first, then within it, so a row meets about twice the square root of all split points.
    """
    upto = lambda points: F.size(F.filter(points, lambda point: point <= F.col("_key")))
    lists = F.size(F.filter("_cuts", lambda points: F.get(points, F.lit(0)) <= F.col("_key")))
    width = math.ceil(math.sqrt(blocks))
    return (
        keyed.join(F.broadcast(cuts), "_group", how)
        .withColumn("_lists", lists)
        .withColumn(BLOCK, F.when(F.col("_lists") > 0, (F.col("_lists") - 1) * width + upto(F.get("_cuts", F.col("_lists") - 1))).otherwise(0))
    )


def _carried(totals: DataFrame, aggs: Sequence[Running], values: Sequence[str]) -> DataFrame:
    """What the earlier blocks of its group add up to, per block; there are at most twice as many totals as blocks."""
    merge = {"sum": lambda a, b: a + b, "min": min, "max": max}
    found, group, sums = [], None, []
    for row in sorted(totals.collect(), key=lambda row: (repr(row["_group"]), row[BLOCK])):
        if row["_group"] != group:
            group, sums = row["_group"], [None] * len(values)
        found.append((group, row[BLOCK], *sums))
        new = [row[v] for v in values]
        sums = [y if x is None else x if y is None else merge[a.kind](x, y) for a, x, y in zip(aggs, sums, new)]
    types = [T.StructField(name if name in ("_group", BLOCK) else f"_c{name}", totals.schema[name].dataType) for name in totals.columns]
    return totals.sparkSession.createDataFrame(found, T.StructType(types), verifySchema=False)


def running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    aggs: Sequence[Running],
    inclusive: bool = True,
    blocks: int | None = None,
) -> DataFrame:
    """Add running aggregates over ``order`` within each ``by`` group; without ``by``, over the whole table.

    ``inclusive`` includes the current row; otherwise only rows before it count
    (a sum over no rows is 0, a min or max over no rows is null).  ``order``
    must be a total order within a group (end it with a unique column).  It is
    ascending with nulls first; negate a number to count down.
    """
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = [f"_v_{a.out}" for a in aggs]
    inputs = [a.value if isinstance(a.value, str) else f"_in_{a.out}" for a in aggs]
    # The group is stored too: joins on a constant would compare every pair of rows.
    group = F.struct(*[F.col(b).alias(f"g{i}") for i, b in enumerate(by)] or [F.lit(0).alias("g0")])
    rows = saved(
        df.select("*", group.alias("_group"), *[a.value.alias(i) for a, i in zip(aggs, inputs) if not isinstance(a.value, str)]),
        scratch_folder(spark, "ordered-rows"),
    )
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    keyed = rows.select("*", key.alias("_key"))
    end = Window.currentRow if inclusive else -1
    cuts = _split_points(keyed.select("_group", "_key"), n)
    placed = _with_block(keyed, cuts, "left", n) if cuts else keyed.withColumn(BLOCK, F.lit(0))
    within = Window.partitionBy("_group", BLOCK).orderBy("_key").rowsBetween(Window.unboundedPreceding, end)
    local = placed.select(*df.columns, "_group", BLOCK, *[a.expr(F.col(i)).over(within).alias(v) for a, i, v in zip(aggs, inputs, values)])
    if not cuts:
        return local.select(*df.columns, *[_combine(a.kind, F.lit(None), F.col(v)).alias(a.out) for a, v in zip(aggs, values)])

    totals = _with_block(keyed.select("_group", "_key", *dict.fromkeys(inputs)), cuts, "inner", n).groupBy("_group", BLOCK).agg(
        *[a.expr(F.col(i)).alias(v) for a, i, v in zip(aggs, inputs, values)]
    )
    carry = _carried(totals, aggs, values)
    return local.join(F.broadcast(carry), ["_group", BLOCK], "left").select(
        *df.columns, *[_combine(a.kind, F.col(f"_c{v}"), F.col(v)).alias(a.out) for a, v in zip(aggs, values)]
    )


def pair_overlaps(
    demand: DataFrame,
    supply: DataFrame,
    by: Sequence[str],
    demand_order: Sequence[Column],
    supply_order: Sequence[Column],
    demand_qty: str = "qty",
    supply_qty: str = "qty",
) -> DataFrame:
    """Fill ordered demand rows from ordered supply rows, group by group.

    Both sides must have positive quantities.  Demand row i covers the interval
    (lo, hi] of the running demand total and supply row j that of the running
    supply total; each overlapping (i, j) pair gets the length of the overlap.
    That is exactly the greedy rule "each demand takes what it still needs from
    the current lot, a lot's remainder serves the next demand", and unmet
    demand or unused supply simply has no partner.

    Output columns are ``d_*`` for demand columns, ``s_*`` for supply columns and
    ``qty``.
    """
    ends = interval_ends(demand, supply, by, demand_order, supply_order, demand_qty, supply_qty)
    keep = [F.col(f"d.{c}").alias(f"d_{c}") for c in demand.columns] + [F.col(f"s.{c}").alias(f"s_{c}") for c in supply.columns]
    return ends.filter(F.col("qty") > 0).select(*keep, "qty")


def interval_ends(
    demand: DataFrame,
    supply: DataFrame,
    by: Sequence[str],
    demand_order: Sequence[Column],
    supply_order: Sequence[Column],
    demand_qty: str = "qty",
    supply_qty: str = "qty",
    demand_keep: Sequence[str] | None = None,
    supply_keep: Sequence[str] | None = None,
) -> DataFrame:
    """The ends of all intervals of :func:`pair_overlaps`, with the demand and the supply row that meet there.

    The pairs are found without comparing every demand with every lot: the
    interval ends of both sides are merged into one ordered stream.  At each end,
    the demand row and the supply row that end there or next are the ones whose
    overlap ends there.  They travel with the stream, so no join looks them up.

    Output: ``d`` and ``s``, structs with the interval (_lo, _hi] of the demand and
    the supply row and their columns, or those in ``demand_keep`` and
    ``supply_keep`` (null after the last row of a group); ``qty``, the length of
    their overlap (0 or null if there is none); and ``ends_demand``, true once per
    demand row.
    """

    def side(number: int, name: str, rows: DataFrame, order: Sequence[Column], qty: str, keep: Sequence[str] | None) -> DataFrame:
        upto = running(rows, by, order, [Running("_hi", "sum", qty)])
        row = F.struct("_hi", (F.col("_hi") - F.col(qty)).alias("_lo"), *(rows.columns if keep is None else keep))
        return upto.select(*by, F.col("_hi").alias("_e"), F.lit(number).alias("_side"), row.alias(name))

    d = side(0, "_d", demand, demand_order, demand_qty, demand_keep)
    s = side(1, "_s", supply, supply_order, supply_qty, supply_keep)
    if d.schema["_e"].dataType == T.LongType() and s.schema["_e"].dataType == T.DecimalType(38, 0):
        # No demand ends beyond the largest long, and longs sort and store much faster.
        s = s.withColumn("_e", F.least("_e", F.lit(2**63 - 1)).cast("long"))
    ends = d.unionByName(s, allowMissingColumns=True)
    # Backwards, the least row so far is the next one to end.
    met = running(ends, by, [-F.col("_e"), -F.col("_side")], [Running("d", "min", "_d"), Running("s", "min", "_s")])
    amount = F.least("d._hi", "s._hi") - F.greatest("d._lo", "s._lo")
    both = F.col("d").isNotNull() & F.col("s").isNotNull()
    return met.select("d", "s", F.when(both, amount).alias("qty"), (F.col("_side") == 0).alias("ends_demand"))
