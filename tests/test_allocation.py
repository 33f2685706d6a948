"""Ordered allocation operators against sequential models, at several block counts.

The operators cut each group into range-partitioned blocks; the results must
not depend on how many blocks there are, and must equal the plain one-row-at-
a-time rules: running totals, first-come-first-served spreading, consuming a
budget in order, and filling demand from supply with remainders carried on.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from kerfline.operators.allocation import allocate_fifo, consume_in_order, fill_from_supply
from kerfline.operators.scan import Running, running

# One hot group ("HOT") holds most rows; a null group key is its own group.
GROUPS = st.sampled_from(["HOT", "HOT", "HOT", "A", "B", None])
ROWS = st.lists(st.tuples(GROUPS, st.integers(min_value=1, max_value=9)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _with_blocks(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def _frame(spark, rows, start=0):
    data = [(start + i, g, q) for i, (g, q) in enumerate(rows)]
    return data, spark.createDataFrame(data, "row_no bigint, grp string, qty bigint")


@SETTINGS
@given(rows=ROWS)
def test_running_sum_and_min(spark, rows):
    data, df = _frame(spark, rows)
    want = {}
    acc_sum, acc_min = defaultdict(int), {}
    for row_no, g, q in data:
        acc_sum[g] += q
        acc_min[g] = min(acc_min.get(g, q), q)
        want[row_no] = (acc_sum[g], acc_min[g])
    for blocks in (1, 3, 7):
        out = _with_blocks(
            spark,
            blocks,
            lambda: running(
                df, ["grp"], [F.col("row_no")], [Running("s", "sum", "qty"), Running("m", "min", "qty")]
            ).collect(),
        )
        assert {r.row_no: (r.s, r.m) for r in out} == want, blocks


@SETTINGS
@given(rows=ROWS, needs=st.dictionaries(st.sampled_from(["HOT", "A", "B"]), st.integers(0, 60)))
def test_allocate_fifo(spark, rows, needs):
    data, df = _frame(spark, rows)
    need = spark.createDataFrame(list(needs.items()), "grp string, need bigint")
    want = {}
    left = dict(needs)
    for row_no, g, q in data:
        if g in left and left[g] > 0:
            take = min(q, left[g])
            left[g] -= take
            want[row_no] = take
    for blocks in (1, 4):
        out = _with_blocks(spark, blocks, lambda: allocate_fifo(df, need, "grp", [F.col("row_no")]).collect())
        assert {r.row_no: r.qty for r in out} == want, blocks


@SETTINGS
@given(rows=ROWS, budgets=st.dictionaries(st.sampled_from(["HOT", "A"]), st.integers(0, 40)))
def test_consume_in_order(spark, rows, budgets):
    data, df = _frame(spark, rows)
    budget = spark.createDataFrame(list(budgets.items()), "grp string, budget bigint")
    want = {}
    left = defaultdict(int, budgets)
    for row_no, g, q in data:
        used = min(q, left[g]) if g is not None else 0
        if g is not None:
            left[g] -= used
        if q - used > 0:
            want[row_no] = q - used
    for blocks in (1, 5):
        out = _with_blocks(spark, blocks, lambda: consume_in_order(df, budget, ["grp"], [F.col("row_no")]).collect())
        assert {r.row_no: r.residual for r in out} == want, blocks


def _fill_model(demand, supply):
    """Greedy fill per group: demand in row order, supply newest first, remainders carried."""
    pairs = {}
    by_group = defaultdict(list)
    for row_no, g, q in supply:
        by_group[g].append([row_no, q])
    for g in by_group:
        by_group[g].sort(key=lambda x: -x[0])
    for row_no, g, q in demand:
        lots = by_group.get(g, [])
        while q > 0 and lots:
            lot = lots[0]
            take = min(q, lot[1])
            pairs[(row_no, lot[0])] = take
            q -= take
            lot[1] -= take
            if lot[1] == 0:
                lots.pop(0)
    return pairs


@SETTINGS
@given(demand_rows=ROWS, supply_rows=ROWS)
def test_fill_from_supply(spark, demand_rows, supply_rows):
    demand, ddf = _frame(spark, demand_rows)
    supply, sdf = _frame(spark, supply_rows, start=1000)
    want = _fill_model(demand, supply)
    for blocks in (1, 3, 6):
        out = _with_blocks(
            spark,
            blocks,
            lambda: fill_from_supply(ddf, sdf, "grp", [F.col("row_no")], [-F.col("row_no")]).collect(),
        )
        got = {(r.d_row_no, r.s_row_no): r.qty for r in out}
        assert got == want, blocks
        # No lot is overdrawn and no demand is overfilled.
        for row_no, _g, q in supply:
            assert sum(v for (_d, s), v in got.items() if s == row_no) <= q
        for row_no, _g, q in demand:
            assert sum(v for (d, _s), v in got.items() if d == row_no) <= q


@SETTINGS
@given(rows=ROWS)
def test_running_over_whole_table(spark, rows):
    data, df = _frame(spark, rows)
    want, total, low = {}, 0, None
    for row_no, _g, q in data:
        want[row_no] = (total, low)
        total += q
        low = q if low is None else min(low, q)
    for blocks in (1, 3, 7):
        out = _with_blocks(
            spark,
            blocks,
            lambda: running(
                df, [], [F.col("row_no")], [Running("s", "sum", "qty"), Running("m", "min", "qty")], inclusive=False
            ).collect(),
        )
        assert {r.row_no: (r.s, r.m) for r in out} == want, blocks
