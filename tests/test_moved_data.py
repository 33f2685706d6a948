"""How much data the jobs move between tasks, on made-up rows in which a few parts are very frequent."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from kerfline.operators.allocation import fill_from_supply
from kerfline.plans import confirmations, followup, programs
from kerfline.sources import tables

from .conftest import shuffled_bytes


@pytest.fixture
def large_tables(spark):
    """Joins as between tables too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_program_parts_do_not_move_every_pair(spark):
    # Made up: 600 orders of two parts, alternating, then one of a third, and 100 programs with the first part; some have others too.
    order = F.when(F.col("id") == 600, "1000001A-X3").when(F.col("id") % 2 == 0, "1000001A-X1").otherwise("1000001A-X2")
    orders = spark.range(601).select(F.col("id").alias("row_no"), order.alias("part"), F.lit(False).alias("is_confirmed"))
    placed = [("1000001A_X1", str(i)) for i in range(100)] + [("1000001a_x2 ", "0"), ("1000001A_X2", "1"), ("1000001A_X2", "1"), ("1000001A_X3", "1"), ("1000001A_X1", None)]
    found = programs.open_program_parts(orders, spark.createDataFrame(placed, "part_name string, program string"))
    got = {r.program: r.parts for r in found.collect()}
    assert got["0"] == ["1000001A-X1", "1000001A-X2"] * 300
    assert got["1"] == ["1000001A-X1", "1000001A-X2", "1000001A-X2"] * 300 + ["1000001A-X3"]
    assert all(got[program] == ["1000001A-X1"] * 300 for program in [None, *map(str, range(2, 100))])
    assert shuffled_bytes(found) < 300_000


def _history(spark):
    """Made up: 4,000 sent lines of two parts, in one file."""
    part = F.concat(F.lit("1000001A-X"), F.col("id") % 2)
    line = F.concat(part, F.lit("\t0010\tD-1\tEA\t2\tPROD\tPL1\tD-1\t3.0\tM2\tG7\tHS01\t"), F.lpad(F.col("id").cast("string"), 100, "x"))
    return spark.range(4000).select(
        F.lit("processed").alias("dir"), F.lit("Production_20260101000000.ready").alias("file_name"), F.col("id").cast("int").alias("line_no"), line.alias("line")
    )


def test_rebuild_reads_templates_once(spark, large_tables):
    demand = spark.sql("SELECT 1L AS row_no, 'O1' AS order_no, '1000001A-X1' AS part, 4D AS qty, 'D-1' AS wbs, 'HS01' AS plant, 'S' AS status")
    none = spark.sql("SELECT '' AS part_name, '' AS program, '' AS machine").limit(0)
    burns = spark.createDataFrame([], "arc_id long, part_name string, wo string, qty long, trans_type string, arc_ts timestamp_ntz")
    lines, missing = confirmations.rebuild_confirmations(tables.demand_rows(demand), none, none, _history(spark), burns)
    assert [(r.part, r.qty, str(r.area)) for r in lines.collect()] == [("1000001A-X1", 4, "6.000")]
    assert missing.count() == 0
    assert shuffled_bytes(lines) + shuffled_bytes(missing) < 100_000


def test_supply_is_found_without_shuffled_joins(spark, large_tables):
    rows = lambda values: spark.createDataFrame(values, "part string, id int, qty long")
    pairs = fill_from_supply(rows([("A", 1, 3), ("A", 2, 4)]), rows([("A", 1, 5), ("B", 1, 1)]), "part", [F.col("id")], [F.col("id")])
    assert sorted((r.d_id, r.s_id, r.qty) for r in pairs.collect()) == [(1, 1, 3), (2, 1, 2)]
    assert "SortMergeJoin" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_delays_are_ranked_without_moving_them_all(spark, large_tables):
    # Made up: 10,000 parts sent together, each cut some time before; and a part never sent, cut at an unknown time and in two months.
    cut_at = F.expr("timestamp_ntz'2026-02-01' - make_dt_interval(0, 0, 0, 100 * id)")
    part = F.concat(F.lit("1000001A_X"), F.col("id"))
    cuts = spark.range(10_000).select(F.col("id").alias("arc_id"), part.alias("part_name"), F.lit(2).cast("long").alias("qty"), cut_at.alias("arc_ts"))
    odd = [(10_001, "1000001A_Y", 3, None), (10_002, "1000001A_Y", 4, dt.datetime(2026, 1, 5)), (10_003, "1000001A_Y", 5, dt.datetime(2026, 3, 5))]
    cuts = cuts.unionByName(spark.createDataFrame(odd, cuts.schema)).withColumns({"trans_type": F.lit("SN102"), "wo": F.lit(None).cast("string")})
    line = F.concat(F.regexp_replace(part, "_", "-"), F.lit("\t0010\tD-1\tEA\t2"))
    sent = spark.range(10_000).select(F.lit("processed").alias("dir"), F.lit("Production_20260201000000.ready").alias("file_name"), F.col("id").cast("int").alias("line_no"), line.alias("line"))
    found = followup.confirmation_delay(cuts, sent)

    delays = {}
    for i in range(10_000):
        at = dt.datetime(2026, 2, 1) - dt.timedelta(seconds=100 * i)
        delays.setdefault(f"{at:%Y-%m}", []).append(100 * i / 3600)
    share = lambda month, tenths: pytest.approx(delays[month][-(-len(delays[month]) * tenths // 10) - 1])
    want = {month: (2 * len(d), 2 * len(d), 0, share(month, 5), share(month, 9)) for month, d in delays.items()}
    want["2026-01"] = (want["2026-01"][0] + 4, *want["2026-01"][1:])
    want |= {None: (3, 0, 0, None, None), "2026-03": (5, 0, 0, None, None)}
    assert {r.month: tuple(r)[1:] for r in found.collect()} == want
    assert shuffled_bytes(found) < 50_000
