"""Hand-worked values of single rules: numbers at their limits, odd part names, unreadable text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kerfline.functions.inbox_fields import parsed_qty
from kerfline.operators import burns
from kerfline.operators import conf_lines as cl
from kerfline.plans import programs

LINE = "{part}\t0010\tD-1\tST\t{qty}\tRAW\tPL1\tD-1\t{area}\tM2\tH5\tHS01"


def conf_files(spark, lines):
    rows = [("processed", "Production_20260101000000_a_.ready", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "dir string, file_name string, line_no int, line string")


def test_every_line_is_typed_or_rejected(spark):
    lines = [LINE.format(part="A", qty=q, area=a) for q, a in [("1", "2"), ("9" * 25, "2"), ("1", "9" * 30), ("x", "1")]]
    typed, rejected = cl.parse_lines(cl.prepared_lines(conf_files(spark, [*lines, "short", ""])))
    assert (typed.count(), rejected.count()) == (1, 4)


def test_areas_round_half_away_from_zero(spark):
    cases = [("1.999999", 4000, 1, "0.000"), ("2", 4000, 1, "0.001"), ("100", 3, 2, "66.667"), ("-100", 3, 2, "-66.667"), ("12", 1, 1, "12.000")]
    rows = spark.createDataFrame([c[:3] for c in cases], "area string, old long, new long")
    got = rows.select(cl.rescaled_area(F.col("area"), F.col("old"), F.col("new"))).collect()
    assert [str(r[0]) for r in got] == [c[3] for c in cases]


def test_a_backslash_in_a_part_name_is_a_plain_character(spark):
    parts = spark.createDataFrame([("1000001A-X\\2",), ("1000001A-X2",)], "part string")
    at = dt.datetime(2026, 1, 1)
    schema = "arc_id long, part_name string, wo string, qty long, trans_type string, arc_ts timestamp_ntz, loaded_at timestamp_ntz"
    archive = spark.createDataFrame([(1, "1000001A_X\\2", None, 5, "SN102", at, at), (2, "1000001A_X2", None, 3, "SN102", at, at)], schema)
    got = {r.part: r.burned for r in burns.burned_qty_fuzzy(parts, archive, None).collect()}
    assert got == {"1000001A-X\\2": 5, "1000001A-X2": 3}


def test_only_plain_numbers_are_quantities(spark):
    texts = ["10", "12.9", " 7 ", "10d", "10f", "1e3", "NaN", "-1", "l0", "", None, "9" * 30]
    got = spark.createDataFrame([(t,) for t in texts], "q string").select(parsed_qty("q")).collect()
    assert [r[0] for r in got] == [10, 12, 7] + [None] * 9


def test_blocked_demand_lists_each_program_once(spark):
    demand = spark.createDataFrame([("A-1", 2.9), ("A-1", None), ("B-1", 5.0)], "part string, qty double")
    in_process = spark.createDataFrame([("a_1 ", "P1"), ("A_1", "P1"), ("A_1", "P2"), ("B_1", "gone")], "part_name string, program string")
    existing = spark.createDataFrame([("P1", "M1"), ("P2", None)], "program string, machine string")
    got = sorted(tuple(r) for r in programs.blocked_demand(demand, in_process, existing).collect())
    assert got == [("A-1", "P1", "M1", 2, 2), ("A-1", "P2", None, 2, 2)]
