"""Order grids, load results and labels on made-up screen rows, against plain Python."""

from __future__ import annotations

import pytest

from kerfline.operators import screens

GRID = "order_no string, seq bigint, text string, active boolean"

# Made-up grid rows of three orders: consumption rows before and after an empty
# (three-token) row, inactive rows, lower-case tokens, a token inside a word,
# empty texts and a four-character stop token.
ROWS = [
    ("A", 1, "0010 MATLCONS ZP01 2034", True),
    ("A", 2, "0020 matlcons ZP01 2034", True),
    ("A", 3, "0030 MATLCONS", False),
    ("A", 4, "0040\nMATLCONS ZP01 x", True),
    ("A", 5, "  ", True),
    ("A", 6, "0050 MATLCONS ZP01 2034", True),
    ("B", 1, "XMATLCONSX", True),
    ("B", 2, "", True),
    ("B", 3, "1000001A-X1", True),
    ("B", 4, "1000001A-X2", False),
    ("B", 5, "ABCD", True),
    ("B", 6, "1000001A-X3", True),
    ("C", 1, None, True),
    ("C", 2, "0010 ZP01 2034 more", True),
]


@pytest.fixture(scope="module")
def grid(spark):
    return spark.createDataFrame(ROWS, GRID)


def test_has_operation(grid):
    assert {r.order_no: r.has_operation for r in screens.has_operation(grid).collect()} == {"A": True, "B": True, "C": False}


def test_removable_operations(grid):
    got = sorted((r.order_no, r.seq) for r in screens.removable_operations(grid).collect())
    assert got == [("A", 1), ("A", 4)]


def test_blank_components(grid):
    got = sorted((r.order_no, r.seq) for r in screens.blank_components(grid).collect())
    assert got == [("B", 1), ("B", 2), ("B", 3), ("C", 1)]


LOG = "order_no string, seq bigint, part string, qty double, result string"
# Made-up bulk-load log lines: saved orders, near-misses of the save message,
# a null result, the deleted-operation message and an order that reappears.
LOG_ROWS = [
    ("100", 1, "1000001A-X1", 2.0, "Order number 1234567890 saved"),
    ("101", 2, "1000001A-X2", 3.7, "Order number 123456789 saved"),
    ("101", 3, "1000001A-X3", 1.0, None),
    ("102", 4, "1000002A-Y1", 5.0, "Selection of deleted operations not allowed"),
    ("102", 5, "1000002A-Y2", 6.0, "Material locked"),
    ("101", 6, "1000001A-X4", 4.0, "Order number 1234567890 saved "),
]


def test_split_and_plan(spark):
    log = spark.createDataFrame(LOG_ROWS, LOG)
    saved, pending = screens.split_load_results(log)
    assert sorted(r.seq for r in saved.collect()) == [1]
    assert sorted(r.seq for r in pending.collect()) == [2, 3, 4, 5, 6]
    ops, comps = screens.component_plan(pending)
    assert sorted(tuple(r) for r in ops.collect()) == [
        ("101", "0444", "MATLCONS", "ZP01", "2034"),
        ("102", "0454", "MATLCONS", "ZP01", "2034"),
    ]
    got = sorted((r.order_no, r.seq, r.part, r.qty, r.operation) for r in comps.collect())
    assert got == [
        ("101", 2, "1000001A-X2", 3, "0444"),
        ("101", 3, "1000001A-X3", 1, "0444"),
        ("101", 6, "1000001A-X4", 4, "0444"),
        ("102", 4, "1000002A-Y1", 5, "0454"),
        ("102", 5, "1000002A-Y2", 6, "0454"),
    ]


def test_label_totals_and_queue(spark):
    # Made-up label requests and an on-screen listing with dotted tokens, a
    # repeated part, an unknown part and an unreadable row that ends the list.
    requests = spark.createDataFrame(
        [("1000001A-X1", 2), ("1000001a-x1 ", 1), ("1000002A-Y1", 3), ("1000003A-Z1", 0)], "part string, qty bigint"
    )
    totals = screens.label_totals(requests)
    assert sorted(tuple(r) for r in totals.collect()) == [("1000001A-X1", 3), ("1000002A-Y1", 3), ("1000003A-Z1", 0)]
    listing = spark.createDataFrame(
        [
            (1, "1000002A-Y1. plate"),
            (2, "1000009A-Q9 unknown"),
            (3, "1000001A.-X1"),
            (4, "1000002A-Y1"),
            (5, "1000003A-Z1"),
            (6, "   "),
            (7, "1000001A-X1"),
        ],
        "pos bigint, text string",
    )
    queue = sorted(tuple(r) for r in screens.label_queue(listing, totals).collect())
    assert queue == [(1, "1000002A-Y1", i) for i in (1, 2, 3)] + [(3, "1000001A-X1", i) for i in (1, 2, 3)]
