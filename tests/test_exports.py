"""Spreadsheet exports: positional layouts and routing by header, on made-up files."""

from __future__ import annotations

import csv

import pytest

from kerfline.sources import exports


def _write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)
    return str(path)


def _row(width, values):
    out = [f"x{i}" for i in range(width)]
    for i, v in values.items():
        out[i] = v
    return out


@pytest.mark.parametrize("index", range(5))
def test_each_positional_layout(spark, tmp_path, index):
    name, checks, positions = exports.POSITIONAL_LAYOUTS[index]
    width = max(positions) + 1
    header = [f"H{i}" for i in range(width)]
    for i, text in checks:
        header[i] = text
    # Made-up export rows: lower-case part with spaces, fractional and
    # unreadable quantities, and a blank part that is skipped.
    values = [("1000001a-x1 ", "3.9", "D-1000001-10001", "1234567", "HS01"), ("1000002A-Y2", "n/a", "", "", "HS02"), ("", "1", "", "", "")]
    rows = [_row(width, dict(zip(positions, v))) for v in values]
    path = _write(tmp_path / "export.csv", header, rows)
    got = sorted(tuple(r) for r in exports.read_positional_export(spark, path).collect())
    assert got == sorted(
        [("1000001A-X1", 3, "D-1000001-10001", "1234567", "HS01"), ("1000002A-Y2", None, None, None, "HS02")], key=repr
    )


def test_unknown_layout_is_an_error(spark, tmp_path):
    path = _write(tmp_path / "odd.csv", ["Foo", "Bar"], [["1", "2"]])
    with pytest.raises(ValueError):
        exports.read_positional_export(spark, path)


def test_route_exports(spark, tmp_path):
    d1 = _write(
        tmp_path / "d1.csv",
        ["Processing Status", "Material", "Qty in unit of entry", "WBS Element", "Order", "Plant"],
        [["REL", "1000001A-X1", "2", "D-1000001-10001", "1234567", "HS01"]],
    )
    d2 = _write(
        tmp_path / "d2.csv",
        ["Processing Status", "Plant", "Order quantity (GMEIN)", "Material", "Location"],
        [["REL", "HS02", "5.5", "1000002a-y2", "Y"]],
    )
    inv = _write(
        tmp_path / "i.csv",
        ["Material Number", "Plant", "Storage Location", "Special stock number", "Unrestricted"],
        [["1000001A-X1", "HS01", "YARD", "D-1000001-10001", "7"], ["", "HS01", "", "", "1"]],
    )
    other = _write(tmp_path / "o.csv", ["Something", "Material"], [["a", "1000009A-Q9"]])
    demand, inventory = exports.route_exports(spark, [d1, d2, inv, other])
    assert sorted(tuple(r) for r in demand.collect()) == sorted(
        [("1000001A-X1", 2, "D-1000001-10001", "1234567", "HS01"), ("1000002A-Y2", 5, None, None, "HS02")], key=repr
    )
    assert [tuple(r) for r in inventory.collect()] == [("1000001A-X1", 7, "D-1000001-10001", "YARD", "HS01")]
