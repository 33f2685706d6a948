"""Outbound writers: confirmation files, reports, the transfer sheet and the ingest tables."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from kerfline.operators.transfers import SHEET_WIDTH, transfer_sheet
from kerfline.plans import confirmations
from kerfline.sources import sinks

from .conftest import scale_folder

SMALL = "sf0.001"


def _part_lines(folder: str, pattern: str = "part-*") -> list[str]:
    """Lines of a Spark output folder, part files in name order."""
    out: list[str] = []
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def _csv_rows(folder: str) -> list[list[str]]:
    rows: list[list[str]] = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, encoding="utf-8", newline="") as fh:
            rows.extend(csv.reader(fh))
    return rows


def test_ready_file_name():
    assert sinks.ready_file_name(dt.datetime(2026, 3, 4, 5, 6, 7)) == "Production_20260304050607.ready"


def test_conf_lines_round_trip_in_text_order(spark, tmp_path):
    lines = ["B\t2\tX", "A\t10\tY", "A\t2\tZ", "", "A\t2", "a\t1"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    at = dt.datetime(2026, 1, 2, 3, 4, 5)
    path = sinks.write_conf_lines(df, str(tmp_path), at, order=[sinks.text_order("line")])
    assert path.endswith("Production_20260102030405.ready")
    assert _part_lines(path) == sorted(lines, key=lambda s: s.split("\t"))


def test_conf_lines_not_written_when_empty(spark, tmp_path):
    df = spark.createDataFrame([], "line string")
    assert sinks.write_conf_lines(df, str(tmp_path), dt.datetime(2026, 1, 1)) is None
    assert os.listdir(tmp_path) == []


def test_report_header_and_rows(spark, tmp_path):
    df = spark.createDataFrame([("P-2", 3), ("P-1", None)], "part string, gap bigint")
    path = sinks.write_report(df, str(tmp_path / "r"), header=("Part", "Qty"), order=[F.col("part")])
    rows = _csv_rows(path)
    assert rows[0] == ["Part", "Qty"]
    body = [r for r in rows if r != ["Part", "Qty"]]
    assert body == [["P-1", ""], ["P-2", "3"]]


def _transfers(spark, n: int):
    # Made-up moves; every fourth crosses plants and one has a null WBS.
    data = []
    for seq in range(1, n + 1):
        to_plant = "HS01"
        from_plant = "HS02" if seq % 4 == 0 else "HS01"
        data.append(
            (seq, (seq - 1) // 25, "301" if from_plant != to_plant else "311", f"1234567A-M{seq}",
             from_plant, None if seq == 7 else f"D-1234567-{seq:05d}", to_plant, "D-7654321-00001", seq * 2)
        )
    schema = ("seq bigint, batch bigint, mvt string, part string, from_plant string, from_wbs string, "
              "to_plant string, to_wbs string, qty bigint")
    return data, spark.createDataFrame(data, schema)


def _model_cells(d) -> tuple:
    seq, _b, mvt, part, fp, fw, tp, tw, qty = d
    cells = [None] * SHEET_WIDTH
    cells[0], cells[1], cells[2], cells[4], cells[5] = mvt, "Q", part, fp, "PROD"
    cells[6], cells[7], cells[14], cells[15], cells[16], cells[18] = str(qty), "EA", tp, "PROD", tw, fw
    return tuple(cells)


@pytest.mark.parametrize(
    ("moves", "blank_rows"), [(0, []), (1, []), (25, []), (26, [26]), (50, [26]), (51, [26, 52]), (77, [26, 52, 78])]
)
def test_transfer_sheet_has_a_blank_row_between_batches(spark, moves, blank_rows):
    data, df = _transfers(spark, moves)
    rows = [tuple(r) for r in transfer_sheet(df).orderBy("sheet_row").collect()]
    assert [r[0] for r in rows] == list(range(1, moves + len(blank_rows) + 1))
    assert [r[0] for r in rows if not any(r[1:])] == blank_rows
    assert [r[1:] for r in rows if any(r[1:])] == [_model_cells(d) for d in data]


def test_gap_report(spark, tmp_path):
    folder = scale_folder(SMALL)
    gap = {(r.part, str(r.gap)) for r in confirmations.run_confirmation_gap(spark, folder).collect()}
    rows = _csv_rows(confirmations.write_gap_report(spark, folder, str(tmp_path / "gap")))
    body = [tuple(r) for r in rows if r != ["Part", "Qty"]]
    assert rows[0] == ["Part", "Qty"] and set(body) == gap and len(body) == len(gap)


def test_catch_up_file(spark, tmp_path):
    folder = scale_folder(SMALL)
    want = sorted(r.line for r in confirmations.run_catch_up_confirmations(spark, folder).collect())
    at = dt.datetime(2026, 7, 1, 4, 10, 0)
    path = confirmations.write_catch_up_file(spark, folder, str(tmp_path / "out"), str(tmp_path / "missing"), written_at=at)
    if not want:
        assert path is None
    else:
        assert os.path.basename(path) == "Production_20260701041000.ready"
        assert sorted(_part_lines(path)) == want
    missing = spark.read.parquet(str(tmp_path / "missing"))
    assert missing.columns == ["part", "arc_ts"]


def test_failed_file_sorted_as_text(spark, tmp_path):
    folder = scale_folder(SMALL)
    want = [r.line for r in confirmations.run_failed_confirmations(spark, folder).collect()]
    path = confirmations.write_failed_file(spark, folder, str(tmp_path / "out"), str(tmp_path / "uncovered"))
    if not want:
        assert path is None
        return
    got = _part_lines(path)
    assert got == sorted(want, key=lambda s: s.split("\t"))
    uncovered = {tuple(r) for r in spark.read.parquet(str(tmp_path / "uncovered")).collect()}
    assert uncovered == {tuple(r) for r in confirmations.run_uncovered_residuals(spark, folder).collect()}
