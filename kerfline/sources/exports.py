"""Spreadsheet exports of the ERP system, saved as CSV files with a header row.

Two ways to bind columns exist.  A single export of the error list or the
order list is read *by position*: its header cells tell which of five known
layouts it is.  A folder of mixed exports is *routed by name*: the first
header cell tells demand from inventory, and each column is bound by its
header name.  Files are grouped by header shape, and each shape is read by one
Spark scan of all its files, so many exports cost a few scans.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.keys import key_form, truncated_qty

# The five layouts of a positional export.  Each entry: the header cells that
# identify it (0-based column, expected text), then the 0-based columns of
# part, qty, WBS, order and plant.  They are tried in this order.
POSITIONAL_LAYOUTS = (
    ("error list", ((1, "Material"),), (1, 2, 6, 0, 5)),
    ("error list without status", ((0, "Material"),), (0, 5, 7, 8, 2)),
    ("error list with four leading columns", ((4, "Material"),), (4, 1, 11, 12, 6)),
    ("order list for confirmation", ((1, "Material Number"), (2, "Material description")), (1, 6, 3, 0, 8)),
    ("order list", ((1, "Material Number"),), (1, 2, 3, 0, 7)),
)
POSITIONAL_FIELDS = ("part", "qty", "wbs", "order_no", "plant")

# Header names that bind a column when exports are routed by name.
HEADER_NAMES = {
    "part": ("Material", "Material Number"),
    "qty": ("Qty in unit of entry", "Unrestricted", "Order quantity (GMEIN)"),
    "loc": ("Storage Location",),
    "wbs": ("WBS Element", "Special stock number"),
    "plant": ("Plant",),
    "order_no": ("Order",),
}
# First header cell of each kind of export.
DEMAND_FIRST_HEADER = "Processing Status"
INVENTORY_FIRST_HEADER = "Material Number"
DEMAND_FIELDS = ("part", "qty", "wbs", "order_no", "plant")
INVENTORY_FIELDS = ("part", "qty", "wbs", "loc", "plant")


def header_of(spark: SparkSession, path: str) -> list[str]:
    """The header cells of one CSV export (its first line, parsed as CSV)."""
    row = spark.read.option("header", "false").csv(path).first()
    return [c if c is not None else "" for c in (row or [])]


def headers_of(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """The header cells of many CSV exports in one scan: file URI -> cells.

    Each file's first line is its earliest line in scan order; the lines are
    reduced per file map-side, so only one row per file reaches the driver.
    Empty files are left out.
    """
    if not paths:
        return {}
    lines = spark.read.text(list(paths)).select(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("_i"), "value"
    )
    first = lines.groupBy("file").agg(F.min_by("value", "_i").alias("header"))
    return {r["file"]: next(csv.reader([r["header"]]), []) for r in first.collect()}


def layout_of(header: Sequence[str]) -> tuple[str, tuple[int, ...]]:
    """The positional layout a header identifies; an unknown header is an error."""
    for name, checks, positions in POSITIONAL_LAYOUTS:
        if all(i < len(header) and header[i] == text for i, text in checks):
            return name, positions
    raise ValueError(f"unknown export layout, header starts {list(header[:5])}")


def _typed(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    cols = []
    for f in fields:
        if f == "part":
            cols.append(key_form("part").alias("part"))
        elif f == "qty":
            cols.append(truncated_qty(F.col("qty").try_cast("double")).alias("qty"))
        else:
            cols.append(F.col(f))
    return df.select(*cols)


def read_positional_export(spark: SparkSession, path: str) -> DataFrame:
    """Part, qty, WBS, order and plant of an export, bound by its layout's positions.

    Rows with a blank part are dropped (the sheet reads on past them); part is
    in key form and qty truncated to a whole number (null when unreadable).
    """
    _name, positions = layout_of(header_of(spark, path))
    raw = spark.read.option("header", "true").option("enforceSchema", "true").csv(path)
    cols = raw.columns
    bound = raw.select(*[F.col(f"`{cols[i]}`").alias(f) for f, i in zip(POSITIONAL_FIELDS, positions)])
    return _typed(bound.filter(F.trim(F.coalesce("part", F.lit(""))) != ""), POSITIONAL_FIELDS)


def _bind_by_name(header: Sequence[str], fields: Sequence[str]) -> dict[str, int]:
    """Column of each field by exact header name; the last matching column wins."""
    found: dict[str, int] = {}
    for i, cell in enumerate(header):
        for field, names in HEADER_NAMES.items():
            if field in fields and cell in names:
                found[field] = i
    return found


def route_exports(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(demand, inventory) from many exports, by each file's first header cell.

    Demand: (part, qty, wbs, order_no, plant); inventory: (part, qty, wbs,
    loc, plant).  Files with another first header are ignored; a field with
    no matching column is null.  The headers of all files are read in one
    scan, and each header shape is then read by one scan of its files.
    """
    shapes: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for path, cells in sorted(headers_of(spark, paths).items()):
        header = tuple(cells)
        if not header:
            continue
        kind = {DEMAND_FIRST_HEADER: "demand", INVENTORY_FIRST_HEADER: "inventory"}.get(header[0])
        if kind:
            shapes.setdefault((kind, header), []).append(path)

    def read(kind: str, fields: Sequence[str]) -> DataFrame:
        parts = []
        for (k, header), files in shapes.items():
            if k != kind:
                continue
            raw = spark.read.option("header", "true").option("enforceSchema", "true").csv(files)
            cols = raw.columns
            at = _bind_by_name(header, fields)
            bound = raw.select(
                *[(F.col(f"`{cols[at[f]]}`") if f in at else F.lit(None).cast("string")).alias(f) for f in fields]
            )
            parts.append(_typed(bound.filter(F.trim(F.coalesce("part", F.lit(""))) != ""), fields))
        if not parts:
            schema = ", ".join(f"{f} {'bigint' if f == 'qty' else 'string'}" for f in fields)
            return spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return read("demand", DEMAND_FIELDS), read("inventory", INVENTORY_FIELDS)
