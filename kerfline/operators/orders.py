"""Work-order classification and per-part order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.keys import qty_or_zero

PLATE_DESCRIPTION_PREFIXES = ("PL", "SHT", "Sheet")
PROJECT_WBS_PREFIX = "D-"


def classify_orders(work_orders: DataFrame) -> DataFrame:
    """(row_no, order_no, order_class) for every work-order row."""
    return work_orders.select("row_no", "order_no", "order_class")


def order_totals(work_orders: DataFrame) -> DataFrame:
    """Confirmed and open quantity per part, 0 for an absent class.

    Unmatched order numbers count in neither; a null quantity counts as 0 and
    negative quantities are summed as they are.
    """
    q = qty_or_zero("qty")
    return work_orders.groupBy("part").agg(
        F.sum(F.when(F.col("is_confirmed"), q).otherwise(0)).cast("bigint").alias("confirmed"),
        F.sum(F.when(F.col("is_open"), q).otherwise(0)).cast("bigint").alias("open"),
    )


def order_qty_by_wbs(work_orders: DataFrame) -> DataFrame:
    """Quantity per (order class, part, WBS) with the first row where the key appears."""
    return work_orders.groupBy("order_class", "part", "wbs").agg(
        F.sum(qty_or_zero("qty")).cast("bigint").alias("qty"),
        F.min("row_no").alias("first_row_no"),
    )


def is_plate_order(descr: str = "descr", wbs: str = "wbs") -> F.Column:
    """Plate material (description starts PL, SHT or Sheet, case-sensitive) on a project WBS."""
    d = F.col(descr)
    plate = d.startswith(PLATE_DESCRIPTION_PREFIXES[0])
    for prefix in PLATE_DESCRIPTION_PREFIXES[1:]:
        plate = plate | d.startswith(prefix)
    return F.coalesce(plate & F.col(wbs).startswith(PROJECT_WBS_PREFIX), F.lit(False))


def plate_orders(order_export: DataFrame) -> DataFrame:
    """Export rows (one per row_no) of plate material charged to a project WBS."""
    return order_export.filter(is_plate_order()).dropDuplicates(["row_no"])
