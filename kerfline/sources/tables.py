"""Readers for the shop's tables and their canonical (validated) forms.

Every table lives as ``<folder>/<name>.parquet``.  The canonical forms bind
column meaning once: part keys are trimmed and upper-cased, quantities are
truncated to whole numbers, repeated export rows collapse.  Readers select
only the columns a job needs so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.keys import is_confirmed_order, is_open_order, key_form, order_class, truncated_qty

ORDER_EXPORT = "order_export"
DEMAND_EXPORT = "demand_export"
STOCK_EXPORT = "stock_export"
BURN_ARCHIVE = "burn_archive"
CONF_FILES = "conf_files"
NEST_PROGRAMS = "nest_programs"
IN_PROCESS = "in_process"
WBS_MAP = "wbs_map"
SHEET_STOCK = "sheet_stock"
STOCK_HISTORY = "stock_history"
INBOX_ITEMS = "inbox_items"
WBS_CANDIDATES = "wbs_candidates"
SHEET_USE = "sheet_use"

ALL_TABLES = (
    ORDER_EXPORT,
    DEMAND_EXPORT,
    STOCK_EXPORT,
    BURN_ARCHIVE,
    CONF_FILES,
    NEST_PROGRAMS,
    IN_PROCESS,
    WBS_MAP,
    SHEET_STOCK,
    STOCK_HISTORY,
    INBOX_ITEMS,
    WBS_CANDIDATES,
    SHEET_USE,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table as stored."""
    return spark.read.parquet(table_path(folder, name))


# ---------------------------------------------------------------- work orders


def work_orders(order_export: DataFrame) -> DataFrame:
    """One row per export row: key-form part, truncated qty (null kept), order class.

    Export rows with equal ``row_no`` are copies; they collapse here.  The
    dedup aggregates map-side first, so a heavily repeated row costs little.
    """
    rows = order_export.dropDuplicates(["row_no"])
    return rows.select(
        "row_no",
        "order_no",
        key_form("part").alias("part"),
        "descr",
        truncated_qty("qty").alias("qty"),
        "wbs",
        "shipment",
        "plant",
        order_class("order_no").alias("order_class"),
        is_confirmed_order("order_no").alias("is_confirmed"),
        is_open_order("order_no").alias("is_open"),
    )


def canonical_work_orders(order_export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The validated work-order table and the rows rejected for a missing quantity.

    The order number loses one trailing ``.0`` (a spreadsheet artefact); the
    class is taken from its leading digits, which the suffix does not change.
    """
    rows = order_export.dropDuplicates(["row_no"])
    shaped = rows.select(
        "row_no",
        F.regexp_replace("order_no", r"\.0$", "").alias("order_no"),
        key_form("part").alias("part"),
        "descr",
        truncated_qty("qty").alias("qty"),
        "wbs",
        "shipment",
        "plant",
        order_class("order_no").alias("order_class"),
    )
    return shaped.filter(F.col("qty").isNotNull()), rows.filter(F.col("qty").isNull())


# --------------------------------------------------------------------- demand


def demand_rows(demand_export: DataFrame) -> DataFrame:
    """Demand rows with key-form part and truncated qty (null kept)."""
    return demand_export.select(
        "row_no",
        "order_no",
        key_form("part").alias("part"),
        truncated_qty("qty").alias("qty"),
        "wbs",
        "plant",
        "status",
    )


def canonical_demand(demand_export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated demand and the rows rejected for a missing quantity.

    Rows repeated under a new ``row_no`` are separate demands and stay.
    """
    shaped = demand_rows(demand_export)
    return shaped.filter(F.col("qty").isNotNull()), demand_export.filter(F.col("qty").isNull())


# ------------------------------------------------------------------ inventory


def canonical_inventory(stock_export: DataFrame) -> DataFrame:
    """Stock lots with key-form part and truncated qty; zero and negative lots stay."""
    return stock_export.select(
        "row_no",
        key_form("part").alias("part"),
        "plant",
        "loc",
        "wbs",
        truncated_qty("qty").alias("qty"),
    )


# --------------------------------------------------------------------- burns


def burns(burn_archive: DataFrame) -> DataFrame:
    """Archive rows, one per ``arc_id``, with the name in key form.

    Rows delivered more than once are exact copies; they collapse here (with
    map-side partial aggregation, so a hot repeated row is cheap).  The
    distinct keeps arc_id among its keys, so for copies it equals one row per
    arc_id, and it runs as a hash aggregate where a per-arc_id pick of string
    columns would sort the whole archive.
    """
    return burn_archive.select(
        "arc_id",
        key_form("part_name").alias("part_name"),
        "wo",
        "qty",
        "trans_type",
        "arc_ts",
        "loaded_at",
    ).distinct()


BURNED = "SN102"


def is_burned(trans_type: str = "trans_type"):
    return F.col(trans_type) == F.lit(BURNED)


def wo_not_in(excluded: tuple[str, ...], wo: str = "wo"):
    """True unless the work order is one of ``excluded``; a null work order counts."""
    return F.col(wo).isNull() | ~F.col(wo).isin(*excluded)
