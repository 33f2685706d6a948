"""Jobs over the order export: validation, classes, totals, keys and worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.keys import job_of, key_form, nest_name, short_name, wbs_prefix
from kerfline.operators import orders as order_ops
from kerfline.operators import worklists
from kerfline.sources import order_files, sinks, tables


def _work_orders(spark: SparkSession, folder: str) -> DataFrame:
    return tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))


def run_ingest_order_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The canonical work-order table, written to ``out``/table; rows without a quantity go to ``out``/rejected."""
    out = sinks.output_folder(spark, out, "work-orders")
    table, _rejected = write_work_order_table(spark, folder, f"{out}/table", f"{out}/rejected")
    return spark.read.parquet(table)


def write_work_order_table(spark: SparkSession, folder: str, target: str, quarantine: str) -> tuple[str, str]:
    """Write the canonical work-order table and set rows without a quantity aside in ``quarantine``."""
    valid, rejected = tables.canonical_work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    return sinks.write_table(valid, target), sinks.write_table(rejected, quarantine)


def import_order_files(spark: SparkSession, paths: str | list[str], out: str | None = None) -> DataFrame:
    """Work orders from export files, bound by their headers and written to ``out``/table.

    Rows without a usable quantity go to ``out``/rejected, and files that lack a header,
    with what they lack, to ``out``/unread.  All three come from the rows kept in ``out``/rows.
    """
    out = sinks.output_folder(spark, out, "order-files")
    rows = order_files.read_by_header(spark, paths, order_files.ORDER_HEADERS)
    rows = sinks.saved(rows.withColumn("row_no", F.monotonically_increasing_id()), f"{out}/rows")
    valid, rejected, unread = order_files.orders_of_files(rows)
    sinks.write_table(rejected, f"{out}/rejected")
    sinks.write_table(unread, f"{out}/unread")
    return sinks.saved(valid, f"{out}/table")


def run_classify_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each work-order row tagged confirmed, open or unmatched."""
    return order_ops.classify_orders(_work_orders(spark, folder))


def run_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed and open order quantity per part."""
    return order_ops.order_totals(_work_orders(spark, folder))


def run_order_qty_by_wbs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered quantity per (class, part, WBS) with the first row of each key."""
    return order_ops.order_qty_by_wbs(_work_orders(spark, folder))


def with_part_keys(parts: DataFrame) -> DataFrame:
    """Derived keys of each part: nest name, short name, job and project prefix."""
    return parts.select(
        "part",
        nest_name("part").alias("nest_name"),
        short_name("part").alias("short_name"),
        job_of("part").alias("job"),
        wbs_prefix("part").alias("wbs_prefix"),
    )


def run_with_part_keys(spark: SparkSession, folder: str) -> DataFrame:
    parts = tables.read_table(spark, folder, tables.ORDER_EXPORT).select(key_form("part").alias("part")).distinct()
    return with_part_keys(parts)


def run_plate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows of plate material charged to a project WBS, columns as exported."""
    return order_ops.plate_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))


def order_worklist(order_export: DataFrame) -> DataFrame:
    """A worklist of order numbers, one per export row; a missing number is an empty line."""
    return order_export.dropDuplicates(["row_no"]).select(F.coalesce("order_no", F.lit("")).alias("item"))


def run_normalize_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty order numbers of the export, in string order."""
    return worklists.normalize_worklist(order_worklist(tables.read_table(spark, folder, tables.ORDER_EXPORT)))


def part_and_wbs_worklist(order_export: DataFrame) -> DataFrame:
    """A mixed worklist: each export row's part as written and its WBS when present."""
    rows = order_export.dropDuplicates(["row_no"])
    return rows.select(F.col("part").alias("item")).unionByName(
        rows.filter(F.col("wbs").isNotNull()).select(F.col("wbs").alias("item"))
    )


def run_planning_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Projects and WBS elements to run material planning for."""
    return worklists.planning_targets(part_and_wbs_worklist(tables.read_table(spark, folder, tables.ORDER_EXPORT)))
