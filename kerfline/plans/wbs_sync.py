"""Jobs that keep the part-to-WBS table in step with plate orders of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.keys import key_form, truncated_qty
from kerfline.operators import orders as order_ops
from kerfline.operators import wbs_map as map_ops
from kerfline.sources import sinks, tables
from kerfline.sources.snapshots import write_snapshot


def plate_work_orders(order_export: DataFrame) -> DataFrame:
    """Plate orders on project WBS, one per row_no, with key-form part and truncated qty."""
    return order_ops.plate_orders(order_export).select(
        "row_no", key_form("part").alias("part"), "wbs", "shipment", truncated_qty("qty").alias("qty")
    )


def run_lookup_wbs_map(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping rows of the parts ordered as plate (description starting ``PL``)."""
    orders = tables.read_table(spark, folder, tables.ORDER_EXPORT)
    parts = orders.filter(F.col("descr").startswith("PL")).select(key_form("part").alias("part"))
    return map_ops.lookup_wbs(tables.read_table(spark, folder, tables.WBS_MAP), parts)


def run_diff_wbs_map(spark: SparkSession, folder: str) -> DataFrame:
    orders = plate_work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    return map_ops.diff_wbs_map(orders, tables.read_table(spark, folder, tables.WBS_MAP))


def run_sync_wbs_map(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The next snapshot of the part-to-WBS table, written to ``out``/table."""
    out = sinks.output_folder(spark, out, "wbs-map")
    return spark.read.parquet(write_wbs_map_snapshot(spark, folder, f"{out}/table"))


def write_wbs_map_snapshot(spark: SparkSession, folder: str, target: str) -> str:
    """Compute the next snapshot of the part-to-WBS table and write it to ``target``."""
    orders = plate_work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    following = map_ops.apply_wbs_diff(orders, tables.read_table(spark, folder, tables.WBS_MAP))
    return write_snapshot(following, target, inputs=(tables.table_path(folder, tables.WBS_MAP),))


def run_wbs_map_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return map_ops.key_conflicts(tables.read_table(spark, folder, tables.WBS_MAP))
