"""The part-to-WBS mapping table: lookups, diffs against plate orders, next snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.keys import job_of


def lookup_wbs(wbs_map: DataFrame, parts: DataFrame) -> DataFrame:
    """Every mapping row of the given parts, repeats included."""
    return wbs_map.join(parts.select("part").distinct(), "part", "left_semi")


def scoped_plate_orders(plate_orders: DataFrame, wbs_map: DataFrame) -> DataFrame:
    """Plate orders (key-form part, truncated qty, no null qty) whose (job, shipment) the map knows.

    Nulls compare equal.  Adds ``job``.
    """
    orders = plate_orders.filter(F.col("qty").isNotNull()).withColumn("job", job_of("part"))
    known = wbs_map.select(job_of("part").alias("job"), "shipment").distinct()
    cond = [orders["job"].eqNullSafe(known["job"]), orders["shipment"].eqNullSafe(known["shipment"])]
    return orders.join(known, cond, "left_semi")


def diff_wbs_map(plate_orders: DataFrame, wbs_map: DataFrame) -> DataFrame:
    """Per kept plate order: ``update`` when the map has its (part, WBS), else ``insert``."""
    kept = scoped_plate_orders(plate_orders, wbs_map)
    keys = wbs_map.select("part", "wbs").distinct().withColumn("_hit", F.lit(True))
    cond = [kept["part"].eqNullSafe(keys["part"]), kept["wbs"].eqNullSafe(keys["wbs"])]
    joined = kept.join(keys, cond, "left")
    action = F.when(F.col("_hit"), F.lit("update")).otherwise(F.lit("insert"))
    return joined.select(kept["row_no"], kept["part"], kept["wbs"], kept["shipment"], kept["qty"], action.alias("action"))


def apply_wbs_diff(plate_orders: DataFrame, wbs_map: DataFrame) -> DataFrame:
    """The next snapshot of the map after the kept plate orders.

    Every existing row is first marked fully confirmed (qty_conf = qty_req),
    then rows whose (part, WBS) has an order get qty_conf = qty_req minus the
    quantity of the last such order (by row_no; it may go negative).  Keys
    with orders but no row are appended with the last order's shipment,
    qty_req = its qty and an unknown qty_conf.  Map rows keep their
    multiplicity.  The export is assumed complete: rows of jobs it does not
    mention also become fully confirmed.
    """
    kept = scoped_plate_orders(plate_orders, wbs_map)
    last = kept.groupBy("part", "wbs").agg(F.max_by(F.struct("qty", "shipment"), "row_no").alias("_last"))
    cond = [wbs_map["part"].eqNullSafe(last["part"]), wbs_map["wbs"].eqNullSafe(last["wbs"])]
    updated = wbs_map.join(last, cond, "left").select(
        wbs_map["part"],
        wbs_map["wbs"],
        wbs_map["shipment"],
        wbs_map["qty_req"],
        F.when(last["_last"].isNotNull(), wbs_map["qty_req"] - last["_last.qty"])
        .otherwise(wbs_map["qty_req"])
        .cast("bigint")
        .alias("qty_conf"),
    )
    existing = wbs_map.select("part", "wbs").distinct()
    cond2 = [last["part"].eqNullSafe(existing["part"]), last["wbs"].eqNullSafe(existing["wbs"])]
    inserts = last.join(existing, cond2, "left_anti").select(
        "part",
        "wbs",
        F.col("_last.shipment").cast("bigint").alias("shipment"),
        F.col("_last.qty").cast("bigint").alias("qty_req"),
        F.lit(None).cast("bigint").alias("qty_conf"),
    )
    return updated.unionByName(inserts)


def key_conflicts(wbs_map: DataFrame) -> DataFrame:
    """(part, WBS) keys held by more than one map row, with their shipments and required total."""
    return (
        wbs_map.groupBy("part", "wbs")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("shipment").alias("shipments"),
            F.sum("qty_req").cast("bigint").alias("qty_req_total"),
        )
        .filter(F.col("rows") > 1)
    )
