"""Reports and table patches: plate stock levels, part status, stock-history fixes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.keys import is_confirmed_order, is_open_order, key_form, nest_name, qty_or_zero
from kerfline.operators import burns as burn_ops
from kerfline.sources import sinks, tables
from kerfline.sources.snapshots import write_snapshot

# Plate material codes the stock-level report covers by default.
STOCK_LEVEL_CODES = ("50/50W-0004", "50/50W-0006", "50/50W-0008", "50/50W-0010", "50/50W-0012", "50/50W-0014")


def _literal_rows(spark: SparkSession, values, name: str) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name))


def stock_levels(sheet_stock: DataFrame, codes: DataFrame) -> DataFrame:
    """Plate area on hand per (material code, bay) for the listed codes.

    Areas are summed exactly as decimals and rounded to 3 places; a listed code
    without sheets still appears, with a null bay, area 0 and no sheets.
    """
    sheets = sheet_stock.join(codes.select(F.col("prime_code")).distinct(), "prime_code", "left_semi")
    levels = sheets.groupBy("prime_code", "loc").agg(
        F.coalesce(F.sum(F.col("area").cast("decimal(38,6)")), F.lit(0)).cast("decimal(18,3)").alias("area"),
        F.count(F.lit(1)).alias("sheets"),
    )
    empty = codes.select("prime_code").distinct().join(sheets.select("prime_code"), "prime_code", "left_anti").select(
        "prime_code",
        F.lit(None).cast("string").alias("loc"),
        F.lit(0).cast("decimal(18,3)").alias("area"),
        F.lit(0).cast("bigint").alias("sheets"),
    )
    return levels.unionByName(empty)


def run_stock_levels_report(spark: SparkSession, folder: str, codes=STOCK_LEVEL_CODES) -> DataFrame:
    return stock_levels(tables.read_table(spark, folder, tables.SHEET_STOCK), _literal_rows(spark, codes, "prime_code"))


def part_status(order_export: DataFrame, burn_archive: DataFrame, stock_export: DataFrame, demand_export: DataFrame) -> DataFrame:
    """One line per part: open, confirmed, burned, on-hand and demanded quantities.

    The three exports are reduced per part and stacked into one long table
    before a single grouping, instead of chaining outer joins.
    """
    zero = F.lit(0).cast("bigint")
    orders = order_export.dropDuplicates(["row_no"]).select(
        key_form("part").alias("part"),
        F.when(is_open_order("order_no"), qty_or_zero("qty")).otherwise(zero).alias("open"),
        F.when(is_confirmed_order("order_no"), qty_or_zero("qty")).otherwise(zero).alias("confirmed"),
        zero.alias("stock"),
        zero.alias("demand"),
    )
    stock = stock_export.select(
        key_form("part").alias("part"), zero.alias("open"), zero.alias("confirmed"), qty_or_zero("qty").alias("stock"), zero.alias("demand")
    )
    demand = demand_export.select(
        key_form("part").alias("part"), zero.alias("open"), zero.alias("confirmed"), zero.alias("stock"), qty_or_zero("qty").alias("demand")
    )
    sums = orders.unionByName(stock).unionByName(demand).groupBy("part").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("open", "confirmed", "stock", "demand")]
    )
    by_name = burn_ops.burned_by_name(burn_archive)
    keyed = sums.withColumn("_nest", nest_name("part"))
    joined = keyed.join(by_name, keyed["_nest"] == by_name["part_name"], "left")
    return joined.select(
        keyed["part"],
        "open",
        "confirmed",
        F.coalesce(by_name["qty"], F.lit(0)).cast("bigint").alias("burned"),
        "stock",
        "demand",
    )


def run_part_status_report(spark: SparkSession, folder: str) -> DataFrame:
    return part_status(
        tables.read_table(spark, folder, tables.ORDER_EXPORT),
        tables.read_table(spark, folder, tables.BURN_ARCHIVE),
        tables.read_table(spark, folder, tables.STOCK_EXPORT),
        tables.read_table(spark, folder, tables.DEMAND_EXPORT),
    )


# The stock-history fix: programs nested in one month received sheets whose
# heat and bin numbers were booked wrongly; they are rewritten from the program.
PATCH_FROM = dt.datetime(2026, 3, 1)
PATCH_UNTIL = dt.datetime(2026, 4, 1)


def program_patches(nest_programs: DataFrame, start: dt.datetime = PATCH_FROM, end: dt.datetime = PATCH_UNTIL) -> DataFrame:
    """(program, heat_no, bin_no) for programs created in [start, end)."""
    created = F.col("created_at")
    return nest_programs.filter(
        (created >= F.lit(start).cast("timestamp_ntz")) & (created < F.lit(end).cast("timestamp_ntz"))
    ).select(
        "program",
        F.concat(F.lit("NH"), F.col("program")).alias("heat_no"),
        F.concat(F.lit("NB"), F.coalesce(F.col("machine"), F.lit(""))).alias("bin_no"),
    )


def patch_stock_history(stock_history: DataFrame, patches: DataFrame) -> DataFrame:
    """Every stock-history row, with heat and bin numbers of patched programs overwritten.

    A patch replaces both values, nulls included; other rows pass unchanged.
    """
    p = patches.select("program", F.col("heat_no").alias("_heat"), F.col("bin_no").alias("_bin"), F.lit(True).alias("_hit"))
    joined = stock_history.join(p, "program", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "hist_id",
        "source",
        "program",
        F.when(hit, F.col("_heat")).otherwise(F.col("heat_no")).alias("heat_no"),
        F.when(hit, F.col("_bin")).otherwise(F.col("bin_no")).alias("bin_no"),
    )


def run_patch_stock_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The patched stock history, written to ``out``/table."""
    out = sinks.output_folder(spark, out, "stock-history")
    patched = spark.read.parquet(write_stock_history_snapshot(spark, folder, f"{out}/table"))
    return patched.select("hist_id", F.col("source").cast("string").alias("source"), "program", "heat_no", "bin_no")


def write_stock_history_snapshot(spark: SparkSession, folder: str, target: str) -> str:
    """Write the patched stock history (history and archive rows alike) to ``target``.

    The snapshot is partitioned by ``source`` so the history and archive halves
    can be swapped in separately.
    """
    patches = program_patches(tables.read_table(spark, folder, tables.NEST_PROGRAMS))
    return write_snapshot(
        patch_stock_history(tables.read_table(spark, folder, tables.STOCK_HISTORY), patches),
        target,
        inputs=(tables.table_path(folder, tables.STOCK_HISTORY),),
        partition_by=("source",),
    )
