"""Jobs over the cutting archive: burned quantities, cutoffs, dates and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.cutoff import batch_cutoff, cutoff_literal, parse_as_of
from kerfline.functions.keys import key_form, nest_name
from kerfline.operators import burns as burn_ops
from kerfline.sources import tables

# The clock the registered jobs run at: a Wednesday morning in the first half
# hour of a four-hour block, so the cutoff (04:30) lies just ahead of it.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 4, 10, 0)


def _order_parts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.ORDER_EXPORT).select(key_form("part").alias("part")).distinct()


def run_burned_qty_by_part(spark: SparkSession, folder: str) -> DataFrame:
    """Production burns per ordered part by exact nest name, no time limit."""
    return burn_ops.burned_qty(_order_parts(spark, folder), tables.read_table(spark, folder, tables.BURN_ARCHIVE))


def run_burned_qty_fuzzy(spark: SparkSession, folder: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Burns per ordered part before the last upstream batch, by the name-variant LIKE rule."""
    cutoff = batch_cutoff(parse_as_of(as_of))
    return burn_ops.burned_qty_fuzzy(
        _order_parts(spark, folder), tables.read_table(spark, folder, tables.BURN_ARCHIVE), cutoff
    )


def before_batch_cutoff(burn_archive: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Archive rows the four-hourly upstream batch has already sent as of ``as_of``.

    Columns and repeated rows are kept as stored; the predicate reaches the scan.
    """
    return burn_archive.filter(F.col("arc_ts") < cutoff_literal(as_of))


def run_before_batch_cutoff(spark: SparkSession, folder: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    return before_batch_cutoff(tables.read_table(spark, folder, tables.BURN_ARCHIVE), parse_as_of(as_of))


def duplicate_burns(burn_archive: DataFrame) -> DataFrame:
    """Archive rows delivered more than once: one row per repeated ``arc_id`` with its copy count.

    Copies are equal in every column, so grouping by all of them hashes and never sorts.
    """
    return (
        burn_archive.groupBy("arc_id", "part_name", "qty", "arc_ts")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def run_duplicate_burns(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_burns(tables.read_table(spark, folder, tables.BURN_ARCHIVE))


def part_burn_dates(parts: DataFrame, burn_archive: DataFrame) -> DataFrame:
    """Distinct calendar dates on which any of ``parts`` was burned (any work order).

    The archive is reduced to distinct (name, date) pairs before it meets the
    parts, so a hot name costs at most one row per day.
    """
    names = parts.select(nest_name("part").alias("part_name")).distinct()
    days = (
        burn_archive.filter(F.col("trans_type") == F.lit(tables.BURNED))
        .select(key_form("part_name").alias("part_name"), F.to_date("arc_ts").alias("burn_date"))
        .distinct()
    )
    return days.join(names, "part_name", "left_semi").select("burn_date").distinct().orderBy("burn_date")


def run_part_burn_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which any part with an open order was burned."""
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    parts = wo.filter(F.col("is_open")).select("part").distinct()
    return part_burn_dates(parts, tables.read_table(spark, folder, tables.BURN_ARCHIVE))
