"""Burned pieces per nest name, work-order class and day, kept current as archive batches load.

Sums over the whole archive are asked for several times a day, while only the newest
rows change.  The rollup adds up each loaded batch once (see
:mod:`kerfline.streaming.incremental`).  A total up to a cutoff is then the days before
it, from the rollup, and the rows of the cutoff's own day, from the loaded table.  Late
rows arrive in a later batch and count toward the day they were cut on.

Each update writes the sums of all batches that came since the last one to its own
folder, numbered by the first of them, and records it only then.  An update that stops
before that is written anew under the same number; readers ignore it until it is recorded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.cutoff import cutoff_literal
from kerfline.operators.burns import NOT_PRODUCTION
from kerfline.sources.tables import is_burned
from kerfline.streaming.incremental import BATCH_COLUMN, BURN_COLUMNS, PROGRESS, committed

DAY_SCHEMA = f"part_name string, wo_class string, burn_date date, qty bigint, {BATCH_COLUMN} bigint"


def _burned(spark: SparkSession, table: str, first: int, end: int) -> DataFrame:
    """Burned rows of the batches from ``first`` up to ``end``, which is left out, with their work-order class."""
    batch = F.col(BATCH_COLUMN)
    rows = spark.read.option("basePath", table).parquet(table).filter((batch >= first) & (batch < end) & is_burned())
    return rows.select(*BURN_COLUMNS, F.when(F.col("wo").isin(*NOT_PRODUCTION), F.col("wo")).alias("wo_class"))


def update_rollup(spark: SparkSession, table: str, rollup: str) -> int:
    """Add the batches of the loaded ``table`` that ``rollup`` lacks; returns how many there were."""
    done, loaded = committed(spark, rollup)[0], committed(spark, table)[0]
    if done == loaded:
        return 0
    days = _burned(spark, table, done, loaded).groupBy("part_name", "wo_class", F.to_date("arc_ts").alias("burn_date"))
    days.agg(F.sum("qty").cast("bigint").alias("qty")).write.mode("overwrite").parquet(f"{rollup.rstrip('/')}/{BATCH_COLUMN}={done}")
    record = spark.createDataFrame([(loaded - 1,)], "batch bigint")
    record.coalesce(1).write.mode("append").json(f"{rollup.rstrip('/')}/{PROGRESS}")
    return loaded - done


def burned_by_day(spark: SparkSession, rollup: str) -> DataFrame:
    """Burned pieces as of the last update: (part_name, wo_class, burn_date, qty).

    ``wo_class`` is the work order of extra plates and remakes, and null for all production.
    """
    return _days(spark, rollup).groupBy("part_name", "wo_class", "burn_date").agg(F.sum("qty").alias("qty"))


def _days(spark: SparkSession, rollup: str) -> DataFrame:
    return spark.read.schema(DAY_SCHEMA).parquet(rollup).filter(F.col(BATCH_COLUMN) < committed(spark, rollup)[0])


def burned_by_name(
    spark: SparkSession,
    table: str,
    rollup: str,
    excluded_wo: tuple[str, ...] = NOT_PRODUCTION,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Total burned quantity per nest name, (part_name, qty), as of the last update of ``rollup``.

    Equals the same sum over the archive.  ``excluded_wo`` may list extra plates and
    remakes only, since the rollup tells no other work orders apart.  Only with a
    ``cutoff``, and only for its own day, are rows of the loaded ``table`` read.
    """
    if not set(excluded_wo) <= set(NOT_PRODUCTION):
        raise ValueError(f"the rollup can leave out {NOT_PRODUCTION} only, not {excluded_wo}")
    counts = F.col("wo_class").isNull() | ~F.col("wo_class").isin(*excluded_wo)
    totals = _days(spark, rollup).filter(counts)
    if cutoff is not None:
        day = dt.datetime.combine(cutoff.date(), dt.time())
        rows = _burned(spark, table, 0, committed(spark, rollup)[0]).filter(
            counts & (F.col("arc_ts") >= F.lit(day).cast("timestamp_ntz")) & (F.col("arc_ts") < cutoff_literal(cutoff))
        )
        totals = totals.filter(F.col("burn_date") < F.lit(day.date())).select("part_name", "qty").unionByName(rows.select("part_name", "qty"))
    return totals.groupBy("part_name").agg(F.sum("qty").alias("qty"))
