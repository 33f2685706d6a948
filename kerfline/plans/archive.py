"""The incremental archive load as a job, and the jobs that read its daily rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.cutoff import batch_cutoff, parse_as_of
from kerfline.functions.keys import key_form
from kerfline.operators.burns import EXTRAS_ONLY, qty_by_pattern
from kerfline.plans.burns import DEFAULT_AS_OF
from kerfline.plans.confirmations import gap_to_totals
from kerfline.session import scratch_folder
from kerfline.sources import tables
from kerfline.sources.sinks import output_folder
from kerfline.streaming import burn_rollup, incremental


def monthly_limits(first: dt.datetime | None, last: dt.datetime | None) -> list[dt.datetime | None]:
    """Month starts after ``first`` and up to ``last``, followed by ``None`` (everything left)."""
    limits: list[dt.datetime | None] = []
    while first is not None and last is not None:
        first = dt.datetime(first.year + (first.month == 12), first.month % 12 + 1, 1)
        if first > last:
            break
        limits.append(first)
    return limits + [None]


def run_ingest_burn_archive_incremental(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the archive into ``table`` (a new folder under the checkpoint folder by default).

    Already committed batches of an existing ``table`` are skipped, so calling
    this again after a stop resumes the load.
    """
    archive = tables.read_table(spark, folder, tables.BURN_ARCHIVE)
    target = table or scratch_folder(spark, "burns")
    first, last = archive.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    incremental.load_until(spark, archive, target, monthly_limits(first, last))
    return incremental.burns_table(spark, target)


def _refreshed(spark: SparkSession, folder: str, out: str | None) -> tuple[str, str]:
    """Load what is new in the archive and add it to the rollup: the folders of both tables under ``out``."""
    out = output_folder(spark, out, "burn-rollup")
    table, rollup = f"{out}/burns", f"{out}/days"
    incremental.load_batch(spark, tables.read_table(spark, folder, tables.BURN_ARCHIVE), table, None)
    burn_rollup.update_rollup(spark, table, rollup)
    return table, rollup


def run_burned_by_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pieces burned per nest name, work-order class and day, from a rollup in ``out`` brought up to date first."""
    return burn_rollup.burned_by_day(spark, _refreshed(spark, folder, out)[1])


def run_confirmation_gap_by_rollup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How much more was burned than confirmed, reading only new archive rows when ``out`` is used again."""
    by_name = burn_rollup.burned_by_name(spark, *_refreshed(spark, folder, out))
    return gap_to_totals(tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT)), by_name)


def run_burned_qty_by_rollup(
    spark: SparkSession, folder: str, as_of: dt.datetime | str = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Burns per ordered part before the last upstream batch: past days from the rollup, the cutoff's day row by row."""
    cutoff = batch_cutoff(parse_as_of(as_of))
    by_name = burn_rollup.burned_by_name(spark, *_refreshed(spark, folder, out), EXTRAS_ONLY, cutoff)
    parts = tables.read_table(spark, folder, tables.ORDER_EXPORT).select(key_form("part").alias("part")).distinct()
    return qty_by_pattern(parts, by_name)
