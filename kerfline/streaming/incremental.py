"""Batch-by-batch load of the cutting archive into the burns table.

Each call loads the archive rows whose ``loaded_at`` lies at or after the last
committed limit and at or before a new one.  Rows loaded exactly at the last
limit may have arrived since; those that the table already holds are left out.  The rows of a batch are written
to their own folder ``<table>/batch=<k>`` (overwrite), and only then is the
limit recorded in ``<table>/_progress``.  A load that stops between the two
steps is redone under the same batch number, replacing its partial output, so
after any stop and restart each archive row is in the table exactly once.

An archive row delivered twice is an exact copy (same ``loaded_at``), so both
copies fall in the same batch and the batch's own de-duplication removes the
repeat; no batch has to read the rows loaded before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.keys import key_form

PROGRESS = "_progress"
BATCH_COLUMN = "batch"
BURN_COLUMNS = ("arc_id", "part_name", "wo", "qty", "trans_type", "arc_ts", "loaded_at")


def _progress(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema("batch bigint, upto string, rows bigint").json(f"{table.rstrip('/')}/{PROGRESS}")
    except AnalysisException:
        return None


def committed(spark: SparkSession, table: str) -> tuple[int, dt.datetime | None]:
    """(number of committed batches, last committed limit); (0, None) for a new table."""
    log = _progress(spark, table)
    if log is None:
        return 0, None
    row = log.agg(F.max("batch").alias("b"), F.max_by("upto", "batch").alias("u")).first()
    if row is None or row["b"] is None:
        return 0, None
    return int(row["b"]) + 1, (dt.datetime.fromisoformat(row["u"]) if row["u"] else None)


def load_batch(spark: SparkSession, archive: DataFrame, table: str, limit: dt.datetime | None) -> int:
    """Load the next batch, up to ``limit`` (``None``: everything left); returns its number.

    The ``loaded_at`` range filter reaches the Parquet scan, so a batch reads
    only the row groups that can hold its rows.
    """
    batch, start = committed(spark, table)
    if start is not None and limit is not None and limit <= start:
        return batch - 1
    _write_batch(spark, archive, table, batch, start, limit)
    return batch


def _write_batch(
    spark: SparkSession, archive: DataFrame, table: str, batch: int, start: dt.datetime | None, limit: dt.datetime | None
) -> dt.datetime | None:
    """Write batch ``batch`` (rows from ``start`` on, up to ``limit``), then record it; returns the limit recorded."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz"))
    if limit is not None:
        cond = cond & (F.col("loaded_at") <= F.lit(limit).cast("timestamp_ntz"))
    else:
        # Rows without a load time come with a batch that takes everything left.
        cond = cond | F.col("loaded_at").isNull()
    # Copies are whole-row equal, so a distinct over the columns (arc_id among
    # them) removes them as a hash aggregate, without sorting the batch.
    rows = (
        archive.filter(cond)
        .select(*[key_form("part_name").alias("part_name") if c == "part_name" else F.col(c) for c in BURN_COLUMNS])
        .distinct()
    )
    if start is not None:
        held = spark.read.schema(f"arc_id bigint, loaded_at timestamp_ntz, {BATCH_COLUMN} bigint").parquet(table)
        held = held.filter((F.col(BATCH_COLUMN) < batch) & ((F.col("loaded_at") == F.lit(start).cast("timestamp_ntz")) | F.col("loaded_at").isNull()))
        held = held.select(F.col("arc_id").alias("_held"), F.col("loaded_at").alias("_held_at"))
        rows = rows.join(held, (F.col("arc_id") == F.col("_held")) & F.col("loaded_at").eqNullSafe(F.col("_held_at")), "left_anti")
    folder = f"{table.rstrip('/')}/{BATCH_COLUMN}={batch}"
    rows.write.mode("overwrite").parquet(folder)
    stats = spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last")).first()
    written = int(stats["n"])
    # An open-ended batch records the newest load time it took as its limit.
    reached = limit if limit is not None else max([t for t in (start, stats["last"]) if t is not None], default=None)
    upto = reached.isoformat(sep=" ") if reached is not None else None
    spark.createDataFrame([(batch, upto, written)], "batch bigint, upto string, rows bigint").coalesce(1).write.mode(
        "append"
    ).json(f"{table.rstrip('/')}/{PROGRESS}")
    return reached


def load_until(spark: SparkSession, archive: DataFrame, table: str, limits: list[dt.datetime | None]) -> None:
    """Load one batch per limit, skipping limits already committed.

    The progress log is read once at the start; after that this call is the
    only writer of the table, so it carries the committed state along.
    """
    batch, start = committed(spark, table)
    for limit in limits:
        if start is not None and limit is not None and limit <= start:
            continue
        start = _write_batch(spark, archive, table, batch, start, limit)
        batch += 1


def burns_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded burns: (arc_id, part_name, wo, qty, trans_type, arc_ts, loaded_at)."""
    return spark.read.parquet(table).select(*BURN_COLUMNS)
