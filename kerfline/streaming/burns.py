"""Burned quantities kept current while the cutting archive streams in.

The archive arrives as Parquet files in a landing folder, in the order its
rows were loaded (``loaded_at``); rows may be late relative to
their cut time, and an archive row may be delivered twice.  Both jobs are
Structured Streaming queries with their progress in a checkpoint folder.

Every micro-batch adds its rows to the table's ``rows``, kept by load date, and
then counts the dates that it touched anew.  Copies of a row share its load time,
so each date drops its own repeats, and neither the order of files nor their
lateness matters.  A replayed batch replaces its own folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerfline.functions.keys import key_form
from kerfline.operators.burns import NOT_PRODUCTION
from kerfline.sources.tables import BURNED
from kerfline.streaming.changelog import BATCH, batch_writer, current_versions

ARCHIVE_SCHEMA = (
    "arc_id bigint, part_name string, wo string, qty bigint, trans_type string, "
    "arc_ts timestamp, loaded_at timestamp"
)
# Upstream batches run every four hours at hh:30 (00:30, 04:30, ...).
BATCH_WINDOW = "4 hours"
BATCH_OFFSET = "30 minutes"
LOAD_DATE = "load_date"
_ROWS = f"arc_id bigint, part_name string, qty bigint, arc_ts timestamp, {LOAD_DATE} date"


def archive_stream(spark: SparkSession, landing: str, files_per_trigger: int = 64) -> DataFrame:
    """The landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(ARCHIVE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _start(
    counted: DataFrame, subtotals: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, name: str, available_now: bool
) -> StreamingQuery:
    """Keep ``subtotals`` per load date of the counted rows in ``table``."""
    # Dates stand above batches in the path, so a batch lists and reads only the dates it touches.
    rows_folder, write_subtotals = f"{table.rstrip('/')}/rows", batch_writer(f"{table.rstrip('/')}/subtotals")
    rows = counted.select(
        "arc_id", key_form("part_name").alias("part_name"), "qty", "arc_ts", F.to_date("loaded_at").alias(LOAD_DATE)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The dates are noted as the rows are written, so the arrivals are read once.
        noted = Observation()
        own = batch.observe(noted, F.collect_set(F.coalesce(F.col(LOAD_DATE).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))).alias("dates"))
        own = own.withColumn(BATCH, F.lit(batch_id)).write.partitionBy(LOAD_DATE, BATCH)
        own.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(rows_folder)
        if touched := noted.get["dates"]:
            dates = [f"{rows_folder}/{LOAD_DATE}={date}" for date in touched]
            held = spark.read.schema(f"{_ROWS}, {BATCH} bigint").option("basePath", rows_folder).parquet(*dates)
            write_subtotals(subtotals(held.drop(BATCH).distinct()), batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(name).start()


def production_burns(archive: DataFrame) -> DataFrame:
    return archive.filter((F.col("trans_type") == BURNED) & (F.col("wo").isNull() | ~F.col("wo").isin(*NOT_PRODUCTION)))


def name_subtotals(rows: DataFrame) -> DataFrame:
    """Burned quantity per load date and nest name."""
    return rows.groupBy(LOAD_DATE, "part_name").agg(F.sum("qty").alias("qty"))


def window_subtotals(rows: DataFrame) -> DataFrame:
    """Burned quantity and row count per load date, nest name and upstream batch window."""
    window = F.window("arc_ts", BATCH_WINDOW, startTime=BATCH_OFFSET)
    sums = rows.groupBy(LOAD_DATE, "part_name", window.alias("w")).agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("rows"))
    return sums.select(LOAD_DATE, "part_name", F.col("w.start").alias("window_start"), "qty", "rows")


def start_burn_totals(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_trigger: int = 64
) -> StreamingQuery:
    """Start (or resume) the running totals of production burns; updates go to ``table``."""
    stream = production_burns(archive_stream(spark, landing, files_per_trigger))
    return _start(stream, name_subtotals, table, checkpoint, "burn_totals", available_now)


def burn_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals: (part_name, qty)."""
    dates = current_versions(
        spark, f"{table.rstrip('/')}/subtotals", [LOAD_DATE, "part_name"], f"{LOAD_DATE} date, part_name string, qty bigint"
    )
    return dates.groupBy("part_name").agg(F.sum("qty").alias("qty"))


def start_burns_per_batch(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_trigger: int = 64
) -> StreamingQuery:
    """Start (or resume) the per-window query; windows are updated as rows arrive."""
    stream = archive_stream(spark, landing, files_per_trigger).filter(F.col("trans_type") == BURNED)
    return _start(stream, window_subtotals, table, checkpoint, "burns_per_batch", available_now)


def burns_per_batch(spark: SparkSession, table: str) -> DataFrame:
    """Current per-window totals: (part_name, window_start, qty, rows)."""
    dates = current_versions(
        spark,
        f"{table.rstrip('/')}/subtotals",
        [LOAD_DATE, "part_name", "window_start"],
        f"{LOAD_DATE} date, part_name string, window_start timestamp, qty bigint, rows bigint",
    )
    return dates.groupBy("part_name", "window_start").agg(F.sum("qty").alias("qty"), F.sum("rows").alias("rows"))
