"""A replay-safe table sink for streaming updates.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key it touched.  Each micro-batch is written to its own folder
``<table>/batch_id=<n>`` with overwrite, so when Spark replays a batch after
a failure (same id, same input offsets) the folder is simply rewritten and
nothing is counted twice.  The current table is the last version of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")

    return write


def current_versions(spark: SparkSession, table: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The last written version of every key (columns without ``batch_id``).

    The reduction is a ``max_by`` per key, which combines map-side, so a key
    updated in many batches costs one row per task before the shuffle.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} bigint")
    versions = reader.parquet(table)
    values = [c for c in versions.columns if c not in keys and c != BATCH]
    last = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
