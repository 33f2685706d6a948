"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from kerfline.session import scratch_folder


def staged(rows: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """The rows written to a new table under the shared checkpoint folder, read back.

    Cuts lineage, so a lost executor costs one reread and no recomputation.  The
    written table's size is known to the planner, which broadcasts it only when
    it is small.
    """
    folder = scratch_folder(rows.sparkSession, purpose)
    rows.write.option("compression", codec).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def grouped(batches: Iterable[pa.RecordBatch], keys: list[str], least_rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``least_rows`` rows, cut only where one of the keys changes.

    The batches must arrive sorted so that rows with equal keys are neighbours.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        last = _last_group_start(batch, keys)
        if last == 0 and len(held) == 1:
            continue
        if last > 0:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, last)])
            held = [batch.slice(last)]
            rows = held[0].num_rows
    if held:
        yield pa.Table.from_batches(held)


def _last_group_start(batch: pa.RecordBatch, keys: list[str]) -> int:
    """Row at which the batch's last group begins; 0 if the batch is one group."""
    start = 0
    for key in keys:
        column = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        differs = (column != column[-1]).nonzero()[0]
        if len(differs):
            start = max(start, int(differs[-1]) + 1)
    return start
