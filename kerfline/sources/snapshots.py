"""Writing a job's result as a new table snapshot beside its inputs.

Patch and sync jobs produce the next version of a table.  The new version is
always written to its own folder: overwriting the table the job is still
reading would let Spark delete input files before the plan has read them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def _same_place(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        for scheme in ("file://", "file:"):
            if p.startswith(scheme):
                p = p[len(scheme):]
        return os.path.normpath(p).rstrip("/")

    return norm(a) == norm(b)


def write_snapshot(df: DataFrame, target: str, inputs: tuple[str, ...] = (), partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as Parquet to ``target`` and return it.

    Refuses a ``target`` that is one of the ``inputs``, and an existing
    ``target`` (the write mode is ``errorifexists``), so a snapshot never
    replaces a table in place.
    """
    for path in inputs:
        if _same_place(path, target):
            raise ValueError(f"snapshot target {target} is one of the job's inputs")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
