"""Writers for the shop's outbound files: confirmation files, CSV reports and sheets.

Spark writes a "file" as a folder of part files.  Where the order of rows
matters (confirmation lines sorted as text, the transfer sheet), the rows are
sorted by a range exchange before the write, so each part file holds one
contiguous range and the part files in name order hold the rows in order.  No
writer gathers its rows into one task.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.session import scratch_folder

# Confirmation files are picked up by name: Production_<yyyyMMddHHmmss>.ready.
READY_PREFIX = "Production_"
READY_SUFFIX = ".ready"


def ready_file_name(as_of: dt.datetime) -> str:
    """The name the ERP inbound poller expects for a confirmation file written at ``as_of``."""
    return f"{READY_PREFIX}{as_of:%Y%m%d%H%M%S}{READY_SUFFIX}"


def text_order(line: str = "line") -> Column:
    """Sort key of a confirmation line: its tab-separated fields, compared field by field as text."""
    return F.split(F.col(line), "\t")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_conf_lines(
    lines: DataFrame,
    outbox: str,
    as_of: dt.datetime,
    order: Sequence[Column] = (),
    line: str = "line",
) -> str | None:
    """Write tab-joined confirmation lines as ``<outbox>/Production_<yyyyMMddHHmmss>.ready``.

    The lines are written once, into a hidden staging folder beside the
    target (``_`` prefix, so neither Spark readers nor a ``*.ready`` poller
    see it), and the folder is renamed into place only when complete.  When
    no line was written the staging folder, made by this call, is removed
    and ``None`` is returned: an empty confirmation file would be posted as
    a batch with nothing in it.  A null line is written as an empty one.
    The target must not exist yet (names carry the time, so a second run in
    the same second is refused rather than mixed in).  With ``order``, the
    lines are written in that order (see the module note).
    """
    spark = lines.sparkSession
    name = ready_file_name(as_of)
    target = f"{outbox.rstrip('/')}/{name}"
    staging = f"{outbox.rstrip('/')}/_{name}.inprogress-{uuid.uuid4().hex[:8]}"
    fs, final = _file_system(spark, target)
    if fs.exists(final):
        raise FileExistsError(target)
    body = lines.orderBy(*order) if order else lines
    body.select(F.coalesce(F.col(line), F.lit("")).alias("value")).write.mode("errorifexists").text(staging)
    staged = _file_system(spark, staging)[1]
    if spark.read.text(staging).isEmpty():
        fs.delete(staged, True)
        return None
    if not fs.rename(staged, final):
        raise OSError(f"could not move {staging} to {target}")
    return target


def write_report(
    df: DataFrame,
    path: str,
    header: Sequence[str] | None = None,
    mode: str = "errorifexists",
    order: Sequence[Column] = (),
) -> str:
    """Write ``df`` as a CSV report.

    ``header`` renames the columns in order and writes them as the first line
    of every part file; ``None`` writes no header.  ``mode`` is Spark's save
    mode (``append`` for logs that grow run by run); by default a target that
    already exists is refused.  Nulls are empty cells.
    """
    out = df.orderBy(*order) if order else df
    if header is not None:
        if len(header) != len(out.columns):
            raise ValueError(f"header has {len(header)} names for {len(out.columns)} columns")
        out = out.toDF(*header)
    out.write.mode(mode).option("header", "true" if header is not None else "false").csv(path)
    return path


def output_folder(spark: SparkSession, out: str | None, job: str) -> str:
    """``out``, or else a new folder for this run of ``job`` under the shared checkpoint folder."""
    return (out or scratch_folder(spark, job)).rstrip("/")


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a new Parquet table and read back, so that further outputs don't compute it again."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a Parquet table; by default refuses a target that already exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
