"""Confirmation files parsed as they land, into the typed confirmation-line table.

Files land whole in a folder (as Parquet rows of dir, file_name, line_no,
line).  Each micro-batch is parsed with the same rules as the batch ingest;
kept lines go to ``<table>/batch_id=<n>`` and rejected ones to
``<quarantine>/batch_id=<n>``.  Both writes overwrite their batch folder, so a
batch that Spark replays after a failure replaces its own output; the
checkpoint's offset log makes a restart neither repeat nor skip a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerfline.operators import conf_lines as cl
from kerfline.sources.conf_folders import numbered_lines, split_files
from kerfline.sources.sinks import READY_SUFFIX
from kerfline.streaming.changelog import BATCH

CONF_SCHEMA = "dir string, file_name string, line_no int, line string"
LINE_COLUMNS = ("dir_rank", "file_name", "line_no", "part", "wbs", "qty", "raw_material", "area", "loc", "plant", "fields")


_READY = READY_SUFFIX.replace(".", r"\.")
# The folder that holds a file, and the path of a file that is a folder of parts.
IN_FOLDER = rf"/([^/]+)/[^/]+{_READY}(?:/[^/]+)?$"
PARTED = rf"^(.*/[^/]+{_READY})/[^/]+$"


def parse_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed and rejected lines of one batch of raw lines (the batch-ingest rules)."""
    return cl.parse_lines(cl.prepared_lines(batch))


def start_conf_files(
    spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str, files_per_trigger: int = 64, available_now: bool = True
) -> StreamingQuery:
    stream = spark.readStream.schema(CONF_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        typed, rejected = parse_batch(batch)
        typed.select(*LINE_COLUMNS).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/{BATCH}={batch_id}")
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName("conf_files").start()


def start_conf_text_files(
    spark: SparkSession,
    root: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    folders: tuple[str, ...] = (cl.PROCESSED, cl.DELETED, cl.TEMP),
    files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse plain confirmation files as they land in ``<root>/<folder>/``.

    Each file is read whole (``wholetext``), so it never straddles two micro-batches;
    the folder it is in is its ``dir``.  A file may itself be a folder of part files,
    which lands complete; the lines before a part are counted in its earlier
    parts, whichever batch brings them.  Lines are numbered
    within their file and parsed as in :func:`start_conf_files`, with the
    same replay-safe per-batch output folders.
    """
    stream = (
        spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
        .text(f"{root.rstrip('/')}/*/*{READY_SUFFIX}", wholetext=True)
        .select(F.input_file_name().alias("_path"), "value")
        .withColumn("dir", F.regexp_extract("_path", IN_FOLDER, 1))
        .filter(F.col("dir").isin(*folders))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        own = split_files(batch)
        # At most one folder per file of the trigger.
        parted = [r[0] for r in own.select(F.regexp_extract("_path", PARTED, 1)).distinct().collect() if r[0]]
        lines = own.select("dir", "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "_path")
        if parted:
            whole = batch.sparkSession.read.text(parted, wholetext=True).select(
                F.regexp_extract(F.input_file_name(), IN_FOLDER, 1).alias("dir"), F.input_file_name().alias("_path"), "value"
            )
            arrived = own.select("_path").distinct()
            lines = lines.filter(F.regexp_extract("_path", PARTED, 1) == "").drop("_path").unionByName(
                numbered_lines(split_files(whole), keep_path=True).join(arrived, "_path", "left_semi").drop("_path")
            )
        else:
            lines = lines.drop("_path")
        typed, rejected = parse_batch(lines)
        typed.select(*LINE_COLUMNS).write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/{BATCH}={batch_id}")
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName("conf_text_files").start()


def conf_lines(spark: SparkSession, table: str) -> DataFrame:
    """The typed confirmation-line table written by the stream."""
    return spark.read.parquet(table).drop(BATCH)
