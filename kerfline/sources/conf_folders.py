"""Reading confirmation files from their folders into the confirmation-line table.

Confirmation files are short text files, one production confirmation per
line, kept in a folder per state (processed, deleted and the temporary
folder).  A file is read whole by one task (files are small) and split into
numbered lines, so every line keeps its position in its file.  A file that
Spark itself wrote (a ``.ready`` folder of part files) is numbered across its
part files in part-file order, so reading back what the writers produce gives
the lines in the order they were written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerfline.sources.sinks import READY_SUFFIX


def read_conf_folders(spark: SparkSession, folders: Mapping[str, str], pattern: str = f"*{READY_SUFFIX}") -> DataFrame:
    """(dir, file_name, line_no, line) of every confirmation file in ``folders``.

    ``folders`` maps a folder's kind (the ``dir`` value, e.g. ``processed``)
    to its path; ``pattern`` selects the files in it.  ``line_no`` counts
    from 1 within a file.  A final line break ends the last line without
    adding an empty one; an empty file has no lines; a trailing carriage
    return stays on its line, as it is in the file.
    """
    frames = []
    for kind, path in folders.items():
        raw = spark.read.text(f"{path.rstrip('/')}/{pattern}", wholetext=True)
        frames.append(raw.select(F.lit(kind).alias("dir"), F.input_file_name().alias("_path"), "value"))
    if not frames:
        return spark.createDataFrame([], "dir string, file_name string, line_no int, line string")
    files = frames[0]
    for f in frames[1:]:
        files = files.unionByName(f)

    return numbered_lines(split_files(files))


def numbered_lines(lines: DataFrame, keep_path: bool = False) -> DataFrame:
    """Split lines numbered from 1 across all part files of their file."""
    # Lines of earlier part files of the same file (one row per physical file).
    per_part = lines.groupBy("dir", "file_name", "_path").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("dir", "file_name").orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_path", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return lines.join(offsets, "_path", "inner").select(
        "dir",
        "file_name",
        (F.col("_offset") + F.col("_pos") + 1).cast("int").alias("line_no"),
        "line",
        *(["_path"] if keep_path else []),
    )


def split_files(files: DataFrame) -> DataFrame:
    """Numbered lines of whole files: (dir, _path, file_name, _pos, line) from (dir, _path, value).

    ``_pos`` is the 0-based line within the physical file; ``file_name`` is the
    ``.ready`` name, whether it is the file itself or the folder it sits in.
    """
    ready = F.regexp_extract("_path", r"([^/]+" + READY_SUFFIX.replace(".", r"\.") + r")(/[^/]+)?$", 1)
    base = F.regexp_extract("_path", r"([^/]+)$", 1)
    body = F.regexp_replace("value", "\n$", "")
    return files.filter(F.col("value") != "").select(
        "dir",
        "_path",
        F.when(ready != "", ready).otherwise(base).alias("file_name"),
        F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line"),
    )
