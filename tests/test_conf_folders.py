"""Reading confirmation files from folders, and the round trip with the file writer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kerfline.sources import sinks
from kerfline.sources.conf_folders import read_conf_folders

from .conftest import scale_folder


def test_plain_files(spark, tmp_path):
    # Made-up confirmation files: CRLF endings, a final line break, an empty file, a blank line.
    processed = tmp_path / "processed"
    deleted = tmp_path / "deleted"
    processed.mkdir()
    deleted.mkdir()
    (processed / "Production_20260101000000.ready").write_bytes(b"A-1\t0010\r\nB-2\t0020\r\n")
    (processed / "Production_20260102000000.ready").write_bytes(b"")
    (deleted / "Production_20260103000000.ready").write_bytes(b"C-3\t0010\n\nD-4")
    (deleted / "notes.txt").write_bytes(b"not a confirmation file\n")
    df = read_conf_folders(spark, {"processed": str(processed), "deleted": str(deleted)})
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        ("deleted", "Production_20260103000000.ready", 1, "C-3\t0010"),
        ("deleted", "Production_20260103000000.ready", 2, ""),
        ("deleted", "Production_20260103000000.ready", 3, "D-4"),
        ("processed", "Production_20260101000000.ready", 1, "A-1\t0010\r"),
        ("processed", "Production_20260101000000.ready", 2, "B-2\t0020\r"),
    ]


def test_round_trip_with_writer(spark, tmp_path):
    table = spark.read.parquet(f"{scale_folder('sf0.001')}/conf_files.parquet")
    lines = table.filter(F.col("dir") == "processed").select("line", "file_name", "line_no")
    outbox = tmp_path / "outbox"
    order = [F.col("file_name"), F.col("line_no")]
    path = sinks.write_conf_lines(lines.repartition(4), str(outbox), dt.datetime(2026, 5, 6, 7, 8, 9), order=order)
    back = read_conf_folders(spark, {"processed": str(outbox)})
    got = [r.line for r in back.orderBy("line_no").collect()]
    want = [r.line for r in lines.orderBy(*order).collect()]
    assert got == want
    names = {r.file_name for r in back.select("file_name").distinct().collect()}
    assert names == {path.rstrip("/").rsplit("/", 1)[-1]}
    assert sorted(r.line_no for r in back.collect()) == list(range(1, len(want) + 1))
