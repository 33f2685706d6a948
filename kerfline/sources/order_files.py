"""Order exports saved as CSV files, bound by their column headers.

Exports differ in the order and number of their columns.  A CSV file whose cells may
hold line breaks is read by one task from its first line on, so that task finds the
header there and picks the columns by it: no list of headers on the driver.  A quick scan
finds the number of columns in use first, as every column that a row lacks is dear to read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.keys import key_form, order_class

ORDER_HEADERS = {
    "order_no": "Order",
    "part": "Material Number",
    "descr": "Material description",
    "qty": "Order quantity (GMEIN)",
    "wbs": "WBS Element",
    "shipment": "Occurrence",
    "plant": "Plant",
}
MOST_COLUMNS = 200
TOO_WIDE = "(more columns than can be read)"


def _csv(spark: SparkSession, cells: Sequence[str]) -> DataFrameReader:
    schema = ", ".join(f"{c} string" for c in cells)
    return spark.read.schema(schema).options(header="false", multiLine="true", quote='"', escape='"')


def _columns_in_use(spark: SparkSession, paths: str | list[str], cells: Sequence[str]) -> int:
    """The number of ``cells`` up to the last one that any row fills, at least 1.

    With a column left out, the parser gives each row all the others, and Spark doesn't raise
    an error for each that a row lacks.  It may then misread what follows a row of even more
    cells.  Headers come first in their files, so they always count in full.
    """
    rows = _csv(spark, [*cells, "left_out"]).option("columnPruning", "true").csv(paths)
    last = F.greatest(F.lit(1), *[F.when(F.col(c).isNotNull(), i) for i, c in enumerate(cells, 1)])
    return rows.agg(F.max(last)).first()[0] or 1


def read_by_header(spark: SparkSession, paths: str | Sequence[str], headers: dict[str, str], most_columns: int = MOST_COLUMNS) -> DataFrame:
    """file, missing and one text column per key of ``headers``, from CSV files or folders of them.

    A header must match whole; of several that match, the rightmost column counts.  Cells
    stay as written, and an empty cell is null.  A file that lacks a header gives one row
    that names what is ``missing``, and none of its data; elsewhere ``missing`` is null.
    A file without a single line gives nothing.
    """
    cells = [f"c{i}" for i in range(most_columns + 1)]
    paths = paths if isinstance(paths, str) else list(paths)
    raw = _csv(spark, cells).csv(paths)
    # Listed after raw, so that it knows each of its files.
    cells = cells[: _columns_in_use(spark, paths, cells)]
    raw = raw.select(F.col("_metadata.file_path").alias("file"), *cells)

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places, missing = None, [], []
        names = ["file", "missing", *headers]
        for batch in batches:
            start = 0
            runs = pc.run_end_encode(batch.column(0))
            for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                rows, start = batch.slice(start, end - start), end
                if path != file:
                    file = path
                    header = [column[0].as_py() for column in rows.columns[1:]]
                    header[0] = (header[0] or "").removeprefix("﻿")
                    found = {name: i for i, name in enumerate(header)}  # the last one stays
                    missing = [name for name in headers.values() if name not in found]
                    if len(header) > most_columns and header[-1] is not None:
                        missing = [TOO_WIDE]
                    if missing:
                        empty = [pa.array([None], pa.string())] * len(headers)
                        yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([missing], pa.list_(pa.string())), *empty], names)
                    places = [found.get(name, 0) + 1 for name in headers.values()]
                    rows = rows.slice(1)
                if rows.num_rows and not missing:
                    none = pa.nulls(rows.num_rows, pa.list_(pa.string()))
                    yield pa.RecordBatch.from_arrays([rows.column(0), none, *(rows.column(i) for i in places)], names)

    bound = raw.mapInArrow(bind, f"file string, missing array<string>, {', '.join(f'{name} string' for name in headers)}")
    return bound.select("file", "missing", *[F.when(F.col(name) != "", F.col(name)).alias(name) for name in headers])


def orders_of_files(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Canonical work orders, rows rejected for their quantity, and files that lack a header.

    ``rows`` come from ``read_by_header`` with ``ORDER_HEADERS`` and a ``row_no``.  Rows with
    a blank part are dropped.  A quantity that is empty or no number rejects its row.
    """
    qty = F.col("qty").try_cast("double").try_cast("bigint")
    filled = rows.filter(F.col("missing").isNull() & (F.trim("part") != ""))
    valid = filled.filter(qty.isNotNull()).select(
        "row_no",
        F.regexp_replace("order_no", r"\.0$", "").alias("order_no"),
        key_form("part").alias("part"),
        "descr",
        qty.alias("qty"),
        "wbs",
        F.col("shipment").try_cast("double").try_cast("bigint").alias("shipment"),
        "plant",
        order_class("order_no").alias("order_class"),
    )
    return valid, filled.filter(qty.isNull()).drop("missing"), rows.filter(F.col("missing").isNotNull()).select("file", "missing")
