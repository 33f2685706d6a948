"""Order grids, bulk-load results and label lists read off ERP screens.

These inputs are small per order but many orders are processed at once, so
every rule is a grouped aggregate or a join, never a loop over orders:

* ``order_rows`` (order_no, seq, text, active): one row of an order's
  operation or component grid, in screen order ``seq``;
* ``load_results`` (order_no, seq, part, qty, result): one line of a bulk
  load log, in log order;
* ``label_requests`` (part, qty) and ``label_listing`` (pos, text): requested
  part labels and the on-screen list they are printed from.

"Rows before the first stop row of the order" is computed as the order's
smallest stop ``seq`` (an aggregate that combines map-side) joined back to the
rows, so an order with many rows never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.functions.keys import key_form, truncated_qty

CONSUMPTION_TOKEN = "MATLCONS"
# A bulk-load line that saved its order reads exactly like this.
SAVED_PATTERN = "^Order number [0-9]{10} saved$"
# The load result that means the order's consumption operation was deleted.
DELETED_OPERATION = "Selection of deleted operations not allowed"
# Operation numbers for a new consumption operation: the usual one, and the
# one used when the usual one exists as a deleted operation.
OPERATION_NUMBER = "0444"
OPERATION_NUMBER_AFTER_DELETE = "0454"
# Fixed fields of the re-entered operation: control key and work centre.
OPERATION_CONTROL_KEY = "ZP01"
OPERATION_WORK_CENTER = "2034"
# Fixed fields of a re-entered component: unit, item category, backflush flag, storage.
COMPONENT_UNIT = "EA"
COMPONENT_ITEM_CATEGORY = "L"
COMPONENT_BACKFLUSH = "0"
COMPONENT_STORAGE = "PROD"


def grid_tokens(text: Column | str = "text") -> Column:
    """The row's text split on spaces and line breaks (an empty text is one empty token)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.split(F.coalesce(t, F.lit("")), "[ \n]", -1)


def has_operation(order_rows: DataFrame, token: str = CONSUMPTION_TOKEN) -> DataFrame:
    """(order_no, has_operation): whether any row of the order contains ``token``, ignoring case."""
    hit = F.coalesce(F.upper(F.col("text")).contains(token.upper()), F.lit(False))
    return order_rows.groupBy("order_no").agg(F.bool_or(hit).alias("has_operation"))


def _before_first(order_rows: DataFrame, stop: Column) -> DataFrame:
    """Rows of each order whose seq is below the order's first stop row (all rows when none)."""
    stops = order_rows.filter(stop).groupBy(F.col("order_no").alias("_o")).agg(F.min("seq").alias("_stop"))
    joined = order_rows.join(stops, order_rows["order_no"].eqNullSafe(stops["_o"]), "left")
    return joined.filter(F.col("_stop").isNull() | (F.col("seq") < F.col("_stop"))).drop("_o", "_stop")


def removable_operations(order_rows: DataFrame, token: str = CONSUMPTION_TOKEN) -> DataFrame:
    """Active rows holding the exact token ``token``, before the order's first empty row.

    An empty grid row reads as exactly three tokens.
    """
    tokens = grid_tokens()
    rows = order_rows.withColumn("_tokens", tokens)
    kept = _before_first(rows, F.size("_tokens") == 3)
    return kept.filter(F.col("active") & F.array_contains("_tokens", token)).drop("_tokens")


def blank_components(order_rows: DataFrame) -> DataFrame:
    """Active single-token rows (an empty text counts) before the order's first single token of length 4."""
    rows = order_rows.withColumn("_tokens", grid_tokens())
    single = F.size("_tokens") == 1
    kept = _before_first(rows, single & (F.length(F.col("_tokens")[0]) == 4))
    return kept.filter(single & F.col("active")).drop("_tokens")


def split_load_results(load_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(saved, pending): a line is saved when its whole result is the save message; null is pending."""
    saved = F.coalesce(F.col("result").rlike(SAVED_PATTERN), F.lit(False))
    return load_results.filter(saved), load_results.filter(~saved)


def component_plan(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One consumption operation per pending order, and its components for re-entry.

    The operation number is the after-delete one when any line of the order
    reports the deleted-operation message.  Every pending line of an order is
    kept, also when the order reappears later in the log.
    Operations: (order_no, operation, token, control_key, work_center).
    Components: (order_no, seq, part, qty, unit, item_category, operation,
    backflush, storage), qty truncated to a whole number.
    """
    deleted = F.coalesce(F.col("result") == F.lit(DELETED_OPERATION), F.lit(False))
    per_order = pending.groupBy("order_no").agg(F.bool_or(deleted).alias("_deleted"))
    number = F.when(F.col("_deleted"), F.lit(OPERATION_NUMBER_AFTER_DELETE)).otherwise(F.lit(OPERATION_NUMBER))
    operations = per_order.select(
        "order_no",
        number.alias("operation"),
        F.lit(CONSUMPTION_TOKEN).alias("token"),
        F.lit(OPERATION_CONTROL_KEY).alias("control_key"),
        F.lit(OPERATION_WORK_CENTER).alias("work_center"),
    )
    components = pending.join(operations.select("order_no", "operation"), "order_no", "inner").select(
        "order_no",
        "seq",
        "part",
        truncated_qty("qty").alias("qty"),
        F.lit(COMPONENT_UNIT).alias("unit"),
        F.lit(COMPONENT_ITEM_CATEGORY).alias("item_category"),
        "operation",
        F.lit(COMPONENT_BACKFLUSH).alias("backflush"),
        F.lit(COMPONENT_STORAGE).alias("storage"),
    )
    return operations, components


# Labels in a range at each step of laying out the print queue.
LABEL_RANGES = (10**8, 10**4, 1)


def label_totals(label_requests: DataFrame) -> DataFrame:
    """(part, labels): requested labels summed per key-form part."""
    return label_requests.groupBy(key_form("part").alias("part")).agg(F.sum(truncated_qty("qty")).cast("bigint").alias("labels"))


def label_queue(label_listing: DataFrame, totals: DataFrame) -> DataFrame:
    """The print queue: one row per label, (pos, part, label_no), in listing order.

    Each listing row's first token, without dots, names a part.  The listing
    ends at its first unreadable row (no token).  A part's first occurrence
    gets all its labels; later occurrences and parts without requested
    labels are skipped.

    A part's labels are laid out as ranges of ever fewer labels, which are dealt to
    tasks before the last step, so no row or task holds all labels of a part.
    """
    token = F.regexp_replace(F.get(F.split(F.trim(F.coalesce(F.col("text"), F.lit(""))), r"\s+", -1), 0), r"\.", "")
    rows = label_listing.select("pos", F.upper(token).alias("part"), F.col("text"))
    unreadable = F.col("text").isNull() | (F.trim(F.col("text")) == "")
    end = rows.filter(unreadable).agg(F.min("pos")).first()[0]
    readable = rows.filter(F.col("pos") < F.lit(end)) if end is not None else rows
    first = readable.groupBy("part").agg(F.min("pos").alias("pos"))
    queued = first.join(totals.filter(F.col("labels") > 0), "part", "inner")
    ranges = queued.select("pos", "part", F.lit(1).cast("bigint").alias("label_no"), F.col("labels").alias("_last"))
    for size in LABEL_RANGES:
        starts = F.sequence("label_no", "_last", F.lit(size).cast("bigint"))
        last = F.least("_last", F.col("label_no") + (size - 1))
        ranges = ranges.select("pos", "part", F.explode(starts).alias("label_no"), "_last").withColumn("_last", last)
        if size == LABEL_RANGES[-2]:
            ranges = ranges.repartition("pos", "label_no")
    return ranges.drop("_last")
