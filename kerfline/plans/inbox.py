"""Jobs over typed inbox requests: field clean-up, logging and WBS assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.operators import inbox as inbox_ops
from kerfline.sources import side_tables, sinks, tables


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.INBOX_ITEMS)


def run_clean_inbox_fields_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Per-kind clean-up of every inbox item: (item_id, part, wbs, qty)."""
    return inbox_ops.clean_fields_by_kind(_items(spark, folder))


def run_clean_inbox_fields(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Full clean-up of every inbox item, written to ``out``/table and appended to the log ``out``/log."""
    out = sinks.output_folder(spark, out, "inbox-fields")
    cleaned = sinks.saved(inbox_ops.clean_fields_full(_items(spark, folder)), f"{out}/table")
    append_inbox_log(cleaned, f"{out}/log")
    return cleaned


def append_inbox_log(cleaned: DataFrame, log_path: str) -> None:
    """Append each cleaned item as a ``part,wbs,plant,qty`` text line (a null field is empty)."""
    line = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in ("part", "wbs", "plant", "qty")])
    cleaned.select(line.alias("value")).write.mode("append").text(log_path)


def run_resolve_inbox_requests(
    spark: SparkSession, folder: str, aliases: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Every accepted inbox request with the WBS that serves it (null when none can).

    Written to ``out``/cleaned, with ``out``/failures and ``out``/rejected beside it.
    """
    out = sinks.output_folder(spark, out, "inbox-requests")
    write_inbox_outputs(spark, folder, f"{out}/cleaned", f"{out}/failures", f"{out}/rejected", aliases)
    return spark.read.parquet(f"{out}/cleaned")


def write_inbox_outputs(
    spark: SparkSession,
    folder: str,
    cleaned_path: str,
    failures_path: str,
    rejected_path: str,
    aliases: DataFrame | None = None,
) -> None:
    """Run the resolution and write its three outputs.

    The cleaned items go to a new table, requests no candidate could serve are
    appended to the failures file as (part, wbs, qty) with the WBS as typed,
    and items with an unreadable or negative quantity go to the rejected side
    output.  The resolved table is written first and reused for both of its
    outputs, so the scans run once.
    """
    items = _items(spark, folder)
    resolved, rejected = inbox_ops.resolve_requests(items, tables.read_table(spark, folder, tables.WBS_CANDIDATES), aliases)
    done = sinks.saved(resolved, cleaned_path)
    typed = inbox_ops.clean_fields_by_kind(items).select("item_id", F.col("wbs").alias("typed_wbs"))
    failed = done.filter(F.col("wbs").isNull()).join(typed, "item_id").select("part", F.col("typed_wbs").alias("wbs"), "qty")
    failed.write.mode("append").option("header", "false").csv(failures_path)
    sinks.write_table(rejected, rejected_path)


def work_inbox_lists(items: DataFrame, candidates_path: str, aliases_path: str, out: str | None = None) -> DataFrame:
    """Serve the inbox from the hand-kept lists of candidates and aliases, and show what each candidate has left.

    Candidates are lines of part, quantity, WBS and shipment, aliases of a part as typed and
    the part meant.  One row per candidate line, written to ``out``/table: how many items
    took it and how many pieces, and its balance, which may be negative.  ``out``/candidates
    is the next list of candidates: the same lines with their balances.
    """
    spark = items.sparkSession
    listed = side_tables.read_numbered_table(spark, candidates_path, "part string, qty bigint, wbs string, shipment string")
    aliases = side_tables.read_numbered_table(spark, aliases_path, "part string, alias string")
    requests, _rejected = inbox_ops.parse_requests(inbox_ops.clean_fields_by_kind(items))
    requests = inbox_ops.apply_part_aliases(requests, aliases, "line_no")
    served = inbox_ops.serving_candidates(requests, listed.withColumnRenamed("line_no", "row_no"))
    used = served.join(requests.select("item_id", "qty"), "item_id").groupBy(F.col("row_no").alias("line_no"))
    used = used.agg(F.count(F.lit(1)).alias("items"), F.sum("qty").cast("bigint").alias("taken"))
    left = listed.join(used, "line_no", "left").fillna(0, ["items", "taken"])
    left = left.select("line_no", "part", "wbs", "shipment", "qty", "items", "taken", (F.col("qty") - F.col("taken")).alias("balance"))
    out = sinks.output_folder(spark, out, "inbox-candidates")
    left = sinks.saved(left, f"{out}/table")
    line = F.concat_ws(",", "part", F.coalesce(F.col("balance").cast("string"), F.lit("")), "wbs", "shipment")
    left.orderBy("line_no").select(line.alias("value")).write.text(f"{out}/candidates")
    return left
