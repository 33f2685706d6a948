"""Confirmation jobs: what was cut but never confirmed, and the lines that fix it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.cutoff import batch_cutoff, parse_as_of
from kerfline.functions.keys import key_form, qty_or_zero
from kerfline.operators import burns as burn_ops
from kerfline.operators import conf_lines as cl
from kerfline.operators import demand as demand_ops
from kerfline.operators import orders as order_ops
from kerfline.operators.allocation import allocate_fifo, consume_in_order
from kerfline.operators.scan import pair_overlaps
from kerfline.plans.burns import DEFAULT_AS_OF
from kerfline.plans.programs import split_in_process
from kerfline.plans.templates import match_name_variants
from kerfline.session import scratch_folder
from kerfline.sources import sinks, tables


def confirmation_gap(work_orders: DataFrame, burn_archive: DataFrame) -> DataFrame:
    """Per part of the export, how much more was burned than confirmed; see :func:`gap_to_totals`."""
    return gap_to_totals(work_orders, burn_ops.burned_by_name(burn_archive))


def gap_to_totals(work_orders: DataFrame, by_name: DataFrame) -> DataFrame:
    """Per part of the export, how much more was burned than confirmed.

    ``by_name`` holds the production burns per nest name, (part_name, qty), without a
    time limit; burned counts exact matches;
    confirmed sums confirmed order rows.  Rows with a positive gap are kept,
    except for parts with more than one ``-`` that already have a confirmed
    quantity (their extra hyphen marks a revision the cutting floor books
    separately).  An open order is not required.  Output: (part, gap).
    """
    totals = order_ops.order_totals(work_orders)
    burned = burn_ops.qty_by_nest(totals.select("part"), by_name)
    dashes = F.length("part") - F.length(F.regexp_replace("part", "-", ""))
    return (
        totals.join(burned, "part", "inner")
        .select("part", (F.col("burned") - F.col("confirmed")).alias("gap"), "confirmed", dashes.alias("_dashes"))
        .filter((F.col("gap") > 0) & ~((F.col("_dashes") > 1) & (F.col("confirmed") > 0)))
        .select("part", F.col("gap").cast("bigint").alias("gap"))
    )


def _gap(spark: SparkSession, folder: str) -> DataFrame:
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    return confirmation_gap(wo, tables.read_table(spark, folder, tables.BURN_ARCHIVE))


def run_confirmation_gap(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How much more was burned than confirmed, written to ``out``/table and, as CSV, to ``out``/report."""
    out = sinks.output_folder(spark, out, "confirmation-gap")
    gap = sinks.saved(_gap(spark, folder), f"{out}/table")
    _write_gap(gap, f"{out}/report")
    return gap


def _write_gap(gap: DataFrame, target: str) -> str:
    return sinks.write_report(gap, target, header=("Part", "Qty"), order=[F.col("part")])


def write_gap_report(spark: SparkSession, folder: str, target: str) -> str:
    """Write the confirmation gap as the ``Part,Qty`` CSV report, in part order."""
    return _write_gap(_gap(spark, folder), target)


# ------------------------------------------------------------ open-order catch-up


def open_rows(work_orders: DataFrame) -> DataFrame:
    """Open order rows with a positive quantity: (row_no, part, wbs, plant, qty)."""
    return work_orders.filter(F.col("is_open") & (F.col("qty") > 0)).select("row_no", "part", "wbs", "plant", "qty")


def skipped_open_rows(work_orders: DataFrame) -> DataFrame:
    """Open order rows the spread cannot use: a zero, negative or missing quantity.

    Allocation takes positive rows only; these are reported rather than
    given zero or negative pieces.  Output: (row_no, part, wbs, plant, qty).
    """
    return work_orders.filter(F.col("is_open") & F.coalesce(F.col("qty") <= 0, F.lit(True))).select(
        "row_no", "part", "wbs", "plant", "qty"
    )


def run_skipped_open_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Open order rows left out of the confirmation spread for a zero, negative or missing quantity."""
    return skipped_open_rows(tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT)))


def open_row_order() -> list:
    """Order in which open rows absorb a need: (wbs, qty, plant, row_no), nulls first."""
    return [F.col("wbs"), F.col("qty"), F.col("plant"), F.col("row_no")]


def allocate_open_orders(work_orders: DataFrame, burn_archive: DataFrame) -> DataFrame:
    """Spread each part's confirmation gap over its open orders, first come first served.

    The gap is burned (exact nest name, production work orders) minus
    confirmed, for every part of the export.  Open rows are taken by (wbs,
    qty, plant, row_no); each takes min(qty, gap left).
    """
    totals = order_ops.order_totals(work_orders)
    burned = burn_ops.burned_qty(totals.select("part"), burn_archive)
    need = (
        totals.join(burned, "part", "inner")
        .select("part", (F.col("burned") - F.col("confirmed")).alias("need"))
        .filter(F.col("need") > 0)
    )
    return allocate_fifo(open_rows(work_orders), need, "part", open_row_order()).select(
        "row_no", "part", "wbs", "plant", "qty"
    )


def run_allocate_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    return allocate_open_orders(wo, tables.read_table(spark, folder, tables.BURN_ARCHIVE))


def catch_up_confirmations(
    work_orders: DataFrame, burn_archive: DataFrame, conf_files: DataFrame, as_of: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Confirmation lines for open orders of parts burned beyond their confirmed quantity.

    Burns count before the last upstream batch (see
    :func:`kerfline.functions.cutoff.batch_cutoff`), matched by the name-variant
    LIKE rule, leaving out extras only.  The need of a part with an open order
    is spread over its open rows; each piece copies the part's template (its
    last exactly-named line in scan order) with part, WBS, qty, plant and a
    rescaled area.  Returns (part, wbs, qty, plant, area, line) and a side
    table of parts without a usable template with their burn times, one
    (part, arc_ts) row per burn (null arc_ts for a part never burned).
    """
    cutoff = batch_cutoff(as_of)
    totals = order_ops.order_totals(work_orders)
    with_open = work_orders.filter(F.col("is_open")).select("part").distinct()
    burned = burn_ops.burned_qty_fuzzy(with_open, burn_archive, cutoff)
    need = (
        burned.join(totals, "part", "inner")
        .select("part", (F.col("burned") - F.col("confirmed")).alias("need"))
        .filter(F.col("need") > 0)
    )
    pieces = allocate_fifo(open_rows(work_orders), need, "part", open_row_order())
    lines = cl.prepared_lines(conf_files)
    templates = cl.templates_for(pieces.select("part").distinct(), lines)
    joined = pieces.join(templates.select("part", "fields"), "part", "left")
    good = joined.filter(cl.scalable_template())
    out = cl.rescale(good).select("part", "wbs", "qty", "plant", "area", "line")
    lacking = joined.filter(~cl.scalable_template()).select("part").distinct()
    missing = _with_burn_times(lacking, burn_archive)
    return out, missing


def _with_burn_times(parts: DataFrame, burn_archive: DataFrame) -> DataFrame:
    """Flat (part, arc_ts) rows of the parts' burns under the exact nest name; null arc_ts when none."""
    return burn_ops.burn_times(parts, burn_archive)


def run_catch_up_confirmations(
    spark: SparkSession, folder: str, as_of: dt.datetime | str = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """The catch-up lines, written to ``out``/table and as a confirmation file in ``out``/outbox.

    Parts without a usable template go to ``out``/missing, one row per burn.
    """
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    lines, missing = catch_up_confirmations(
        wo,
        tables.read_table(spark, folder, tables.BURN_ARCHIVE),
        tables.read_table(spark, folder, tables.CONF_FILES),
        parse_as_of(as_of),
    )
    out = sinks.output_folder(spark, out, "catch-up")
    lines = sinks.saved(lines, f"{out}/table")
    sinks.write_conf_lines(lines, f"{out}/outbox", dt.datetime.now())
    sinks.write_table(missing, f"{out}/missing")
    return lines


def write_catch_up_file(
    spark: SparkSession,
    folder: str,
    outbox: str,
    missing_target: str,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    written_at: dt.datetime | None = None,
) -> str | None:
    """Write the catch-up lines as one confirmation file in ``outbox`` and the parts without a template.

    The file is named for ``written_at`` (now when not given); no file is
    written when there are no lines.  The side output, (part, arc_ts) with
    one row per burn, goes to ``missing_target`` as Parquet.  Returns the
    file written, if any.
    """
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    lines, missing = catch_up_confirmations(
        wo,
        tables.read_table(spark, folder, tables.BURN_ARCHIVE),
        tables.read_table(spark, folder, tables.CONF_FILES),
        parse_as_of(as_of),
    )
    path = sinks.write_conf_lines(lines, outbox, written_at or dt.datetime.now())
    sinks.write_table(missing, missing_target)
    return path


# --------------------------------------------------------- failed confirmations


def sent_lines(conf_files: DataFrame, parts: DataFrame) -> DataFrame:
    """Processed lines of ``parts`` with a readable qty: (file_name, line_no, part, wbs, qty)."""
    lines = cl.prepared_lines(conf_files, (cl.PROCESSED,))
    readable = F.coalesce(
        (F.size("fields") >= 5) & cl.field(cl.F_QTY).rlike(cl.INTEGER_TEXT), F.lit(False)
    )
    return (
        lines.filter(readable)
        .join(parts.select(F.col("part").alias("name")).distinct(), "name", "left_semi")
        .select(
            "file_name",
            "line_no",
            F.col("name").alias("part"),
            cl.field(cl.F_WBS).alias("wbs"),
            F.expr(f"try_cast(fields[{cl.F_QTY}] AS BIGINT)").alias("qty"),
        )
        .filter(F.col("qty").isNotNull())
    )


def unposted_residuals(work_orders: DataFrame, conf_files: DataFrame) -> DataFrame:
    """What is left of each sent line after the posted (confirmed) quantity is used up.

    Per (part, WBS), processed lines in (file_name, line_no) order consume the
    confirmed quantity; each line's residual is the part of it beyond that.
    Only parts with a confirmed order are examined.
    """
    confirmed = (
        work_orders.filter(F.col("is_confirmed"))
        .groupBy("part", "wbs")
        .agg(F.sum(qty_or_zero("qty")).alias("budget"))
    )
    parts = work_orders.filter(F.col("is_confirmed")).select("part").distinct()
    lines = sent_lines(conf_files, parts)
    return consume_in_order(lines, confirmed, ["part", "wbs"], [F.col("file_name"), F.col("line_no")])


def run_unposted_residuals(spark: SparkSession, folder: str) -> DataFrame:
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    res = unposted_residuals(wo, tables.read_table(spark, folder, tables.CONF_FILES))
    return res.select("file_name", "line_no", "part", "wbs", "residual")


def open_buckets(work_orders: DataFrame) -> DataFrame:
    """Open quantity per (part, WBS) where positive, with the bucket's first row: (part, wbs, qty, first_row_no)."""
    return (
        work_orders.filter(F.col("is_open"))
        .groupBy("part", "wbs")
        .agg(F.sum(qty_or_zero("qty")).alias("qty"), F.min("row_no").alias("first_row_no"))
        .filter(F.col("qty") > 0)
    )


def reallocate_residuals(work_orders: DataFrame, conf_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cover residuals from the part's open WBS buckets, the most recently opened bucket first.

    Returns the pieces (file_name, line_no, part, wbs, alloc_wbs, qty) and the
    parts whose residuals exceed their open buckets, with the uncovered quantity.
    """
    residuals = unposted_residuals(work_orders, conf_files)
    residuals = sinks.saved(residuals, scratch_folder(residuals.sparkSession, "unposted"))
    buckets = open_buckets(work_orders)
    pairs = pair_overlaps(
        residuals,
        buckets,
        ["part"],
        [F.col("file_name"), F.col("line_no")],
        [-F.col("first_row_no")],
        demand_qty="residual",
        supply_qty="qty",
    )
    pieces = pairs.select(
        F.col("d_file_name").alias("file_name"),
        F.col("d_line_no").alias("line_no"),
        F.col("d_part").alias("part"),
        F.col("d_wbs").alias("wbs"),
        F.col("s_wbs").alias("alloc_wbs"),
        F.col("qty").cast("bigint").alias("qty"),
    )
    return pieces, _uncovered(residuals, buckets)


def _uncovered(residuals: DataFrame, buckets: DataFrame) -> DataFrame:
    """(part, uncovered): residual quantity beyond the part's open buckets, where positive."""
    owed = residuals.groupBy("part").agg(F.sum("residual").alias("_owed"))
    supply = buckets.groupBy("part").agg(F.sum("qty").alias("_open"))
    return (
        owed.join(supply, "part", "left")
        .select("part", (F.col("_owed") - F.coalesce(F.col("_open"), F.lit(0))).cast("bigint").alias("uncovered"))
        .filter(F.col("uncovered") > 0)
    )


def uncovered_residuals(work_orders: DataFrame, conf_files: DataFrame) -> DataFrame:
    """Per part, the unposted residual quantity that its open WBS buckets cannot take.

    Only totals matter here, so the residuals are not paired with buckets:
    what is left is the part's residuals minus its open quantity.
    """
    return _uncovered(unposted_residuals(work_orders, conf_files), open_buckets(work_orders))


def run_reallocate_residuals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The re-aimed pieces, written to ``out``/table; what no bucket can take goes to ``out``/uncovered."""
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    pieces, uncovered = reallocate_residuals(wo, tables.read_table(spark, folder, tables.CONF_FILES))
    out = sinks.output_folder(spark, out, "residuals")
    sinks.write_table(uncovered, f"{out}/uncovered")
    return sinks.saved(pieces.select("file_name", "line_no", "part", "alloc_wbs", "qty"), f"{out}/table")


def failed_confirmations(work_orders: DataFrame, conf_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines sent but never posted, re-aimed at open WBS buckets.

    Each piece is the original line with only its qty field replaced; the WBS
    field and the area stay, and ``alloc_wbs`` names the bucket to post to.
    Returns (part, wbs, qty, alloc_wbs, line) and the uncovered parts.
    """
    pieces, uncovered = reallocate_residuals(work_orders, conf_files)
    place = ["file_name", "line_no"]
    texts = cl.prepared_lines(conf_files, (cl.PROCESSED,)).select(*place, "fields").dropDuplicates(place)
    relined = pieces.join(texts, place).withColumn(
        "line",
        F.array_join(
            F.transform("fields", lambda x, i: F.when(i == cl.F_QTY, F.col("qty").cast("string")).otherwise(x)), "\t"
        ),
    )
    return relined.select("part", "wbs", "qty", "alloc_wbs", "line"), uncovered


def run_failed_confirmations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The re-aimed lines, written to ``out``/table and, sorted as text, as a confirmation file in ``out``/outbox.

    Parts whose residuals exceed their open buckets go to ``out``/uncovered.
    """
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    lines, uncovered = failed_confirmations(wo, tables.read_table(spark, folder, tables.CONF_FILES))
    out = sinks.output_folder(spark, out, "failed-lines")
    lines = sinks.saved(lines, f"{out}/table")
    sinks.write_conf_lines(lines, f"{out}/outbox", dt.datetime.now(), order=[sinks.text_order("line")])
    sinks.write_table(uncovered, f"{out}/uncovered")
    return lines


def run_uncovered_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Per part, the unposted residual quantity that its open WBS buckets cannot take."""
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    return uncovered_residuals(wo, tables.read_table(spark, folder, tables.CONF_FILES))


def write_failed_file(
    spark: SparkSession,
    folder: str,
    outbox: str,
    uncovered_target: str,
    written_at: dt.datetime | None = None,
) -> str | None:
    """Write the re-aimed lines, sorted field by field as text, as one confirmation file in ``outbox``.

    The parts whose residuals exceed their open buckets go to
    ``uncovered_target`` as Parquet.  Returns the file written, if any.
    """
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    lines, uncovered = failed_confirmations(wo, tables.read_table(spark, folder, tables.CONF_FILES))
    path = sinks.write_conf_lines(lines, outbox, written_at or dt.datetime.now(), order=[sinks.text_order("line")])
    sinks.write_table(uncovered, uncovered_target)
    return path


# -------------------------------------------------------- rebuilt confirmations


def rebuild_confirmations(
    demand: DataFrame, in_process: DataFrame, nest_programs: DataFrame, conf_files: DataFrame, burn_archive: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """One rebuilt confirmation line per (part, WBS) of demand no longer on a nesting program.

    Demand still on an existing program is left out; rows with a zero or
    missing quantity are dropped; each part's template is the last processed
    or deleted line naming it under any variant; subtotals per (part, WBS)
    take the plant of the part's last row; the line's location follows the
    site's rules on the template's plant; qty and area are rescaled.
    Returns (part, wbs, qty, plant, area, loc, line) and a side table of
    demanded parts without a template, one (part, arc_ts) row per burn.
    """
    free, _blocked = split_in_process(demand, in_process, nest_programs)
    kept = free.filter(F.col("qty").isNotNull() & (F.col("qty") != 0))
    subtotals = demand_ops.demand_subtotals(kept)
    lines = cl.prepared_lines(conf_files, (cl.PROCESSED, cl.DELETED))
    templates = match_name_variants(subtotals.select("part").distinct(), lines)
    # Both outputs need the templates; stored, they are matched only once.
    t = sinks.saved(templates.select("part", "fields"), scratch_folder(demand.sparkSession, "templates"))
    joined = subtotals.join(t, "part", "left")
    good = joined.filter(cl.scalable_template())
    loc = cl.remapped_location(cl.field(cl.F_LOC), cl.field(cl.F_PLANT), cl.field(cl.F_MATERIAL))
    out = cl.rescale(good.withColumn("_new_loc", loc), loc=F.col("_new_loc")).select(
        "part", "wbs", "qty", "plant", "area", F.col("_new_loc").alias("loc"), "line"
    )
    lacking = joined.filter(F.col("fields").isNull()).select("part").distinct()
    return out, _with_burn_times(lacking, burn_archive)


def run_rebuild_confirmations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The rebuilt lines, written to ``out``/table; parts that no past line matches go to ``out``/missing, a row per burn."""
    lines, missing = rebuild_confirmations(
        tables.demand_rows(tables.read_table(spark, folder, tables.DEMAND_EXPORT)),
        tables.read_table(spark, folder, tables.IN_PROCESS),
        tables.read_table(spark, folder, tables.NEST_PROGRAMS),
        tables.read_table(spark, folder, tables.CONF_FILES),
        tables.read_table(spark, folder, tables.BURN_ARCHIVE),
    )
    out = sinks.output_folder(spark, out, "rebuilt-lines")
    sinks.write_table(missing, f"{out}/missing")
    return sinks.saved(lines, f"{out}/table")


def parts_not_rebuilt(
    demand_export: DataFrame, in_process: DataFrame, nest_programs: DataFrame, conf_files: DataFrame, burn_archive: DataFrame
) -> DataFrame:
    """Demanded parts off all nesting programs that no past line matches, with the days they were cut.

    The rebuild of confirmations has to leave these parts out.  One row per part and day,
    with the pieces cut; a part that was never cut has one row without a day.
    """
    demand = demand_ops.nonzero_demand(demand_export).select(key_form("part").alias("part"))
    parts = split_in_process(demand, in_process, nest_programs)[0].distinct()
    matched = match_name_variants(parts, cl.prepared_lines(conf_files, (cl.PROCESSED, cl.DELETED)))
    return burn_ops.burn_days(parts.join(matched, "part", "left_anti"), burn_archive)


def run_parts_not_rebuilt(spark: SparkSession, folder: str) -> DataFrame:
    names = (tables.DEMAND_EXPORT, tables.IN_PROCESS, tables.NEST_PROGRAMS, tables.CONF_FILES, tables.BURN_ARCHIVE)
    return parts_not_rebuilt(*[tables.read_table(spark, folder, name) for name in names])


# ------------------------------------------------------- excess confirmations


def excess_confirmations(work_orders: DataFrame, burn_archive: DataFrame) -> DataFrame:
    """Confirmed order rows to take back, newest first, for parts confirmed beyond what was cut.

    Per part, ``cancel_qty`` adds up to its confirmed minus its burned pieces; a
    negative burned total counts as 0.
    """
    confirmed = order_ops.order_totals(work_orders).select("part", "confirmed")
    burned = burn_ops.burned_qty(confirmed, burn_archive)
    excess = F.col("confirmed") - F.greatest("burned", F.lit(0))
    need = confirmed.join(burned, "part").select("part", excess.alias("need")).filter("need > 0")
    rows = work_orders.filter("is_confirmed and qty > 0").select(
        "row_no", "order_no", "part", "wbs", "plant", "qty", F.col("qty").alias("cancel_qty")
    )
    return allocate_fifo(rows, need, "part", [-F.col("row_no")], "cancel_qty").select(rows.columns)


def run_excess_confirmations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The rows to take back, written to ``out``/table, and the worklist of their order numbers, in ``out``/orders."""
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    out = sinks.output_folder(spark, out, "excess-confirmations")
    rows = sinks.saved(excess_confirmations(wo, tables.read_table(spark, folder, tables.BURN_ARCHIVE)), f"{out}/table")
    rows.select("order_no").distinct().orderBy("order_no").write.text(f"{out}/orders")
    return rows
