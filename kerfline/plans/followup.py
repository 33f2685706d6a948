"""Follow-up questions: recalls, plate use, shipments, unsent cuts, next steps of demand, misspelt parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from kerfline.functions.keys import job_of, key_form, nest_name, qty_or_zero
from kerfline.operators import burns as burn_ops
from kerfline.operators import conf_lines as cl
from kerfline.operators import demand as demand_ops
from kerfline.operators import inbox as inbox_ops
from kerfline.operators.allocation import consume_in_order
from kerfline.operators.orders import order_totals
from kerfline.operators.scan import Running, interval_ends, running
from kerfline.plans.confirmations import confirmation_gap
from kerfline.plans.programs import active_programs, in_process_names
from kerfline.plans.stock import allocate_transfers
from kerfline.session import scratch_folder
from kerfline.sources import tables
from kerfline.sources.sinks import saved


def heat_trace(stock_history: DataFrame, in_process: DataFrame, order_export: DataFrame) -> DataFrame:
    """Per heat number, part cut from it and WBS: the programs that link them, and the part's orders.

    A part without orders keeps one row with a null WBS.
    """
    heats = stock_history.filter("heat_no is not null").select("program", "heat_no").distinct()
    parts = in_process_names(in_process).distinct()
    linked = parts.join(heats, "program").groupBy("heat_no", "part_name").agg(F.count(F.lit(1)).alias("programs"))
    orders = (
        tables.work_orders(order_export)
        .groupBy(nest_name("part").alias("part_name"), "wbs")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.sum(qty_or_zero("qty")).alias("qty"))
    )
    none = F.lit(0).cast("bigint")
    return linked.join(orders, "part_name", "left").select(
        "heat_no", "part_name", "wbs", "programs", F.coalesce("order_rows", none).alias("order_rows"), F.coalesce("qty", none).alias("qty")
    )


def run_heat_trace(spark: SparkSession, folder: str) -> DataFrame:
    names = (tables.STOCK_HISTORY, tables.IN_PROCESS, tables.ORDER_EXPORT)
    return heat_trace(*[tables.read_table(spark, folder, name) for name in names])


def material_consumption(conf_files: DataFrame) -> DataFrame:
    """Plate area and pieces of sent confirmation lines per month, raw material, plant and area unit."""
    typed, _rejected = cl.parse_lines(cl.prepared_lines(conf_files, [cl.PROCESSED]))
    month = F.regexp_extract("file_name", "^Production_([0-9]{6})", 1)
    return typed.groupBy(
        F.when(month != "", month).alias("month"), "raw_material", "plant", cl.field(cl.F_AREA + 1).alias("unit")
    ).agg(F.sum("area").cast("decimal(18,3)").alias("area"), F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines"))


def run_material_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return material_consumption(tables.read_table(spark, folder, tables.CONF_FILES))


def plate_use_by_program(sheet_use: DataFrame, stock_history: DataFrame, sheet_stock: DataFrame) -> DataFrame:
    """Plate area taken per nesting program and material code.

    Uses are totalled per lot and sheet before they meet the lots, so a lot used very
    often is a few rows.  Uses of unknown lots or sheets count under a null.
    """
    used = sheet_use.groupBy("hist_id", "sheet_id").agg(
        F.sum(F.coalesce("area", F.lit(0.0))).alias("area"), F.count(F.lit(1)).alias("uses")
    )
    named = used.join(stock_history.select("hist_id", "program"), "hist_id", "left").join(
        sheet_stock.select("sheet_id", "prime_code"), "sheet_id", "left"
    )
    per_sheet = named.groupBy("program", "prime_code", "sheet_id").agg(F.sum("area").alias("area"), F.sum("uses").alias("uses"))
    return per_sheet.groupBy("program", "prime_code").agg(
        F.sum("area").alias("area"), F.sum("uses").alias("uses"), F.count("sheet_id").alias("sheets")
    )


def run_stock_levels_by_program(spark: SparkSession, folder: str) -> DataFrame:
    names = (tables.SHEET_USE, tables.STOCK_HISTORY, tables.SHEET_STOCK)
    return plate_use_by_program(*[tables.read_table(spark, folder, name) for name in names])


def shipment_readiness(wbs_map: DataFrame, burn_archive: DataFrame) -> DataFrame:
    """Per job and shipment: parts, pieces required, confirmed and cut, and parts not fully cut.

    The cut pieces of a part serve its shipments in ascending order.
    """
    needs = wbs_map.filter("qty_req > 0").groupBy(key_form("part").alias("part"), "shipment").agg(
        F.sum("qty_req").alias("required"), F.sum(F.coalesce("qty_conf", F.lit(0))).alias("confirmed")
    )
    burned = burn_ops.burned_by_name(burn_archive).select("part_name", F.col("qty").alias("burned"))
    served = needs.join(burned, nest_name("part") == F.col("part_name"), "left")
    # One row per part and shipment is left, so a part's window stays small.
    earlier = Window.partitionBy("part").orderBy("shipment").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.coalesce("burned", F.lit(0)) - F.coalesce(F.sum("required").over(earlier), F.lit(0))
    taken = served.withColumn("cut", F.greatest(F.lit(0), F.least("required", rest)))
    return taken.groupBy(job_of("part").alias("job"), "shipment").agg(
        F.count(F.lit(1)).alias("parts"),
        F.sum("required").alias("required"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("cut").cast("bigint").alias("cut"),
        F.count_if(F.col("cut") < F.col("required")).alias("missing_parts"),
    )


def run_shipment_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return shipment_readiness(tables.read_table(spark, folder, tables.WBS_MAP), tables.read_table(spark, folder, tables.BURN_ARCHIVE))


M2_PER_FT2 = 0.09290304


def plate_shortage(
    work_orders: DataFrame, burn_archive: DataFrame, conf_files: DataFrame, sheet_stock: DataFrame, stock_unit: str = "FT2"
) -> DataFrame:
    """Per raw material, the plate area that ordered parts still to be cut need, on hand, and short.

    A part needs its template's area per piece: that of its last confirmation line with a
    positive quantity and an area in M2 or FT2.  Areas are in ``stock_unit``, that of the
    sheets.  Parts without a template share a row without a material.
    """
    if stock_unit not in ("M2", "FT2"):
        raise ValueError(f"stock_unit must be M2 or FT2, not {stock_unit}")
    ordered = order_totals(work_orders)
    cut = burn_ops.burned_qty(ordered, burn_archive)
    pieces = F.col("confirmed") + F.col("open") - F.col("burned")
    todo = ordered.join(cut, "part").select("part", pieces.alias("pieces")).filter("pieces > 0")
    typed, _rejected = cl.parse_lines(cl.prepared_lines(conf_files))
    unit = cl.field(cl.F_AREA + 1)
    line = F.struct("raw_material", (F.col("area").cast("double") / F.col("qty")).alias("area"), unit.alias("unit"))
    templates = typed.filter((F.col("qty") > 0) & unit.isin("M2", "FT2")).groupBy("part").agg(F.max_by(line, cl.scan_order()).alias("t"))
    in_unit = F.when(F.col("t.unit") == stock_unit, 1.0).otherwise(M2_PER_FT2 if stock_unit == "M2" else 1 / M2_PER_FT2)
    needs = todo.join(templates, "part", "left").groupBy(key_form("t.raw_material").alias("raw_material")).agg(
        F.count(F.lit(1)).alias("parts"), F.sum("pieces").alias("pieces"), F.sum(F.col("t.area") * in_unit * F.col("pieces")).alias("needed")
    )
    sheets = sheet_stock.groupBy(key_form("prime_code").alias("code")).agg(F.sum("area").alias("on_hand"))
    both = needs.join(sheets, F.col("raw_material") == F.col("code"), "full").fillna(0, ["parts", "pieces", "needed", "on_hand"])
    return both.select(
        F.coalesce("raw_material", "code").alias("raw_material"), "parts", "pieces", "needed", "on_hand",
        F.greatest(F.col("needed") - F.col("on_hand"), F.lit(0.0)).alias("short"),
    )


def run_plate_shortage(spark: SparkSession, folder: str) -> DataFrame:
    names = (tables.BURN_ARCHIVE, tables.CONF_FILES, tables.SHEET_STOCK)
    orders = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    return plate_shortage(orders, *[tables.read_table(spark, folder, name) for name in names])


def _short_form(name: str) -> Column:
    """A part or nest name as the last four characters of its job, ``-``, the rest; whole if it has no sign."""
    return F.regexp_replace(key_form(name), r"(?s)^[^-_]*?([^-_]{0,4})[-_](.*)$", "$1-$2")


def _cut_rows(burn_archive: DataFrame) -> DataFrame:
    """Cut archive rows of production with pieces: (arc_id, name, arc_ts, qty), by short name."""
    return burn_ops.counted_burns(burn_archive).filter("qty > 0").select("arc_id", _short_form("part_name").alias("name"), "arc_ts", "qty")


def _sent_lines(conf_files: DataFrame) -> DataFrame:
    """Sent confirmation lines with a whole quantity: (file_name, line_no, name, qty), by short name."""
    lines = conf_files.filter(F.col("dir") == cl.PROCESSED).withColumn("fields", F.split("line", "\t", 6))
    qty = F.coalesce(cl.field(cl.F_QTY).try_cast("decimal(28,0)"), F.lit("9" * 28).cast("decimal(28,0)"))
    return (
        lines.filter((F.size("fields") >= 5) & cl.field(cl.F_QTY).rlike(r"\A[0-9]+\z"))
        .select("*", cl.field(cl.F_PART).alias("name"), qty.alias("qty"))
        .drop("dir", "line", "fields")
        .withColumn("name", _short_form("name"))
    )


def unsent_burns(burn_archive: DataFrame, conf_files: DataFrame) -> DataFrame:
    """Cut archive rows that sent confirmations do not cover, with the pieces left open.

    Per short name, the pieces sent settle the oldest cuts first.  A number of over 28
    digits settles them all.
    """
    budget = _sent_lines(conf_files).groupBy("name").agg(F.sum("qty").alias("budget"))
    left = consume_in_order(_cut_rows(burn_archive), budget, ["name"], [F.col("arc_ts"), F.col("arc_id")])
    return left.select("arc_id", "name", "arc_ts", "qty", F.col("residual").alias("open_qty"))


def confirmation_delay(burn_archive: DataFrame, conf_files: DataFrame) -> DataFrame:
    """Per month of cutting: pieces cut and sent, those sent before they were cut, and the hours between.

    Per short name, the first piece cut is paired with the first piece sent, and so on.
    ``median_hours`` and ``p90_hours`` are the smallest delays that half and nine tenths of
    the month's pairs do not exceed.  Files without a valid time in their name do not count.
    """
    digits = F.regexp_extract("file_name", "^Production_([0-9]{14})", 1)
    sent_at = F.regexp_replace(digits, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")
    sent = _sent_lines(conf_files).withColumn("sent_at", sent_at).filter("sent_at is not null and qty > 0")
    orders = [F.col("arc_ts"), F.col("arc_id")], [F.col("sent_at"), F.col("file_name"), F.col("line_no")]
    ends = interval_ends(_cut_rows(burn_archive), sent, ["name"], *orders, demand_keep=["arc_ts"], supply_keep=["sent_at"])
    hours = F.when(F.col("qty") > 0, F.timestamp_diff("MICROSECOND", F.col("d.arc_ts"), F.col("s.sent_at")) / 3.6e9)
    # Cut pieces are counted where their row ends; those without a partner have no delay.
    delays = ends.filter("d is not null").groupBy(F.date_format("d.arc_ts", "yyyy-MM").alias("month"), hours.alias("hours")).agg(
        F.sum(F.when(hours.isNotNull(), F.col("qty")).otherwise(0)).cast("bigint").alias("pieces"), F.sum(F.when(F.col("ends_demand"), F.col("d._hi") - F.col("d._lo")).otherwise(0)).alias("cut")
    )
    scratch = scratch_folder(burn_archive.sparkSession, "delays")
    delays = saved(delays.withColumn("hour", F.floor("hours")), f"{scratch}/delays")
    # Whole hours are few however much was cut, and tell where in each month the two shares are reached.
    by_hour = saved(delays.groupBy("month", "hour").agg(F.sum("cut").alias("cut"), F.sum("pieces").alias("pieces")), f"{scratch}/hours")
    early = F.when(F.col("hour") < 0, F.col("pieces")).otherwise(0)
    totals = by_hour.groupBy("month").agg(F.sum("cut").alias("cut"), F.sum("pieces").alias("sent"), F.sum(early).alias("early"))
    month = Window.partitionBy("month")
    hours_of = by_hour.select("month", "hour", "pieces", F.sum("pieces").over(month).alias("sent"), F.sum("pieces").over(month.orderBy("hour")).alias("upto"))
    hours_of = hours_of.withColumn("before", F.col("upto") - F.col("pieces"))
    reached = lambda share, pieces: 10 * pieces >= share * F.col("sent")
    within = lambda share: reached(share, F.col("upto")) & ~reached(share, F.col("before"))
    near = delays.join(F.broadcast(hours_of.filter(within(5) | within(9)).drop("pieces", "upto")), ["month", "hour"])
    # Only the delays within these hours need their exact order.
    ranked = running(near, ["month", "hour"], [F.col("hours")], [Running("_upto", "sum", "pieces")])
    least = lambda share: F.min(F.when(reached(share, F.col("before") + F.col("_upto")), F.col("hours")))
    return totals.join(ranked.groupBy("month").agg(least(5).alias("median_hours"), least(9).alias("p90_hours")), "month", "left")


def run_confirmation_delay(spark: SparkSession, folder: str) -> DataFrame:
    return confirmation_delay(tables.read_table(spark, folder, tables.BURN_ARCHIVE), tables.read_table(spark, folder, tables.CONF_FILES))


def run_unsent_burns(spark: SparkSession, folder: str) -> DataFrame:
    return unsent_burns(tables.read_table(spark, folder, tables.BURN_ARCHIVE), tables.read_table(spark, folder, tables.CONF_FILES))


def run_demand_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The next step of every demand row: wait for its program, post, move stock, confirm past cuts, or cut."""
    read = lambda name: tables.read_table(spark, folder, name)
    demand, inventory = tables.demand_rows(read(tables.DEMAND_EXPORT)), tables.canonical_inventory(read(tables.STOCK_EXPORT))
    rows = demand.filter("qty > 0").select("row_no", "part", "wbs", "plant", "qty")
    short = demand_ops.net_demand(demand, inventory).select("row_no", F.col("qty").alias("short"))
    moved = allocate_transfers(demand, inventory).groupBy(F.col("demand_row_no").alias("row_no")).agg(F.sum("qty").alias("moved"))
    waiting = active_programs(read(tables.IN_PROCESS), read(tables.NEST_PROGRAMS)).select("part_name").distinct()
    gaps = confirmation_gap(tables.work_orders(read(tables.ORDER_EXPORT)), read(tables.BURN_ARCHIVE)).select("part", "gap")
    joined = (
        rows.join(short, "row_no", "left")
        .join(moved, "row_no", "left")
        .join(waiting, nest_name("part") == F.col("part_name"), "left")
        .join(gaps, "part", "left")
        .withColumn("short", F.coalesce("short", F.lit(0).cast("bigint")))
        .withColumn("moved", F.coalesce("moved", F.lit(0).cast("bigint")))
    )
    step = (
        F.when(F.col("part_name").isNotNull(), "wait")
        .when(F.col("short") == 0, "post")
        .when(F.col("moved") == F.col("short"), "move")
        .when(F.col("gap").isNotNull(), "confirm")
        .otherwise("cut")
    )
    return joined.select("row_no", "part", "wbs", "plant", "qty", "short", "moved", step.alias("step"))


def _with_two_letters_less(text: Column) -> Column:
    """The text, and all that is left of it without one or two of its characters."""
    less = lambda t: F.transform(F.sequence(F.lit(0), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.length(t))))
    return F.array_distinct(F.flatten(F.transform(less(text), less)))


def suggest_parts(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """For typed parts that are not known: the nearest known parts of the same job, up to two edits away.

    Names within two edits are equal once each loses at most two characters, so these
    remainders find the pairs and a job's names are never all compared.
    """
    typed = inbox_ops.clean_fields_full(items).groupBy(F.col("part").alias("typed")).agg(F.count(F.lit(1)).alias("items"))
    known = candidates.select(key_form("part").alias("suggestion")).distinct()
    unknown = typed.join(known, F.col("typed") == F.col("suggestion"), "left_anti")
    keys = lambda rows, name: rows.select(name, job_of(name).alias("job"), F.explode(_with_two_letters_less(F.substring(F.col(name), F.lit(9), F.length(name)))).alias("rest"))
    # Longer names are over two edits from every part of their job, and would have very many remainders.
    longest = known.groupBy(job_of("suggestion").alias("_job")).agg(F.max(F.length("suggestion")).alias("_longest"))
    likely = unknown.join(longest, job_of("typed") == F.col("_job")).filter(F.length("typed") <= F.col("_longest") + 2)
    pairs = keys(likely, "typed").join(keys(known, "suggestion"), ["job", "rest"]).select("typed", "suggestion").distinct()
    near = pairs.withColumn("distance", F.levenshtein("typed", "suggestion")).filter("distance <= 2")
    least = near.groupBy("typed").agg(F.min("distance").alias("distance"))
    return unknown.join(near.join(least, ["typed", "distance"]), "typed", "left").select("typed", "suggestion", "distance", "items")


def run_suggest_inbox_parts(spark: SparkSession, folder: str) -> DataFrame:
    return suggest_parts(tables.read_table(spark, folder, tables.INBOX_ITEMS), tables.read_table(spark, folder, tables.WBS_CANDIDATES))
