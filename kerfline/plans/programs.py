"""Jobs about nesting programs: which parts and demand are still on the cutting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerfline.functions.keys import key_form, nest_name, qty_or_zero
from kerfline.operators.scan import Running, running
from kerfline.sources import sinks, tables


def in_process_names(in_process: DataFrame) -> DataFrame:
    """In-process rows with the nest name in key form: (part_name, program)."""
    return in_process.select(key_form("part_name").alias("part_name"), "program")


def active_programs(in_process: DataFrame, nest_programs: DataFrame) -> DataFrame:
    """In-process rows whose program exists: (part_name, program, machine).

    A row pointing at a program that is not in the program table blocks nothing.
    """
    return in_process_names(in_process).join(nest_programs.select("program", "machine"), "program", "inner")


def split_in_process(demand: DataFrame, in_process: DataFrame, nest_programs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Demand free to confirm, and the (nest name, program, machine) rows that block the rest.

    ``demand`` has a key-form ``part``.  A demand row is blocked when its nest
    name is on an existing program.
    """
    active = active_programs(in_process, nest_programs)
    keyed = demand.withColumn("_nest", nest_name("part"))
    free = keyed.join(active, keyed["_nest"] == active["part_name"], "left_anti").drop("_nest")
    blocked = (
        keyed.select("_nest")
        .distinct()
        .join(active, F.col("_nest") == active["part_name"], "inner")
        .select(F.col("_nest").alias("nest_name"), "program", "machine")
    )
    return free, blocked


def run_split_in_process(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Demand free to confirm, written to ``out``/table; what blocks the rest goes to ``out``/blocked."""
    demand = tables.read_table(spark, folder, tables.DEMAND_EXPORT).select(
        "row_no", "order_no", key_form("part").alias("part"), "qty", "wbs", "plant"
    )
    free, blocked = split_in_process(
        demand,
        tables.read_table(spark, folder, tables.IN_PROCESS),
        tables.read_table(spark, folder, tables.NEST_PROGRAMS),
    )
    out = sinks.output_folder(spark, out, "split-demand")
    sinks.write_table(blocked, f"{out}/blocked")
    return sinks.saved(free, f"{out}/table")


def blocked_demand_by_machine(demand: DataFrame, in_process: DataFrame, nest_programs: DataFrame) -> DataFrame:
    """Per cutting machine: programs holding demand, demand rows held and their quantity.

    A demand row on several programs of one machine counts once for that
    machine.  A null machine is its own group.
    """
    active = active_programs(in_process, nest_programs)
    keyed = demand.select("row_no", qty_or_zero("qty").alias("qty"), nest_name("part").alias("_nest"))
    # Demand is totalled per nest name first, so a hot part meets its programs as one row.
    held = keyed.groupBy("_nest").agg(F.count(F.lit(1)).alias("demand_rows"), F.sum("qty").alias("qty"))
    pairs = held.join(active, held["_nest"] == active["part_name"], "inner").select("_nest", "machine", "program", "demand_rows", "qty")
    rows = pairs.drop("program").distinct().groupBy("machine").agg(
        F.sum("demand_rows").alias("demand_rows"), F.sum("qty").cast("bigint").alias("qty")
    )
    programs = pairs.groupBy("machine").agg(F.countDistinct("program").alias("programs"))
    joined = rows.join(programs, rows["machine"].eqNullSafe(programs["machine"]), "inner")
    return joined.select(rows["machine"], "programs", "demand_rows", "qty")


def blocked_demand(demand: DataFrame, in_process: DataFrame, nest_programs: DataFrame) -> DataFrame:
    """Per part and existing program it is on: the machine, and all demand rows and quantity of the part."""
    held = demand.groupBy("part").agg(
        F.count(F.lit(1)).alias("demand_rows"), F.sum(qty_or_zero("qty")).cast("bigint").alias("qty")
    )
    active = active_programs(in_process, nest_programs).distinct()
    return held.join(active, nest_name(held["part"]) == active["part_name"], "inner").select(
        "part", "program", "machine", "demand_rows", "qty"
    )


def run_blocked_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Which demanded parts are still on a nesting program, and where."""
    return blocked_demand(
        tables.read_table(spark, folder, tables.DEMAND_EXPORT).withColumn("part", key_form("part")),
        tables.read_table(spark, folder, tables.IN_PROCESS),
        tables.read_table(spark, folder, tables.NEST_PROGRAMS),
    )


def run_blocked_demand_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    demand = tables.demand_rows(tables.read_table(spark, folder, tables.DEMAND_EXPORT))
    return blocked_demand_by_machine(
        demand,
        tables.read_table(spark, folder, tables.IN_PROCESS),
        tables.read_table(spark, folder, tables.NEST_PROGRAMS),
    )


def inactive_parts(work_orders: DataFrame, in_process: DataFrame) -> DataFrame:
    """Non-confirmed order rows whose part is on no nesting program (any program text)."""
    names = in_process_names(in_process).select("part_name").distinct()
    orders = work_orders.filter(~F.col("is_confirmed")).select("row_no", "order_no", "part")
    keyed = orders.withColumn("_nest", nest_name("part"))
    return keyed.join(names, keyed["_nest"] == names["part_name"], "left_anti").select("row_no", "order_no", "part")


def run_inactive_parts(spark: SparkSession, folder: str) -> DataFrame:
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    return inactive_parts(wo, tables.read_table(spark, folder, tables.IN_PROCESS))


# Programs with the same two frequent parts are dealt to so many tasks, each with a copy of the second part's list.
LIST_COPIES = 4


def open_program_parts(work_orders: DataFrame, in_process: DataFrame) -> DataFrame:
    """Per nesting program, the parts of non-confirmed orders on it, in order-row order.

    A part appears once per (order row, in-process row) pair, so repeats stay.
    These pairs are never moved between tasks.  Most entries of a program are
    its most ordered part, its main part.  For the order rows of its other
    parts, :func:`_rows_before` counts the main part's rows before them; with
    these counts, the task that returns a program writes out its repeats.  It
    is the task that has the list of the program's second part, so that only
    the short lists of any further parts move to their programs.
    """
    orders = work_orders.filter(~F.col("is_confirmed")).select("row_no", "part")
    sizes = orders.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    times = in_process_names(in_process).groupBy("program", "part_name").agg(F.count(F.lit(1)).alias("times"))
    most = lambda part: F.max(part).over(Window.partitionBy("program"))
    part = F.struct("rows", "part", "times")
    placed = times.join(sizes, F.col("part_name") == nest_name("part"), "inner").withColumn("main", most(part)).withColumn("_main", F.col("main.part"))
    placed = placed.withColumn("second", most(F.when(F.col("part") != F.col("_main"), part)))
    found = _rows_before(orders, placed.select("_main", "part").filter("part != _main").distinct())

    further = F.when((F.col("part") != F.col("_main")) & (F.col("part") != F.col("second.part")), F.col("part"))
    programs = (
        placed.withColumn("_part", further)
        .join(found, ["_main", "_part"], "left")
        .groupBy("program")
        .agg(F.max("main").alias("main"), F.max("second").alias("second"), F.collect_list(F.when(F.col("found").isNotNull(), F.struct("part", "times", "found"))).alias("further"))
    )
    # Programs of one part need no list: their key, which no part has, spreads them over the tasks.  The lists are
    # short beside what is written out from them, so their size must not decide the number of tasks.
    tasks = int(work_orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = programs.withColumn("_main", F.col("main.part")).withColumn("_part", F.coalesce("second.part", F.concat(F.lit(" "), "program")))
    keyed = keyed.withColumn("_copy", F.pmod(F.xxhash64("program"), F.lit(LIST_COPIES)).cast("int"))
    copies = found.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(LIST_COPIES - 1))))
    keys = ["_main", "_part", "_copy"]
    programs = keyed.repartition(tasks, *keys).join(copies.repartition(tasks, *keys), keys, "left")
    second = F.when(F.col("found").isNotNull(), F.struct("second.part", "second.times", "found"))
    others = F.concat("further", F.array_compact(F.array(second)))
    rows = F.transform(others, lambda o: F.transform(o["found"], lambda r: F.struct(r["row_no"], r["before"], o["part"], o["times"])))
    before = lambda i: F.coalesce(F.get("rows", i)["before"], F.lit(0))
    repeats = lambda part, n: F.array_repeat(part, n.cast("int"))
    main_rows = lambda since, upto: repeats(F.col("main.part"), (upto - since) * F.col("main.times"))
    upto_row = lambda r, i: F.concat(main_rows(before(i - 1), r["before"]), repeats(r["part"], r["times"]))
    rest = main_rows(before(F.size("rows") - 1), F.col("main.rows"))
    return programs.select("program", "main", F.sort_array(F.flatten(rows)).alias("rows")).select(
        "program", F.flatten(F.concat(F.transform("rows", upto_row), F.array(rest))).alias("parts")
    )


def _rows_before(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair of parts (_main, part), each order row of ``part`` and how many rows of ``_main`` come before it.

    Output: (_main, _part, found), with found a list of (row_no, before).
    """
    mains = pairs.select("_main").distinct().join(orders, F.col("_main") == F.col("part")).select("_main", F.lit(None).cast("string").alias("part"), "row_no")
    others = pairs.join(orders, "part").select("_main", "part", "row_no")
    counted = running(mains.unionByName(others), ["_main"], [F.col("row_no")], [Running("before", "sum", F.col("part").isNull().cast("long"))])
    return counted.filter("part is not null").groupBy("_main", F.col("part").alias("_part")).agg(F.collect_list(F.struct("row_no", "before")).alias("found"))


def run_open_program_parts(spark: SparkSession, folder: str) -> DataFrame:
    wo = tables.work_orders(tables.read_table(spark, folder, tables.ORDER_EXPORT))
    return open_program_parts(wo, tables.read_table(spark, folder, tables.IN_PROCESS))


def orphan_in_process(in_process: DataFrame, nest_programs: DataFrame) -> DataFrame:
    """In-process (part_name, program) pairs whose program does not exist, with their row count."""
    return (
        in_process.join(nest_programs.select("program"), "program", "left_anti")
        .groupBy("part_name", "program")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def run_orphan_in_process(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_in_process(
        tables.read_table(spark, folder, tables.IN_PROCESS), tables.read_table(spark, folder, tables.NEST_PROGRAMS)
    )
