"""Production confirmation lines: parsing, templates and rescaling.

A confirmation line is tab-separated with no header: 0 part, 1 operation,
2 WBS, 3 unit, 4 qty, 5 storage, 6 raw material, 7 its WBS, 8 area, 9 area
unit, 10 location, 11 plant, 12 free text.  Files live in three folders read
in a fixed rank: processed (0), deleted (1) and the temporary folder (2).
"Scan order" is (folder rank, file name, line number); the last line of a part
in scan order is its *template* for new lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROCESSED = "processed"
DELETED = "deleted"
TEMP = "_temp"
FOLDER_RANKS = {PROCESSED: 0, DELETED: 1, TEMP: 2}

F_PART, F_WBS, F_QTY, F_MATERIAL, F_AREA, F_LOC, F_PLANT = 0, 2, 4, 6, 8, 10, 11
FULL_LINE_FIELDS = 12

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def field(i: int, fields: str = "fields") -> Column:
    """Field ``i`` (0-based) of the split line; null when the line is shorter."""
    return F.get(F.col(fields), i)


def prepared_lines(conf_files: DataFrame, folders: Sequence[str] = (PROCESSED, DELETED, TEMP)) -> DataFrame:
    """Lines of the listed folders, upper-cased, one trailing CR removed, blanks dropped.

    Output: (dir_rank, file_name, line_no, line, fields, name) where ``name``
    is the text before the first tab.  The folder filter reaches the scan.
    """
    rank = F.lit(None).cast("int")
    for folder, r in FOLDER_RANKS.items():
        rank = F.when(F.col("dir") == folder, F.lit(r)).otherwise(rank)
    upper = F.upper(F.col("line"))
    text = F.when(upper.endswith("\r"), F.expr("substring(upper(line), 1, length(upper(line)) - 1)")).otherwise(upper)
    return (
        conf_files.filter(F.col("dir").isin(*folders))
        .select(rank.alias("dir_rank"), "file_name", "line_no", text.alias("line"))
        .filter(F.col("line") != "")
        .select(
            "dir_rank",
            "file_name",
            "line_no",
            "line",
            F.split("line", "\t", -1).alias("fields"),
            F.substring_index("line", "\t", 1).alias("name"),
        )
    )


def scan_order() -> Column:
    """A struct that orders lines in scan order."""
    return F.struct("dir_rank", "file_name", "line_no")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed confirmation lines and the lines rejected as short or unparsable.

    A kept line has at least 12 fields, an integer qty (field 4) and a decimal
    area (field 8), both small enough for their types.
    """
    ok = (
        (F.size("fields") >= FULL_LINE_FIELDS)
        & field(F_QTY).rlike(INTEGER_TEXT)
        & field(F_AREA).rlike(DECIMAL_TEXT)
        & F.expr(f"try_cast(fields[{F_QTY}] AS BIGINT)").isNotNull()
        & F.expr(f"try_cast(fields[{F_AREA}] AS DECIMAL(18,3))").isNotNull()
    )
    ok = F.coalesce(ok, F.lit(False))
    checked = lines.withColumn("_ok", ok)
    typed = checked.filter("_ok").select(
        "dir_rank",
        "file_name",
        "line_no",
        field(F_PART).alias("part"),
        field(F_WBS).alias("wbs"),
        F.expr(f"try_cast(fields[{F_QTY}] AS BIGINT)").alias("qty"),
        field(F_MATERIAL).alias("raw_material"),
        F.expr(f"try_cast(fields[{F_AREA}] AS DECIMAL(18,3))").alias("area"),
        field(F_LOC).alias("loc"),
        field(F_PLANT).alias("plant"),
        "fields",
    )
    rejected = checked.filter(~F.col("_ok")).drop("_ok")
    return typed, rejected


def latest_line(lines: DataFrame, key: str = "name") -> DataFrame:
    """The last line in scan order per ``key``: (key, dir_rank, file_name, line_no, line, fields).

    The maximum combines map-side, so a part with very many lines is reduced in
    every task before the shuffle.  Only the text travels; its fields are split
    again afterwards.
    """
    best = lines.groupBy(key).agg(F.max(F.struct("dir_rank", "file_name", "line_no", "line")).alias("_t"))
    return best.select(key, "_t.*").withColumn("fields", F.split("line", "\t", -1))


def templates_for(parts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per part, its last exactly-named line in scan order: (part, file_name, line_no, line, fields)."""
    best = latest_line(lines, "name")
    return best.join(parts.select(F.col("part").alias("name")).distinct(), "name", "inner").select(
        F.col("name").alias("part"), "dir_rank", "file_name", "line_no", "line", "fields"
    )


# ------------------------------------------------------------------- rescaling


def format_area(area: Column) -> Column:
    """A 3-place decimal written with 1 to 3 decimals: 12.0, 12.5, 66.667."""
    return F.regexp_replace(area.cast("string"), "0{1,2}$", "")


def rescaled_area(template_area_text: Column, template_qty: Column, qty: Column) -> Column:
    """template area / template qty * qty, rounded half away from zero to 3 places.

    Computed exactly on integers: the area in millionths times the new qty,
    divided by the template qty in thousandths, so no binary rounding creeps in.
    Null if the template's area or the result is too large for an area.
    """
    units = (template_area_text.try_cast("decimal(21,6)") * F.lit(1000000)).cast("decimal(38,0)")
    num = F.try_multiply(units, qty.cast("decimal(20,0)"))
    num = F.when(F.abs(num) < F.lit("1" + "0" * 36).cast("decimal(38,0)"), num)
    den = template_qty.cast("decimal(20,0)") * F.lit(1000)
    sign = F.signum(num) * F.signum(den)
    # Subtracting the remainder first keeps the division exact; a decimal quotient is rounded.
    twice, parts = F.abs(num) * 2 + F.abs(den), F.abs(den) * 2
    milli = ((twice - twice % parts) / parts).cast("decimal(30,0)")
    return (milli * sign / F.lit(1000)).try_cast("decimal(18,3)")


def usable_template(fields: str = "fields") -> Column:
    """A template that can be copied: full length, integer qty other than 0, decimal area."""
    return F.coalesce(
        (F.size(fields) >= FULL_LINE_FIELDS)
        & field(F_QTY, fields).rlike(INTEGER_TEXT)
        & field(F_AREA, fields).rlike(DECIMAL_TEXT)
        & (F.expr(f"try_cast({fields}[{F_QTY}] AS BIGINT)") != 0)
        & F.expr(f"try_cast({fields}[{F_AREA}] AS DECIMAL(18,3))").isNotNull(),
        F.lit(False),
    )


def scalable_template(fields: str = "fields") -> Column:
    """A usable template whose area, scaled to the row's ``qty``, fits an area."""
    t_qty = F.expr(f"try_cast({fields}[{F_QTY}] AS BIGINT)")
    return F.when(usable_template(fields), rescaled_area(field(F_AREA, fields), t_qty, F.col("qty")).isNotNull()).otherwise(False)


def rescale(rows: DataFrame, fields: str = "fields", loc: Column | None = None) -> DataFrame:
    """New lines copied from templates with part, WBS, qty, plant and area replaced.

    ``rows`` carries (part, wbs, qty, plant) and the template's ``fields``.
    Every row scales from its template's original numbers.  ``loc`` optionally
    replaces the location field.  Adds ``area`` (decimal) and ``line`` (text).
    """
    t_qty = F.expr(f"try_cast({fields}[{F_QTY}] AS BIGINT)")
    area = rescaled_area(field(F_AREA, fields), t_qty, F.col("qty"))
    with_area = rows.withColumn("area", area)
    replaced = {
        F_PART: F.col("part"),
        F_WBS: F.col("wbs"),
        F_QTY: F.col("qty").cast("string"),
        F_AREA: format_area(F.col("area")),
        F_PLANT: F.col("plant"),
    }
    if loc is not None:
        replaced[F_LOC] = loc

    def pick(x: Column, i: Column) -> Column:
        out = x
        for idx, val in replaced.items():
            out = F.when(i == idx, F.coalesce(val, F.lit(""))).otherwise(out)
        return out

    new_fields = F.transform(F.col(fields), pick)
    return with_area.withColumn("line", F.array_join(new_fields, "\t"))


# ------------------------------------------------------------------- locations

# Location rules of the plate shop.  Plant 1 bays H to N and T, numbered 1 to
# 19, are emptied to the dumping ground T19.
RAW_LOCATION = "RAW"
RAW_PLANT = "HS02"
DUMP_PLANT = "HS01"
DUMP_LOCATION = "T19"
DUMP_BAYS = r"^[HIJKLMNT]([1-9]|1[0-9])$"
# Raw materials whose lines always go to T19.
T19_MATERIALS = ("50/50W-0006", "50/50W-0008", "50/50W-0010", "50/50W-0012", "50/50W-0014", "50/50W-0100")


def remapped_location(
    loc: Column,
    plant: Column,
    material: Column,
    raw_plant: str = RAW_PLANT,
    dump_plant: str = DUMP_PLANT,
    dump_location: str = DUMP_LOCATION,
    dump_bays: str = DUMP_BAYS,
    material_locations: dict[str, str] | None = None,
) -> Column:
    """Storage location a confirmation line should carry; the first matching rule wins."""
    materials = material_locations if material_locations is not None else {m: DUMP_LOCATION for m in T19_MATERIALS}
    rule = (
        F.when(F.coalesce(loc, F.lit("")) == "", F.lit(RAW_LOCATION))
        .when(plant == raw_plant, F.lit(RAW_LOCATION))
        .when((plant == dump_plant) & F.coalesce(loc.rlike(dump_bays), F.lit(False)), F.lit(dump_location))
    )
    if materials:
        mapping = F.create_map(*[x for k, v in materials.items() for x in (F.lit(k), F.lit(v))])
        rule = rule.when(material.isin(*materials.keys()), F.element_at(mapping, material))
    return rule.otherwise(loc)


# ---------------------------------------------------------------- name variants


def name_variants(name: Column, drop_last_char: bool = True) -> Column:
    """Keys a history line offers for matching: up to four name variants.

    The name itself; the name cut before the first ``-`` at 0-based index 5 or
    later, and the same from index 9 (a missing ``-`` drops the last
    character instead, so a line of ``...-X206F`` also matches ``...-X206``;
    ``drop_last_char=False`` offers no key then); and hyphen tokens 0 and 3
    joined by ``-`` when the name has at least four tokens.
    """

    def cut(start: int) -> Column:
        pos = F.locate("-", name, start + 1)
        shorter = name.substr(F.lit(1), F.length(name) - 1) if drop_last_char else F.lit(None).cast("string")
        return F.when(pos > 0, name.substr(F.lit(1), pos - 1)).otherwise(shorter)

    tokens = F.split(name, "-", -1)
    joined = F.when(F.size(tokens) >= 4, F.concat(F.get(tokens, 0), F.lit("-"), F.get(tokens, 3)))
    return F.filter(F.array_distinct(F.array(name, cut(5), cut(9), joined)), lambda x: x.isNotNull())
