"""The stock-transfer upload sheet: 19 positional columns, a blank row between batches.

The ERP's mass-transfer upload takes one movement per row and at most 25
movements per batch, with an empty row separating batches.  A movement's row
on the sheet follows from its own number: every earlier batch adds one blank
row, so movement ``seq`` (1-based) of batch ``b`` sits on sheet row
``seq + b``, and the blank row before batch ``b >= 1`` is row ``b * 26``.  The
first movement of each batch emits that blank row, so the sheet is built row
by row with no grouping and no global count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSFER_BATCH = 25
SAME_PLANT_MOVE = "311"
CROSS_PLANT_MOVE = "301"

# Fixed cells of a movement row: special-stock indicator, storage locations
# (issuing and receiving) and the unit of measure.
SPECIAL_STOCK = "Q"
STORAGE_LOCATION = "PROD"
UNIT = "EA"

SHEET_WIDTH = 19
SHEET_COLUMNS = [f"col_{chr(ord('a') + i)}" for i in range(SHEET_WIDTH)]


def movement_type(from_plant: str = "from_plant", to_plant: str = "to_plant"):
    """'311' for a move within a plant, '301' across plants (null plants compare equal)."""
    return F.when(F.col(from_plant).eqNullSafe(F.col(to_plant)), F.lit(SAME_PLANT_MOVE)).otherwise(
        F.lit(CROSS_PLANT_MOVE)
    )


def transfer_sheet(transfers: DataFrame, batch_size: int = TRANSFER_BATCH) -> DataFrame:
    """Sheet rows of numbered transfers: (sheet_row, col_a .. col_s).

    ``transfers`` has (seq, batch, mvt, part, from_plant, from_wbs, to_plant,
    to_wbs, qty) with ``batch = (seq - 1) div batch_size``.  Cells of a
    movement: A movement type, B 'Q', C part, E issuing plant, F 'PROD',
    G qty, H 'EA', O receiving plant, P 'PROD', Q receiving WBS, S issuing
    WBS; the others are empty.  Blank rows are all-null.  All cells are text,
    as the sheet holds them.
    """
    cells = [F.lit(None).cast("string")] * SHEET_WIDTH
    cells[0] = F.col("mvt")
    cells[1] = F.lit(SPECIAL_STOCK)
    cells[2] = F.col("part")
    cells[4] = F.col("from_plant")
    cells[5] = F.lit(STORAGE_LOCATION)
    cells[6] = F.col("qty").cast("string")
    cells[7] = F.lit(UNIT)
    cells[14] = F.col("to_plant")
    cells[15] = F.lit(STORAGE_LOCATION)
    cells[16] = F.col("to_wbs")
    cells[18] = F.col("from_wbs")
    moves = transfers.select(
        (F.col("seq") + F.col("batch")).cast("bigint").alias("sheet_row"),
        *[c.alias(name) for c, name in zip(cells, SHEET_COLUMNS)],
    )
    first_of_batch = (F.col("batch") > 0) & (F.col("seq") == F.col("batch") * batch_size + 1)
    blanks = transfers.filter(first_of_batch).select(
        (F.col("batch") * (batch_size + 1)).cast("bigint").alias("sheet_row"),
        *[F.lit(None).cast("string").alias(name) for name in SHEET_COLUMNS],
    )
    return moves.unionByName(blanks)
