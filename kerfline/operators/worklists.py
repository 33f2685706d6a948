"""Worklists: one key per line, cleaned for the ERP batch tools.

A worklist is a one-column table ``item``.  These operators never modify
their input; they return a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A part name (7 digits, a letter, '-', a mark) points at project D-<7 digits>.
PART_TO_PROJECT = r"^([0-9]{7})[A-Za-z]-\w"
PROJECT_ITEM = r"^[A-Za-z]-[0-9]{7}$"
WBS_ITEM = r"^[A-Za-z]-[0-9]{7}-[0-9]{5}$"


def normalize_worklist(worklist: DataFrame, item: str = "item") -> DataFrame:
    """Distinct non-empty items in ascending string order, untrimmed, case kept."""
    return (
        worklist.select(F.col(item).alias("item"))
        .filter(F.col("item").isNotNull() & (F.col("item") != ""))
        .distinct()
        .orderBy("item")
    )


def planning_targets(worklist: DataFrame, item: str = "item") -> DataFrame:
    """Projects and WBS elements to plan, from a worklist mixing parts and WBS.

    A part name becomes its project ``D-<7 digits>``; duplicates collapse.
    ``kind`` is ``project``, ``wbs`` or ``unparsed``.
    """
    raw = F.col("_raw")
    target = F.when(raw.rlike(PART_TO_PROJECT), F.concat(F.lit("D-"), F.regexp_extract(raw, PART_TO_PROJECT, 1)))
    items = (
        worklist.select(F.col(item).alias("_raw"))
        .filter(raw.isNotNull() & (raw != ""))
        .select(target.otherwise(raw).alias("item"))
        .distinct()
    )
    kind = (
        F.when(F.col("item").rlike(PROJECT_ITEM), F.lit("project"))
        .when(F.col("item").rlike(WBS_ITEM), F.lit("wbs"))
        .otherwise(F.lit("unparsed"))
    )
    return items.select("item", kind.alias("kind"))
