"""The four-hourly upstream batch schedule of the cutting archive.

The archive is copied upstream at 00:30, 04:30, 08:30, ... each day.  As of a
given wall-clock time, the last batch that counts is the one at the hour
floored to a multiple of four, minute 30.  In the first half hour of a block
that time lies slightly ahead (04:10 gives 04:30); this is the rule the shop
uses, so it is kept rather than "fixed" to the previous block.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_HOURS = 4
BATCH_MINUTE = 30


def batch_cutoff(as_of: dt.datetime) -> dt.datetime:
    """Cutoff for a driver-side ``as_of``; a constant the optimizer folds."""
    hour = (as_of.hour // BATCH_HOURS) * BATCH_HOURS
    return as_of.replace(hour=hour, minute=BATCH_MINUTE, second=0, microsecond=0)


def batch_cutoff_col(as_of: Column) -> Column:
    """The same rule as a column expression, for per-row clocks."""
    hour = F.floor(F.hour(as_of) / BATCH_HOURS) * BATCH_HOURS
    return F.make_timestamp_ntz(
        F.year(as_of), F.month(as_of), F.dayofmonth(as_of), hour, F.lit(BATCH_MINUTE), F.lit(0)
    )


def cutoff_literal(as_of: dt.datetime) -> Column:
    """Cutoff as a ``TIMESTAMP_NTZ`` literal, comparable with naive archive times."""
    return F.lit(batch_cutoff(as_of)).cast("timestamp_ntz")


def parse_as_of(as_of: str | dt.datetime) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.fromisoformat(as_of)
