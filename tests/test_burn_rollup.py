"""The daily rollup of burns against the same sums over the whole archive."""

from __future__ import annotations

import datetime as dt

import pytest

from kerfline.operators import burns
from kerfline.plans import archive, reference_sql
from kerfline.streaming import burn_rollup, incremental
from .conftest import assert_same_rows, duckdb_over, scale_folder, spark_rows

ARCHIVE = "arc_id bigint, part_name string, wo string, qty bigint, trans_type string, arc_ts timestamp_ntz, loaded_at timestamp_ntz"
CUTOFF = dt.datetime(2026, 1, 3, 8, 30)


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, minute)


# Made-up archive rows in order of arrival.
FIRST = [
    (1, "a_1", None, 2, "SN102", at(1, 9), at(1, 12)),
    (1, "a_1", None, 2, "SN102", at(1, 9), at(1, 12)),
    (2, "A_1", "REMAKES", 3, "SN102", at(2, 9), at(2, 12)),
    (3, "B_1", "EXTRAS", 5, "SN102", at(2, 10), at(2, 12)),
    (4, "B_1", "W7", 7, "SN999", at(2, 11), at(2, 12)),
]
LATE = [
    (5, "A_1", "W7", 11, "SN102", at(1, 23, 59), at(3, 12)),
    (6, "A_1", None, 13, "SN102", at(3, 8, 29), at(3, 12)),
    (7, "A_1", None, 17, "SN102", at(3, 8, 30), at(3, 12)),
    (8, "B_1", None, 19, "SN102", at(3, 0), None),
    (9, "B_1", None, 23, "SN102", at(4, 0), at(4, 12)),
]


def test_rollup_equals_archive_with_late_and_repeated_rows(spark, tmp_path):
    table, rollup = f"{tmp_path}/burns", f"{tmp_path}/days"
    arrived = []
    for rows in (FIRST, LATE, []):
        arrived += rows
        now = spark.createDataFrame(arrived, ARCHIVE)
        incremental.load_batch(spark, now, table, None)
        assert burn_rollup.update_rollup(spark, table, rollup) == 1
        assert burn_rollup.update_rollup(spark, table, rollup) == 0
        for excluded in (burns.NOT_PRODUCTION, burns.EXTRAS_ONLY):
            for cutoff in (None, CUTOFF):
                got = burn_rollup.burned_by_name(spark, table, rollup, excluded, cutoff)
                assert spark_rows(got) == spark_rows(burns.burned_by_name(now, excluded, cutoff)), (len(arrived), excluded, cutoff)
    assert ("A_1", None, dt.date(2026, 1, 1), 13) in [tuple(r) for r in burn_rollup.burned_by_day(spark, rollup).collect()]
    with pytest.raises(ValueError, match="W7"):
        burn_rollup.burned_by_name(spark, table, rollup, ("W7",))


def test_update_that_stopped_halfway_counts_once(spark, tmp_path):
    table, rollup = f"{tmp_path}/burns", f"{tmp_path}/days"
    incremental.load_batch(spark, spark.createDataFrame(FIRST, ARCHIVE), table, None)
    burn_rollup.update_rollup(spark, table, rollup)
    before = spark_rows(burn_rollup.burned_by_day(spark, rollup))
    # What an update leaves that wrote its sums and stopped before recording them.
    spark.createDataFrame([("A_1", None, dt.date(2026, 1, 1), 99)], "part_name string, wo_class string, burn_date date, qty bigint").write.parquet(f"{rollup}/batch=1")
    assert spark_rows(burn_rollup.burned_by_day(spark, rollup)) == before
    everything = spark.createDataFrame(FIRST + LATE, ARCHIVE)
    incremental.load_until(spark, everything, table, [at(3, 12), None])
    assert burn_rollup.update_rollup(spark, table, rollup) == 2
    assert spark_rows(burn_rollup.burned_by_name(spark, table, rollup)) == spark_rows(burns.burned_by_name(everything))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,job",
    [
        ("burned_by_day", archive.run_burned_by_day),
        ("confirmation_gap", archive.run_confirmation_gap_by_rollup),
        ("burned_qty_fuzzy", archive.run_burned_qty_by_rollup),
    ],
)
def test_rollup_jobs_match_sql(spark, folder, name, job):
    path = scale_folder(folder)
    assert_same_rows(job(spark, path), reference_sql(name), duckdb_over(path))
