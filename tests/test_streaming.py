"""Streaming and incremental loads on made-up arrivals, with stops and restarts."""

from __future__ import annotations

import datetime as dt
from kerfline.streaming import burns as burn_streams
from kerfline.streaming import conf_files as conf_stream
from kerfline.streaming import incremental

from .conftest import spark_rows

T = dt.datetime
ARCHIVE = "arc_id bigint, part_name string, wo string, qty bigint, trans_type string, arc_ts timestamp_ntz, loaded_at timestamp_ntz"

# Made-up archive rows in three arrivals: a row delivered twice, names in lower
# case and with trailing spaces, non-production work orders, other transaction
# types, a row 19 days late and rows on the edges of a four-hour window.
ARRIVALS = [
    [
        (1, "1000001A_X1", "1000001A", 5, "SN102", T(2026, 1, 1, 0, 30), T(2026, 1, 1, 4, 30)),
        (2, "1000001a_x1 ", None, 3, "SN102", T(2026, 1, 1, 4, 29, 59), T(2026, 1, 1, 4, 30)),
        (3, "1000001A_X1", "REMAKES", 7, "SN102", T(2026, 1, 1, 1, 0), T(2026, 1, 1, 4, 30)),
        (4, "1000002A_Y2", "EXTRAS", 2, "SN102", T(2026, 1, 1, 2, 0), T(2026, 1, 1, 4, 30)),
        (5, "1000002A_Y2", "1000002A", 4, "SN101", T(2026, 1, 1, 2, 0), T(2026, 1, 1, 4, 30)),
        (5, "1000002A_Y2", "1000002A", 4, "SN101", T(2026, 1, 1, 2, 0), T(2026, 1, 1, 4, 30)),
    ],
    [
        (6, "1000001A_X1", "1000001A", 1, "SN102", T(2026, 1, 2, 8, 30), T(2026, 1, 2, 12, 30)),
        (6, "1000001A_X1", "1000001A", 1, "SN102", T(2026, 1, 2, 8, 30), T(2026, 1, 2, 12, 30)),
        (7, "0001-Z9", None, 0, "SN102", T(2026, 1, 2, 9, 0), T(2026, 1, 2, 12, 30)),
        (8, "1000003A_Q3", None, -2, "SN102", T(2026, 1, 2, 10, 0), T(2026, 1, 2, 12, 30)),
    ],
    [
        (9, "1000001A_X1", None, 6, "SN102", T(2026, 1, 1, 3, 0), T(2026, 1, 20, 4, 30)),
        (10, "1000003A_Q3", "EXTRAS", 9, "SN102", T(2026, 1, 20, 1, 0), T(2026, 1, 20, 4, 30)),
        (11, "1000004A_R4", None, 8, None, T(2026, 1, 20, 1, 0), T(2026, 1, 20, 4, 30)),
    ],
]


def _distinct_rows():
    seen = {}
    for arrival in ARRIVALS:
        for r in arrival:
            seen[r[0]] = r
    return list(seen.values())


def _window_start(ts: dt.datetime) -> dt.datetime:
    base = T(2026, 1, 1, 0, 30)
    n = (ts - base) // dt.timedelta(hours=4)
    return base + n * dt.timedelta(hours=4)


def _land(spark, landing, arrivals):
    for i, rows in arrivals:
        spark.createDataFrame(rows, ARCHIVE).coalesce(1).write.parquet(f"{landing}/arrival={i:03d}")


def test_burn_totals_survive_a_restart(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    _land(spark, landing, list(enumerate(ARRIVALS))[:2])
    burn_streams.start_burn_totals(spark, landing, table, ckpt).awaitTermination()
    _land(spark, landing, [(2, ARRIVALS[2])])
    burn_streams.start_burn_totals(spark, landing, table, ckpt).awaitTermination()
    # A third start with nothing new must not change anything.
    burn_streams.start_burn_totals(spark, landing, table, ckpt).awaitTermination()

    want: dict[str, int] = {}
    for arc_id, name, wo, qty, tt, _ts, _ld in _distinct_rows():
        if tt == "SN102" and wo not in ("REMAKES", "EXTRAS"):
            key = name.strip().upper()
            want[key] = want.get(key, 0) + qty
    assert spark_rows(burn_streams.burn_totals(spark, table)) == sorted(want.items(), key=repr)


def test_burn_totals_read_arrivals_once(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    # Made up: an arrival in which nothing counts, then one with a row of unknown load time that comes twice.
    _land(spark, landing, [(0, [(1, "1000001A_X1", "EXTRAS", 5, "SN102", T(2026, 1, 1), T(2026, 1, 1))])])
    burn_streams.start_burn_totals(spark, landing, table, ckpt).awaitTermination()
    row = (2, "1000001A_X1", None, 3, "SN102", T(2026, 1, 1), None)
    _land(spark, landing, [(1, [row, row, (3, "1000001A_X1", None, 4, "SN102", T(2026, 1, 1), T(2026, 1, 2))])])
    query = burn_streams.start_burn_totals(spark, landing, table, ckpt)
    query.awaitTermination()
    assert spark_rows(burn_streams.burn_totals(spark, table)) == [("1000001A_X1", 7)]
    assert sum(p.numInputRows for p in query.recentProgress) == 3


def test_burns_per_batch_windows(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "windows"), str(tmp_path / "ckpt")
    _land(spark, landing, list(enumerate(ARRIVALS))[:1])
    burn_streams.start_burns_per_batch(spark, landing, table, ckpt).awaitTermination()
    _land(spark, landing, list(enumerate(ARRIVALS))[1:])
    burn_streams.start_burns_per_batch(spark, landing, table, ckpt).awaitTermination()

    want: dict[tuple, list[int]] = {}
    for arc_id, name, wo, qty, tt, ts, _ld in _distinct_rows():
        if tt == "SN102":
            acc = want.setdefault((name.strip().upper(), _window_start(ts)), [0, 0])
            acc[0] += qty
            acc[1] += 1
    expected = sorted(((k[0], k[1], v[0], v[1]) for k, v in want.items()), key=repr)
    assert spark_rows(burn_streams.burns_per_batch(spark, table)) == expected


CONF = "dir string, file_name string, line_no int, line string"
FULL = "1000001A-X1\t0010\tD-1000001-10001\tST\t{qty}\tRAW\tPL1\tD-1000001-10001\t{area}\tM2\tH5\tHS01\tfree text"


def test_incremental_load_restarts_without_loss_or_repeat(spark, tmp_path):
    rows = [r for arrival in ARRIVALS for r in arrival]
    archive = spark.createDataFrame(rows, ARCHIVE)
    table = str(tmp_path / "burns")
    incremental.load_until(spark, archive, table, [T(2026, 1, 2)])
    # A stop after writing the next batch's rows but before recording it:
    # leave a partial folder for batch 1, which the restart must replace.
    spark.createDataFrame(rows[:2], ARCHIVE).write.parquet(f"{table}/batch=1")
    incremental.load_until(spark, archive, table, [T(2026, 1, 2), T(2026, 1, 10), None])
    incremental.load_until(spark, archive, table, [None])

    want = sorted(
        ((a, n.strip().upper(), wo, q, tt, ts, ld) for a, n, wo, q, tt, ts, ld in _distinct_rows()), key=repr
    )
    assert spark_rows(incremental.burns_table(spark, table)) == want
    assert incremental.committed(spark, table)[0] == 4


def test_monthly_limits_span_the_archive():
    from kerfline.plans.archive import monthly_limits

    assert monthly_limits(T(2026, 11, 17, 4, 30), T(2027, 2, 1)) == [T(2026, 12, 1), T(2027, 1, 1), T(2027, 2, 1), None]
    assert len(monthly_limits(T(2020, 1, 5), T(2026, 1, 5))) == 73
    assert monthly_limits(None, None) == [None]


def test_burn_streams_do_not_depend_on_the_order_of_files(spark, tmp_path):
    # Made-up archive: 3000 rows over two months in 60 shuffled files, every tenth delivered twice.
    import random

    rng = random.Random(4)
    start = T(2026, 1, 1, 4, 30)
    rows = []
    for i in range(3000):
        loaded = start + dt.timedelta(hours=4 * rng.randrange(360))
        row = (i, f"100000{i % 7}A_X", None, i % 5, "SN102", loaded - dt.timedelta(days=rng.randrange(20)), loaded)
        rows += [row] * (1 + (i % 10 == 0))
    rng.shuffle(rows)
    landing, (totals, windows), ckpt = str(tmp_path / "in"), (str(tmp_path / n) for n in ("totals", "windows")), str(tmp_path / "ckpt")
    for half in range(2):
        part = spark.createDataFrame(rows[half::2], ARCHIVE)
        part.repartition(30).write.mode("append").parquet(landing)
        burn_streams.start_burn_totals(spark, landing, totals, f"{ckpt}1", files_per_trigger=12).awaitTermination()
        burn_streams.start_burns_per_batch(spark, landing, windows, f"{ckpt}2", files_per_trigger=12).awaitTermination()
    want: dict[str, int] = {}
    for i in range(3000):
        want[f"100000{i % 7}A_X"] = want.get(f"100000{i % 7}A_X", 0) + i % 5
    assert spark_rows(burn_streams.burn_totals(spark, totals)) == sorted(want.items(), key=repr)
    assert burn_streams.burns_per_batch(spark, windows).selectExpr("sum(qty)", "sum(rows)").first()[:] == (6000, 3000)


def test_rows_that_arrive_late_for_the_last_load_time_are_loaded(spark, tmp_path):
    at = T(2026, 1, 1, 4, 30)
    row = lambda i: (i, "1000001A_X1", None, 1, "SN102", T(2026, 1, 1), at)
    table = str(tmp_path / "burns")
    incremental.load_until(spark, spark.createDataFrame([row(1), row(2)], ARCHIVE), table, [None])
    incremental.load_until(spark, spark.createDataFrame([row(i) for i in range(1, 5)], ARCHIVE), table, [None])
    assert sorted(r.arc_id for r in incremental.burns_table(spark, table).collect()) == [1, 2, 3, 4]


def test_text_stream_reads_files_written_as_folders(spark, tmp_path):
    lines = [FULL.format(qty=i, area="1") for i in range(1, 7)]
    name = "Production_20260101000000_a_.ready"
    (tmp_path / "in" / "processed" / name).mkdir(parents=True)
    for part in range(3):
        (tmp_path / "in" / "processed" / name / f"part-0000{part}.txt").write_text("\n".join(lines[2 * part : 2 * part + 2]) + "\n")
    out = [str(tmp_path / n) for n in ("lines", "rejected", "ckpt")]
    conf_stream.start_conf_text_files(spark, str(tmp_path / "in"), *out, files_per_trigger=1).awaitTermination()
    found = conf_stream.conf_lines(spark, out[0]).select("file_name", "line_no", "qty").collect()
    assert sorted(tuple(r) for r in found) == [(name, i, i) for i in range(1, 7)]


def test_rows_without_a_load_time_are_loaded_once(spark, tmp_path):
    # Made-up archive rows: the last has no load time.
    rows = [(i, "1000001A_X1", None, 1, "SN102", T(2026, 1, i), T(2026, 1, i)) for i in (1, 2)] + [(3, "1000002A_Y2", None, 5, "SN102", T(2026, 1, 3), None)]
    archive, table = spark.createDataFrame(rows, ARCHIVE), str(tmp_path / "table")
    incremental.load_until(spark, archive, table, [T(2026, 1, 1), T(2026, 1, 2), None, None])
    assert sorted(r.arc_id for r in incremental.burns_table(spark, table).collect()) == [1, 2, 3]
    landing, totals, ckpt = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    for i, part in enumerate((rows, rows[2:] + [(4, "1000001A_X1", None, 2, "SN102", T(2026, 1, 1), T(2026, 1, 1))])):
        _land(spark, landing, [(i, part)])
        burn_streams.start_burn_totals(spark, landing, totals, ckpt).awaitTermination()
    assert spark_rows(burn_streams.burn_totals(spark, totals)) == [("1000001A_X1", 4), ("1000002A_Y2", 5)]
