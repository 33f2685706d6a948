"""Inbox requests: the WBS assignment on hand-worked rows, and part aliases."""

from __future__ import annotations

from kerfline.operators import inbox as inbox_ops
from kerfline.plans import inbox
from kerfline.sources.tables import table_path

from .conftest import scale_folder, spark_rows

def test_assignment_on_made_up_rows(spark):
    # Made-up requests and balances that exercise ties, zero balances, reuse of a
    # used candidate, an unreadable and a negative quantity, and a missing group.
    items = [
        (1, "1234567A-X1", "S-1234567-01", "5"),
        (2, "1234567A-X1", "S-1234567-01", "3"),
        (3, "1234567A-X1", "s1234567-01", "10.000,"),
        (4, "1234567A-X1", "S-1234567-01", "0"),
        (5, "1234567A-X1", "S-1234567-01", "l0"),
        (6, "1234567A-X1", "S-1234567-01", "-4"),
        (7, "7654321B-Y2", "S-7654321-02", "1"),
        (8, "1234567A8-X1.", "S1234567-02", "7"),
    ]
    cands = [
        (1, "1234567A-X1", 9, "D-1234567-10001", "01"),
        (2, "1234567A-X1", 5, "D-1234567-10002", "01"),
        (3, "1234567A-X1", 0, "D-1234567-10003", "01"),
        (4, "1234567A-X1", 7, "D-1234567-10004", "02"),
        (5, "1234567A-X1", 2, "D-1234567-10005", "02"),
    ]
    idf = spark.createDataFrame(items, "item_id bigint, part string, wbs string, qty string")
    cdf = spark.createDataFrame(cands, "row_no bigint, part string, qty bigint, wbs string, shipment string")
    resolved, rejected = inbox_ops.resolve_requests(idf, cdf)
    assert spark_rows(resolved) == [
        (1, "1234567A-X1", "D-1234567-10002", 5),
        (2, "1234567A-X1", "D-1234567-10002", 3),
        (3, "1234567A-X1", "D-1234567-10001", 10),
        (4, "1234567A-X1", "D-1234567-10001", 0),
        (7, "7654321B-Y2", None, 1),
        (8, "1234567A-X1", "D-1234567-10004", 7),
    ]
    assert sorted(r.item_id for r in rejected.collect()) == [5, 6]


def test_aliases_one_hop_last_row_wins(spark):
    # Made-up alias rows: A has two aliases (the later wins), B chains to C but
    # only one hop is taken.
    req = spark.createDataFrame([(1, "A"), (2, "B"), (3, "Z")], "item_id bigint, part string")
    aliases = spark.createDataFrame(
        [("A", "A1", 1), ("A", "A2", 2), ("B", "C", 3), ("C", "D", 4)], "part string, alias string, alias_no bigint"
    )
    got = sorted(tuple(r) for r in inbox_ops.apply_part_aliases(req, aliases).collect())
    assert got == [(1, "A2"), (2, "C"), (3, "Z")]


def test_inbox_log_lines(spark, tmp_path):
    path = scale_folder("sf0.001")
    cleaned = inbox.run_clean_inbox_fields(spark, path)
    log = str(tmp_path / "inbox_log")
    inbox.append_inbox_log(cleaned, log)
    inbox.append_inbox_log(cleaned, log)
    lines = [r.value for r in spark.read.text(log).collect()]
    assert len(lines) == 2 * cleaned.count()
    assert all(len(x.split(",")) >= 4 for x in lines)


def test_write_inbox_outputs(spark, tmp_path):
    path = scale_folder("odd")
    inbox.write_inbox_outputs(spark, path, str(tmp_path / "cleaned"), str(tmp_path / "failures"), str(tmp_path / "rejected"))
    done = spark.read.parquet(str(tmp_path / "cleaned"))
    failures = spark.read.csv(str(tmp_path / "failures"))
    assert failures.count() == done.filter("wbs IS NULL").count()
    items = spark.read.parquet(table_path(path, "inbox_items")).count()
    assert done.count() + spark.read.parquet(str(tmp_path / "rejected")).count() == items
