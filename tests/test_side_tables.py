"""Side-table readers and the database read options."""

from __future__ import annotations

import pytest

from kerfline.sources import side_tables


def test_side_table_round_trip(spark, tmp_path):
    # Made-up candidate rows: a quote character that is data, a short row, an unreadable number.
    path = tmp_path / "candidates.csv"
    path.write_text('1234567A-M1,5,D-1234567-00001,01\n1234567A-M"2,x,D-1234567-00002,02\n7654321B-K2,3\n')
    df = side_tables.read_side_table(spark, str(path), "part string, qty bigint, wbs string, shipment string")
    rows = [tuple(r) for r in df.orderBy("seq").collect()]
    assert [r[:4] for r in rows] == [
        ("1234567A-M1", 5, "D-1234567-00001", "01"),
        ('1234567A-M"2', None, "D-1234567-00002", "02"),
        ("7654321B-K2", 3, None, None),
    ]
    assert [r[4] for r in rows] == sorted(r[4] for r in rows)


def test_key_list_keeps_lines_and_order(spark, tmp_path):
    path = tmp_path / "worklist.txt"
    path.write_text("1000000123\n 1000000124\n\n1000000123\n")
    rows = side_tables.read_key_list(spark, str(path), "order_no").orderBy("seq").collect()
    assert [r.order_no for r in rows] == ["1000000123", " 1000000124", "", "1000000123"]


def test_database_options_split_and_login():
    # Made-up login for the test.
    env = {side_tables.DB_USER_ENV: "reader", side_tables.DB_PASSWORD_ENV: "not-a-real-secret"}
    opts = side_tables.database_options("jdbc:sqlserver://db.example:1433", "dbo.cut_archive", "arc_id", (1, 10**9), 32, env)
    assert opts["partitionColumn"] == "arc_id" and opts["numPartitions"] == "32"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == str(10**9)
    assert opts["user"] == "reader"
    single = side_tables.database_options("jdbc:sqlserver://db.example:1433", "dbo.programs", environ=env)
    assert "partitionColumn" not in single


def test_database_options_refuse_missing_login():
    with pytest.raises(RuntimeError):
        side_tables.database_options("jdbc:sqlserver://db.example:1433", "dbo.programs", environ={})
    env = {side_tables.DB_USER_ENV: "reader", side_tables.DB_PASSWORD_ENV: ""}
    with pytest.raises(ValueError):
        side_tables.database_options("jdbc:x", "t", "id", None, environ=env)
