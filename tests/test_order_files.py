"""Order exports bound by their headers, on made-up files."""

from __future__ import annotations

from kerfline.operators.wbs_map import apply_wbs_diff
from kerfline.plans.orders import import_order_files
from kerfline.plans.wbs_sync import plate_work_orders
from kerfline.sources.order_files import ORDER_HEADERS, TOO_WIDE, read_by_header

HEADERS = "Order,Material Number,Material description,Order quantity (GMEIN),WBS Element,Occurrence,Plant"


def test_columns_are_bound_by_header(spark, tmp_path):
    # Made up: other column orders, a repeated header, line breaks and quotes in cells, short and blank rows.
    (tmp_path / "a.csv").write_text(
        f"\ufeff{HEADERS}\n"
        '1000000001.0, 1a-x ,"PL 1/2"", cut\nto size",12.9,D-1,2,HS01\n'
        "1000002,1A-Y,,,D-1,2,HS01\n"
        "7,,PL,1,,,HS01\n"
        "N/A,1A-Z,PL,-3\n"
        "8,1A-W,PL,1e40,,,HS01\n"
    )
    (tmp_path / "b.csv").write_text(
        "Plant,Material Number,Type,Occurrence,WBS Element,Order,Order quantity (GMEIN),Material description,Material Number Long,Plant\r\n"
        "HS09,2B-X,PP,,,1234567,5,  padded ,2B-LONG,HS02\r\n"
    )
    (tmp_path / "c.csv").write_text("Order,Material,Plant\n1,3C-X,HS01\n")
    (tmp_path / "d.csv").write_text("")
    out = str(tmp_path / "out")
    rows = import_order_files(spark, [str(tmp_path / f"{name}.csv") for name in "abcd"], out).collect()
    assert {tuple(r)[1:] for r in rows} == {
        ("1000000001", "1A-X", 'PL 1/2", cut\nto size', 12, "D-1", 2, "HS01", "confirmed"),
        ("N/A", "1A-Z", "PL", -3, None, None, None, "unmatched"),
        ("1234567", "2B-X", "  padded ", 5, None, None, "HS02", "open"),
    }
    numbers = {r.part: r.row_no for r in rows}
    assert len(set(numbers.values())) == 3 and numbers["1A-X"] < numbers["1A-Z"]
    assert sorted(r.part for r in spark.read.parquet(f"{out}/rejected").collect()) == ["1A-W", "1A-Y"]
    (unread,) = spark.read.parquet(f"{out}/unread").collect()
    assert unread.file.endswith("c.csv")
    assert unread.missing == ["Material Number", "Material description", "Order quantity (GMEIN)", "WBS Element", "Occurrence"]


def test_an_export_feeds_the_wbs_map(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(f"{HEADERS}\n1000001,1000001A-X,PL 1,4,D-1000001-1,1,HS01\n1000002,1000001A-Y,PL 1,2,D-1000001-1,1,HS01\n")
    held = spark.createDataFrame([("1000001A-X", "D-1000001-1", 1, 10, 0)], "part string, wbs string, shipment bigint, qty_req bigint, qty_conf bigint")
    orders = plate_work_orders(import_order_files(spark, str(tmp_path / "orders.csv"), str(tmp_path / "out")))
    found = apply_wbs_diff(orders, held).collect()
    assert {(r.part, r.qty_req, r.qty_conf) for r in found} == {("1000001A-X", 10, 6), ("1000001A-Y", 2, None)}


def test_only_columns_in_use_are_read(spark, tmp_path):
    # Made up: a row that is longer than any header may be, with quotes in its last cells, and a file with too many columns.
    (tmp_path / "a.csv").write_text(f'{HEADERS}\n1,1A-X,PL,1,,,HS01\n2,1A-Y,PL,2,,,HS01,,,"","a ""b""","","c,d"\n3,1A-Z,"PL\n1",3\n')
    rows = read_by_header(spark, str(tmp_path / "a.csv"), ORDER_HEADERS)
    assert [(r.order_no, r.part, r.descr, r.plant) for r in rows.collect()] == [("1", "1A-X", "PL", "HS01"), ("2", "1A-Y", "PL", "HS01"), ("3", "1A-Z", "PL\n1", None)]
    file_and_cells = rows._jdf.queryExecution().executedPlan().collectLeaves().head().output().size()
    assert file_and_cells == 1 + 13

    (tmp_path / "b.csv").write_text(f"{HEADERS},More,Most\n4,1A-W,PL,4\n")
    found = read_by_header(spark, str(tmp_path), ORDER_HEADERS, most_columns=8).collect()
    assert [r.part for r in found if r.missing is None] == ["1A-X", "1A-Y", "1A-Z"]
    assert [(r.file.rpartition("/")[2], r.missing) for r in found if r.missing] == [("b.csv", [TOO_WIDE])]


def test_files_without_cells_give_nothing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    assert read_by_header(spark, str(tmp_path), ORDER_HEADERS).collect() == []
