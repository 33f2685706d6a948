"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

from kerfline.session import local_session
from kerfline.sources.tables import ALL_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="kerfline-tests")
    yield session
    session.stop()


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalized([tuple(r) for r in df.collect()])


def assert_same_rows(df, sql: str, con) -> None:
    """The DataFrame and the SQL give the same multiset of rows, columns by position."""
    got = spark_rows(df)
    want = normalized(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"


def _plan_nodes(node):
    """The nodes of an executed plan, those inside adaptive stages included."""
    yield node
    kind, children = node.getClass().getSimpleName(), node.children()
    if kind == "AdaptiveSparkPlanExec":
        yield from _plan_nodes(node.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from _plan_nodes(node.plan())
    for i in range(children.size()):
        yield from _plan_nodes(children.apply(i))


def shuffled_bytes(df) -> int:
    """Runs ``df`` and adds up the bytes its plan passed between tasks, before compression."""
    df.collect()
    nodes = _plan_nodes(df._jdf.queryExecution().executedPlan())
    return sum(n.metrics().apply("dataSize").value() for n in nodes if n.getClass().getSimpleName() == "ShuffleExchangeExec")
