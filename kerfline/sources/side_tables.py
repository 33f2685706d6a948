"""Readers for the small hand-kept inputs and for tables that live in a database.

Side tables are headerless, unquoted comma files (candidate balances, part
aliases, label requests) and lists with one key per line (worklists of
orders, projects or documents).  Database tables are read over JDBC in
parallel ranges of a numeric column, with the credentials taken from the
environment so that no secret sits in code or job arguments.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.operators.scan import Running, running

# Environment variables holding the database login.
DB_USER_ENV = "KERFLINE_DB_USER"
DB_PASSWORD_ENV = "KERFLINE_DB_PASSWORD"


def read_side_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headerless, unquoted comma file bound to ``schema`` (a DDL string).

    Quotes are not special (the files never quote), a short row gets nulls
    and a value that does not fit its type becomes null rather than failing
    the read.  ``seq`` numbers rows in file order (increasing, not dense).
    """
    df = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.withColumn("seq", F.monotonically_increasing_id())


def read_numbered_table(spark: SparkSession, path: str, schema: str, number: str = "line_no") -> DataFrame:
    """A side table as :func:`read_side_table` reads it, its lines numbered from 1.

    The part files of a folder count in name order.  An empty field is empty text where
    its column is text.
    """
    place = ["_metadata.file_path", "_metadata.file_block_start"]
    raw = spark.read.schema(schema).options(header="false", quote="\u0000", mode="PERMISSIVE").csv(path)
    placed = raw.select("*", *[F.col(c).alias(f"_{i}") for i, c in enumerate(place)], F.monotonically_increasing_id().alias("_seq"))
    lines = running(placed, [], [F.col("_0"), F.col("_1"), F.col("_seq")], [Running(number, "sum", F.lit(1))])
    return lines.select(F.col(number).cast("bigint").alias(number), *raw.columns).fillna("", raw.columns)


def read_key_list(spark: SparkSession, path: str, column: str = "key") -> DataFrame:
    """A list with one key per line: (seq, ``column``), lines kept as written (untrimmed).

    ``seq`` increases in file order, so "first seen" rules can use it.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("seq"), F.col("value").alias(column)
    )


def database_options(
    url: str,
    table: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 64,
    environ: Mapping[str, str] | None = None,
    fetch_size: int = 10000,
) -> dict[str, str]:
    """JDBC reader options for ``table`` at ``url``, login from the environment.

    With ``partition_column`` and ``bounds`` the read is split into
    ``partitions`` parallel range queries; without, it is one query (only for
    small tables).  Raises when the login is not set.
    """
    env = os.environ if environ is None else environ
    user, password = env.get(DB_USER_ENV), env.get(DB_PASSWORD_ENV)
    if not user or password is None:
        raise RuntimeError(f"set {DB_USER_ENV} and {DB_PASSWORD_ENV} to read {table}")
    opts = {"url": url, "dbtable": table, "user": user, "password": password, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if bounds is None:
            raise ValueError("a partitioned read needs the column's (lower, upper) bounds")
        lower, upper = bounds
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=str(partitions),
        )
    return opts


def read_database_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """A database table read over JDBC with :func:`database_options`.

    Filters and column selections on the result are pushed into the
    database's queries by Spark.
    """
    return spark.read.format("jdbc").options(**database_options(url, table, **kwargs)).load()
