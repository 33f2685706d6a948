"""Near-duplicate embeddings by an inverted index over nearest reference points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common import grouped, staged
from kerfline.llm.components import connected_components, local_roots

LEAST_COSINE = 0.95
DESCRIBED_BY = 10
LISTED_UNDER = 4
SHARED_PIVOTS = 3
MOST_PIVOTS = 4096
LIST_VECTORS = 2048
CHUNK_ROWS = 20_000


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column, all of one length, as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def apart(points: np.ndarray, most: float = 0.7) -> np.ndarray:
    """The points as unit vectors, without those whose cosine with an earlier one is over ``most``.

    Else a dense group, sampled many times, would have its members described by
    different ones of its own pivots.
    """
    points = points / np.abs(points).max(axis=1, keepdims=True)
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    close = points @ points.T > most
    kept = np.ones(len(points), dtype=bool)
    for i in range(len(points)):
        if kept[i]:
            kept[i + 1 :] &= ~close[i, i + 1 :]
    return points[kept]


def linked_in_cell(
    vectors: np.ndarray, pivots: np.ndarray, block: np.ndarray, here: int, split: bool, shared: int, listed: int, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of one pivot's list, or of two blocks of it, that are near copies.

    Counts the pivots that two vectors share and verifies the cosine of those with
    ``shared`` or more.  A pair that meets in several lists belongs to the smallest
    pivot under which both are listed.
    """
    _, own = np.unique(pivots, return_inverse=True)
    own = own.reshape(pivots.shape)
    marks = np.zeros((len(pivots), own.max() + 1), dtype=np.float32)
    np.put_along_axis(marks, own, 1, axis=1)
    lists = np.where(pivots[:, :listed] < here, pivots[:, :listed], -1)
    shared = min(shared, pivots.shape[1])
    left, right = [], []
    for start in range(0, len(pivots), 512):
        rows = slice(start, start + 512)
        i, j = np.nonzero(marks[rows] @ marks.T >= shared)
        i += start
        wanted = i < j
        if split:
            wanted &= block[i] != block[j]
        i, j = i[wanted], j[wanted]
        for part in range(0, len(i), 200_000):
            x, y = i[part : part + 200_000], j[part : part + 200_000]
            near = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= least
            x, y = x[near], y[near]
            earlier = np.zeros(len(x), dtype=bool)
            for k in range(lists.shape[1]):
                mine = lists[x, k]
                earlier |= (mine >= 0) & (lists[y] == mine[:, None]).any(axis=1)
            left.append(x[~earlier])
            right.append(y[~earlier])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def near_vectors(
    vectors: DataFrame,
    least_cosine: float = LEAST_COSINE,
    described_by: int = DESCRIBED_BY,
    listed_under: int = LISTED_UNDER,
    shared: int = SHARED_PIVOTS,
    most_pivots: int = MOST_PIVOTS,
    list_vectors: int = LIST_VECTORS,
) -> DataFrame:
    """vec_id, n_links and component_id of every row of (vec_id, embedding).

    Vectors are linked if their cosine, in double precision, is ``least_cosine`` or more.
    n_links counts the other rows linked directly; component_id is the smallest vec_id
    that links reach.  Null and zero vectors, and those with a null or non-finite
    component, link with nothing; so do vectors of different lengths.

    Equal vectors are one entry that counts as often as it occurs.  Each entry is
    described by its ``described_by`` nearest pivots, listed under the nearest
    ``listed_under`` of them, and compared with list neighbours that share ``shared``
    pivots.  The pivots are a sample of the vectors, which grows with the square root
    of their number up to ``most_pivots``; with the length of a vector this bounds what
    each task gets.  A list of over ``list_vectors`` entries is dealt out in blocks, of
    which every two meet in a task.  Links can be missed if two near vectors share too
    few pivots; at a cosine of 0.95 that is a few in a thousand.

    Rows with equal vec_id are rows of their own.  An empty table gives no rows.
    """
    clean = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    entries = staged(
        rows.filter(clean).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors"
    ).withColumn("width", F.size("embedding"))
    sample = []
    for width, number in entries.groupBy("width").count().collect():
        wanted = min(most_pivots, max(64, round(4 * number**0.5)))
        sample += entries.filter(F.col("width") == width).orderBy(F.xxhash64("node", F.lit(7))).limit(wanted).select("embedding").collect()
    pivots: dict[int, np.ndarray] = {}
    for width in {len(x[0]) for x in sample}:
        pivots[width] = apart(np.array([x[0] for x in sample if len(x[0]) == width]))
    shipped = vectors.sparkSession.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            widths = whole.column("width").to_numpy()
            for width in np.unique(widths):
                batch = whole.filter(pa.array(widths == width))
                points = shipped.value[int(width)]
                unit = _matrix(batch.column("embedding"))
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                take = min(described_by, len(points))
                nearest = np.empty((len(unit), take), dtype=np.int32)
                for start in range(0, len(unit), 2000):
                    near = unit[start : start + 2000].astype(np.float32) @ points.T
                    top = np.argpartition(-near, take - 1, axis=1)[:, :take]
                    nearest[start : start + 2000] = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1)
                lists = [pa.array(list(x), kind) for x, kind in ((unit, pa.list_(pa.float64())), (nearest, pa.list_(pa.int32())))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("copies"), batch.column("width"), *lists], ["node", "copies", "width", "unit", "pivots"]
                )

    described = entries.select("node", "copies", "width", "embedding").mapInArrow(
        describe, "node long, copies long, width int, unit array<double>, pivots array<int>"
    )
    described = staged(described, "described")
    listed = described.withColumn("pivot", F.explode(F.slice("pivots", 1, listed_under)))
    large = described.select("width", F.explode(F.slice("pivots", 1, listed_under)).alias("pivot")).groupBy("width", "pivot").count()
    large = large.filter(F.col("count") > list_vectors).select("width", "pivot", F.ceil(F.col("count") / list_vectors).alias("blocks"))
    # Written, so that the planner knows how few long lists there are and need not shuffle by pivot.
    large = staged(large, "long-lists")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.least(x, block) * F.col("blocks") + F.greatest(x, block)
    )
    dealt = listed.join(large, ["width", "pivot"], "left").withColumn("block", F.coalesce(block, F.lit(0)))
    dealt = dealt.withColumn("cell", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(cells)))
    dealt = dealt.withColumn("blocks", F.coalesce("blocks", F.lit(1)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["width", "pivot", "cell"], CHUNK_ROWS):
            table = table.combine_chunks()
            width, pivot, cell, blocks = (table.column(c).to_numpy() for c in ("width", "pivot", "cell", "blocks"))
            new = (width[1:] != width[:-1]) | (pivot[1:] != pivot[:-1]) | (cell[1:] != cell[:-1])
            starts = [0, *(new.nonzero()[0] + 1), len(cell)]
            for start, end in zip(starts, starts[1:]):
                if end - start < 2:
                    continue
                part = table.slice(start, end - start).to_batches()[0]
                node, copies, block = (part.column(c).to_numpy() for c in ("node", "copies", "block"))
                split = cell[start] // blocks[start] != cell[start] % blocks[start]
                i, j = linked_in_cell(
                    _matrix(part.column("unit")),
                    part.column("pivots").flatten().to_numpy().reshape(end - start, -1),
                    block, pivot[start], split, shared, listed_under, least_cosine,
                )
                links = np.bincount(i, copies[j], end - start) + np.bincount(j, copies[i], end - start)
                root = local_roots(end - start, i, j)
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[some]), pa.array(node[root[some]]), pa.array(links[some].astype(np.int64))], ["a", "b", "links"]
                )

    columns = ["width", "pivot", "cell", "blocks", "block", "node", "copies", "unit", "pivots"]
    found = dealt.select(*columns).repartition("width", "pivot", "cell").sortWithinPartitions("width", "pivot", "cell")
    found = staged(found.mapInArrow(compare, "a long, b long, links long"), "near")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b"))
    named = entries.join(links, "node", "left").join(parts, "node", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    key = F.when(clean, F.col("embedding"))
    return (
        rows.withColumn("embedding", key)
        .join(staged(named, "named"), "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )


def run_near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one of its group to keep."""
    found = near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
