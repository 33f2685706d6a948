"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common import staged


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the links reach from it."""
    root = np.arange(size)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and links to
    oneself do not matter.  Returns ``node`` and ``component`` for all nodes but the
    smallest of each component.

    Each round points every node's larger neighbours at its smallest neighbour, then
    every node and its smaller neighbours at the smallest of those, until all
    components are stars.  Nodes with very many links are handled by partial
    minima and joins whose large partitions Spark can split.
    """
    edges = staged(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(),
        "links",
    )
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            return edges
        mark = now
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = staged(both.groupBy("node").agg(F.least("node", F.min("component")).alias("least")), "least")
        larger = (
            both.join(least, "node")
            .filter("component > node")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .distinct()
        )
        larger = staged(larger, "links")
        least = staged(larger.groupBy("node").agg(F.min("component").alias("least")), "least")
        smaller = larger.join(least, "node").filter("component <> least").select(F.col("component").alias("node"), "least")
        edges = staged(smaller.unionByName(least).distinct().withColumnRenamed("least", "component"), "links")
