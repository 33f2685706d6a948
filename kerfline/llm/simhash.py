"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common import grouped, staged
from kerfline.llm.components import connected_components, local_roots

SHINGLE_WORDS = 3
MOST_BITS = 3
GROUP_FINGERPRINTS = 4096
CHUNK_ROWS = 500_000
FRONTIER_PAIRS = 2_000_000


def fingerprint(text: str, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; zero if it has no word.

    A-Z count as lower case, words end at ASCII blanks, and repeated shingles count
    each time.  A bit is set if it is set in over half of the shingles' hashes.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8", count=len(shingles))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start : start + 100_000]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed long) of every whole text; a null text has no word.

    A column text_key, if there is one, is passed on.
    """
    kept = [c for c in ("text_key",) if c in docs.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py() or "", words) for text in batch.column(len(kept) + 1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))], ["doc_id", *kept, "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), *kept, "text").mapInArrow(run, f"doc_id long, {''.join(f'{c} long, ' for c in kept)}fingerprint long")


def trie_links(paths: np.ndarray, starts: np.ndarray, most_bits: int, frontier: int = FRONTIER_PAIRS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a group that differ in ``most_bits`` bits or fewer.

    ``paths`` holds distinct 64-bit values per group, ascending; ``starts`` the first
    position of each group and the total.  Every group is a binary trie whose nodes
    are ranges of the sorted values.  The join walks pairs of nodes down together,
    adds a bit whenever they part, and drops a pair that has used up its bits.  Over
    ``frontier`` pairs at once are walked in turns.
    """
    low, high = starts[:-1], starts[1:]
    many = high - low > 1
    low, high = low[many], high[many]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = [(0, low, high, low, high, np.zeros(len(low), dtype=np.int8))]
    ones = {}
    while waiting:
        depth, a, a_end, b, b_end, used = waiting.pop()
        if not len(a):
            continue
        if len(a) > frontier:
            half = len(a) // 2
            waiting += [(depth, *(x[part] for x in (a, a_end, b, b_end, used))) for part in (slice(half), slice(half, None))]
            continue
        leaf = (a_end - a == 1) & (b_end - b == 1)
        if leaf.any():
            x, y = a[leaf], b[leaf]
            near = np.bitwise_count(paths[x] ^ paths[y]) <= most_bits
            found.append((x[near], y[near]))
            a, a_end, b, b_end, used = (x[~leaf] for x in (a, a_end, b, b_end, used))
            if not len(a):
                continue
        if depth not in ones:
            bit = (paths >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit.astype(np.int32))]).astype(np.int32)
        count = ones[depth]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        same = a == b
        steps = [
            (a, a_mid, b, b_mid, used),
            (a_mid, a_end, b_mid, b_end, used),
            (a, a_mid, b_mid, b_end, used + 1),
            tuple(x[~same] for x in (a_mid, a_end, b, b_mid, used + 1)),
        ]
        a, a_end, b, b_end, used = (np.concatenate(x) for x in zip(*steps))
        alive = (a < a_end) & (b < b_end) & (used <= most_bits) & ~((a == b) & (a_end - a == 1))
        waiting.append((depth + 1, *(x[alive] for x in (a, a_end, b, b_end, used))))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _bit_orders(most_bits: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Orders of the 64 bits, as (first bit, width) blocks, and how many leading bits must agree.

    The bits form ``most_bits + 2`` blocks.  Values that differ in ``most_bits`` bits
    agree in two blocks at least, so each pair agrees at the start of one order.
    """
    edges = np.linspace(0, 64, most_bits + 3).round().astype(int)
    blocks = [(int(x), int(y - x)) for x, y in zip(edges, edges[1:])]
    return [([*pair, *(b for b in blocks if b not in pair)], pair[0][1] + pair[1][1]) for pair in combinations(blocks, 2)]


def _reordered(values: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros(len(values), dtype=np.uint64)
    for first, width in order:
        out = (out << np.uint64(width)) | ((values >> np.uint64(first)) & np.uint64((1 << width) - 1))
    return out


def near_fingerprints(values: DataFrame, most_bits: int = MOST_BITS, group: int = GROUP_FINGERPRINTS) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in ``most_bits`` bits or fewer.

    ``values`` has a row per distinct ``fingerprint`` with the long ``node`` that
    stands for it.  Not every pair is listed, but whatever pairs connect, the links do.

    The trie is built once for each of several orders of the bits, and cut into
    tasks by its leading bits, which must agree.  A subtree of over ``group``
    fingerprints is dealt out: its members go to blocks, and every two blocks meet
    in a task of their own.
    """
    orders = _bit_orders(most_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = batch.column(1).to_numpy().view(np.uint64)
            for number, (order, lead) in enumerate(orders):
                paths = _reordered(plain, order)
                subtree = (paths >> np.uint64(64 - lead)).astype(np.int64) * len(orders) + number
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(subtree), pa.array(paths.view(np.int64))], ["node", "subtree", "path"]
                )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["subtree", "cell"], CHUNK_ROWS):
            node, subtree, cell, path = (table.column(c).to_numpy() for c in ("node", "subtree", "cell", "path"))
            path = path.view(np.uint64)
            order = np.lexsort((path, cell, subtree))
            node, subtree, cell, path = node[order], subtree[order], cell[order], path[order]
            new = (subtree[1:] != subtree[:-1]) | (cell[1:] != cell[:-1])
            starts = np.concatenate([[0], new.nonzero()[0] + 1, [len(path)]])
            root = local_roots(len(path), *trie_links(path, starts, most_bits))
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    spread_out = values.select("node", "fingerprint").mapInArrow(spread, "node long, subtree long, path long")
    large = spread_out.groupBy("subtree").count().filter(F.col("count") > group)
    large = large.select("subtree", F.ceil(F.col("count") / group).alias("blocks"))
    own = F.pmod(F.xxhash64("path"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own))
    dealt = spread_out.join(large, "subtree", "left").select(
        "node", "subtree", "path", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(cells)).alias("cell")
    )
    return dealt.repartition("subtree", "cell").sortWithinPartitions("subtree", "cell").mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    Documents whose fingerprints differ in ``most_bits`` bits or fewer are linked;
    component_id is the smallest doc_id that links reach.  Texts without a word,
    null ones too, have fingerprint zero and link like any other.  Repeated rows stay;
    a null doc_id takes part but names no component, unless all of it are null.
    An empty table gives no rows.  Only doc_id and text are read.
    """
    marked = staged(fingerprints(docs, words), "fingerprints")
    values = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter("node is not null"), "values")
    parts = connected_components(near_fingerprints(values, most_bits))
    named = staged(
        values.join(parts, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")), "named"
    )
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document, in hex digits, and its group of near copies."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents with one of each group of near copies: that with the smallest doc_id.

    Documents are told apart by doc_id and text, so unlike texts under one id all stay,
    and equal rows count once.  A null doc_id counts as the largest, a null text as
    empty.  An empty table gives no rows.  Columns are those of ``docs``.
    """
    text_key = F.xxhash64("text")
    marked = fingerprints(docs.select("doc_id", text_key.alias("text_key"), "text"), words)
    copies = marked.groupBy("fingerprint", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "copies")).alias("first")
    values = staged(copies.groupBy("fingerprint").agg(first), "values")
    parts = connected_components(near_fingerprints(values.select(F.col("fingerprint").alias("node"), "fingerprint"), most_bits))
    groups = values.join(parts, F.col("fingerprint") == F.col("node"), "left").groupBy(F.coalesce("component", "fingerprint"))
    kept = staged(groups.agg(F.min("first").alias("first")).select("first.doc_id", "first.text_key", "first.copies"), "kept")

    def chosen(which: str) -> DataFrame:
        keys = kept.filter(which).select(F.col("doc_id").alias("__kept_id"), F.col("text_key").alias("__kept_key"))
        return docs.join(keys, F.col("doc_id").eqNullSafe(F.col("__kept_id")) & (text_key == F.col("__kept_key")), "left_semi")

    return chosen("copies = 1").unionByName(chosen("copies > 1").dropDuplicates(["doc_id", "text"]))
