"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common import staged
from kerfline.llm.encoding import encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
REPACKED_SEQUENCES = 8000
HELD_TOKENS = 16_000_000

PACKED = "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long, unfilled boolean"
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary())]
    + [("sequence_id", pa.int64()), ("offset", pa.int64()), ("unfilled", pa.bool_())]
)


class Sequences:
    """Open sequences of one task, filled by the sum-of-squares rule.

    A piece goes where the sum, over all gaps, of the squared number of open
    sequences with that gap becomes smallest; opening a new sequence is one of
    the choices.  Full sequences leave at once, so only open ones are held.
    """

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self._next = capacity, first_id
        self._count = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by gap
        self._open: dict[int, list[list[tuple]]] = {}
        self.held = 0

    def add(self, piece: tuple) -> list[tuple]:
        """Place a piece (doc_id, piece, start, length, tokens); rows of its sequence if that is now full."""
        size = piece[3]
        gap = self._choice(size)
        if gap == self.capacity:
            members: list[tuple] = []
        else:
            members = self._open[gap].pop()
            self._count[gap] -= 1
        members.append(piece)
        left = gap - size
        if left == 0:
            self.held -= self.capacity - gap
            return self._rows(members, False)
        self.held += size
        self._open.setdefault(left, []).append(members)
        self._count[left] += 1
        return []

    def _choice(self, size: int) -> int:
        if size == self.capacity:
            return self.capacity
        here = self._count[size : self.capacity]
        after = self._count[: self.capacity - size]
        change = 2 * (after - here) + 2
        change[0] = 1 - 2 * here[0]  # a full sequence counts no more
        change = np.where(here > 0, change, np.iinfo(np.int64).max)
        best = int(change.argmin())
        return size + best if change[best] <= 2 * self._count[self.capacity - size] + 1 else self.capacity

    def close(self) -> Iterator[tuple]:
        """The rows of all sequences that are still open."""
        for gap in sorted(self._open):
            for members in self._open[gap]:
                yield from self._rows(members, True)
        self._open, self.held = {}, 0
        self._count[:] = 0

    def _rows(self, members: list[tuple], unfilled: bool) -> list[tuple]:
        rows, offset = [], 0
        for piece in members:
            rows.append((*piece, self._next, offset, unfilled))
            offset += piece[3]
        self._next += 1
        return rows


def _batches(rows: Iterator[tuple], size: int = 4000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _SCHEMA)], schema=_SCHEMA)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _SCHEMA)], schema=_SCHEMA)


def _first_id(round_no: int) -> int:
    return (round_no << 56) + (TaskContext.get().partitionId() << 32)


def cut(doc_id: int | None, packed: bytes, capacity: int) -> Iterator[tuple]:
    """Pieces of a document's packed ids; only the first may be shorter than the capacity."""
    total = len(packed) // 4
    start, number = 0, 0
    while start < total:
        end = start + (total - start - 1) % capacity + 1 if start == 0 else start + capacity
        yield doc_id, number, start, end - start, packed[4 * start : 4 * end]
        start, number = end, number + 1


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    repacked: int = REPACKED_SEQUENCES,
    held_tokens: int = HELD_TOKENS,
) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, tokens (its ids as
    little-endian unsigned 32-bit integers), sequence_id and offset.  Each text is
    followed by ``end_id``.  Documents longer than a sequence are cut, all others
    stay whole.  Strings of special tokens in a text become these tokens' ids.

    Every task packs the documents it reads as they come, with no shuffle.  The few
    sequences it could not fill meet those of other tasks and are packed again,
    longest piece first, ``repacked`` sequences to a task, until one task has all
    or packing again no longer helps.  A task that holds over ``held_tokens``
    tokens passes its open sequences on early.

    A null text is empty and yields the end id alone.  Rows with equal or null ids
    are packed like any other.  An empty table gives no rows.  Only doc_id and text
    are read.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_special
        end = end_id.to_bytes(4, "little")

        def rows() -> Iterator[tuple]:
            sequences = Sequences(capacity, _first_id(0))
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    for piece in cut(doc_id, encode(text.as_py() or "") + end, capacity):
                        yield from sequences.add(piece)
                    if sequences.held > held_tokens:
                        yield from sequences.close()
            yield from sequences.close()

        return _batches(rows())

    def again(round_no: int):
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[:5]))]
            pieces.sort(key=lambda p: -p[3])

            def rows() -> Iterator[tuple]:
                sequences = Sequences(capacity, _first_id(round_no))
                for piece in pieces:
                    yield from sequences.add(piece)
                yield from sequences.close()

            return _batches(rows())

        return repack

    packed = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(first, PACKED), "packed", "zstd")
    done = packed.filter(~F.col("unfilled"))
    left, before, round_no = packed.filter("unfilled"), None, 0
    while True:
        sequences = left.agg(F.count_distinct("sequence_id")).first()[0]
        if before is not None and (before <= repacked or 2 * sequences > before):
            break
        round_no += 1
        tasks = max(1, ceil(sequences / repacked))
        packed = staged(left.repartition(tasks).mapInArrow(again(round_no), PACKED), "repacked", "zstd")
        done = done.unionByName(packed.filter(~F.col("unfilled")))
        left, before = packed.filter("unfilled"), sequences
    return done.unionByName(left).drop("unfilled")


def run_packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset"
    )
