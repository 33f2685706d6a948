"""Fill-in-the-middle examples from texts stored as compressed frames that can be sought by line."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common import staged

FRAME_CHARS = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
REORDERED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50

_FRAME = pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())])
_FRAMED = "doc_id long, marked boolean, frames array<struct<lines:long,chars:long,data:binary>>"
_EXAMPLE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
_DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def frames_of(text: str, compress, frame_chars: int = FRAME_CHARS) -> list[dict]:
    """Independent zstandard frames of whole lines, at least ``frame_chars`` long but for the last.

    ``lines`` and ``chars`` count all lines and code points up to a frame's end.
    """
    frames, lines, start = [], 0, 0
    while start < len(text):
        end = text.find("\n", start + frame_chars - 1) + 1 or len(text)
        part = text[start:end]
        lines += part.count("\n") + (not part.endswith("\n"))
        frames.append({"lines": lines, "chars": end, "data": compress(part.encode())})
        start = end
    return frames


def framed(docs: DataFrame, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """doc_id, marked and frames: every whole text as frames (see ``frames_of``), written to a table.

    ``marked`` tells that the text itself holds a mark of the examples.  Null and empty
    texts have no frames.  Repeated rows and null ids stay as they are; an empty table
    gives no rows.  Only doc_id and text are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            frames = [frames_of(text.as_py() or "", compress, frame_chars) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(frames, pa.list_(_FRAME))], ["doc_id", "marked", "frames"])

    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    return staged(docs.select(F.col("doc_id").cast("long"), marked.alias("marked"), text.alias("text")).mapInArrow(run, _FRAMED), "frames", "none")


class FrameCutter:
    """Divides framed texts between two lines; only a frame with the cut inside is decompressed."""

    def __init__(self):
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def divided(self, frames: list[dict], line: int) -> tuple[list[dict], list[dict]]:
        """The frames of a text's first ``line`` lines, and those of the rest."""
        place = bisect_right(frames, line, key=lambda frame: frame["lines"])
        before, after = frames[:place], frames[place:]
        lines, chars = (before[-1]["lines"], before[-1]["chars"]) if before else (0, 0)
        if line == lines or not after:
            return before, after
        text, end = self._decompress(after[0]["data"]).decode(), 0
        for _ in range(line - lines):
            end = text.index("\n", end) + 1
        head = {"lines": line, "chars": chars + end, "data": self._compress(text[:end].encode())}
        return [*before, head], [after[0] | {"data": self._compress(text[end:].encode())}, *after[1:]]


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four unsigned 32-bit numbers that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def fill_in_middle(
    texts: DataFrame, seed: int = SEED, reordered_percent: int = REORDERED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """Examples that ask for a text's middle, from a table that ``framed`` wrote.

    Two lines drawn by id and seed cut a text into prefix, middle and suffix.  ``output``
    holds zstandard frames that, one after the other, are the example: ``psm`` puts the
    prefix first, ``spm`` the suffix.  Frames without a cut are passed on as they are.
    Returns doc_id, n (lines), form, prefix_chars, middle_chars and output.

    The form is ``plain``, the text unchanged and both lengths null, for empty texts, for
    texts that hold a mark, and for those not among the ``reordered_percent``.  Equal ids
    draw alike, and null ids as the empty text.  An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, pack = FrameCutter(), zstandard.ZstdCompressor(level=1).compress
        prefix_mark, suffix_mark, middle_mark = ([pack(mark.encode())] for mark in (PREFIX, SUFFIX, MIDDLE))
        names = [column.split()[0] for column in _EXAMPLE.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
        for batch in batches:
            rows = []
            for doc_id, marked, frames in zip(*(column.to_pylist() for column in batch.columns)):
                n = frames[-1]["lines"] if frames else 0
                one, two, whether, which = draws(doc_id, seed)
                if not frames or marked or whether % 100 >= reordered_percent:
                    rows.append((doc_id, n, "plain", None, None, [frame["data"] for frame in frames]))
                    continue
                first, last = sorted((one % (n + 1), two % (n + 1)))
                head, suffix = cutter.divided(frames, last)
                prefix, middle = cutter.divided(head, first)
                before, until = (part[-1]["chars"] if part else 0 for part in (prefix, head))
                prefix, middle, suffix = ([frame["data"] for frame in part] for part in (prefix, middle, suffix))
                if which % 100 < suffix_first_percent:
                    form, output = "spm", suffix_mark + suffix + prefix_mark + prefix + middle_mark + middle
                else:
                    form, output = "psm", prefix_mark + prefix + suffix_mark + suffix + middle_mark + middle
                rows.append((doc_id, n, form, before, until - before, output))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return texts.select("doc_id", "marked", "frames").mapInArrow(run, _EXAMPLE)


def restored(output: list[bytes], form: str) -> list[bytes]:
    """The frames of an example in the order of its text, without its marks."""
    if form == "plain":
        return output
    decompress = zstandard.ZstdDecompressor().decompress
    parts: dict[bytes, list[bytes]] = {}
    marks = {mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)}
    part: list[bytes] = []
    for frame in output:
        # A mark's frame is short; no text of such an example equals a mark.
        mark = decompress(frame) if len(frame) < 32 else b""
        if mark in marks:
            part = parts.setdefault(mark, [])
        else:
            part.append(frame)
    return [frame for mark in (PREFIX, MIDDLE, SUFFIX) for frame in parts[mark.encode()]]


def streamed_sha256(frames: list[bytes]) -> str:
    """Hex digest of what the frames hold, one frame in memory at a time."""
    decompress, digest = zstandard.ZstdDecompressor().decompress, hashlib.sha256()
    for frame in frames:
        digest.update(decompress(frame))
    return digest.hexdigest()


def example_digests(examples: DataFrame) -> DataFrame:
    """Examples with the digest of their output and of the text restored from it, in place of the output."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in _DIGESTS.split(", ")]
        for batch in batches:
            pairs = list(zip(batch.column(5).to_pylist(), batch.column(2).to_pylist()))
            made = pa.array([streamed_sha256(output) for output, _ in pairs], pa.string())
            back = pa.array([streamed_sha256(restored(output, form)) for output, form in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], made, back], names)

    return examples.mapInArrow(run, _DIGESTS)


def run_fill_in_middle(spark: SparkSession, tables: str) -> DataFrame:
    """How every document was rearranged, with digests of the example and of the text restored from it."""
    return example_digests(fill_in_middle(framed(spark.read.parquet(f"{tables}/documents.parquet"))))
