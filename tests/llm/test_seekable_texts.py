"""Fill-in-the-middle examples against the rule written out plainly."""

from __future__ import annotations

import hashlib
import re

import pytest
import zstandard

from kerfline.llm import seekable_texts

# Made up: texts with marks, odd line ends, very long lines, repeats and nulls.
TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "two\nlines", "a < P> <P\n>", "holds <S> a mark\nand more", "é ü\r\n日本\x0b\n",
    "long line " * 30_000, "\n".join(f"line {i} é" for i in range(50_000)), "same\ntext\n" * 9, "same\ntext\n" * 9,
]


def expected(doc_id, text, percent=100):
    """The example by plain string operations."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_chars,percent", [(1, 100), (100, 60), (1 << 16, 100)])
def test_examples_equal_the_plain_rule(spark, frame_chars, percent):
    texts = TEXTS if frame_chars > 1 else TEXTS[:9] + TEXTS[11:]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, "no\nid", "x", 1), (11, "an id\ntwice", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, marked string, frames int")
    examples = seekable_texts.fill_in_middle(seekable_texts.framed(docs, frame_chars), reordered_percent=percent)
    plain = lambda frames: b"".join(zstandard.ZstdDecompressor().decompress(f) for f in frames).decode()
    found = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, plain(r.output)) for r in examples.collect()]
    assert sorted(found, key=repr) == sorted(((i, *expected(i, text, percent)) for i, text, _, _ in rows), key=repr)
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    sums = sorted((r.output_sha256, r.restored_sha256) for r in seekable_texts.example_digests(examples).collect())
    assert sums == sorted((digest(expected(i, text, percent)[4]), digest(text)) for i, text, _, _ in rows)


def test_frames_without_a_cut_are_passed_on(spark):
    texts = [(i, "\n".join(f"{i} {j}" for j in range(1000))) for i in range(20)]
    framed = seekable_texts.framed(spark.createDataFrame(texts, "doc_id long, text string"), 500)
    stored = {r.doc_id: {bytes(f.data) for f in r.frames} for r in framed.collect()}
    for r in seekable_texts.fill_in_middle(framed).collect():
        # Three marks, and two halves at each cut, are new.
        assert sum(bytes(frame) not in stored[r.doc_id] for frame in r.output) <= 7


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert seekable_texts.example_digests(seekable_texts.fill_in_middle(seekable_texts.framed(docs))).count() == 0
