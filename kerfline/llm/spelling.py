"""Group spelling variants: words one edit apart, by products of letter-count blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.llm.common import grouped, staged

LEAST_LETTERS = 7
LEAST_USES = 2
LEAST_RATIO = 10
GROUP_WORDS = 2048
TILE_WORDS = 384
CHUNK_ROWS = 100_000
HELD_WORDS = 1_000_000


def counted_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """word and n of all words of whole texts with enough letters and uses.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF; A-Z count as lower case.
    Null and empty texts have none.  Only the column text is read.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                # bytes.lower leaves letters beyond ASCII alone
                counts.update(runs.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    counts = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= least_uses)


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def near_pairs(letters: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) of words one edit apart; a is a short word, b another or a longer one.

    ``letters`` has a word's Latin-1 codes per row, padded with zeros to one more than
    the short words' length; ``longer`` marks the words of that full length.

    One matrix product gives the squared distances of all letter counts.  An edit
    changes them by 2 at most, so only such pairs are compared letter by letter.
    """
    rows, width = letters.shape
    counts = np.bincount((np.arange(rows)[:, None] * 256 + letters).ravel(), minlength=rows * 256).reshape(rows, 256)[:, 1:]
    # Sums of squares must stay exact.
    counts = counts[:, counts.any(axis=0)].astype(np.float32 if width < 2000 else np.float64)
    squares = (counts * counts).sum(axis=1, keepdims=True)
    one = np.ones_like(squares)
    short = np.flatnonzero(~longer)
    distances = np.hstack([-2 * counts, squares, one])[short] @ np.hstack([counts, one, squares]).T
    a, b = np.nonzero(distances <= 2)
    a = short[a]
    first = longer[b] | (a < b)
    a, b = a[first], b[first]
    near = np.zeros(len(a), dtype=bool)
    step = max(1, 20_000_000 // width)
    for start in range(0, len(a), step):
        part = slice(start, start + step)
        x, y = letters[a[part], :-1], letters[b[part]]
        differs = x != y[:, :-1]
        head = np.where(differs.any(axis=1), differs.argmax(axis=1), width - 1)
        differs_behind = (x != y[:, 1:])[:, ::-1]
        tail = np.where(differs_behind.any(axis=1), differs_behind.argmax(axis=1), width - 1)
        near[part] = np.where(longer[b[part]], head + tail >= width - 1, differs.sum(axis=1) == 1)
    return a[near], b[near]


def near_words(words: DataFrame, group: int = GROUP_WORDS) -> DataFrame:
    """word, n_near and nearest of all words with another word one edit away.

    ``words`` has distinct words and their uses n.  ``nearest`` holds the n and word of
    the most used near word; ties go to the first in code-point order.

    Words meet in blocks of two neighbouring lengths.  One edit leaves the first or the
    second half of a word as it is, so a block holds the words that share a half.  Blocks
    of over ``group`` words are dealt out in parts, and every two parts meet in a task.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["width", "behind", "half", "cell"], CHUNK_ROWS):
            width, behind, half, cell = (table.column(c).to_numpy() for c in ("width", "behind", "half", "cell"))
            order = np.lexsort((cell, half, behind, width))
            table = table.take(pa.array(order))
            width, behind, half, cell = width[order], behind[order], half[order], cell[order]
            word, n = np.array(table.column("word").to_pylist(), dtype=object), table.column("n").to_numpy()
            longer, part, whole = (table.column(c).to_numpy() for c in ("longer", "part", "whole"))
            kind = np.flatnonzero(np.r_[True, (width[1:] != width[:-1]) | (behind[1:] != behind[:-1]), True])
            new = np.r_[True, (half[1:] != half[:-1]) | (cell[1:] != cell[:-1])]
            new[kind[:-1]] = True
            block = np.cumsum(new)
            # Small blocks share a product; each tile holds whole blocks.
            tile = np.flatnonzero(new)[block - 1] // TILE_WORDS
            edges = np.union1d(kind, np.flatnonzero(tile[1:] != tile[:-1]) + 1)
            for start, end in zip(edges, edges[1:]):
                size = int(width[start])
                if end - start < 2 or longer[start:end].all():
                    continue
                here = slice(start, end)
                packed = np.array([w.encode("latin-1") for w in word[here]], dtype=f"S{size + 1}")
                letters = packed.view(np.uint8).reshape(-1, size + 1)
                a, b = near_pairs(letters, longer[here].astype(bool))
                met = (block[here][a] == block[here][b]) & (whole[here][a] | (part[here][a] != part[here][b]))
                a, b = a[met], b[met]
                # A pair that shares both halves counts once, by the first.
                same_head = (letters[a, : size // 2] == letters[b, : size // 2]).all(axis=1)
                found = same_head != bool(behind[start])
                a, b = np.r_[a[found], b[found]], np.r_[b[found], a[found]]
                if not len(a):
                    continue
                by_use = np.lexsort((packed, -n[here]))
                rank = np.empty(len(by_use), dtype=np.int64)
                rank[by_use] = np.arange(len(by_use))
                best = np.full(len(by_use), len(by_use))
                np.minimum.at(best, a, rank[b])
                near = np.bincount(a, minlength=len(best))
                some = np.flatnonzero(near)
                best = by_use[best[some]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[here][some], pa.string()), pa.array(near[some]), pa.array(n[here][best]), pa.array(word[here][best], pa.string())],
                    ["word", "near", "near_n", "near_word"],
                )

    size = F.length("word")
    copies = []
    for longer in (0, 1):
        width = size - longer
        for behind, half in ((0, F.expr(f"left(word, int((length(word) - {longer}) / 2))")), (1, F.expr(f"right(word, int((length(word) - {longer} + 1) / 2))"))):
            copies.append(F.struct(width.alias("width"), F.lit(behind).alias("behind"), F.xxhash64(half).alias("half"), F.lit(longer).alias("longer")))
    spread = words.select("word", "n", F.explode(F.array(*copies)).alias("to")).select("word", "n", "to.*")
    blocks = ["width", "behind", "half"]
    large = spread.groupBy(*blocks).count().filter(F.col("count") > group)
    large = large.select(*blocks, F.ceil(F.col("count") / group).alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.least(x, own) * F.col("parts") + F.greatest(x, own))
    dealt = spread.join(large, blocks, "left").select(
        "word", "n", *blocks, "longer", F.coalesce(own, F.lit(0)).alias("part"), "parts",
        F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(cells)).alias("cell"),
    )
    # Within one part, words meet only where the part is paired with itself.
    whole = F.col("parts").isNull() | (F.col("cell") % (F.col("parts") + 1) == 0)
    dealt = dealt.withColumn("whole", whole).drop("parts")
    sorted_blocks = dealt.repartition(*blocks, "cell").sortWithinPartitions(*blocks, "cell")
    found = sorted_blocks.mapInArrow(join, "word string, near long, near_n long, near_word string")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word")))
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("first"))
    return found.select("word", "n_near", F.struct((-F.col("first.less")).alias("n"), F.col("first.word")).alias("nearest"))


def spelling_variants(words: DataFrame, least_ratio: int = LEAST_RATIO, group: int = GROUP_WORDS) -> DataFrame:
    """word, form, root, n, n_near and form_n: what each word is probably a variant of.

    ``words`` has distinct words and their uses n, as from ``counted_words``.  ``form`` is
    the most used word one edit away, if used ``least_ratio`` times as often as the word
    itself, else null; ``form_n`` is its n.  ``root`` is the last word that forms lead to.
    ``n_near`` counts all words one edit away.  An empty table gives no rows.
    """
    if least_ratio < 2:
        raise ValueError("least_ratio must be 2 or more, or forms could run in circles")
    words = staged(words.select("word", "n"), "words")
    found = words.join(near_words(words, group), "word", "left")
    taken = F.col("nearest.n") >= least_ratio * F.col("n")
    found = staged(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, F.col("nearest.word")).alias("form"), F.when(taken, F.col("nearest.n")).alias("form_n")
        ),
        "forms",
    )
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    # Every step multiplies the uses, so few steps lead to the last form; each round doubles them.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = int(log(most / max(1, least), least_ratio) + 1e-9) if most else 0
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
