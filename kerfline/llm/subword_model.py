"""Score texts by a unigram model of subwords, summed over all ways to split each word."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.common import staged

FOLDS = 10
ROUNDS = 4
PRIOR_USES = 1.0
SMOOTHING = 0.1
FREQUENT_WORDS = 200_000
HELD_WORDS = 1_000_000
BATCH_BYTES = 400_000
_BLANKS = b" \t\n\v\f\r"
_BASE, _SLOT = np.uint64(0x9E3779B97F4A7C15), np.uint64(42)


def subwords(path: str) -> list[str]:
    """The pieces of a ``sentencepiece`` vocabulary that can occur in lower-cased words, most frequent first.

    Pieces are Latin-1 strings of their UTF-8 bytes, and a blank marks a word's start.
    All single bytes are among them, so every word can be split.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    plain.sort(key=lambda i: (-model.get_score(i), i))
    pieces = [b" " + p[1:].encode() if p.startswith("▁") else p.encode() for p in map(model.id_to_piece, plain)]
    pieces += [bytes([i]) for i in range(256) if i == 32 or i not in _BLANKS]
    possible = (p for p in pieces if p == p.lower() and not any(b in _BLANKS for b in p[1:]))
    return [p.decode("latin-1") for p in dict.fromkeys(possible)]


class Lattice:
    """Likelihoods of words, each the sum over all of its splits into pieces."""

    def __init__(self, pieces: list[str], log_p: np.ndarray):
        self._log_p = log_p
        keys = np.array([self._key(p.encode("latin-1")) for p in pieces], dtype=np.uint64)
        self._pieces = np.argsort(keys)
        self._keys = keys[self._pieces]
        # Most parts of words neither are nor begin a piece; this tells so without a search.
        self._possible, self._begun = np.zeros((2, 1 << 22), dtype=bool)
        self._possible[keys >> _SLOT] = True
        begun = {p[:i] for p in pieces for i in range(1, len(p))}
        self._begun[np.array([self._key(p.encode("latin-1")) for p in begun], dtype=np.uint64) >> _SLOT] = True

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 0
        for byte in piece:
            key = (key * int(_BASE) + byte + 1) % (1 << 64)
        return key

    def _found(self, codes: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """start, end and number of every piece in the words that end at ``until``."""
        start, size, found = np.flatnonzero(until), 0, []
        key = np.zeros(len(start), dtype=np.uint64)
        while len(start):
            key = key * _BASE + codes[start + size] + np.uint64(1)
            size += 1
            maybe = np.flatnonzero(self._possible[key >> _SLOT])
            at = np.minimum(np.searchsorted(self._keys, key[maybe]), len(self._keys) - 1)
            equal = self._keys[at] == key[maybe]
            found.append((start[maybe[equal]], np.full(int(equal.sum()), size), self._pieces[at[equal]]))
            longer = self._begun[key >> _SLOT] & (start + size < until[start])
            start, key = start[longer], key[longer]
        start, size, piece = (np.concatenate(x) for x in zip(*found))
        return start, start + size, piece

    def likelihoods(self, words: list[str], uses: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The natural log of each word's probability; given the words' ``uses``, also those expected of each piece.

        The forward recursion runs over all words at once, one byte further each step.
        The expected uses follow from going back the same way.
        """
        spelt = [b" " + word.encode() for word in words]
        sizes = np.array([len(s) for s in spelt], dtype=np.int64)
        # One place more than bytes for each word: its end.
        first = np.r_[0, np.cumsum(sizes + 1)[:-1]]
        until = np.repeat(first + sizes, sizes + 1)
        until[first + sizes] = 0
        start, end, piece = self._found(np.frombuffer(b"\n".join(spelt), dtype=np.uint8).astype(np.uint64), until)
        word = np.repeat(np.arange(len(words), dtype=np.min_scalar_type(len(words))), sizes + 1)[end]
        depth = (end - first[word]).astype(np.min_scalar_type(sizes.max()))
        order = np.lexsort((word, depth))
        start, end, piece = start[order], end[order], piece[order]
        steps = np.r_[0, np.cumsum(np.bincount(depth))]
        reached = np.full(len(until), -np.inf)
        reached[first] = 0.0
        gain = self._log_p[piece]
        ends = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
        groups = np.searchsorted(ends, steps)
        for low, high, one, two in zip(steps[1:-1], steps[2:], groups[1:-1], groups[2:]):
            reached[end[ends[one:two]]] = np.logaddexp.reduceat(reached[start[low:high]] + gain[low:high], ends[one:two] - low)
        last = first + sizes
        if uses is None:
            return reached[last], None
        share = np.zeros(len(reached))
        share[last] = uses
        used = np.empty(len(piece))
        for low, high in zip(steps[-2:0:-1], steps[:1:-1]):
            here = slice(low, high)
            used[here] = share[end[here]] * np.exp(reached[start[here]] + gain[here] - reached[end[here]])
            np.add.at(share, start[here], used[here])
        return reached[last], np.bincount(piece, weights=used, minlength=len(self._log_p))


def word_counts(docs: DataFrame) -> DataFrame:
    """word, seen and uses: how often each word stands in documents to learn from, and in all.

    ``docs`` has held_out and text.  Words end at ASCII blanks; A-Z count as lower case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned: Counter = Counter()
        others: Counter = Counter()
        for batch in batches:
            for held_out, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                (others if held_out else learned).update((text.as_py() or "").encode().lower().split())
                if len(learned) + len(others) > HELD_WORDS:
                    yield from both(learned, others)
        yield from both(learned, others)

    def both(learned: Counter, others: Counter) -> Iterator[pa.RecordBatch]:
        for counts, seen in ((learned, 1), (others, 0)):
            uses = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(uses * seen), pa.array(uses)], ["word", "seen", "uses"])
            counts.clear()

    counts = docs.select("held_out", "text").mapInArrow(run, "word string, seen long, uses long")
    return counts.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("uses").alias("uses"))


def piece_probabilities(words: DataFrame, ends: int, pieces: list[str], rounds: int = ROUNDS, prior_uses: float = PRIOR_USES) -> tuple[np.ndarray, float]:
    """The natural log of each piece's probability, and that of a text's end, learned from word counts.

    The vocabulary's order gives the first guess, by Zipf's law.  In each round, all
    splits of every word are weighted by their probability, and the pieces' expected
    uses make the next guess.  ``prior_uses`` a piece, dealt out by the first guess,
    keep unseen pieces possible.  Only sums per piece reach the driver.
    """
    guess = 1.0 / (np.arange(len(pieces)) + 10.0)
    prior = prior_uses * len(pieces) * guess / guess.sum()
    counts = prior
    learned = words.filter("seen > 0").select("word", "seen")
    for _ in range(rounds):
        log_p = np.log(counts / (counts.sum() + ends + 1))

        def expected(batches: Iterator[pa.RecordBatch], log_p=log_p) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(pieces, log_p), np.zeros(len(pieces))
            for batch in batches:
                for part in _slices(batch):
                    total += lattice.likelihoods(part.column(0).to_pylist(), part.column(1).to_numpy())[1]
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "uses"])

        sums = learned.mapInArrow(expected, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        counts = prior.copy()
        counts[sums.column("piece").to_numpy()] += sums.column("uses").to_numpy()
    total = counts.sum() + ends + 1
    return np.log(counts / total), log((ends + 1) / total)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows whose words have about ``BATCH_BYTES`` together, or one longer word."""
    if not batch.num_rows:
        return
    part = np.cumsum(pc.binary_length(batch.column(0)).to_numpy() + 1) // BATCH_BYTES
    edges = np.r_[0, np.flatnonzero(part[1:] != part[:-1]) + 1, batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def text_scores(
    docs: DataFrame, vocabulary: str, folds: int = FOLDS, rounds: int = ROUNDS, smoothing: float = SMOOTHING, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """The log10 probability of every whole text under two models learned from the texts themselves.

    One document in ``folds``, drawn by the checksum of its id, is held out: nothing is
    learned from it.  Returns doc_id, held_out, n_tokens (words and one end), n_known
    (tokens that occur in the others), train_tokens, base_score, of a model of whole
    words with additive ``smoothing``, and score, of the subword model: for each word
    the sum over all its splits into pieces of the ``sentencepiece`` file ``vocabulary``.

    Words are scored once each.  The at most ``frequent_words`` that make up a share of
    1 / ``frequent_words`` of the corpus or more go to all tasks; other words, too rare
    to be a hot key, meet their texts in a join.

    Null texts are empty: an end alone.  Null ids count as held out.  Repeated rows are
    scored, and learned from, each time.  An empty table gives no rows.  Only doc_id and
    text are read.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == 0
    docs = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    words = staged(word_counts(docs), "words")
    ends = docs.filter(~F.col("held_out")).count()
    seen, kinds, uses = words.agg(F.sum("seen"), F.count_if(F.col("seen") > 0), F.sum("uses")).first()
    train_tokens, kinds = (seen or 0) + ends, kinds + (ends > 0)
    pieces = subwords(vocabulary)
    log_p, log_end = piece_probabilities(words, ends, pieces, rounds)
    base = lambda count: np.log10((count + smoothing) / (train_tokens + smoothing * (kinds + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, log_p)
        for batch in batches:
            for part in _slices(batch):
                count = part.column(1).to_numpy()
                found, _ = lattice.likelihoods(part.column(0).to_pylist())
                columns = [part.column(0), pa.array(count > 0), part.column(2), pa.array(base(count)), pa.array(found / log(10))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "known", "uses", "base", "score"])

    scored = staged(words.mapInArrow(score, "word string, known boolean, uses long, base double, score double"), "scored")
    frequent = F.col("uses") * frequent_words >= (uses or 0)
    table = scored.filter(frequent).select("word", "known", "base", "score").toArrow().combine_chunks()
    end = (int(ends > 0), float(base(ends)), log_end / log(10))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {word.encode(): i for i, word in enumerate(table.column("word").to_pylist())}
        # What a word adds to known, base and score; the last row stands for rare words.
        adds = np.array([np.r_[table.column(c).to_numpy(), 0.0] for c in ("known", "base", "score")], dtype=np.float64)
        for batch in batches:
            sums, sizes, rare = [], [], []
            for text in batch.column(2):
                tokens = (text.as_py() or "").encode().lower().split()
                at = np.fromiter((place.get(t, -1) for t in tokens), dtype=np.int64, count=len(tokens))
                sums.append(adds[:, at].sum(axis=1) + end)
                sizes.append(len(tokens) + 1)
                rare.append([tokens[i] for i in np.flatnonzero(at < 0)])
            known, plain, split = np.array(sums).reshape(-1, 3).T
            columns = [pa.array(sizes, pa.int64()), pa.array(known.astype(np.int64)), pa.array(plain), pa.array(split), pa.array(rare, pa.list_(pa.string()))]
            names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<string>"
    # Written once, the row numbers stay the same for whoever reads them.
    rows = staged(docs.mapInArrow(add_up, schema).withColumn("row", F.monotonically_increasing_id()), "rows")
    rest = rows.select("row", F.explode("rare").alias("word")).join(scored.filter(~frequent), "word")
    rest = rest.groupBy("row").agg(F.count_if("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score"))
    added = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return rows.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", added("n_known", "more_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        added("base_score", "more_base"), added("score", "more_score"),
    )


def run_text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of every document."""
    return text_scores(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
