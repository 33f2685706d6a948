"""Subword likelihoods against all splits written out, and the scores of small texts."""

from __future__ import annotations

import os
from collections import Counter
from math import exp, log, log10
from zlib import crc32

import numpy as np
import pytest

from kerfline.llm import subword_model

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def splits(text: str, pieces: list[str]):
    if not text:
        yield []
    for i, piece in enumerate(pieces):
        if text.startswith(piece):
            for rest in splits(text[len(piece) :], pieces):
                yield [i, *rest]


def test_likelihood_sums_over_all_splits():
    pieces = [" a", " ", "a", "b", "ab", "ba", "aba", " ab", "\xc3", "\xa9", "\xc3\xa9"]
    log_p = np.log(np.arange(1, 12) / 100.0)
    words, uses = ["a", "ababa", "bbéab", "b" * 300, "é"], np.array([1, 2, 3, 1, 0])
    found, expected = subword_model.Lattice(pieces, log_p).likelihoods(words, uses)
    counts = np.zeros(len(pieces))
    for word, n, likelihood in zip(words, uses, found):
        if len(word) > 100:
            assert likelihood == pytest.approx(log_p[1] + 300 * log_p[3])
            counts[[1, 3]] += 1, 300
            continue
        ways = list(splits((" " + word).encode().decode("latin-1"), pieces))
        weights = [exp(sum(log_p[i] for i in way)) for way in ways]
        assert likelihood == pytest.approx(log(sum(weights)))
        for way, weight in zip(ways, weights):
            for i in way:
                counts[i] += n * weight / sum(weights)
    assert expected == pytest.approx(counts)


@pytest.mark.parametrize("frequent_words", [2, 200_000])
def test_scores_of_texts(spark, frequent_words):
    texts = [None, "", "The the\x0bTHE theory", "日本 \x1cé 　x", "z" * 20_000, *(f"the {'ab' * (i % 5 + 1)} of the rhythm" for i in range(60))]
    rows = [(i, t, "w", 1.5) for i, t in enumerate(texts)] + [(2, "under one id", "w", 1.5), (None, "the", "w", 1.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, score double").repartition(3)
    found = subword_model.text_scores(docs, VOCABULARY, frequent_words=frequent_words).collect()
    held_out = lambda i: crc32(b"" if i is None else str(i).encode()) % 10 == 0
    tokens = {(i, t): [*(t or "").encode().lower().split(), None] for i, t, _, _ in rows}
    counts = Counter(token for (i, _), words in tokens.items() if not held_out(i) for token in words)
    total = sum(counts.values())
    base = lambda token: log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    expected = sorted((str(i), len(ws), sum(counts[w] > 0 for w in ws), round(sum(map(base, ws)), 4)) for (i, _), ws in tokens.items())
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert all(r.held_out == held_out(r.doc_id) and r.train_tokens == total and r.score < 0 for r in found)
    by_id = {r.doc_id: r.score for r in found}
    # Two texts of the same words with other blanks score alike, whole words more than spelt ones.
    assert by_id[5] == pytest.approx(by_id[10]) and by_id[3] < by_id[5] < by_id[1]


def test_probabilities_add_up_to_one(spark):
    pieces = subword_model.subwords(VOCABULARY)
    words = spark.createDataFrame([("the", 90_000, 90_000), ("thering", 10_000, 10_000), ("unseen", 0, 5)], "word string, seen long, uses long")
    log_p, log_end = subword_model.piece_probabilities(words, 7, pieces)
    assert np.exp(log_p).sum() + exp(log_end) == pytest.approx(1.0)
    assert pieces[int(log_p.argmax())] == " the"


def test_empty_table(spark):
    assert subword_model.text_scores(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
