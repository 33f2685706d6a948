"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kerfline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = (n, len(near), counts[best] if forms[word] else None)
    found = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, forms[word], root, *rows[word]))
    return found


def mutated(rng: random.Random, word: str) -> str:
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", rng.choice("abeé"), rng.choice("abeé") + word[at]]) + word[at + 1 :]


@pytest.mark.parametrize("group", [5, 2048])
def test_variants_equal_brute_force(spark, group):
    rng = random.Random(4)
    words = ["".join(rng.choice("abeé") for _ in range(rng.randint(7, 10))) for _ in range(150)] + ["aaaaaaa", "aaaaaaaa", "ÿ×÷ÿ×÷ÿ"]
    for _ in range(3):
        words += [mutated(rng, w) for w in rng.sample(words, 120)]
    # Chains of forms: each word is used many times as often as the one before.
    chain = ["chained" + "x" * i for i in range(6)]
    counts = {w: rng.choice([2, 3, 3, 20, 45, 300]) for w in words if len(w) >= 7} | {w: 2 * 10**i for i, w in enumerate(chain)}
    counts["q" * 3000], counts["q" * 3001] = 2, 40
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = {tuple(r) for r in spelling.spelling_variants(table, group=group).collect()}
    assert found == expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    # Made up: digits and signs end words; only A-Z are lower-cased.
    texts = [None, "", "Thering thering, THERING1 ther", "Élanvital ÉLANVITAL élanvital", "under_scored scoredly scoredly-", "x" * 500_000, "x" * 500_000]
    docs = spark.createDataFrame([(t, "w", 3) for t in texts], "text string, word string, n int")
    plain = Counter(r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(r) >= 7)
    found = {r.word: r.n for r in spelling.counted_words(docs).collect()}
    assert found == {w: n for w, n in plain.items() if n >= 2} and len(found) == 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(spelling.counted_words(docs)).count() == 0
