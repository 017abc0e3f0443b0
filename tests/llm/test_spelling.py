"""Spelling variants against brute force, on words made up for these tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from grainline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 5) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, around in near.items():
        best = min(around, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return sorted(
        ((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()), key=repr
    )


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    r = random.Random(4)
    words = {"".join(r.choice("abéÿ") for _ in range(r.randint(1, 6))): 5 ** r.randint(0, 5) for _ in range(700)}
    # A long chain of forms, ties, equal letters side by side, and a very long word.
    return words | {"chain" + "n" * i: 6**i for i in range(12)} | {"tied": 1, "tiez": 9, "tiea": 9, "x" * 5000: 1, "x" * 4999: 7}


@pytest.mark.parametrize("max_blocks", [1, 2**20])
def test_equals_brute_force(spark, counts, max_blocks):
    words = spark.createDataFrame([(n, w, "x") for w, n in counts.items()], "n long, word string, near string")
    assert rows_of(spelling.spelling_variants(words, max_blocks=max_blocks)) == expected(counts)


def test_words_of_texts(spark):
    texts = ["Abcdefg ABCDEFG abcdeÉ short ÀÉabcd12abcdefgh×x", None, "", "abcdefg " * 5000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = docs.select(F.explode(spelling.long_words(F.col("text"))).alias("word"))
    found = [w for t in texts for w in re.findall("[a-zÀ-ÿ]{6,}", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    assert sorted(r.word for r in words.collect()) == sorted(found)
    assert rows_of(spelling.vocabulary(words)) == [("abcdefg", 5002)]


def test_empty_vocabulary_and_bad_ratio(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(none).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(none, ratio=1)
