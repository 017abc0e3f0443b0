"""Collocations against a plain count of all phrases, on texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from grainline.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple], top: int, min_count: int, percent: int = 80) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts["und" if lang is None else lang].update(
                    tuple(words[i : i + n]) for i in range(len(words) - n + 1)
                )
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        good = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        longer: Counter = Counter()
        for p, c in good.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], c)
        found = []
        for p, a in good.items():
            if p in longer and 100 * longer[p] >= percent * a:
                continue
            score, _, left, right = min(
                (2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))
            )
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    r = random.Random(8)
    words = ["New", "York", "a", "the", "Times", "é", "É", "日本", "x-y", "of", "b", "c"]
    weights = [5, 5, 9, 9, 4, 1, 1, 1, 2, 7, 3, 3]

    def text(n: int) -> str:
        found = [w + r.choice([" ", "  ", "\t", ", ", ".", "\n", " ", " ", " ", "\r\n"]) for w in r.choices(words, weights, k=n)]
        return "".join(found)

    made = [(r.choice(["en", "en", "de", "", None]), text(r.randint(0, 60))) for _ in range(400)]
    made += [("en", "new york times of old. ")] * 40 + [("en", None), ("en", ""), (None, "..."), ("one", "same " * 30_000)]
    return made


@pytest.mark.parametrize("settings", [{}, {"max_blocks": 1}, {"top": 7, "min_count": 3}])
def test_equals_plain_count(spark, rows, settings):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string")
    got = sorted(tuple(r) for r in phrases.collocations(docs, **settings).collect())
    assert got == expected(rows, settings.get("top", 2000), settings.get("min_count", 30))


def test_small_shards_and_ranges_change_nothing(spark, rows, monkeypatch):
    """Busy words spread over several ranges, and look-ups split over tasks."""
    monkeypatch.setattr(phrases, "RANGE", 900)
    monkeypatch.setattr(phrases, "REQUESTS", 10)
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(r) for r in phrases.collocations(docs, min_count=5).collect())
    assert got == expected(rows, 2000, 5)


def test_no_phrases(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(none).collect() == []
    few = spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")
    assert phrases.collocations(few).collect() == []


def test_transducers_keep_and_find_weights():
    r = np.random.default_rng(3)
    keys = r.integers(1, 6, (500, 4)).astype(np.uint64)
    keys[np.arange(4) >= r.integers(1, 5, 500)[:, None]] = 0
    plain = Counter(map(tuple, keys.tolist()))
    whole = phrases.transducers(*phrases.summed(keys, np.ones(500, np.int64)), np.zeros(len(plain), np.int64))
    row = tuple(whole[c][0].as_py() for c in ("depths", "labels", "counts"))
    back, counts = phrases.phrases_of(row)
    assert dict(zip(map(tuple, back.tolist()), counts.tolist())) == plain
    asked = np.concatenate([keys, keys * np.uint64(7)])
    assert phrases.looked_up(row, asked).tolist() == [plain[tuple(k)] for k in asked.tolist()]


def test_stored_documents(spark, sf001):
    rows = duckdb.sql(f"SELECT lang, text FROM '{os.path.join(sf001, 'documents.parquet')}'").fetchall()
    got = sorted(tuple(r) for r in phrases.document_phrases(spark, sf001).collect())
    assert got == expected(rows, 2000, 30)
