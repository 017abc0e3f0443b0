"""Near-duplicate groups against a comparison of all pairs, on texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from grainline.llm import near_duplicates as nd


def expected(rows: list[tuple], percent: int) -> dict[int, tuple]:
    """Set size and group of every document, from the overlaps of all pairs."""
    sets, holders = {}, defaultdict(list)
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    group = {i: i for i in sets}

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, own in sets.items():
        common: dict = defaultdict(int)
        for shingle in own:
            for j in holders[shingle]:
                common[j] += j < i
        for j, n in common.items():
            if n and 100 * n >= percent * (len(own) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Families of near copies around the threshold: many edits in one, chains of edits in another."""
    r, texts = random.Random(20), []

    def words(n: int) -> list[str]:
        return ["".join(r.choice("abcdeinorst") for _ in range(r.randint(2, 7))) for _ in range(n)]

    for members, size, edits in [(150, 150, 3), (80, 60, 1), (60, 200, 8), (40, 12, 1), (100, 80, 2)]:
        base = words(size)
        for k in range(members):
            copy = list(base)
            for _ in range(r.randint(0, edits)):
                copy[r.randrange(len(copy))] = words(1)[0]
            if k % 3 == 0:
                copy = copy[: len(copy) - r.randint(0, len(copy) // 8)] + words(r.randint(0, 4))
            texts.append(" ".join(copy))
            if k % 10 == 0:
                base = copy
    texts += [" ".join(words(r.randint(0, 40))) for _ in range(100)] + texts[:30] + [None, "", "a b", "a B"]
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_groups_equal_all_pairs(spark, rows, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.duplicate_groups(docs, percent).collect()}
    assert got == expected(rows, percent)


def test_stored_documents(spark, sf001):
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{os.path.join(sf001, 'documents.parquet')}'").fetchall()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.document_groups(spark, sf001).collect()}
    assert got == expected(rows, 85)


def test_packed_hashes_keep_their_order():
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 1000, dtype=np.uint64))
    assert (nd.unpacked(nd.packed(hashes)) == hashes >> np.uint64(16)).all()
