"""The search index over text lines, on made-up lines."""

from __future__ import annotations

import random
import re

import pytest

from conftest import duck_rows, rows_of
from grainline.operators import text as tx
from grainline.plans import text as jobs


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    r = random.Random(3)
    words = ["The", "the", "a", "Zoo", "café", "x_1", "--", ""]
    return [(r.choice(["f1", "f2", "F1"]), i % 997, " ".join(r.choices(words, k=r.randint(0, 9)))) for i in range(3000)] + [("f1", 5, None)]


@pytest.mark.parametrize("block_lines", [10, 65_536])
def test_index_and_look_up_equal_plain_search(spark, rows, block_lines):
    lines = spark.createDataFrame(rows, "source string, line_no int, value string")
    postings = tx.word_postings(lines, block_lines=block_lines)
    where: dict = {}
    for source, line_no, value in rows:
        for word in re.findall("[a-z0-9_]+", (value or "").lower()):
            where.setdefault((word, source), []).append(line_no)
    assert rows_of(tx.word_index(postings)) == sorted(
        ((*key, len(nos), tuple(sorted(set(nos)))) for key, nos in where.items()), key=repr
    )
    assert max(len(r.line_nos) for r in postings.collect()) <= block_lines
    for asked in (["the", "ZOO"], ["x_1"], ["the", "nowhere"]):
        found = {(s, n) for s in ("f1", "f2", "F1") for n in range(997) if all(n in where.get((w.lower(), s), []) for w in asked)}
        assert {tuple(r) for r in tx.lines_with_words(postings, asked).collect()} == found


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_duckdb_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    index = jobs.word_index(spark, tables)
    assert rows_of(index) == duck_rows(tx.WORD_INDEX_SQL, tables)
    assert index.agg({"occurrences": "sum"}).first()[0] == jobs.word_tokens(spark, tables).count()
