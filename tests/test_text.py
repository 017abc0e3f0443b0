"""Text operators: tokens, counts, filters and approximate frequent words."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import duck_rows, rows_of
from grainline.functions.text import WORD_PATTERN
from grainline.operators import text as tx
from grainline.plans import text as jobs

LINES = ["a b a", "a  b", " a", "a  ", "", "   ", "A\ta,"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_id bigint, value string")


def test_word_count_counts_the_empty_word(lines):
    assert dict(rows_of(tx.word_count(lines))) == {"a": 5, "": 3, "b": 2, "A\ta,": 1}


def test_count_lines_containing_in_one_pass(lines):
    assert rows_of(tx.count_lines_containing(lines, ("a", "b"))) == [("a", 5), ("b", 2)]
    assert tx.lines_containing(lines, "a").count() == 5


def test_space_tokens_positions(lines):
    got = rows_of(tx.space_tokens(lines))
    assert (1, 1, "") in got and (2, 0, "") in got and all(r[0] != 5 for r in got)


DUCKDB_SQL = {
    "space_tokens": tx.SPACE_TOKENS_SQL,
    "word_tokens": tx.WORD_TOKENS_SQL,
    "top_words": tx.TOP_WORDS_SQL,
    "lines_containing": tx.LINES_CONTAINING_SQL,
    "count_lines_containing": tx.COUNT_LINES_CONTAINING_SQL,
}


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert rows_of(getattr(jobs, name)(spark, tables)) == duck_rows(DUCKDB_SQL[name], tables)


def test_approx_top_words_error_bounds(spark, sf001):
    import re

    values = [r.value for r in spark.read.parquet(f"{sf001}/text_lines.parquet").collect()]
    exact = Counter(w for v in values for w in re.findall(WORD_PATTERN, v.lower()))
    n = sum(exact.values())
    ranked = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))
    c = ranked[9][1]
    got = dict(rows_of(jobs.approx_top_words(spark, sf001)))
    assert len(got) <= 10
    for word, estimate in got.items():
        assert abs(estimate - exact[word]) <= 0.001 * n
        assert exact[word] >= c - 0.002 * n
    for word, count in exact.items():
        if count > c + 0.002 * n:
            assert word in got


def test_approx_top_words_on_a_skewed_stream_of_partitions(spark):
    # Made-up words: one very frequent, a tail of rare ones spread over partitions.
    rows = [(i, "hot " + f"w{i % 977} " * 3) for i in range(20000)]
    df = spark.createDataFrame(rows, "line_id bigint, value string").repartition(16)
    got = dict(rows_of(tx.approx_top_words(df, k=3, error=0.001)))
    assert "hot" in got and abs(got["hot"] - 20000) <= 0.001 * 80000
