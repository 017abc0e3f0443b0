"""Columns of the caller survive whatever they are called; odd entries of a URL list."""

from __future__ import annotations

import pytest

from grainline.llm import mixing, near_duplicates, pii, quality, secrets, substrings, urls

NAMES = [
    "gone_id", "copied", "repeated", "text_key", "left", "hash", "passes", "key", "cut_source", "words", "tokens", "loose",
    "others", "listed_url", "canonical", "possible", "found_rule", "id", "a.b",
]


@pytest.mark.parametrize(
    "job",
    [near_duplicates.first_of_each_group, substrings.without_repeated_passages, mixing.mixed, mixing.mixed_texts,
     secrets.secret_spans, pii.personal_spans, pii.redacted, quality.good_documents],
)
def test_all_columns_stay(spark, job):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(i, text if i else None, "s", *[f"{n}-{i}" for n in NAMES]) for i in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    got = job(docs)
    assert set(NAMES) <= set(got.columns)
    for row in got.collect():
        assert [row[n] for n in NAMES] == [f"{n}-{row.doc_id}" for n in NAMES]


def test_url_lists(spark):
    pages = spark.createDataFrame(
        [(1, "http://bad.org/x", "c"), (2, None, "c"), (3, "no scheme", "c"), (4, "https://www.worse.org/", "c"), (5, "http://fine.org/bad.org/x", "c")],
        "page_id int, url string, canonical string",
    )
    listed = spark.createDataFrame([("bad.org/x",), ("//worse.org",), ("",), (None,), ("://",)], "url string")
    got = urls.url_verdicts(pages, listed)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow"}
    assert {r.canonical for r in got.collect()} == {"c"}
