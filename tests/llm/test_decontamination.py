"""Leaked benchmark items against a search of every place, on texts made up for these tests."""

from __future__ import annotations

import random

import pytest

from grainline.llm import decontamination as dc


def words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choice("abdeilmnorst") for _ in range(r.randint(2, 6))) for _ in range(n)]


def fewest_edits(item: list[str], text: list[str]) -> int:
    """Edit distance between an item and the part of a text closest to it."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        now = [i]
        for j, other in enumerate(text, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (word != other)))
        row = now
    return min(row)


def test_recall_for_edits_at_every_place(spark):
    """Words changed, added and left out, as many as allowed or one more, in items of many lengths."""
    r = random.Random(30)
    items = {n: words(r, n) for n in (5, 9, 14, 21, 30, 40, 63, 90, 150)}
    texts = []
    for n, item in items.items():
        for at in range(60):
            text = list(item)
            for place in sorted(list({at % n: 0, **dict.fromkeys(r.sample(range(n), n // 5))})[: n // 5 + at % 3 // 2], reverse=True):
                text[place : place + 1] = r.choice([words(r, 1), words(r, 1), [*words(r, 1), text[place]], []])
            texts.append(" ".join([*words(r, r.randint(0, 9)), *text, *words(r, r.randint(0, 9))]))
    want = {
        (i, n): d for i, text in enumerate(texts) for n, item in items.items() if (d := fewest_edits(item, text.split())) <= n / 5
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = {(x.doc_id, x.item_id): x.n_edits for x in dc.leaked_items(docs, rows).collect()}
    assert found.items() <= want.items()
    assert len(found) >= 0.95 * len(want) > 300


def test_a_very_long_item_and_odd_items(spark):
    r = random.Random(31)
    item = words(r, 30_000)
    edited = [w for i, w in enumerate(item) if i % 50]
    texts = [" ".join([*words(r, 50), *edited, *words(r, 50)]), " ".join(item[:20_000]), None, "", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [(1, " ".join(item)), (1, " ".join(item)), (2, "one two"), (3, None), (None, " ".join(item[:9])), (4, "")]
    found = dc.leaked_items(docs, spark.createDataFrame(rows, "item_id long, text string")).collect()
    # The beginning of the long item is one of its own, without an id; text 0 lacks its first word.
    assert {(x.doc_id, x.item_id, x.n_edits) for x in found} == {(0, 1, 600), (0, None, 1), (1, None, 0)}


@pytest.mark.parametrize("name", ["leak_id", "leak_key", "text_key", "doc", "item_key", "places", "in_text", "a.b"])
def test_all_columns_stay(spark, name):
    rows = spark.createDataFrame([(1, "some words of an item", "x"), (2, "other words", "x"), (None, None, None)], ["doc_id", "text", name])
    items = spark.createDataFrame([(1, "words of an item")], "item_id long, text string")
    clean = dc.clean_documents(rows, items)
    assert clean.columns == rows.columns
    assert sorted(map(repr, clean.collect())) == sorted(map(repr, rows.where("doc_id = 2 or doc_id is null").collect()))
    assert dc.clean_documents(rows.limit(0), items).count() == 0
    assert dc.clean_documents(rows, items.limit(0)).count() == 3
