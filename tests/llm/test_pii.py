"""Personal data that no strict format covers. All of it is made up for the tests."""

from __future__ import annotations

import random

from grainline.llm import pii

LOCAL = ["0171 1234567", "06 12 34 56 78", "555-123-4567", "(030) 555-0199", "555.123.4567"]
PLAIN = ["in 2019 and 2020", "1,234,567 people", "version 10.2.33", "order 12345678901234567890", "pages 12-17", "3.14159265", "look at page. Next"]


def test_local_numbers_and_disguised_addresses(spark):
    r = random.Random(50)

    def digits(n: int) -> str:
        return "".join(r.choices("0123456789", k=n))

    texts = []
    for _ in range(1500):
        texts.append(f"please call +{r.choice(['1', '49', '33'])} {digits(3)} {digits(3)}-{digits(4)} soon")
        texts.append(f"write to {r.choice('abcdef')}{digits(2)}@example.com today")
        texts.append(f"item {digits(r.randint(1, 12))} costs {digits(3)} of {digits(2)} {digits(3)}, see {digits(4)}-{digits(2)}-{digits(2)}")
    checks = [f"please call {n} soon" for n in LOCAL] + ["write to jo at example dot com today"] + [f"we saw {p} there" for p in PLAIN]
    docs = spark.createDataFrame(list(enumerate(checks + texts)), "doc_id long, text string")
    found = {x.doc_id: [s.match for s in x.found] for x in pii.personal_spans(docs).where(f"doc_id < {len(checks)}").collect()}
    assert [found[i] for i in range(len(LOCAL) + 1)] == [[n] for n in [*LOCAL, "jo at example dot com"]]
    assert [checks[i] for i in range(len(LOCAL) + 1, len(checks)) if found[i]] == []


def test_all_labelled_spans_reach_the_trees(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(pii, "fit_trees", lambda labelled: seen.append(labelled.count()))
    docs = spark.range(4500).selectExpr("id as doc_id", "concat('server 10.2.3.', id) as text")
    # An address and the four numbers in it.
    assert pii.personal_spans(docs).count() == 4500
    assert seen == [5 * 4500]
