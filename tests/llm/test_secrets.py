"""Random strings among ordinary identifiers. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import string

from grainline.llm import secrets

ORDINARY = [
    "get_user_profile_by_identifier", "application-configuration-settings", "2024-05-19T12-00-00_backup", "src/main/resources/templates",
    "ThisIsAnOrdinaryClassName", "MAX_NUMBER_OF_CONNECTIONS", "internationalization", "1234567890123456", "20200519120000000",
    "document-storage-service-v2", "customerOrderHistoryTable", "--------------------", "very-long-headline-about-the-weather-2023",
]


def test_random_strings_are_found_and_identifiers_are_not(spark, sf001):
    r = random.Random(40)
    alphabets = [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits]
    planted = ["".join(r.choices(a, k=r.randint(20, 40))) for a in alphabets for _ in range(40)]
    planted += [base64.b64encode(r.randbytes(24)).decode() for _ in range(40)]
    texts = [f"the value {s} stands here" for s in planted] + [f"the value {s} stands here" for s in ORDINARY]
    stored = spark.read.parquet(os.path.join(sf001, "documents.parquet")).selectExpr("-1 - doc_id as doc_id", "text")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x.secrets for x in secrets.secret_spans(docs.unionByName(stored)).where("doc_id >= 0").collect()}
    hits = [i for i in range(len(planted)) if found[i]]
    assert all(found[i][0].match == planted[i] for i in hits)
    assert len(hits) >= 0.95 * len(planted)
    assert [texts[i] for i in range(len(planted), len(texts)) if found[i]] == []
