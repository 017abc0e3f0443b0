"""Removal of lines that documents share, against brute force and SQL."""

from __future__ import annotations

import pytest

from conftest import duck_rows, rows_of
from grainline.llm import lines

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up texts: shared lines in other case and spacing, short lines, odd rows.
TEXTS = [
    "All rights reserved\nfirst text here\nshort", "  all RIGHTS reserved\t\r\nsecond text here\nshort",
    "All rights reserved\nAll rights reserved\n\n", None, "", "\n", "ÀÉ shared ünder\x0b\n\nlast line of it", "ÀÉ SHARED ünder",
    "àé shared ünder", "line only here\nline only here", "x\n" * 40_000 + "all rights reserved\n" * 40_000,
]


def expected(rows: list[tuple], min_documents: int = 2) -> list[tuple]:
    def key(line: str) -> str:
        return line.strip(WHITE).translate(LOWER)

    holders: dict = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        own = (text or "").split("\n")
        held = [holders.get(key(line), set()) if doc_id is not None else set() for line in own]
        kept = [line for line, h in zip(own, held) if len(h) < min_documents or min(h) == doc_id]
        out.append((doc_id, None if text is None else "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("min_documents", [2, 3])
def test_equals_brute_force(spark, min_documents):
    rows = [*enumerate(TEXTS), (1, TEXTS[1]), (1, "another text\nfirst text here"), (None, "All rights reserved")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert rows_of(lines.without_repeated_lines(docs, min_documents=min_documents)) == expected(rows, min_documents)


def test_columns_with_names_used_inside_survive(spark):
    names = ["gone", "text_key", "at", "line", "a", "b", "row", "least", "a.b"]
    docs = spark.createDataFrame(
        [(i, t, *names) for i, t in enumerate(TEXTS[:3])], ["doc_id", "text", *names]
    )
    got = lines.without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {tuple(r)[2:-2] for r in got.collect()} == {tuple(names)}
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stored_documents_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert rows_of(lines.document_lines(spark, tables)) == duck_rows(lines.DOCUMENT_LINES_SQL, tables)
