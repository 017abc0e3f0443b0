"""Wide-column cells: validation, last-position-wins, upsert laws, row scans."""

from __future__ import annotations

import pytest

from conftest import duck_rows, rows_of
from grainline.operators import cells as cl
from grainline.plans import cells as jobs

SCHEMA = "seq bigint, row_key string, family string, columns array<string>, values array<string>"
PUTS = [
    (1, "r1", "a", ["x", "y", "z"], ["1", "null", "5"]),
    (2, "r1", "back", ["z"], ["9"]),
    (3, "r1", "a", ["x", "z"], ["2", "6"]),
    (4, "r2", "a", ["x", "y"], ["1", None]),
    (5, "r2", "a", ["x", "y"], ["1"]),
    (6, "r2", "other", ["x"], ["1"]),
    (7, "r3", None, ["x"], ["1"]),
    (8, "r3", "a", None, None),
    (9, "r3", "a", ["q", "q", "p"], ["first", "last", "v"]),
    (10, "r4", "a", [], []),
]


@pytest.fixture()
def puts(spark):
    return spark.createDataFrame(PUTS, SCHEMA)


def test_rejections_name_the_first_reason(puts):
    got = {r.seq: r.reason for r in cl.rejected_puts(puts).collect()}
    assert got == {4: "null", 5: "length", 6: "family", 7: "family", 8: "null"}


def test_load_keeps_last_position_and_text_null(puts):
    cells = rows_of(cl.load_cells(puts))
    assert ("r3", "a", "q", "last", 9) in cells and ("r3", "a", "q", "first", 9) not in cells
    assert ("r1", "a", "y", "null", 1) in cells
    assert all(c[4] not in (4, 5, 6, 7, 8, 10) for c in cells)


def test_upsert_and_scan(puts):
    merged = cl.upsert_cells(None, cl.load_cells(puts))
    r1 = [c for c in rows_of(merged) if c[0] == "r1"]
    assert r1 == sorted(
        [("r1", "a", "x", "2", 3), ("r1", "a", "y", "null", 1), ("r1", "a", "z", "6", 3), ("r1", "back", "z", "9", 2)],
        key=repr,
    )
    rows = {r.row_key: r.cells for r in cl.scan_rows(merged).collect()}
    assert rows["r1"] == {"x": "2", "y": "null", "z": "9"}
    assert set(rows) == {"r1", "r3"}


def test_upsert_is_idempotent_and_batch_free(spark, puts):
    cells = cl.load_cells(puts)
    once = rows_of(cl.upsert_cells(None, cells))
    again = rows_of(cl.upsert_cells(cl.upsert_cells(None, cells), cells))
    first, second = cells.where("seq <= 3"), cells.where("seq > 3")
    split = rows_of(cl.upsert_cells(cl.upsert_cells(None, first), second))
    assert once == again == split


def test_cell_table_appends_and_versions(spark, puts, tmp_path):
    table = str(tmp_path / "cells")
    loaded = jobs.append_cells(spark, cl.load_cells(puts), table)
    assert loaded.count() == cl.load_cells(puts).count()
    assert jobs.append_cells(spark, cl.load_cells(puts), table).count() == 2 * loaded.count()
    v1 = jobs.write_version(spark, cl.upsert_cells(None, loaded), str(tmp_path / "v"), 1)
    assert rows_of(v1) == rows_of(cl.upsert_cells(None, cl.load_cells(puts)))
    with pytest.raises(Exception):
        jobs.write_version(spark, v1, str(tmp_path / "v"), 1)


DUCKDB_SQL = {
    "load_cells": cl.LOAD_CELLS_SQL,
    "rejected_puts": cl.REJECTED_PUTS_SQL,
    "upsert_cells": cl.UPSERT_CELLS_SQL,
}


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert rows_of(getattr(jobs, name)(spark, tables)) == duck_rows(DUCKDB_SQL[name], tables)


def test_scan_rows_equals_brute_force(spark, odd_dir):
    merged = duck_rows(cl.UPSERT_CELLS_SQL, odd_dir)
    expected = {}
    for row_key, family, qualifier, value, _seq in sorted(merged, key=lambda r: (r[0], r[2], r[1])):
        expected.setdefault(row_key, {})[qualifier] = value  # family sorting last wins
    got = {r.row_key: r.cells for r in jobs.scan_rows(spark, odd_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_cell_history_matches_duckdb_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert rows_of(jobs.cell_history(spark, tables)) == duck_rows(cl.CELL_HISTORY_SQL, tables)
