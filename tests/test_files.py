"""Bulk file loading and text line reading."""

from __future__ import annotations

from conftest import rows_of
from grainline.plans.files import load_folder, read_text_lines


def test_load_folder_gives_one_row_per_file(spark, tmp_path):
    source = tmp_path / "in"
    (source / "sub").mkdir(parents=True)
    (source / "a.txt").write_text("alpha\n", encoding="utf-8")
    (source / "sub" / "b.txt").write_text("Zoë 中\nline two\n", encoding="utf-8")
    (source / "empty.txt").write_text("", encoding="utf-8")
    dest = str(tmp_path / "table")
    got = rows_of(load_folder(spark, str(source), dest).drop("content"))
    assert got == sorted(
        [
            ("a.txt", 6, "alpha\n"),
            ("empty.txt", 0, ""),
            ("sub/b.txt", len("Zoë 中\nline two\n".encode()), "Zoë 中\nline two\n"),
        ],
        key=repr,
    )
    # Loading again overwrites the table instead of adding to it.
    assert load_folder(spark, str(source), dest).count() == 3


def test_text_lines_keep_inner_carriage_returns(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_bytes("a\r\nb\rc\n\n   \nlast".encode())
    got = [r.value for r in read_text_lines(spark, str(path)).collect()]
    assert got == ["a", "b\rc", "", "   ", "last"]
