"""Removing lines that repeat across documents: licences, navigation, boilerplate.

Lines are compared by a normalised key (no white space around it, A-Z in lower case). Only
two hashes of each key and the line's position travel; a line's text never does. Documents
are counted per key, and the positions of repeated lines are then cut out of the text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.words import let, table
from grainline.session import materialized

WHITE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The form in which lines are compared."""
    return F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _without(text: Column, gone: Column) -> Column:
    """The lines of a text but those at the positions ``gone``."""

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")

    return let(_lines(text), rest)


def repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Positions (from 0) of the lines to drop, as rows (doc_id, text_key, gone).

    ``text_key`` is ``xxhash64(text)``: rows may share a doc_id and differ in their text.
    """
    lines = (
        docs.where("doc_id is not null")
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(_lines(F.col("text"))).alias("at", "line"))
        .select("doc_id", "text_key", "at", line_key(F.col("line")).alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc_id", "text_key", "at", F.xxhash64("line").alias("a"), F.xxhash64(F.lit("b"), "line").alias("b"))
    )
    lines = materialized(lines, "lines")
    # Distinct pairs first, so that no task receives all documents of a very common line.
    spread = (
        lines.select("a", "b", "doc_id")
        .distinct()
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
        .where(F.col("n") >= min_documents)
        .drop("n")
    )
    # Written before it is joined, so that Spark can split a line that very many documents share.
    found = lines.join(materialized(spread, "repeated-lines"), ["a", "b"]).where("doc_id > least")
    return found.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("gone"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Documents without the lines that others hold too, with n_lines (before) and n_dropped.

    A line whose key has at least ``min_chars`` characters and is in at least ``min_documents``
    documents stays only in the one with the smallest doc_id, there as often as it was. Lines
    end at a line feed. A missing text has one empty line and stays missing. Rows with equal
    doc_id are one document; rows without one stay whole and do not count. An empty table
    gives an empty one. All columns stay, but ones named n_lines or n_dropped are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    gone = materialized(repeated_lines(docs.select("doc_id", "text"), min_chars, min_documents), "dropped-lines")
    key = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("gone")))
    return rows.join(gone, key, "left").select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns],
        F.size(_lines(F.col("row.text"))).cast("long").alias("n_lines"),
        F.greatest(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document, how many of them repeat an earlier document, and a digest of the rest."""
    docs = without_repeated_lines(table(spark, tables, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


# The same result as DuckDB SQL, over a view ``documents``.
DOCUMENT_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
    generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
repeated AS (
  SELECT key, min(doc_id) AS least FROM keyed WHERE length(key) >= 10
  GROUP BY key HAVING count(DISTINCT doc_id) >= 2)
SELECT k.doc_id, count(*) AS n_lines, count(*) FILTER (WHERE k.doc_id > r.least) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE r.least IS NULL OR k.doc_id = r.least), ''))
    AS kept_sha256
FROM keyed k LEFT JOIN repeated r USING (key) GROUP BY k.doc_id
"""
