"""Text lines: tokens, word counts, substring filters and frequent words."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainline.functions.text import space_token_array, word_array


def space_tokens(lines: DataFrame, value: str = "value", line_id: str = "line_id") -> DataFrame:
    """One row per single-space token: line_id, 0-based pos, token."""
    return lines.select(
        F.col(line_id).alias("line_id"),
        F.posexplode(space_token_array(value)).alias("pos", "token"),
    )


def word_tokens(lines: DataFrame, value: str = "value", line_id: str = "line_id") -> DataFrame:
    """One row per lower-cased ASCII word: line_id, 0-based pos, word."""
    return lines.select(
        F.col(line_id).alias("line_id"),
        F.posexplode(word_array(value)).alias("pos", "word"),
    )


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of each single-space token (the empty token included).

    The explode feeds a hash aggregate with map-side partial counts, so a
    frequent word contributes one row per task to the shuffle, not one per
    occurrence.
    """
    words = lines.select(F.explode(space_token_array(value)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_frequencies(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of each lower-cased ASCII word."""
    words = lines.select(F.explode(word_array(value)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """The k most frequent words; ties by word ascending."""
    return word_frequencies(lines, value).orderBy(F.col("count").desc(), F.col("word")).limit(k)


def lines_containing(
    lines: DataFrame, needle: str = "a", value: str = "value", line_id: str = "line_id"
) -> DataFrame:
    """Lines whose text contains ``needle`` literally (case-sensitive)."""
    return lines.where(F.col(value).contains(needle)).select(line_id, value)


def count_lines_containing(
    lines: DataFrame, needles: Sequence[str] = ("a", "b"), value: str = "value"
) -> DataFrame:
    """Per needle, the number of lines containing it, in one scan.

    One conditional count per needle in a single global aggregate, then the
    one-row result is turned into one row per needle.
    """
    counts = lines.agg(
        *[F.count_if(F.col(value).contains(n)).alias(f"n{i}") for i, n in enumerate(needles)]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("lines"))
            for i, n in enumerate(needles)
        ]
    )
    return counts.select(F.inline(pairs))


def approx_top_words(
    lines: DataFrame, k: int = 10, error: float = 0.001, value: str = "value"
) -> DataFrame:
    """Approximately the k most frequent words, in one pass with bounded memory.

    Each task keeps a frequent-items sketch, and the sketches are merged. With N
    words in all, every estimate is within ``error * N`` of the exact count, and
    every word more than ``2 * error * N`` above the k-th count is found.
    """
    tracked = max(k, ceil(4 / error))
    words = lines.select(F.explode(word_array(value)).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {tracked})").alias("top"))
    return top.select(F.inline("top").alias("word", "count")).orderBy(F.desc("count"), "word")


def word_postings(
    lines: DataFrame,
    value: str = "value",
    source: str = "source",
    line_no: str = "line_no",
    block_lines: int = 65_536,
) -> DataFrame:
    """Search index of text lines: per word, source and block of ``block_lines`` line numbers, how
    often the word occurs (``occurrences``) and which lines hold it (``line_nos``, ascending, once each).

    Blocks bound every row and every group, so a very frequent word in a very long file is
    spread over many tasks. Lines without words, and missing texts, add nothing.
    """
    block = F.floor(F.col(line_no) / F.lit(block_lines)).cast("long")
    words = lines.select(
        F.explode(word_array(value)).alias("word"),
        F.col(source).alias("source"),
        block.alias("block"),
        F.col(line_no).alias("line_no"),
    )
    return words.groupBy("word", "source", "block").agg(
        F.count("*").alias("occurrences"), F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )


def word_index(postings: DataFrame) -> DataFrame:
    """One row per word and source from the blocks of :func:`word_postings`."""
    blocks = F.sort_array(F.collect_list(F.struct("block", "line_nos")))
    return postings.groupBy("word", "source").agg(
        F.sum("occurrences").alias("occurrences"),
        F.flatten(F.transform(blocks, lambda b: b["line_nos"])).alias("line_nos"),
    )


def lines_with_words(postings: DataFrame, words: Sequence[str]) -> DataFrame:
    """Lines (source, line_no) that hold all the given words, found in the index alone.

    Words are looked up as the index spells them: lower-cased ASCII letters, digits and underscores.
    """
    wanted = sorted({w.lower() for w in words})
    held = postings.where(F.col("word").isin(wanted)).groupBy("source", "block").agg(F.collect_list("line_nos").alias("held"))
    shared = F.aggregate("held", F.get("held", F.lit(0)), F.array_intersect)
    return held.where(F.size("held") == len(wanted)).select("source", F.explode(shared).alias("line_no"))


def file_keywords(lines: DataFrame, k: int = 10, value: str = "value", source: str = "source") -> DataFrame:
    """The ``k`` words that best set each file apart: frequent in it, and in few other files.

    ``score`` is the word's occurrences times the natural logarithm of the number of files over
    those that hold the word. Scores that agree to six decimal places rank by word. Words are counted per file
    first; each task then keeps only the best of a file before they are ranked.
    """
    words = lines.select(F.col(source).alias("source"), F.explode(word_array(value)).alias("word"))
    counts = words.groupBy("source", "word").agg(F.count("*").alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    every = lines.agg(F.count_distinct(source).alias("n")).scalar()
    scored = counts.join(spread, "word").withColumn("score", F.col("occurrences") * F.ln(every / F.col("files")))
    best = Window.partitionBy("source").orderBy(F.desc(F.round("score", 6)), "word")
    ranked = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    return ranked.select("source", "place", "word", "occurrences", "score")


# The same results as DuckDB SQL, over a view ``text_lines``.
WORD_TOKENS_SQL = """
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, word
FROM (SELECT line_id, unnest(w) AS word, unnest(generate_series(1, len(w))) AS pos
      FROM (SELECT line_id, regexp_extract_all(lower(value), '[a-z0-9_]+') AS w FROM text_lines))
"""

SPACE_TOKENS_SQL = """
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, token
FROM (SELECT line_id, unnest(t) AS token, unnest(generate_series(1, len(t))) AS pos
      FROM (SELECT line_id,
              CASE WHEN value = '' THEN [''::VARCHAR]
                   WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END AS t
            FROM text_lines))
"""

WORD_COUNT_SQL = f"""
SELECT token AS word, count(*) AS count FROM ({SPACE_TOKENS_SQL}) GROUP BY token
"""

TOP_WORDS_SQL = f"""
SELECT word, count(*) AS count FROM ({WORD_TOKENS_SQL}) GROUP BY word
ORDER BY count DESC, word ASC LIMIT 10
"""

LINES_CONTAINING_SQL = """
SELECT line_id, value FROM text_lines WHERE contains(value, 'a')
"""

COUNT_LINES_CONTAINING_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a')) AS lines FROM text_lines
UNION ALL
SELECT 'b' AS needle, count(*) FILTER (WHERE contains(value, 'b')) AS lines FROM text_lines
"""

WORD_INDEX_SQL = """
SELECT word, source, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT source, line_no, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY word, source
"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS (SELECT source, word, occurrences FROM ({WORD_INDEX_SQL})),
scored AS (
  SELECT source, word, occurrences,
    occurrences * ln((SELECT count(DISTINCT source) FROM text_lines) / count(*) OVER (PARTITION BY word)::DOUBLE) AS score
  FROM counts)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY round(score, 6) DESC, word) AS INT) AS place,
  word, occurrences, score
FROM scored QUALIFY place <= 10
"""
