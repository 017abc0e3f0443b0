"""Places of pattern matches in whole texts, as column expressions.

Positions count code points; the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainline.llm.words import let

#: Matches summed up together, so that thousands of them in one text stay cheap.
BLOCK = 256


def running_starts(lengths: Column) -> Column:
    """For every element of an integer array, the sum of those before it."""

    def scan(values: Column, first: Column) -> Column:
        return F.aggregate(
            values,
            F.struct(first.cast("int").alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda a, n: F.struct((a["at"] + n).alias("at"), F.concat(a["starts"], F.array(a["at"])).alias("starts")),
        )["starts"]

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, n: a + n)

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int")),
        lambda k: F.slice(lengths, k * BLOCK + 1, BLOCK),
    )
    return let(blocks, lambda bs: F.flatten(F.zip_with(bs, scan(F.transform(bs, total), F.lit(0)), scan)))


def match_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """All leftmost, non-overlapping matches as array<struct<start, end, match, before>>;
    ``before`` holds up to ``context`` characters between the previous match and this one."""

    def placed(found: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: between(gaps, found))

    def between(gaps: Column, found: Column) -> Column:
        # Each step is the text before a match and the match itself.
        steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.length(g) + F.length(m))
        return let(
            running_starts(F.concat(steps, F.array(F.lit(0)))),
            lambda ends: F.transform(
                found,
                lambda m, i: F.struct(
                    (F.get(ends, i + 1) - F.length(m)).alias("start"), F.get(ends, i + 1).alias("end"), m.alias("match"),
                    F.right(F.get(gaps, i), F.lit(context)).alias("before"),
                ),
            ),
        )

    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(empty)
    )


def overlaps(span: Column, others: Column) -> Column:
    """Whether a span shares a character with one of the others."""
    return F.exists(others, lambda o: (span["start"] < o["end"]) & (o["start"] < span["end"]))


def listed(spans: Column) -> Column:
    """Spans with a kind as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
