"""Mixing sources to target weights.

Every document gets a random key from a hash of its id. Within a source, documents
stand in key order, and the mixture takes them from the front until the source's
word budget is used up; a budget above the source's size takes all of it once or
more and cuts in the last pass. The cut is found without sorting a source: word
counts are summed per key range, a running sum over the ranges finds the range that
holds the cut, and only the keys of that range are summed one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.llm.words import WORD, keeps_columns, table, word_count
from grainline.session import materialized

#: Key ranges per source; each holds about this fraction of the source's documents.
RANGES = 1024


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """Word budget of every source, from rows (source, source_size).

    Sources in code point order (the missing source last) take the weights in turn and
    divide ``share`` times all words in that proportion. No source gets more than
    ``most`` times its own size; what it would have got beyond goes to the others by
    weight. One row per source, so the windows over all rows stay small.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")
    )
    capped = ranked.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # Fill by rising cap per weight: the level at which the rest can share what is left.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(everything)
    levels = capped.withColumn("level", (total - before) / left)
    open_level = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))
    level = F.max(open_level).over(everything)
    return levels.withColumn("level", level).select(
        "source",
        "source_size",
        F.when(F.col("level").isNull(), F.col("cap"))
        .otherwise(F.least(F.col("cap"), F.col("level") * F.col("weight")))
        .alias("target"),
    )


def mixing_key(seed: int) -> Column:
    """Random but repeatable order of documents: a hash of the id."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def source_cuts(
    sized: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    ranges: int = RANGES,
) -> DataFrame:
    """Where each source is cut, from rows (source, key, size): one row per source with
    source_size, target, passes (how often the whole source is taken), cut_key (keys below
    it are taken once more), and cut_words of the key_words that documents at the cut key have."""
    span = 2**64 // ranges
    placed = sized.withColumn("range", F.floor(F.col("key") / F.lit(float(span))))
    sums = materialized(placed.groupBy("source", "range").agg(F.sum("size").alias("words")), "ranges")
    sizes = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    budgets = (
        source_targets(sizes, weights, share, most)
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn(
            "passes",
            F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0),
        )
        .withColumn("rest", F.col("budget") - F.col("passes") * F.col("source_size"))
    )
    budgets = materialized(budgets, "budgets")

    def crossing(rows: DataFrame, order: str, *partition: str) -> DataFrame:
        """The row of each partition in which the running sum of words passes ``rest``."""
        up_to = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return (
            rows.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .withColumn("rest", F.col("rest") - F.col("before"))
        )

    same = F.col("b.source").eqNullSafe(F.col("r.source"))
    range_cut = crossing(
        sums.alias("r").join(budgets.alias("b"), same).select("r.*", "b.rest"), "range", "source"
    ).select("source", "range", "rest")
    range_cut = materialized(range_cut, "range-cuts")
    inside = (
        placed.alias("r")
        .join(range_cut.alias("b"), same & (F.col("r.range") == F.col("b.range")))
        .groupBy("r.source", "r.key")
        .agg(F.sum("r.size").alias("words"), F.first("b.rest").alias("rest"))
    )
    key_cut = crossing(inside, "key", "source").select(
        "source", F.col("key").alias("cut_key"), F.col("rest").alias("cut_words"), F.col("words").alias("key_words")
    )
    cuts = budgets.alias("b").join(key_cut.alias("r"), same, "left").select(
        "b.source", "source_size", "target", "passes", "cut_key", "cut_words", "key_words"
    )
    return materialized(cuts, "cuts")


def with_taken(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target and taken to rows with source, key and size.

    ``taken`` counts the words the mixture takes of a document, repeats included. The
    document at the cut gives only the words still needed; rows that share the cut key
    (repeated ids) give their part of them.
    """
    once_more = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.expr("size * cut_words div key_words"))
        .otherwise(0)
    )
    found = cuts.withColumnRenamed("source", "cut_source")
    return (
        sized.drop("source_size", "target", "taken")
        .join(found, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .withColumn("taken", (F.col("passes") * F.col("size") + once_more).cast("long"))
        .drop("cut_source", "passes", "cut_key", "cut_words", "key_words")
    )


@keeps_columns("doc_id", "source", "text")
def mixed(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """Documents of the mixture with size, source_size, target and taken.

    Documents that the mixture leaves out keep a row with taken 0. A missing text has
    size 0, a missing source is a source of its own, an empty table gives an empty
    result, and columns of the input named like an added one are replaced. ``shares``
    are the options of ``source_cuts``.
    """
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("key", mixing_key(seed))
    facts = materialized(sized.select("source", "key", "size"), "sizes")
    return with_taken(sized, source_cuts(facts, **shares)).drop("key")


def mixed_texts(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """The texts of the mixture, with the columns they came with.

    A document has a row for each time it is taken, the last of them cut after the words
    still needed; documents that the mixture leaves out have none. The options are those
    of ``mixed``.
    """
    names = docs.columns
    held = docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"))
    size, rest = F.col("size"), F.col("taken") % F.col("size")
    whole = F.array_repeat(size, F.floor(F.col("taken") / size).cast("int"))
    parts = F.when(rest > 0, F.concat(whole, F.array(rest))).otherwise(whole)
    copies = mixed(held, seed, **shares).where("taken > 0").withColumn("words", F.explode(parts))
    # Each piece is a word and the white space before it.
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    start = F.array_join(F.slice(pieces, 1, F.col("words").cast("int")), "")
    text = F.when(F.col("words") < size, start).otherwise(F.col("text"))
    return copies.select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in names])


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a 5:2:1 mixture of the sources takes."""
    docs = table(spark, tables, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = materialized(docs.withColumn("key", mixing_key(7)), "sizes")
    return with_taken(sized, source_cuts(sized)).select("doc_id", "size", "source_size", "target", "taken")
