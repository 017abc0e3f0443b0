"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes that it is good or bad, or
abstains. How far each vote can be trusted is estimated from the agreement of the rules
over the whole corpus by expectation-maximisation, without labels. A document is kept
if the resulting probability of good quality is high enough, so a single odd property
does not remove it. The corpus is summed up as the number of documents per combination
of votes, which stays small at any size.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.words import WORD, let, table
from grainline.session import materialized

#: Words of a window that counts as a repetition when it occurs again in the text.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def repeated_words(words: Column) -> Column:
    """Words inside windows of 8 words that occur twice or more in the array."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(found: Column) -> Column:
        # Equal windows stand side by side once sorted by hash.
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda s: F.filter(
                s,
                lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["i"])),
            F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("at")),
            lambda so_far, at: F.struct(
                (so_far["words"] + F.least(F.lit(WINDOW), at - so_far["at"])).alias("words"), at.alias("at")
            ),
        )["words"]

    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def text_features(text: Column) -> Column:
    """Counts over a whole text, as one struct; all 0 for a missing text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"(?<!\S)(\S+)\s+\1(?!\S)")).cast("long").alias("n_doubled"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit(r"(?<!\S)\p{L}+[.,;:!?]?(?!\S)")).cast("long").alias("n_plain"),
        ),
    )


def rule_votes(f: Column) -> dict[str, Column]:
    """Votes on a struct of text features: 1 good, -1 bad, 0 no opinion."""
    words, chars = F.greatest(f["n_words"], F.lit(1)), F.greatest(f["word_chars"], F.lit(1))

    def vote(value: Column, good: float, bad: float) -> Column:
        return F.when(value >= bad, -1).when(value <= good, 1).otherwise(0)

    return {
        "symbols": vote(f["n_symbols"] / words, 0.02, 0.1),
        "plain_words": vote(1 - f["n_plain"] / words, 0.1, 0.25),
        "repeats": vote(f["n_repeat_words"] / words, 0.05, 0.2),
        "doubled": vote(f["n_doubled"] / words, 0.03, 0.08),
        "capitals": vote(f["n_capitals"] / chars, 0.15, 0.4),
        "word_length": vote(F.abs(chars / words - 5), 1.5, 3.5),
        "lines": vote(f["n_dup_lines"] / words, 0.002, 0.02),
    }


def base_failed(f: Column) -> Column:
    """Too short, or mostly repetition: rejected whatever the rules say."""
    return (f["n_words"] < MIN_WORDS) | (100 * f["n_repeat_words"] > MAX_REPEATED_PERCENT * f["n_words"])


def _log_odds(weights: dict, votes: dict[str, Column]) -> Column:
    total = F.lit(weights["prior"])
    for name, vote in votes.items():
        bad, good = weights[name]
        total = total + F.when(vote < 0, bad).when(vote > 0, good).otherwise(0.0)
    return total


def fit_votes(votes: DataFrame, rounds: int = 12) -> dict:
    """Log-odds of good quality that each vote of each rule adds, from a table of votes.

    Starts from the plain majority; every round weighs the combinations of votes by the
    current probabilities and re-estimates how good and bad documents vote. Abstaining adds
    nothing either way, and no rule is taken to be worse than chance.
    """
    rules = votes.columns
    patterns = materialized(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    weights: dict = {"prior": 0.0} | {name: (-1.0, 1.0) for name in rules}
    for _ in range(rounds):
        good = 1 / (1 + F.exp(-_log_odds(weights, {name: F.col(name) for name in rules})))
        weighed = patterns.select(*rules, (F.col("n") * good).alias("good"), (F.col("n") * (1 - good)).alias("bad"))
        sums = weighed.agg(
            *[
                F.coalesce(F.sum(F.when(F.col(name) == v, F.col(side))), F.lit(0.0)).alias(f"{name} {v} {side}")
                for name in rules
                for v in (-1, 0, 1)
                for side in ("good", "bad")
            ]
        ).first().asDict()
        total = {s: sum(sums[f"{rules[0]} {v} {s}"] for v in (-1, 0, 1)) for s in ("good", "bad")}

        def weight(name: str, v: int) -> float:
            share = {s: (sums[f"{name} {v} {s}"] + 1) / (total[s] + 3) for s in total}
            return log(share["good"] / share["bad"])

        weights = {"prior": log((total["good"] + 1) / (total["bad"] + 1))} | {
            name: (min(0.0, weight(name, -1)), max(0.0, weight(name, 1))) for name in rules
        }
    return weights


def with_quality(featured: DataFrame, features: str, threshold: float = 0.5) -> DataFrame:
    """Add base_failed, quality (probability that the document is good) and kept to rows
    with a struct column of text features."""
    votes = rule_votes(F.col(features))
    # Rejected anyway, the others would only teach the rules what repetition looks like.
    open_cases = featured.where(~base_failed(F.col(features)))
    weights = fit_votes(open_cases.select(*[v.alias(name) for name, v in votes.items()]))
    return featured.withColumns(
        {
            "base_failed": base_failed(F.col(features)),
            "quality": 1 / (1 + F.exp(-_log_odds(weights, votes))),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents of good quality, with the columns they came with.

    Missing and empty texts go; repeated rows are judged alike; an empty table stays empty.
    """
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    # Written once: both the fit and the verdict read the counts of every text.
    featured = materialized(held.withColumn("features", text_features(F.col("doc.text"))), "text-features")
    return with_quality(featured, "features", threshold).where("kept").select("doc.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, quality and verdict for every document."""
    docs = table(spark, tables, "documents").select("doc_id", text_features(F.col("text")).alias("features"))
    judged = with_quality(materialized(docs, "text-features"), "features")
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"features.{c}" for c in shown], "base_failed", "kept", "quality")
