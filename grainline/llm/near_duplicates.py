"""Groups of near-duplicate documents by MinHash with tensored banding.

A document is the set of its 5-word shingles. Two small collections of band values are
computed from min-hashes, and every pair of a value from each forms the key of one hash
table: 2 x 6 bands serve 36 tables, so far fewer min-hashes are needed than with separate
bands. In every table, documents with equal keys are proposed for comparison with one of
them, the leader, which tends to be the same in all tables.

A group needs one link per document, not all of them. So each document is compared with its
most promising leader only, on the full shingle sets, and connected documents form a group.

An exact join then finds every link that is left between two groups: shingles are put in
one order, rare ones first, and two sets similar enough must share one near their start. Here
too, a document first meets one member of each larger group near it, and the others only
if that one is not similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.llm.hashing import hashed_texts, mixed, window_hashes, within_texts
from grainline.llm.urls import bloom_blocks, with_possible
from grainline.llm.words import keeps_columns, short_batches, table
from grainline.session import materialized

SHINGLE, BANDS, ROWS = 5, 6, 2
MIN_HASHES = 2 * BANDS * ROWS
#: Min-hashes of 24 that must agree before two documents are worth comparing in full;
#: documents with a similarity of 0.85 stay below it once in about 3,000 cases. The exact join
#: finds the links that this or the tables miss.
LIKELY = 14
#: Counters that say how common shingles are. Several shingles share one, which only makes the
#: order in which they are compared less sharp.
COUNTERS = 2**18
#: Texts handed to Python at a time, and so sets compared at a time.
BATCH = 250
FACTORS = np.random.Generator(np.random.PCG64(5)).integers(1, 2**63, MIN_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a run of texts, and where each text's begin. A text with fewer
    than 5 words has one shingle, all of it; one without words has none."""
    starts, owner = within_texts(bounds, SHINGLE)
    hashes = window_hashes(words, SHINGLE)[starts]
    lengths = np.diff(bounds)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(lengths == n)
        if len(short):
            whole = mixed(window_hashes(words, n)[bounds[:-1][short]] + np.uint64(n))
            hashes, owner = np.r_[hashes, whole], np.r_[owner, short]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, bounds in hashed_texts(batch["text"], lower=True):
            shingles, begin = shingle_sets(words, bounds)
            sizes = np.diff(begin)
            full = np.flatnonzero(sizes)
            low = np.zeros((MIN_HASHES, len(sizes)), np.uint64)
            total = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                for i, factor in enumerate(FACTORS):
                    low[i, full] = np.minimum.reduceat(shingles * factor, begin[:-1][full])
                total[0, full] = np.add.reduceat(shingles, begin[:-1][full])
                total[1, full] = np.add.reduceat(mixed(shingles), begin[:-1][full])
            bands = mixed(mixed(low[0::ROWS]) + low[1::ROWS]).T.ravel().view(np.int64)
            sketch = (mixed(low) & np.uint64(0xFFFF)).astype(np.uint16).T
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].slice(first, len(sizes)),
                    "n_shingles": pa.array(sizes.astype(np.int64)),
                    "set_a": pa.array(total[0].view(np.int64)),
                    "set_b": pa.array(total[1].view(np.int64)),
                    "bands": pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, 2 * BANDS, dtype=np.int32), pa.array(bands)),
                    "sketch": pa.array([row.tobytes() for row in sketch], pa.binary()),
                }
            )


def packed(shingles: np.ndarray) -> bytes:
    """Sorted hashes in six bytes each."""
    top = shingles >> np.uint64(16)
    return (top >> np.uint64(16)).astype(np.uint32).tobytes() + (top & np.uint64(0xFFFF)).astype(np.uint16).tobytes()


def unpacked(row: bytes) -> np.ndarray:
    n = len(row) // 6
    high = np.frombuffer(row, np.uint32, n).astype(np.uint64) << np.uint64(16)
    return high | np.frombuffer(row, np.uint16, n, 4 * n)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, bounds in hashed_texts(batch["text"], lower=True):
            shingles, begin = shingle_sets(words, bounds)
            rows = [packed(shingles[a:b]) for a, b in zip(begin[:-1], begin[1:])]
            yield pa.RecordBatch.from_pydict(
                {"id": batch["id"].slice(first, len(rows)), "shingles": pa.array(rows, pa.binary())}
            )


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's counters, once all of its texts are read."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, words, bounds in hashed_texts(batch["text"], lower=True):
            counts += np.bincount(_counter(shingle_sets(words, bounds)[0]), minlength=COUNTERS)
    at = np.flatnonzero(counts)
    for begin in range(0, len(at), COUNTERS // 8):
        some = at[begin : begin + COUNTERS // 8]
        yield pa.RecordBatch.from_pydict({"at": pa.array(some.astype(np.int32)), "n": pa.array(counts[some])})


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """About how many texts hold a shingle, over all texts, as counters of a fixed number."""
    found = texts.select("text").mapInArrow(_counted, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.uint32)
    counts[found["at"].to_numpy()] = np.minimum(found["n"].to_numpy(), 2**32 - 1)
    return counts


def _prefixes(percent: int, counts):
    """The first shingles of each set, rare ones first: one of them is in every similar set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in hashed_texts(batch["text"], lower=True):
                shingles, begin = shingle_sets(words, bounds)
                sizes = np.diff(begin)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((shingles, counts.value[_counter(shingles)], owner))
                left = sizes[owner] - (np.arange(len(owner)) - begin[:-1][owner])
                early = 100 * left >= percent * sizes[owner]
                ends = np.r_[0, np.cumsum(np.bincount(owner[early], minlength=len(sizes)))].astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch["id"].slice(first, len(sizes)),
                        "prefix": pa.ListArray.from_arrays(ends, pa.array(shingles[order][early].view(np.int64))),
                    }
                )

    return rows


@F.pandas_udf(T.IntegerType())
def _agreeing(a: pd.Series, b: pd.Series) -> pd.Series:
    left = np.frombuffer(b"".join(a), np.uint16).reshape(-1, MIN_HASHES)
    return pd.Series((left == np.frombuffer(b"".join(b), np.uint16).reshape(-1, MIN_HASHES)).sum(axis=1), dtype="int32")


@F.pandas_udf(T.LongType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    def both(x: bytes, y: bytes) -> int:
        values = np.sort(np.r_[unpacked(x), unpacked(y)])
        return int((values[1:] == values[:-1]).sum())

    return pd.Series([both(x, y) for x, y in zip(a, b)], dtype="int64")


def _with_both(pairs: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    """Add a fact of either document to pairs (a, b)."""
    for side in ("a", "b"):
        pairs = pairs.join(facts.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, from links (a, b): rows (id, component_id).

    Every round points each id at the smallest one around it, first for its larger and then
    for its smaller neighbours, until only stars around the smallest ids are left.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        moved = ways.join(least, "a").where("b > a" if larger else "b < a")
        ends = moved.select(F.col("least").alias("a"), "b")
        if not larger:
            ends = ends.unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
        return ends.where("a <> b").distinct()

    def written(edges: DataFrame) -> tuple[DataFrame, dict]:
        seen = Observation()
        digest = F.coalesce(F.sum(F.hash("a", "b").cast("long")), F.lit(0))
        return materialized(edges.observe(seen, F.count("*").alias("n"), digest.alias("digest")), "links"), seen.get

    edges, now = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    before = None
    while now != before and now["n"]:
        before = now
        edges, now = written(star(star(edges, True), False))
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component_id"))


class _Places:
    """Where sets hold the shingles near their start, for pairs between groups that may be similar
    enough. None that is gets lost.

    A set's place of a shingle says how many of its shingles are left from there on (``left``), and
    so how many two sets can share at most.
    """

    def __init__(self, texts: DataFrame, groups: DataFrame, percent: int):
        self.percent = percent
        counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts))
        prefixes = texts.mapInArrow(_prefixes(percent, counts), "id long, prefix array<long>")
        placed = materialized(prefixes.join(groups, "id").dropDuplicates(["id"]), "prefixes").select(
            "id", "component_id", "n_shingles", F.posexplode("prefix").alias("place", "shingle")
        )
        placed = placed.withColumn("left", F.col("n_shingles") - F.col("place")).drop("place")
        # The smaller of two similar sets shares a shingle even nearer to its start.
        early = F.col("left") * (100 + percent) >= 2 * percent * F.col("n_shingles")
        between = placed.groupBy("shingle").agg(
            F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.max(early).alias("early")
        )
        shared = materialized(between.where("low <> high and early").select("shingle"), "shared-shingles")
        held = with_possible(placed, F.col("shingle"), *bloom_blocks(shared, "shingle")).where("possible").drop("possible")
        self.early = early
        self.places = materialized(held.join(shared, "shingle").drop("component_id"), "shared-places")

    def _join(self, x: DataFrame, y: DataFrame, smaller: Column) -> DataFrame:
        p, x, y = self.percent, x.alias("x"), y.alias("y")
        enough = F.least("x.left", "y.left") * (100 + p) >= p * (F.col("x.n_shingles") + F.col("y.n_shingles"))
        apart = F.col("x.component_id") != F.col("y.component_id")
        return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart & enough & smaller)

    def with_groups(self, groups: DataFrame) -> DataFrame:
        """One pair for a set and each larger group near it: with the member that has the fewest
        rare shingles, which is close to most others."""
        places = self.places.join(groups.select("id", "component_id"), "id")
        large = materialized(groups.groupBy("component_id").count().where("count > 1").select("component_id"), "larger-groups")
        share = F.col("left") / F.col("n_shingles")
        ahead = (
            places.join(large, "component_id")
            .groupBy("shingle", "component_id")
            .agg(F.max(F.struct(share.alias("share"), "id", "n_shingles", "left")).alias("best"))
            .select("shingle", "component_id", "best.*")
        )
        near = self._join(places, ahead, F.lit(True)).groupBy(F.col("x.id").alias("a"), F.col("y.component_id").alias("to"))
        best = near.agg(F.max(F.struct("y.share", "y.id")).alias("best"))
        return best.select("a", F.col("best.id").alias("b"))

    def all_pairs(self, groups: DataFrame) -> DataFrame:
        """All pairs between groups that may be similar enough."""
        places = self.places.join(groups.select("id", "component_id"), "id")
        smaller = F.struct("x.n_shingles", "x.id") < F.struct("y.n_shingles", "y.id")
        return self._join(places.where(self.early), places, smaller).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least ``percent`` %.

    Returns per row doc_id, n_shingles, component_id (the smallest id of the group) and kept
    (whether the row is that document). Missing and empty texts are groups of their own, rows
    without doc_id have no group and are kept, and repeated ids belong together.
    """
    short_batches(docs.sparkSession, BATCH)
    rows = materialized(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _signatures,
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary",
        ),
        "signatures",
    )
    # Equal sets are one class, compared once under their smallest id.
    equal = ["n_shingles", "set_a", "set_b"]
    classes = materialized(
        rows.where("doc_id is not null and n_shingles > 0")
        .groupBy(*equal)
        .agg(F.min(F.struct(F.col("doc_id").alias("id"), "bands", "sketch")).alias("first"))
        .select(*equal, "first.*"),
        "set-classes",
    )
    tables = F.array(*[F.xxhash64(F.lit(i * BANDS + j), F.col("bands")[i], F.col("bands")[BANDS + j]) for i in range(BANDS) for j in range(BANDS)])
    placed = classes.select("id", F.explode(tables).alias("key"))
    leaders = (
        placed.groupBy("key")
        .agg(F.min(F.struct(F.xxhash64("id").alias("turn"), "id")).alias("leader"), F.count("*").alias("n"))
        .where("n > 1")
        .select("key", F.col("leader.id").alias("leader"))
    )
    compared = placed.join(materialized(leaders, "leaders"), "key").where("id <> leader")
    pairs = compared.select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    likely = materialized(
        _with_both(pairs, classes, "sketch")
        .withColumn("agreeing", _agreeing("sketch_a", "sketch_b"))
        .where(F.col("agreeing") >= LIKELY)
        .select("a", "b", "agreeing"),
        "likely-pairs",
    )
    all_texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    def sets_of(pairs: DataFrame) -> DataFrame:
        ids = materialized(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
        # Most texts have no likely partner; a small filter keeps them out of the shuffle.
        texts = with_possible(all_texts, F.col("id"), *bloom_blocks(ids, "id"))
        return materialized(
            texts.where("possible").select("id", "text").join(ids, "id").dropDuplicates(["id"])
            .mapInArrow(_sets, "id long, shingles binary"),
            "shingle-sets",
        )

    def confirmed(some: DataFrame, sets: DataFrame) -> DataFrame:
        common = _common("shingles_a", "shingles_b")
        sizes = (F.octet_length("shingles_a") + F.octet_length("shingles_b")) / 6
        both = _with_both(some.select("a", "b"), sets, "shingles").select("a", "b", common.alias("common"), sizes.alias("sizes"))
        return both.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")

    def grouped(groups: DataFrame, links: DataFrame) -> DataFrame:
        """The groups once they are joined by more links."""
        links = materialized(links, "confirmed-links")
        if links.isEmpty():
            return groups
        # Whole groups are joined, so later links make a small graph.
        between = _with_both(links, groups, "component_id").select(F.col("component_id_a").alias("a"), F.col("component_id_b").alias("b"))
        moved = components(between.where("a <> b")).select(F.col("id").alias("component_id"), F.col("component_id").alias("to"))
        joined = groups.join(moved, "component_id", "left")
        return materialized(joined.select("id", "n_shingles", F.coalesce("to", "component_id").alias("component_id")), "groups")

    # Each document is compared with its most promising leader only. The exact join decides the rest.
    first = likely.groupBy("a").agg(F.max_by("b", F.struct("agreeing", "b")).alias("b"))
    groups = classes.select("id", "n_shingles", F.col("id").alias("component_id"))
    groups = grouped(groups, confirmed(first, sets_of(first)))
    places = _Places(all_texts, groups, percent)
    for pairs_of in (places.with_groups, places.all_pairs):
        some = materialized(pairs_of(groups), "pairs-between")
        if not some.isEmpty():
            groups = grouped(groups, confirmed(some, sets_of(some)))
    found = classes.join(groups.select("id", "component_id"), "id").select(*equal, "component_id")
    return (
        rows.select("doc_id", *equal)
        .join(materialized(found, "groups"), equal, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


@keeps_columns("doc_id", "text")
def first_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, with all columns it came with.

    The one with the smallest id stays, once; rows without doc_id stay.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    gone = duplicate_groups(docs, percent).where(~F.col("kept")).select(F.col("doc_id").alias("gone_id")).distinct()
    kept = docs.join(materialized(gone, "duplicates"), F.col("doc_id") == F.col("gone_id"), "left_anti")
    copies = materialized(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias("copied")), "repeated-ids")
    once = kept.join(copies, F.col("doc_id") == F.col("copied"), "left_semi").dropDuplicates(["doc_id"])
    return kept.join(copies, F.col("doc_id") == F.col("copied"), "left_anti").unionByName(once).select(*columns)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85."""
    return duplicate_groups(table(spark, tables, "documents"), percent=85)
