"""Finding benchmark items that leaked into documents, with small edits.

Items and documents are compared as word sequences, in windows as long as the item. A random walk
(the CGK embedding) turns a window into a longer sequence such that few edits change few of its
places. Keys made of a few sampled places then agree for similar windows in at least one of many
tables. Half of the walks go backwards from a window's end, so that edits near one end leave the others
in step. Windows with a common key are verified by the exact edit distance between the whole item
and the text around it.

Only windows with enough word pairs that some item holds too are embedded: an edit changes at
most two pairs, so no leak is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.llm.filters import perhaps, shared_filter
from grainline.llm.hashing import hashed_texts, mixed, window_hashes
from grainline.llm.urls import bloom_blocks, with_possible
from grainline.llm.words import short_batches, table
from grainline.session import materialized

#: Window sizes in words. An item takes the largest that fits; one of more than the last size is
#: covered by several windows.
SIZES = (3, 4, 5, 6, 7, 8, 10, 12, 15, 18, 22, 27, 33, 41, 51, 64)
#: Random walks, tables for each, and places of a walk that make a table's key.
WALKS, TABLES, PLACES = 12, 8, 4
#: Hash values of word pairs told apart, whatever the number of items.
PAIRS = 2**21
#: Windows worked on together, which bounds a task's memory for texts of any length.
PORTION = 5_000
#: Share of an item's words that edits may change.
EDITS = 0.2
_random = np.random.Generator(np.random.PCG64(3))
STEPS = _random.integers(1, 2**63, (WALKS, 2 * SIZES[-1]), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Sampled places for each walk and table, as shares of the walk's length.
SAMPLED = _random.random((WALKS, TABLES, PLACES))


def plain_text(text: Column) -> Column:
    """Lower-case text without punctuation and symbols, so that neither hides a copy."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]+", "")


def embedded_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """One key per walk and table for the windows ``words[start:end]`` of at most ``size`` words."""
    steps, keys = 2 * size, np.zeros((len(starts), WALKS * TABLES), np.uint64)
    place, last = np.arange(size + 1), len(words) - 1
    # Each row ends with a zero, and a walk stays at a zero once it gets there.
    onward, back = starts[:, None] + place, ends[:, None] - 1 - place
    onward = np.where(onward < ends[:, None], words[np.minimum(onward, last)], np.uint64(0)).ravel()
    back = np.where(back >= starts[:, None], words[np.maximum(back, 0)], np.uint64(0)).ravel()
    for walk in range(WALKS):
        at, seen = np.arange(len(starts)) * (size + 1), np.zeros((steps, len(starts)), np.uint64)
        for j in range(steps):
            np.take(back if walk % 2 else onward, at, out=seen[j])
            at += ((seen[j] * STEPS[walk, j]) >> np.uint64(63)).view(np.int64)
        for t in range(TABLES):
            key = np.full(len(starts), 1000 * size + walk * TABLES + t, np.uint64)
            for share in SAMPLED[walk, t]:
                key = mixed(key + seen[int(share * steps)])
            keys[:, walk * TABLES + t] = key
    return keys


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the windows that cover each item, and the item's words and word pairs, once."""
    for batch in batches:
        for first, words, bounds in hashed_texts(batch["text"]):
            for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                n = int(end - begin)
                if n < SIZES[0]:
                    continue
                size = max(s for s in SIZES if s <= n)
                offsets = np.unique(np.r_[np.arange(0, n - size + 1, size), n - size])
                own = words[begin:end]
                for at in range(0, len(offsets), PORTION):
                    some = offsets[at : at + PORTION]
                    keys = embedded_keys(own, some, some + size, size)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "item_id": pa.array([batch["item_id"][first + i].as_py()] * len(some), pa.int64()),
                            "item_key": pa.array(np.repeat((window_hashes(own, n) + np.uint64(n)).view(np.int64), len(some))),
                            "n": pa.array(np.full(len(some), n, np.int32)),
                            "size": pa.array(np.full(len(some), size, np.int32)),
                            "offset": pa.array(some.astype(np.int32)),
                            "keys": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                            "words": pa.array([own.tobytes() if o == 0 else None for o in some], pa.binary()),
                            "pairs": pa.array([window_hashes(own, 2).view(np.int64) if o == 0 else None for o in some], pa.list_(pa.int64())),
                        }
                    )


def _sizes_of_pairs(index: DataFrame) -> np.ndarray:
    """For each of PAIRS hash values of a word pair, a bit per window size whose items hold such a pair.

    Four values share a row, so at most PAIRS / 4 rows reach the driver.
    """
    which = F.array_position(F.array(*[F.lit(s) for s in SIZES]), F.col("size")).cast("int") - 1
    place = F.pmod(F.col("pair"), F.lit(PAIRS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 4 * 16).cast("int") + which)
    pairs = index.select("size", F.explode("pairs").alias("pair"))
    rows = pairs.groupBy(F.floor(place / 4).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(PAIRS // 4, np.int64)
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint16)


def least_known(size: int, edits: float) -> int:
    """Word pairs of its item that a window keeps at least, when edits change the item."""
    longest = next((s - 1 for s in SIZES if s > size), size)
    return max(0, size - 1 - 2 * int(edits * longest))


def _candidates(sizes_of_pairs, keys_filter, sizes: list[int], edits: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in hashed_texts(batch["text"]):
                place, owner = np.arange(len(words)), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                held = sizes_of_pairs.value[(window_hashes(words, 2) & np.uint64(PAIRS - 1)).astype(np.int64)]
                for size in sizes:
                    pairs = np.r_[0, np.cumsum(held >> np.uint16(SIZES.index(size)) & np.uint16(1), dtype=np.int32), 0]
                    ends = np.minimum(place + size, bounds[1:][owner])
                    starts = np.flatnonzero(pairs[ends - 1] - pairs[place] >= least_known(size, edits))
                    for begin in range(0, len(starts), PORTION):
                        at = starts[begin : begin + PORTION]
                        keys = embedded_keys(words, at, ends[at], size)
                        hits = perhaps(keys_filter.value, keys)
                        some = hits.any(axis=1)
                        at, keys, hits = at[some], keys[some], hits[some]
                        text = owner[at]
                        cuts = np.r_[0, np.cumsum(hits.sum(axis=1))].astype(np.int32)
                        yield pa.RecordBatch.from_pydict(
                            {
                                "doc_id": batch["doc_id"].take(pa.array(first + text)),
                                "text_key": batch["text_key"].take(pa.array(first + text)),
                                "at": pa.array((at - bounds[text]).astype(np.int32)),
                                "keys": pa.ListArray.from_arrays(cuts, pa.array(keys[hits].view(np.int64))),
                            }
                        )

    return rows


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text from ``low`` to ``high``, for all places given with it."""
    for batch in batches:
        for first, words, bounds in hashed_texts(batch["text"]):
            for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                for place in batch["places"][first + i].as_py():
                    low, high = begin + max(0, place["low"]), min(end, begin + place["high"])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": batch["doc_id"].slice(first + i, 1),
                            "text_key": batch["text_key"].slice(first + i, 1),
                            "item_key": pa.array([place["item_key"]], pa.int64()),
                            "around": pa.array([words[low:high].tobytes()], pa.binary()),
                        }
                    )


def least_edits(item: np.ndarray, text: np.ndarray) -> int:
    """Edit distance between an item and the part of a text that is closest to it."""
    places = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        now = np.r_[i, np.minimum(costs[1:] + 1, costs[:-1] + (text != word))]
        costs = np.minimum.accumulate(now - places) + places
    return int(costs.min())


def _leak_edits(edits: float):
    @F.pandas_udf(T.IntegerType())
    def count(items: pd.Series, texts: pd.Series) -> pd.Series:
        def one(item: np.ndarray, text: np.ndarray) -> int:
            # Every word that the text lacks costs an edit, which settles most places.
            missing = int((~np.isin(item, text)).sum())
            return missing if missing > edits * len(item) else least_edits(item, text)

        pairs = zip(items, texts)
        return pd.Series([one(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in pairs], dtype="int32")

    return count


def leaked_items(docs: DataFrame, items: DataFrame, edits: float = EDITS) -> DataFrame:
    """Benchmark items found in documents: rows (doc_id, text_key, item_id, n_edits).

    ``text_key`` is ``hash(text)`` and tells rows with the same id apart. An item counts as
    leaked if changing at most the share ``edits`` of its words gives a part of the text.
    Unchanged items are always found, and edited ones in at least 95 of 100 cases at the default
    share. Missing and empty texts match nothing, nor do items of fewer than three words.
    """
    spark = docs.sparkSession
    short_batches(spark, 250)
    index = materialized(
        items.select(F.col("item_id").cast("long").alias("item_id"), plain_text(F.col("text")).alias("text")).mapInArrow(
            _item_windows, "item_id long, item_key long, n int, size int, offset int, keys array<long>, words binary, pairs array<long>"
        ),
        "item-windows",
    )
    whole = index.where("words is not null")
    keyed = materialized(index.select("item_key", "n", "offset", F.explode("keys").alias("key")).distinct(), "item-keys")
    sizes = sorted(r.size for r in index.select("size").distinct().collect())  # At most as many as SIZES.
    find = _candidates(spark.sparkContext.broadcast(_sizes_of_pairs(whole)), shared_filter(keyed, "key"), sizes, edits)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), "text")
    plain = texts.withColumn("text", plain_text(F.col("text")))
    found = materialized(plain.mapInArrow(find, "doc_id long, text_key int, at int, keys array<long>"), "candidates")
    # One comparison for all windows that place an item at about the same point of a text.
    place, slack = F.col("at") - F.col("offset"), F.ceil(F.col("n") * edits).cast("int") + 1
    places = (
        found.select("doc_id", "text_key", "at", F.explode("keys").alias("key"))
        .join(keyed, "key")
        .groupBy("doc_id", "text_key", "item_key", "n", F.floor(place / F.col("n")).alias("near"))
        .agg(F.min(place).alias("low"), F.max(place).alias("high"))
        .select("doc_id", "text_key", F.struct("item_key", (F.col("low") - slack).alias("low"), (F.col("high") + F.col("n") + slack).alias("high")).alias("place"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("place").alias("places"))
    )
    places = materialized(places.withColumn("in_text", F.xxhash64("doc_id", "text_key")), "places")
    # Few texts hold a place; a small filter keeps the others out of the join.
    held = with_possible(texts.withColumn("in_text", F.xxhash64("doc_id", "text_key")), F.col("in_text"), *bloom_blocks(places, "in_text"))
    held = held.where("possible").dropDuplicates(["in_text"]).join(places.select("in_text", "places"), "in_text")
    around = held.select("doc_id", "text_key", plain_text(F.col("text")).alias("text"), "places").mapInArrow(
        _cut_out, "doc_id long, text_key int, item_key long, around binary"
    )
    return (
        around.join(whole.select("item_key", "words").dropDuplicates(["item_key"]), "item_key")
        .withColumn("n_edits", _leak_edits(edits)("words", "around"))
        .where(F.col("n_edits") <= edits * F.octet_length("words") / 8)
        .join(whole.select("item_key", "item_id").distinct(), "item_key")
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.min("n_edits").alias("n_edits"))
    )


def _matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join documents, each held whole in ``doc``, with facts per (doc_id, text_key); rows without an
    id match each other."""
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.hash("doc.text") == F.col("text_key"))
    return held.join(materialized(found, "leaks"), same, how)


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with all columns they came with."""
    clean = _matched(docs, leaked_items(docs, items).select("doc_id", "text_key").distinct(), "left_anti")
    return clean.select(*[F.col(f"doc.`{c}`") for c in docs.columns])


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each document is free of benchmark items (kept), and the items it holds."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    found = leaked_items(docs, table(spark, tables, "benchmark"))
    lists = found.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return _matched(docs, lists, "left").select("doc.doc_id", F.col("item_ids").isNull().alias("kept"), "item_ids")
