"""Collocations: phrases whose words keep company far more often than chance would have it.

Phrases are counted by weighted acyclic automata. A task sorts the n-grams of its share of the
texts and adds them one after the other to a count transducer, each new one only from where it
leaves the one before. The transducers are cut by ranges of prefixes, and those of a range are
united, summing the weights. Every phrase is then composed with the united transducers to look up
its parts.

A phrase is only as frequent as its words and pairs, so rare words leave before pairs are counted,
and rare pairs before longer phrases are. Bloom filters of fixed greatest size carry
that knowledge to the tasks; what they let pass wrongly is dropped by its exact count.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.llm.filters import MAX_BLOCKS, block, perhaps, shared_filter
from grainline.llm.hashing import hashed_texts, mixed
from grainline.llm.words import short_batches, table
from grainline.session import materialized

LONGEST = 4
#: Characters that end a piece besides the full stop, which stands for all of them.
ENDS = ",;:!?\n\x0b\x0c\r"
#: N-grams that a task collects for one transducer.
SHARD = 300_000
#: N-grams that a range of prefixes receives, about. Words with more than a quarter of it are spread
#: over many ranges, but at most SPREAD words.
RANGE, SPREAD = 500_000, 1_000_000
#: Part look-ups answered together.
REQUESTS = 250_000
#: Shares of a language's phrases that are ranked on their own first.
SHARES = 64
TRANSDUCER = "range long, depths binary, labels binary, counts binary"


def pieces(text: Column) -> Column:
    """A text in lower case (A-Z) with every end of a piece written as a word of its own, ``.``."""
    lower = F.translate(text, string.ascii_uppercase + ENDS, string.ascii_lowercase + "." * len(ENDS))
    return F.replace(lower, F.lit("."), F.lit(" . "))


# A transducer is the list of its arcs in the order of a walk: depth, label and weight. A weight is the
# count of the phrase that ends with the arc; 0 if no phrase does. Labels are hashes of words.


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases (rows of labels, filled up with 0) in order, each once, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    return keys[new], np.add.reduceat(counts[order], new)


def transducers(keys: np.ndarray, counts: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
    """One transducer per range of sorted phrases, ``own`` being the range of each. Phrases are added
    one after the other; each adds the arcs behind what it shares with the last."""
    place, length = np.arange(keys.shape[1]), (keys != 0).sum(axis=1)
    new = np.r_[True, own[1:] != own[:-1]][: len(keys)]
    shared = np.zeros(len(keys), np.int64)
    shared[1:] = (keys[1:] != keys[:-1]).argmax(axis=1)
    shared[new] = 0
    arcs = (place >= shared[:, None]) & (place < length[:, None])
    weights = np.where(place == length[:, None] - 1, counts[:, None], 0)
    depths = np.broadcast_to(place.astype(np.int8), keys.shape)
    first = np.flatnonzero(new)
    ends = np.r_[0, np.cumsum(length - shared)][np.r_[first, len(keys)]]
    columns = [
        pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((ends * v.itemsize).astype(np.int32)), pa.py_buffer(v[arcs])])
        for v in (depths, keys, weights.astype(np.int64))
    ]
    return pa.RecordBatch.from_arrays([pa.array(own[first], pa.int64()), *columns], ["range", "depths", "labels", "counts"])


def _arcs(row: tuple[bytes, bytes, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Depths, labels and weights, and for every depth the last arc of that depth so far."""
    depths, labels, weights = (np.frombuffer(b, t) for b, t in zip(row, (np.int8, np.uint64, np.int64)))
    at = np.arange(len(depths))
    return depths, labels, weights, [np.maximum.accumulate(np.where(depths == d, at, -1)) for d in range(LONGEST)]


def phrases_of(row: tuple[bytes, bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of a transducer in order, and their counts."""
    depths, labels, weights, last = _arcs(row)
    ends = np.flatnonzero(weights)
    keys = [np.where(depths[ends] >= d, labels[last[d][ends]], np.uint64(0)) for d in range(LONGEST)]
    return np.stack(keys, axis=1), weights[ends]


def looked_up(row: tuple[bytes, bytes, bytes], keys: np.ndarray) -> np.ndarray:
    """Walk all phrases through a transducer at once; their weights, 0 where a walk ends early."""
    depths, labels, weights, last = _arcs(row)
    names, names_of = np.unique(labels, return_inverse=True)
    state, alive = np.full(len(keys), -1), np.ones(len(keys), bool)
    for d in range(LONGEST):
        arcs, going = np.flatnonzero(depths == d), alive & (keys[:, d] != 0)
        if not len(arcs) or not going.any():
            alive &= ~going
            continue
        # Arcs of one depth are in the order of the state they leave and of their label.
        sources = last[d - 1][arcs] if d else np.full(len(arcs), -1)
        known = (sources + 1) * len(names) + names_of[arcs]
        name = np.minimum(np.searchsorted(names, keys[going, d]), len(names) - 1)
        wanted = (state[going] + 1) * len(names) + name
        found = np.minimum(np.searchsorted(known, wanted), len(arcs) - 1)
        state[going] = arcs[found]
        alive[going] = (known[found] == wanted) & (names[name] == keys[going, d])
    return np.where(alive & (state >= 0), weights[state], 0)


class Ranges:
    """Which range of prefixes holds a phrase: by its first word, or, after a very frequent word,
    by all its words, since too many phrases begin there."""

    def __init__(self, n: int, frequent: np.ndarray):
        self.n, self.frequent = n, np.sort(frequent)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        spread = np.isin(keys[:, 0], self.frequent)
        whole = mixed(keys @ np.array([1, 3, 5, 7], np.uint64)[: keys.shape[1]])
        return block(np.where(spread, whole, keys[:, 0]), self.n)


def _cut(keys: np.ndarray, counts: np.ndarray, ranges: Ranges) -> pa.RecordBatch:
    """One transducer per range of the given phrases."""
    keys, counts = summed(keys, counts)
    own = ranges(keys)
    order = np.argsort(own, kind="stable")
    return transducers(keys[order], counts[order], own[order])


def _labels(words: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """A word's label: it differs between languages and is never 0."""
    return np.maximum(mixed(words + lang.view(np.uint64)), np.uint64(1))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(3) + second)


def _counted(lengths: range, ranges: Ranges, words, pairs=None):
    """Transducers of all n-grams of these lengths whose words, and pairs if given, may be frequent."""
    full_stop = next(hashed_texts(pa.array(["."])))[1][0]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            lang = batch["lang_key"].to_numpy()
            for first, found, bounds in hashed_texts(batch["text"]):
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                labels = _labels(found, lang[first + owner])
                good = (found != full_stop) & perhaps(words.value, labels)
                linked = good[1:] & good[:-1] & (owner[1:] == owner[:-1])
                if pairs is not None:
                    linked &= perhaps(pairs.value, _pair(labels[:-1], labels[1:]))
                for n in lengths:
                    whole = linked[: max(0, len(labels) - n + 1)].copy()
                    for i in range(1, n - 1):
                        whole &= linked[i : i + len(whole)]
                    starts = np.flatnonzero(whole)
                    keys = np.zeros((len(starts), lengths[-1]), np.uint64)
                    for i in range(n):
                        keys[:, i] = labels[starts + i]
                    held.append(keys)
                    size += len(keys)
                if size >= SHARD:
                    yield _cut(np.concatenate(held), np.ones(size, np.int64), ranges)
                    held, size = [], 0
        if size:
            yield _cut(np.concatenate(held), np.ones(size, np.int64), ranges)

    return rows


def joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of all parts with the sums of their counts."""
    return summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def _united(least: int):
    """The union of all transducers of a range, without phrases that occur less often than ``least``."""

    def whole(now: int, parts: list) -> pa.RecordBatch:
        keys, counts = joined(parts)
        often = counts >= least
        return transducers(keys[often], counts[often], np.full(often.sum(), now))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, size = None, [], 0
        for batch in batches:
            names = batch["range"].to_numpy()
            cuts = np.r_[0, np.flatnonzero(names[1:] != names[:-1]) + 1, len(names)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if begin == end:
                    continue
                if parts and names[begin] != now:
                    yield whole(now, parts)
                    parts, size = [], 0
                now = int(names[begin])
                # The arcs of several transducers, one after the other, are walked like those of one.
                held = batch.slice(begin, end - begin)
                parts.append(phrases_of(tuple(b"".join(held[c].to_pylist()) for c in ("depths", "labels", "counts"))))
                size += len(parts[-1][0])
                if size > 2 * len(parts[0][0]) + SHARD:
                    parts = [joined(parts)]
                    size = len(parts[0][0])
        if parts:
            yield whole(now, parts)

    return rows


def united(shards: DataFrame, least: int, name: str) -> DataFrame:
    """One transducer per range, with the summed weights of all."""
    sent = shards.repartition("range").sortWithinPartitions("range")
    return materialized(sent.mapInArrow(_united(least), TRANSDUCER), name)


def _filter_of(keys: DataFrame, hashes, max_blocks: int):
    """A broadcast Bloom filter of the hashes that ``hashes`` reads from each batch of keys."""
    rows = keys.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array(hashes(b).view(np.int64))], ["hash"]) for b in batches), "hash long")
    return shared_filter(rows, "hash", max_blocks)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their label."""
    for batch in batches:
        lang = batch["lang_key"].to_numpy()
        labels = [_labels(words, lang[first : first + len(words)]) for first, words, _ in hashed_texts(batch["word"])]
        yield batch.append_column("label", pa.array(np.concatenate([*labels, np.zeros(0, np.uint64)]).view(np.int64)))


def _pairs_in(batch: pa.RecordBatch) -> np.ndarray:
    found = [phrases_of(row)[0] for row in zip(*(batch[c].to_pylist() for c in ("depths", "labels", "counts")))]
    keys = np.concatenate([*found, np.zeros((0, LONGEST), np.uint64)])
    return _pair(keys[:, 0], keys[:, 1])


def _lists(keys: np.ndarray) -> pa.ListArray:
    ends = np.r_[0, np.cumsum((keys != 0).sum(axis=1))].astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(keys[keys != 0].view(np.int64)))


def _parts(ranges: Ranges):
    """For every phrase of several words and every cut: both parts, and the range to look them up in."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("depths", "labels", "counts"))):
                keys, counts = phrases_of(row)
                for cut in range(1, LONGEST):
                    held = np.flatnonzero(keys[:, cut] != 0)
                    for side in (0, 1):
                        part = np.zeros((len(held), LONGEST), np.uint64)
                        own = keys[held, cut:] if side else keys[held, :cut]
                        part[:, : own.shape[1]] = own
                        yield pa.RecordBatch.from_pydict(
                            {
                                "range": pa.array(ranges(part)), "part": _lists(part), "phrase": _lists(keys[held]),
                                "a": pa.array(counts[held]), "side": pa.array(np.full(len(held), 2 * cut + side, np.int32)),
                            }
                        )

    return rows


def _compose(requests: pa.Table, counted: pa.Table) -> pa.Table:
    """Counts of the requested parts."""
    parts = requests["part"].combine_chunks()
    size = parts.value_lengths().to_numpy()
    keys = np.zeros((len(parts), LONGEST), np.uint64)
    keys[np.arange(LONGEST) < size[:, None]] = parts.flatten().to_numpy().view(np.uint64)
    counts = np.zeros(len(parts), np.int64)
    for row in zip(*(counted[c].to_pylist() for c in ("depths", "labels", "counts"))):
        counts += looked_up(row, keys)
    return requests.select(["phrase", "a", "side"]).append_column("n", pa.array(counts))


def part_counts(counted: DataFrame, ranges: Ranges) -> DataFrame:
    """All phrases of two words and more with the counts of their parts at every cut:
    rows (phrase, a, cuts), cuts being an array of struct(cut, l, r)."""
    requests = materialized(counted.mapInArrow(_parts(ranges), "range long, part array<long>, phrase array<long>, a long, side int"), "phrase-parts")
    # A part that very many phrases share would fill one task: such ranges are looked up in several.
    shares = materialized(requests.groupBy("range").agg(F.ceil(F.count("*") / REQUESTS).alias("shares")), "part-shares")
    asked = requests.join(shares, "range").withColumn("share", F.pmod(F.xxhash64("phrase"), "shares"))
    copies = shares.select("range", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    held = counted.join(copies, "range")
    by = ["range", "share"]
    counts = asked.groupBy(*by).cogroup(held.groupBy(*by)).applyInArrow(_compose, "phrase array<long>, a long, side int, n long")
    n = [F.max(F.when(F.col("side") == i, F.col("n"))).alias(f"n{i}") for i in range(2, 2 * LONGEST)]
    cuts = F.array(*[F.struct(F.lit(k).alias("cut"), F.col(f"n{2 * k}").alias("l"), F.col(f"n{2 * k + 1}").alias("r")) for k in range(1, LONGEST)])
    return counts.groupBy("phrase", "a").agg(*n).select("phrase", "a", F.filter(cuts, lambda c: c["l"].isNotNull()).alias("cuts"))


def _not_within(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases without those that a longer one holds nearly as often as they occur."""
    inner = [(at, n) for n in range(2, LONGEST) for at in range(LONGEST - n + 1)]
    parts = F.array(*[F.when(F.size("phrase") >= F.lit(max(at + n, n + 1)), F.slice("phrase", at + 1, n)) for at, n in inner])
    longer = phrases.select(F.explode(parts).alias("phrase"), "a").where("phrase is not null").groupBy("phrase").agg(F.max("a").alias("longer"))
    return phrases.join(longer, "phrase", "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))).drop("longer")


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 30, percent: int = 80, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words per language whose words belong together most.

    Texts are cut into pieces at punctuation and line ends, and phrases stay within a piece. A
    phrase needs ``min_count`` occurrences a. Cut into two parts with l and r occurrences, it
    scores floor(2,000,000 a / (l + r)); the lowest-scoring cut counts. Phrases inside a longer one
    that has at least ``percent`` % of their occurrences are left out. Returns lang, rank, phrase, a,
    l, r, n (words of the language) and score; equal scores rank by a, then by phrase.

    A missing language is ``und``, a missing text empty; repeated documents count each time, other
    columns are ignored, and an empty table gives an empty one.
    """
    spark = docs.sparkSession
    short_batches(spark)
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.where("text is not null").select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), pieces(F.col("text")).alias("text"))
    words = texts.select("lang", "lang_key", F.explode(F.split("text", "[ \t.]+")).alias("word")).where("word <> ''")
    words = materialized(words.groupBy("lang", "lang_key", "word").agg(F.count("*").alias("n")), "phrase-words")
    frequent = materialized(
        words.where(F.col("n") >= min_count).mapInArrow(_labelled, "lang string, lang_key long, word string, n long, label long"), "frequent-words"
    )
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n
    busy = frequent.where(F.col("n") > max(RANGE // 4, total // SPREAD))
    spread = busy.select("label").toArrow()["label"].to_numpy().view(np.uint64)
    ranges = Ranges(total // RANGE + 1, spread)

    def counted(lengths: range, *known) -> DataFrame:
        return texts.select("lang_key", "text").mapInArrow(_counted(lengths, ranges, *known), TRANSDUCER)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _cut(batch["label"].to_numpy().view(np.uint64)[:, None], batch["n"].to_numpy(), ranges)

    known = _filter_of(frequent.select("label"), lambda b: b["label"].to_numpy().view(np.uint64), max_blocks)
    pairs = united(counted(range(2, 3), known), min_count, "pair-counts")
    longer = united(counted(range(3, LONGEST + 1), known, _filter_of(pairs, _pairs_in, max_blocks)), min_count, "longer-counts")
    every = united(frequent.mapInArrow(single, TRANSDUCER).unionByName(pairs).unionByName(longer), min_count, "phrase-counts")

    def score(cut: Column) -> Column:
        # The product may exceed 64 bits.
        wide = F.col("a").cast("decimal(38,0)") * F.lit(2_000_000).cast("decimal(7,0)")
        return F.floor(wide / (cut["l"].cast("decimal(20,0)") + cut["r"].cast("decimal(20,0)"))).cast("long")

    lowest = F.array_min(F.transform("cuts", lambda c: F.struct(score(c).alias("score"), c["cut"].alias("cut"), c["l"].alias("l"), c["r"].alias("r"))))
    scored = materialized(_not_within(part_counts(every, ranges), percent).select("phrase", "a", lowest.alias("low")), "phrases")
    spelled = (
        scored.select("phrase", "a", "low", F.posexplode("phrase").alias("place", "label"))
        .join(frequent.select("label", "lang", "word"), "label")
        .groupBy("phrase", "a", "low", "lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("text"))
    )
    # The best of every share first, so that no task ranks all phrases of a language.
    share = F.pmod(F.xxhash64("text"), F.lit(SHARES))
    for group in (["lang", share], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("low.score"), F.desc("a"), "text")
        spelled = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return spelled.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "low.l", "low.r", "n", "low.score"
    )


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of each language over all documents."""
    return collocations(table(spark, tables, "documents").select("lang", "text"))
