"""Spelling variants: words one edit apart, and the common form that each rare one belongs to.

Every word's neighbourhood (one letter deleted or replaced; insertions are the same pairs
seen from the other word) is probed against blocked Bloom filters of the vocabulary, one per
word length, that every task holds. Only the positives are shuffled, to an exact join with the
vocabulary that removes the false ones. The filters have a fixed greatest size: a larger
vocabulary sends more positives to the join and changes no result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.filters import KEYS_PER_BLOCK, MAX_BLOCKS, bits, block, filled
from grainline.llm.hashing import mixed, powers
from grainline.llm.words import table
from grainline.session import materialized

#: Letters of a word: ASCII and the Latin-1 block from U+00C0 on.
LETTERS = "a-zA-ZÀ-ÿ"
BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64
INVERSE = np.uint64(pow(BASE, -1, 2**64))
#: Edits probed together.
PROBES = 1_000_000


def long_words(text: Column, min_chars: int = 6) -> Column:
    """All runs of at least ``min_chars`` letters, in order, with A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"([{LETTERS}]{{{min_chars},}})"), F.lit(1))


def vocabulary(words: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """Distinct words of at least ``min_chars`` letters with their number n of occurrences,
    if that is at least ``min_count``. Missing words do not count."""
    long_enough = words.where(F.char_length("word") >= min_chars)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word's begin."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return codes, np.r_[0, np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False))]


def _values(codes: np.ndarray) -> np.ndarray:
    return mixed(codes.astype(np.uint64) + np.uint64(1))


def _prefix_hashes(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each letter's place in its word, the hash of what stands before that letter, and the hash of each word."""
    place = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
    sums = np.r_[np.uint64(0), np.cumsum(_values(codes) * powers(BASE, int(place.max(initial=0)) + 1)[place])]
    return place, sums[:-1] - np.repeat(sums[bounds[:-1]], np.diff(bounds)), sums[bounds[1:]] - sums[bounds[:-1]]


def _shards(words: DataFrame, max_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each word length."""
    found = {r.size: r.n for r in words.groupBy(F.char_length("word").alias("size")).agg(F.count("*").alias("n")).collect()}
    counts = np.array([found.get(size, 0) for size in range(max(found, default=0) + 2)], np.float64)
    per_word = min(1 / KEYS_PER_BLOCK, max_blocks / max(1.0, counts.sum()))
    blocks = np.ceil(counts * per_word).astype(np.int64)
    return np.r_[0, np.cumsum(blocks)][:-1], blocks


def _bloom(words: DataFrame, first: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The bits of all filters, one after the other."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, bounds = _letters(batch["word"])
            hashes = mixed(_prefix_hashes(codes, bounds)[2])
            size = np.diff(bounds)
            yield pa.RecordBatch.from_pydict(
                {"block": pa.array(first[size] + block(hashes, blocks[size])), "bits": pa.array(bits(hashes).view(np.int64))}
            )

    return filled(words.select("word").mapInArrow(placed, "block long, bits long"), int(blocks.sum()))


def _possible_edits(first: np.ndarray, blocks: np.ndarray, alphabet: np.ndarray, bloom):
    """Words (``near``) that one deletion, or one replacement by a later letter, makes of each word and
    that are probably in the vocabulary."""

    def known(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
        hashes, wanted = mixed(hashes), blocks[size] > 0
        own = bits(hashes)
        at = np.where(wanted, first[size] + block(hashes, blocks[size]), 0)
        return wanted & (bloom.value[at] & own == own)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, PROBES // max(1, len(alphabet) * int(pc.max(pc.utf8_length(batch["word"])).as_py() or 1)))
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                codes, bounds = _letters(part["word"])
                place, before, whole = _prefix_hashes(codes, bounds)
                owner = np.repeat(np.arange(len(part)), np.diff(bounds))
                size, own = np.diff(bounds)[owner], _values(codes) * powers(BASE, len(codes) + 1)[place]
                # Deleting either of two equal letters side by side gives the same word.
                new = np.ones(len(codes), bool)
                new[1:] = (codes[1:] != codes[:-1]) | (place[1:] == 0)
                shorter = before + (whole[owner] - before - own) * INVERSE
                gone = np.flatnonzero(new & known(shorter, size - 1))
                letter, other = np.nonzero(alphabet[None, :] > codes[:, None])
                moved = whole[owner[letter]] - own[letter] + _values(alphabet)[other] * powers(BASE, len(codes) + 1)[place[letter]]
                hit = known(moved, size[letter])
                letter, other = letter[hit], other[hit]
                words = part["word"].to_pylist()
                near = [words[w][:i] + words[w][i + 1 :] for w, i in zip(owner[gone], place[gone])]
                near += [words[w][:i] + c + words[w][i + 1 :] for w, i, c in zip(owner[letter], place[letter], map(chr, alphabet[other]))]
                at = pa.array(np.r_[owner[gone], owner[letter]])
                yield pa.RecordBatch.from_pydict(
                    {"word": part["word"].take(at), "n": part["n"].take(at), "near": pa.array(near, pa.string())}
                )

    return rows


def near_words(words: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """All ordered pairs of vocabulary words that one inserted, deleted or replaced letter
    separates: rows (word, n, near, near_n). ``words`` has distinct words with their n."""
    first, blocks = _shards(words, max_blocks)
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters if r.letter), np.uint32)
    bloom = words.sparkSession.sparkContext.broadcast(_bloom(words, first, blocks))
    edits = words.select("word", "n").mapInArrow(
        _possible_edits(first, blocks, alphabet, bloom), "word string, n long, near string"
    )
    pairs = edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word (word, form) leads to. Every round doubles the steps taken."""
    now = materialized(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialized(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        now = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return now


def spelling_variants(words: DataFrame, ratio: int = 5, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Group a vocabulary (word, n) by spelling.

    A word's form is its most frequent near word, the first in code-point order among equals, if
    that is at least ``ratio`` times as frequent; its root is where following the forms ends, or
    the word itself. Returns word, form, root, n, n_near (number of near words) and form_n.
    Words must be distinct, as :func:`vocabulary` gives them; other columns are left out, and an
    empty vocabulary gives an empty table.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could go in circles")
    words = materialized(words.select("word", "n"), "vocabulary")
    near = (
        near_words(words, max_blocks)
        .groupBy("word", "n")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    )
    often = -F.col("best.less") >= ratio * F.col("n")
    near = materialized(
        near.select("word", "n_near", F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")),
        "near-words",
    )
    return (
        words.join(near, "word", "left")
        .join(_roots(near.where("form is not null")), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def document_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    words = table(spark, tables, "documents").select(F.explode(long_words(F.col("text"))).alias("word"))
    return spelling_variants(vocabulary(words))
