"""Removing passages that repeat across documents.

A passage is repeated when one of its 50-word windows also starts in a document with a
smaller id. Comparing every window of a large corpus would shuffle far more than the
corpus itself, so it is done in two steps without loss. Of each window, the smallest
hash among its 12-word runs is an anchor; equal windows have equal anchors, and
neighbouring windows mostly share one. Only windows around anchors that occur in
several documents are then hashed whole and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.llm.hashing import hashed_texts, window_hashes, within_texts
from grainline.llm.words import keeps_columns, short_batches, table
from grainline.session import materialized

WINDOW, ANCHOR = 50, 12


def _running(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def anchor_starts(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows that lie in one text."""
    runs = window - ANCHOR + 1
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = window_hashes(words, ANCHOR)
    smallest = np.zeros(len(hashes) + runs - 1, np.uint64)
    starts, _ = within_texts(bounds, window)
    smallest[starts + runs - 1] = _running(hashes, runs, np.minimum)[starts]
    # A run is an anchor if it is the smallest of any window around it.
    found = np.flatnonzero(_running(smallest, runs, np.maximum) == hashes)
    return found, hashes[found]


def _anchors(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in hashed_texts(batch["text"]):
                at, hashes = anchor_starts(words, bounds, window)
                owner = np.searchsorted(bounds, at, side="right") - 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": pa.array(hashes.view(np.int64)),
                        "doc_id": batch["doc_id"].take(pa.array(first + owner)),
                        "text_key": batch["text_key"].take(pa.array(first + owner)),
                        "at": pa.array((at - bounds[owner]).astype(np.int32)),
                    }
                )

    return rows


def _windows(window: int):
    """Whole-window hashes around shared anchors. Of equal windows met together, only those of the
    smallest id need comparing; the others are repeated whatever other rows hold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch["anchors"]
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, words, bounds in hashed_texts(batch["text"]):
                starts, owner = within_texts(bounds, window)
                if not len(starts):
                    continue
                own = anchors.slice(first, len(bounds) - 1)
                at = own.flatten().to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], own.value_lengths())
                near = np.zeros(len(words) + 1, np.int64)
                np.add.at(near, np.maximum(at - (window - ANCHOR), 0), 1)
                np.add.at(near, at + 1, -1)
                chosen = np.cumsum(near)[starts] > 0
                starts, owner = starts[chosen], owner[chosen]
                hashes, doc = window_hashes(words, window)[starts], ids[first + owner]
                order = np.lexsort((doc, hashes))
                new = np.ones(len(order), bool)
                new[1:] = hashes[order][1:] != hashes[order][:-1]
                known = np.zeros(len(order), bool)
                known[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
                at = starts - bounds[owner]
                for rows_sent, hashed in ((np.flatnonzero(~known), True), (np.flatnonzero(known), False)):
                    text = first + owner[rows_sent]
                    begin, last = at[rows_sent], at[rows_sent]
                    if not hashed and len(text):
                        # Neighbouring windows of one text become one row.
                        cut = np.flatnonzero((np.diff(text) != 0) | (np.diff(begin) != 1)) + 1
                        first_of, last_of = np.r_[0, cut], np.r_[cut - 1, len(text) - 1]
                        text, begin, last = text[first_of], begin[first_of], last[last_of]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "hash": pa.array(hashes.view(np.int64)[rows_sent]) if hashed else pa.nulls(len(text), pa.int64()),
                            "doc_id": batch["doc_id"].take(pa.array(text)),
                            "text_key": batch["text_key"].take(pa.array(text)),
                            "first": pa.array(begin.astype(np.int32)),
                            "last": pa.array(last.astype(np.int32)),
                        }
                    )

    return rows


def _without(window: int):
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeated in batches:
            rows = []
            for text, found in zip(texts, repeated):
                words = (text or "").encode("utf-8", "replace").split()
                total = len(words)
                if found is not None and len(found) and total >= window:
                    gone = np.zeros(total + 1, np.int64)
                    np.add.at(gone, [f["first"] for f in found], 1)
                    # A last window of -1: the whole text is a copy.
                    ends = [total if f["last"] < 0 else f["last"] + window for f in found]
                    np.add.at(gone, ends, -1)
                    words = [w for w, n in zip(words, np.cumsum(gone)) if not n]
                rows.append((b" ".join(words).decode(), total, total - len(words)))
            yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return F.pandas_udf(cut, T.StructType.fromDDL("text string, n_words long, n_removed long"))


def _spread(rows: DataFrame, by: list[str]) -> DataFrame:
    """Values that occur in several documents, with the smallest id. Written before it is
    joined, so that Spark can split a value that very many documents share."""
    ids = rows.groupBy(*by).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    return ids.where("least < most").drop("most")


@keeps_columns("doc_id", "text")
def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents whose text has lost its repeated passages, with n_words and n_removed.

    The text becomes its remaining words, one space apart. Windows are compared in the
    texts as they came. Missing and short texts lose nothing; rows with the same doc_id
    never count as copies of each other; rows without one are left whole; input
    columns named like an added one are replaced.
    """
    short_batches(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    rows = docs.select(*columns, "text")
    own = rows.where("doc_id is not null").withColumn("text_key", F.hash("text"))
    key = ["doc_id", "text_key"]
    anchors = materialized(
        own.select(*key, "text").mapInArrow(_anchors(window), "anchor long, doc_id long, text_key int, at int"), "anchors"
    )
    # Of identical texts only the one with the smallest id needs comparing.
    same = ["text_key", "text_hash", "size"]
    texts = materialized(
        own.select(*key, F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("size")).distinct(), "texts"
    )
    firsts = materialized(_spread(texts, same), "first-texts")
    copies = materialized(texts.join(firsts, same).where("doc_id > least").select(*key), "copies")

    shared = (
        anchors.join(materialized(_spread(anchors, ["anchor"]), "shared-anchors"), "anchor")
        .groupBy(*key)
        .agg(F.collect_list("at").alias("anchors"))
        .join(copies, key, "left_anti")
    )
    windows = materialized(
        own.select(*key, "text")
        .join(shared, key)
        .mapInArrow(_windows(window), "hash long, doc_id long, text_key int, first int, last int"),
        "windows",
    )
    open_windows = windows.where("hash is not null")
    least = materialized(_spread(open_windows, ["hash"]), "shared-windows")
    repeated = open_windows.join(least, "hash").where("doc_id > least").select(*key, "first", "last")
    whole = copies.select(*key, F.lit(0).alias("first"), F.lit(-1).alias("last"))
    removed = (
        repeated.unionByName(windows.where("hash is null").select(*key, "first", "last"))
        .unionByName(whole)
        .groupBy(*key)
        .agg(F.collect_list(F.struct("first", "last")).alias("repeated"))
    )
    none = F.lit(None).cast("array<struct<first:int,last:int>>")
    found = own.join(removed, key, "left").drop("text_key").unionByName(
        rows.where("doc_id is null").withColumn("repeated", none)
    )
    return found.withColumn("left", _without(window)("text", "repeated")).select(*columns, "left.*")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier document, and a digest of the rest."""
    docs = without_repeated_passages(table(spark, tables, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
