"""Blocked Bloom filters over 64-bit hashes, small enough for every task to hold.

A block is one 64-bit word, and a key sets four of its bits. A filter answers "surely not"
or "perhaps", so work that it lets pass needs an exact check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that a block serves while the filter has not reached its greatest size.
KEYS_PER_BLOCK = 3
#: Most blocks of a filter: 2 ** 20 blocks are 8 MB.
MAX_BLOCKS = 2**20


def bits(hashes: np.ndarray) -> np.ndarray:
    """Four bits of a block's 64, chosen by the hash."""
    found = np.zeros_like(hashes)
    for shift in (0, 6, 12, 18):
        found |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return found


def block(hashes: np.ndarray, blocks: np.ndarray | int) -> np.ndarray:
    """The block of a hash among ``blocks``."""
    return ((hashes >> np.uint64(32)) * np.asarray(blocks, np.uint64) >> np.uint64(32)).astype(np.int64)


def filled(placed: DataFrame, blocks: int) -> np.ndarray:
    """The filter of keys given as rows (block, bits), put together in Spark."""
    found = placed.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(max(1, blocks), np.uint64)
    words[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def perhaps(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among the keys."""
    wanted = bits(hashes)
    return words[block(hashes, len(words))] & wanted == wanted


def shared_filter(keys: DataFrame, column: str, max_blocks: int = MAX_BLOCKS):
    """A broadcast filter of the hashes in a long column."""
    blocks = max(1, min(max_blocks, keys.count() // KEYS_PER_BLOCK))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch[column].to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(block(own, blocks)), pa.array(bits(own).view(np.int64))], ["block", "bits"])

    found = filled(keys.select(column).mapInArrow(placed, "block long, bits long"), blocks)
    return keys.sparkSession.sparkContext.broadcast(found)
