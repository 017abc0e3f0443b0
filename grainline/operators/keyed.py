"""Per-key scans over ordered values: running sum, minimum, arg-minimum, a
running integer mean, and means of consecutive groups.

Scale design. A per-key window (``partitionBy(key).orderBy(seq)``) puts all
rows of one key into one task, and one key may hold a large share of all
rows. Every operator here instead cuts each key's rows into *blocks* of the
order column (``seq`` ranges of ``block_size``):

1. each (key, block) is summarised in parallel (a partial aggregate);
2. the block summaries of one key are combined in block order; there are only
   ``span / block_size`` of them per key, a small table;
3. each (key, block) finishes its rows from the carried-in state.

No task ever holds more than one block of one key, and the results are exact.
The associative scans (sum, min, arg-min, row numbers) stay in JVM window
functions; the non-associative running mean uses pandas per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 22


def order_block(order: str, block_size: int) -> Column:
    """Block number of an order value: floor(order / block_size), also below zero,
    in exact integer arithmetic."""
    b = int(block_size)
    return F.expr(f"(`{order}` - pmod(`{order}`, {b})) div {b}")


def _blocked(df: DataFrame, order: str, block_size: int) -> DataFrame:
    return df.withColumn("__block", order_block(order, block_size))


def _carry(df: DataFrame, key: str | list[str], block_col: str, agg: Column, name: str) -> DataFrame:
    """Per (key, block): ``agg`` over all earlier blocks of the key (NULL for the first)."""
    w = Window.partitionBy(key).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, agg.over(w))


def numbered(
    df: DataFrame, keys: list[str], order: str, name: str, block_size: int = DEFAULT_BLOCK
) -> DataFrame:
    """Number each key's rows 1, 2, 3 and so on by ``order``, which no two rows of a key share.
    Keys must not be NULL."""
    rows = _blocked(df, order, block_size)
    blocks = rows.groupBy(*keys, "__block").agg(F.count("*").alias("__rows"))
    offsets = _carry(blocks, keys, "__block", F.sum("__rows"), "__before").drop("__rows")
    local = Window.partitionBy(*keys, "__block").orderBy(order)
    position = F.coalesce("__before", F.lit(0)) + F.row_number().over(local)
    return rows.join(offsets, [*keys, "__block"]).select(*df.columns, position.alias(name))


def running_sum(
    df: DataFrame,
    key: str = "key",
    order: str = "seq",
    value: str = "value",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Per key, the sum of values of all rows with order at most this row's."""
    rows = _blocked(df.select(key, order, value), order, block_size)
    blocks = rows.groupBy(key, "__block").agg(F.sum(value).alias("__block_sum"))
    offsets = _carry(blocks, key, "__block", F.sum("__block_sum"), "__before").select(
        key, "__block", F.coalesce("__before", F.lit(0)).alias("__before")
    )
    local = Window.partitionBy(key, "__block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.join(offsets, [key, "__block"]).select(
        key, order, (F.col("__before") + F.sum(value).over(local)).alias("running_sum")
    )


def running_min(
    df: DataFrame,
    key: str = "key",
    order: str = "seq",
    value: str = "value",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Per key, the smallest value among rows with order at most this row's."""
    rows = _blocked(df.select(key, order, value), order, block_size)
    blocks = rows.groupBy(key, "__block").agg(F.min(value).alias("__block_min"))
    carried = _carry(blocks, key, "__block", F.min("__block_min"), "__before").select(
        key, "__block", "__before"
    )
    local = Window.partitionBy(key, "__block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.join(carried, [key, "__block"]).select(
        key, order, F.least(F.min(value).over(local), F.col("__before")).alias("running_min")
    )


def running_min_by(
    df: DataFrame,
    key: str = "key",
    order: str = "seq",
    value: str = "value",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Per key, the record holding the smallest value so far (earliest on ties),
    as ``min_seq`` and ``min_value``."""
    rows = _blocked(df.select(key, order, value), order, block_size)
    best = F.struct(F.col(value).alias("v"), F.col(order).alias("o"))
    blocks = rows.groupBy(key, "__block").agg(F.min(best).alias("__block_best"))
    carried = _carry(blocks, key, "__block", F.min("__block_best"), "__before").select(
        key, "__block", "__before"
    )
    local = Window.partitionBy(key, "__block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    winner = F.least(F.min(best).over(local), F.col("__before"))
    return (
        rows.join(carried, [key, "__block"])
        .select(key, order, winner.alias("__win"))
        .select(
            key,
            order,
            F.col("__win.o").alias("min_seq"),
            F.col("__win.v").alias("min_value"),
        )
    )


def count_window_average(
    df: DataFrame,
    key: str = "key",
    order: str = "seq",
    value: str = "value",
    n: int = 2,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Per key, the mean of each consecutive group of ``n`` values (in order),
    truncated toward zero; a trailing incomplete group emits nothing.

    Row positions within a key come from block-local row numbers plus the row
    counts of earlier blocks; groups are then formed by position and
    aggregated on (key, group), which spreads a hot key over many tasks.
    """
    rows = _blocked(df.select(key, order, value), order, block_size)
    blocks = rows.groupBy(key, "__block").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = _carry(blocks, key, "__block", F.sum("__rows"), "__before").select(
        key, "__block", F.coalesce("__before", F.lit(0)).alias("__before")
    )
    local = Window.partitionBy(key, "__block").orderBy(order)
    position = F.col("__before") + F.row_number().over(local) - 1
    grouped = (
        rows.join(offsets, [key, "__block"])
        .select(key, order, value, position.alias("__pos"))
        .withColumn("__group", F.expr(f"__pos div {int(n)}"))
        .groupBy(key, "__group")
        .agg(
            F.count(F.lit(1)).alias("__size"),
            F.sum(F.col(value).cast("decimal(38,0)")).alias("__total"),
            F.max(order).alias(order),
        )
    )
    return grouped.where(F.col("__size") == n).select(
        key,
        order,
        F.expr(f"CAST(__total DIV {int(n)} AS BIGINT)").alias("average"),
    )


# ---------------------------------------------------------------------------
# Running integer mean: state' = trunc((state + v) / 2), first value passes.


def _halve(s: int, v: int) -> int:
    """trunc((s + v) / 2) toward zero, exact for Python integers."""
    t = s + v
    return t // 2 if t >= 0 else -((-t) // 2)


INT64_MIN, INT64_MAX = -(1 << 63), (1 << 63) - 1
MAX_CANDIDATES = 3


def _transfer_summary(values: list[int]) -> tuple[list[int], int, list[int]]:
    """Exact transfer summary of one (key, block) for an unknown incoming state.

    The map s -> trunc((s + v) / 2) is monotone and roughly halves the spread
    of possible states, so starting from every possible 64-bit state the
    reachable set is an integer interval that shrinks to at most
    ``MAX_CANDIDATES`` states within about 64 values. Returns those first
    values (the prefix), the smallest candidate state after them, and the
    final state reached from each candidate. A block too short to shrink that
    far keeps all its values as prefix and has no finals.
    """
    lo, hi = INT64_MIN, INT64_MAX
    p = 0
    while p < len(values) and hi - lo + 1 > MAX_CANDIDATES:
        lo, hi = _halve(lo, values[p]), _halve(hi, values[p])
        p += 1
    if hi - lo + 1 > MAX_CANDIDATES:
        return values, lo, []
    states = list(range(lo, hi + 1))
    rest = values[p:]
    i = 0
    while i < len(rest) and len(set(states)) > 1:
        states = [_halve(s, rest[i]) for s in states]
        i += 1
    if i < len(rest):
        merged = states[0]
        for v in rest[i:]:
            merged = _halve(merged, v)
        states = [merged] * len(states)
    return values[:p], lo, states


def _segments(keys: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """[start, end) index ranges of equal (key, block) runs in sorted arrays."""
    if len(keys) == 0:
        return []
    change = np.flatnonzero((keys[1:] != keys[:-1]) | (blocks[1:] != blocks[:-1])) + 1
    edges = [0, *change.tolist(), len(keys)]
    return list(zip(edges[:-1], edges[1:], strict=True))


def _summaries(batches: Iterator[pd.DataFrame], key: str, value: str) -> Iterator[pd.DataFrame]:
    """Per (key, block) transfer summaries over a partition sorted by (key, block, order).

    A (key, block) run may continue into the next Arrow batch, so the open
    run's values are carried over until its end is seen.
    """
    current: tuple[int, int] | None = None
    values: list[int] = []
    out: list[tuple] = []

    def close() -> None:
        prefix, lo, finals = _transfer_summary(values)
        out.append((current[0], current[1], values[0], prefix, lo, finals))

    for pdf in batches:
        k, b, v = pdf[key].to_numpy(), pdf["__block"].to_numpy(), pdf[value].to_numpy()
        for start, end in _segments(k, b):
            run = (int(k[start]), int(b[start]))
            if run != current:
                if current is not None:
                    close()
                current, values = run, []
            values.extend(int(x) for x in v[start:end])
        if out:
            yield pd.DataFrame(out, columns=[key, "__block", "first_value", "prefix", "lo", "finals"])
            out = []
    if current is not None:
        close()
        yield pd.DataFrame(out, columns=[key, "__block", "first_value", "prefix", "lo", "finals"])


def _chain(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Incoming state of every block, walking each key's summaries in block order.

    The first block of a key starts from its own first value: processing a
    value v from state v leaves v, which is the pass-through of the first
    value.
    """
    current = None
    state: int | None = None
    for pdf in batches:
        incoming: list[int] = []
        for k, first, prefix, lo, finals in zip(
            pdf[key], pdf["first_value"], pdf["prefix"], pdf["lo"], pdf["finals"], strict=True
        ):
            if k != current:
                current, state = k, int(first)
            incoming.append(state)
            x = state
            for v in prefix:
                x = _halve(x, int(v))
            state = int(finals[x - int(lo)]) if len(finals) else x
        yield pd.DataFrame(
            {key: pdf[key].to_numpy(), "__block": pdf["__block"].to_numpy(), "incoming": incoming}
        )


def _finish(
    batches: Iterator[pd.DataFrame], key: str, order: str, value: str
) -> Iterator[pd.DataFrame]:
    """Fold every row from its block's incoming state, over sorted partitions."""
    current: tuple[int, int] | None = None
    state = 0
    for pdf in batches:
        k, b = pdf[key].to_numpy(), pdf["__block"].to_numpy()
        v, start_state = pdf[value].to_numpy(), pdf["incoming"].to_numpy()
        out = np.empty(len(pdf), dtype=np.int64)
        for start, end in _segments(k, b):
            run = (int(k[start]), int(b[start]))
            if run != current:
                current, state = run, int(start_state[start])
            for i in range(start, end):
                state = _halve(state, int(v[i]))
                out[i] = state
        yield pd.DataFrame({key: k, order: pdf[order].to_numpy(), value: out})


def running_reduce(
    df: DataFrame,
    key: str = "key",
    order: str = "seq",
    value: str = "value",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Per key, fold each value into state = trunc((state + value) / 2); the
    first value passes through. One row per input with the state after it.

    The fold is not associative, so each (key, block) is summarised exactly
    (see :func:`_transfer_summary`), the per-key chain of the small summaries
    fixes every block's incoming state, and each block then runs from that
    state. Each pass works over partitions sorted by (key, block, order), so
    Python is called once per Arrow batch rather than once per group.
    """
    rows = _blocked(df.select(key, order, value), order, block_size)
    summaries = (
        rows.repartition(key, "__block")
        .sortWithinPartitions(key, "__block", order)
        .mapInPandas(
            lambda it: _summaries(it, key, value),
            schema=(
                f"{key} bigint, __block bigint, first_value bigint, prefix array<bigint>, "
                "lo bigint, finals array<bigint>"
            ),
        )
    )
    starts = (
        summaries.repartition(key)
        .sortWithinPartitions(key, "__block")
        .mapInPandas(lambda it: _chain(it, key), schema=f"{key} bigint, __block bigint, incoming bigint")
    )
    # The explicit repartition after the join keeps every (key, block) run in
    # one task: adaptive execution may split a skewed join partition, but it
    # never splits a repartition by columns.
    return (
        rows.join(starts, [key, "__block"])
        .repartition(key, "__block")
        .sortWithinPartitions(key, "__block", order)
        .mapInPandas(
            lambda it: _finish(it, key, order, value),
            schema=f"{key} bigint, {order} bigint, {value} bigint",
        )
    )


# The same results as DuckDB SQL, over a view ``keyed_values``.
RUNNING_SUM_SQL = """
SELECT key, seq, CAST(sum(value) OVER (PARTITION BY key ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sum
FROM keyed_values
"""

RUNNING_MIN_SQL = """
SELECT key, seq, min(value) OVER (PARTITION BY key ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_min
FROM keyed_values
"""

RUNNING_MIN_BY_SQL = """
SELECT key, seq, m.o AS min_seq, m.v AS min_value FROM (
  SELECT key, seq, min({'v': value, 'o': seq}) OVER (PARTITION BY key ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM keyed_values)
"""

COUNT_WINDOW_AVERAGE_SQL = """
SELECT key, max(seq) AS seq,
  CAST(CASE WHEN sum(value) >= 0 THEN sum(value::HUGEINT) // 2
            ELSE -((-sum(value::HUGEINT)) // 2) END AS BIGINT) AS average
FROM (SELECT key, seq, value,
        (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 2 AS g
      FROM keyed_values)
GROUP BY key, g HAVING count(*) = 2
"""
