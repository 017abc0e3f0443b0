"""A wide-column table kept as an ordinary Spark table of cells.

A put writes values into qualifiers of one family of one row. The cell table
holds ``(row_key, family, qualifier, value, seq)``; ``seq`` orders puts and
the newest cell wins. Loading is append-only (narrow: no shuffle), merging
resolves on (row_key, family, qualifier) with map-side partial aggregation, so
a row key holding many puts never lands in one task as raw puts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.operators.keyed import numbered

DECLARED_FAMILIES = ("a", "back")
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "seq"]


def rejection_reason(families: Sequence[str] = DECLARED_FAMILIES) -> Column:
    """Why a put is invalid, or NULL when it is valid. The first reason that applies:

    - 'null': row_key, columns or values is NULL, or an element of either is NULL
    - 'length': columns and values differ in length
    - 'family': family is NULL or not declared (exact case)
    """
    cols, vals = F.col("columns"), F.col("values")
    has_null = (
        F.col("row_key").isNull()
        | cols.isNull()
        | vals.isNull()
        | F.exists(cols, lambda x: x.isNull())
        | F.exists(vals, lambda x: x.isNull())
    )
    return (
        F.when(has_null, F.lit("null"))
        .when(F.size(cols) != F.size(vals), F.lit("length"))
        .when(
            F.col("family").isNull() | ~F.col("family").isin(*families), F.lit("family")
        )
    )


def rejected_puts(puts: DataFrame, families: Sequence[str] = DECLARED_FAMILIES) -> DataFrame:
    """Puts the load rejects, with the reason: seq, row_key, family, reason."""
    return (
        puts.select("seq", "row_key", "family", rejection_reason(families).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def load_cells(puts: DataFrame, families: Sequence[str] = DECLARED_FAMILIES) -> DataFrame:
    """Valid puts to cells, one per distinct qualifier of the put.

    When a qualifier repeats within one put its last position wins; this is
    decided inside the row with array functions, so no shuffle is needed.
    Invalid puts give no cell (see :func:`rejected_puts`).
    """
    valid = puts.where(rejection_reason(families).isNull())
    pairs = F.arrays_zip(F.col("columns").alias("q"), F.col("values").alias("v"))
    last_only = F.filter(
        pairs,
        lambda x, i: ~F.exists(
            F.slice(F.col("columns"), i + 2, F.greatest(F.size("columns"), F.lit(1))),
            lambda c: c == x["q"],
        ),
    )
    return valid.select("row_key", "family", "seq", F.inline(last_only)).select(
        "row_key",
        "family",
        F.col("q").alias("qualifier"),
        F.col("v").alias("value"),
        "seq",
    )


def upsert_cells(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge cell updates into the current cells: per (row_key, family,
    qualifier) the cell with the highest seq wins; untouched cells stay.

    Idempotent (re-applying updates changes nothing) and order-free: applying
    updates in batches gives the same state as applying them at once.
    """
    cells = updates.select(*CELL_COLUMNS)
    if current is not None:
        cells = current.select(*CELL_COLUMNS).unionByName(cells)
    newest = F.max_by(F.struct("value", "seq"), "seq")
    return (
        cells.groupBy("row_key", "family", "qualifier")
        .agg(newest.alias("__newest"))
        .select("row_key", "family", "qualifier", "__newest.value", "__newest.seq")
    )


def without_deleted(cells: DataFrame, deletions: DataFrame) -> DataFrame:
    """Current cells that no later deletion covers.

    A deletion (seq, row_key, family, columns) covers the older cells of its row: all of them if
    ``family`` is NULL, those of the family if ``columns`` is NULL, else the named qualifiers. As only
    the newest cell and the newest deletion of each kind count, batches can be applied in any
    cut, and again.
    """
    current = upsert_cells(None, cells)
    whole_family = F.col("family").isNotNull() & F.col("columns").isNull()
    named = deletions.where("family is not null").select("seq", "row_key", "family", F.explode("columns").alias("qualifier"))
    levels = [
        (deletions.where("family is null"), ["row_key"]),
        (deletions.where(whole_family), ["row_key", "family"]),
        (named.where("qualifier is not null"), ["row_key", "family", "qualifier"]),
    ]
    for covered, keys in levels:
        last = covered.groupBy(*keys).agg(F.max("seq").alias("deleted"))
        current = current.join(last, keys, "left").where("deleted is null or deleted < seq").drop("deleted")
    return current.select("row_key", "family", "qualifier", "value", "seq")


def cell_history(cells: DataFrame) -> DataFrame:
    """Every version of every cell: per row key and qualifier, versions are numbered from 1 by
    ``seq``, both families together.

    Each version is a row of its own, and numbers are counted in blocks of ``seq``, so a cell with
    very many versions is spread over many tasks.
    """
    return numbered(cells, ["row_key", "qualifier"], "seq", "version").select(
        "row_key", "qualifier", "version", "family", "value", "seq"
    )


def scan_rows(cells: DataFrame) -> DataFrame:
    """One map of qualifier to value per row key; families are dropped.

    A qualifier present in two families takes the value of the family whose
    name sorts last, whatever the seqs. The conflict is resolved before the
    map is built (duplicate map keys would fail).
    """
    per_qualifier = cells.groupBy("row_key", "qualifier").agg(
        F.max_by("value", "family").alias("value")
    )
    return per_qualifier.groupBy("row_key").agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("qualifier", "value")))
        ).alias("cells")
    )


# The same results as DuckDB SQL, over a view ``cell_puts``.
VALID_PUTS_SQL = """
SELECT * FROM cell_puts
WHERE row_key IS NOT NULL AND family IN ('a', 'back') AND columns IS NOT NULL
  AND "values" IS NOT NULL AND len(columns) = len("values")
  AND list_count(columns) = len(columns) AND list_count("values") = len("values")
"""

LOAD_CELLS_SQL = f"""
SELECT row_key, family, q AS qualifier, v AS value, seq FROM (
  SELECT row_key, family, seq, unnest(columns) AS q, unnest("values") AS v,
         unnest(generate_series(1, len(columns))) AS i
  FROM ({VALID_PUTS_SQL}))
QUALIFY i = max(i) OVER (PARTITION BY seq, q)
"""

REJECTED_PUTS_SQL = """
SELECT seq, row_key, family, reason FROM (
  SELECT *, CASE
    WHEN row_key IS NULL OR columns IS NULL OR "values" IS NULL
      OR list_count(columns) < len(columns) OR list_count("values") < len("values") THEN 'null'
    WHEN len(columns) <> len("values") THEN 'length'
    WHEN family IS NULL OR family NOT IN ('a', 'back') THEN 'family' END AS reason
  FROM cell_puts)
WHERE reason IS NOT NULL
"""

CELL_HISTORY_SQL = f"""
SELECT row_key, qualifier, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY seq) AS version,
  family, value, seq
FROM ({LOAD_CELLS_SQL})
"""

UPSERT_CELLS_SQL = f"""
SELECT row_key, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq
FROM ({LOAD_CELLS_SQL}) GROUP BY row_key, family, qualifier
"""
