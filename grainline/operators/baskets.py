"""Products that customers buy together, from invoice lines.

A pair can only be frequent if both of its products are, so rare products leave before any
pair is built. However long an invoice is, only its frequent products form pairs, and of
those there are at most (products per invoice) / ``min_share``.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.session import materialized


def products_bought_together(lines: DataFrame, min_share: float | str = 0.01) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all invoices hold, with their lift.

    An invoice is the set of its stock codes; cancellations (numbers starting with 'C') are
    left out, and so are lines without an invoice number or stock code. Each pair appears
    once, ``product_a`` being first in code-point order. ``baskets`` counts the invoices with
    both, ``baskets_a`` and ``baskets_b`` those with either. ``lift`` says how many times more
    often than by chance they meet. The share is taken as the decimal number it is written as.
    """
    sold = lines.where(~F.col("invoice_no").startswith("C") & F.col("stock_code").isNotNull())
    baskets = materialized(sold.select("invoice_no", "stock_code").distinct(), "baskets")
    n = baskets.agg(F.count_distinct("invoice_no")).first()[0]
    least = ceil(Fraction(str(min_share)) * n)
    frequent = baskets.groupBy("stock_code").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    frequent = materialized(frequent, "frequent-products")
    held = baskets.join(frequent, "stock_code", "left_semi")
    together = (
        held.select("invoice_no", F.col("stock_code").alias("product_a"))
        .join(held.select("invoice_no", F.col("stock_code").alias("product_b")), "invoice_no")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= least)
    )
    for side in ("a", "b"):
        own = frequent.select(F.col("stock_code").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"))
        together = together.join(own, f"product_{side}")
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("baskets").cast("double") * n / by_chance
    return together.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


# The same result as DuckDB SQL, over a view ``retail_lines``.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT invoice_no, stock_code FROM retail_lines
  WHERE NOT starts_with(invoice_no, 'C') AND stock_code IS NOT NULL),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM held),
single AS (SELECT stock_code, count(*) AS n FROM held GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS baskets
  FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
  GROUP BY ALL)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
  (baskets * total.n)::DOUBLE / (a.n * b.n)::DOUBLE AS lift
FROM pairs JOIN single a ON a.stock_code = product_a JOIN single b ON b.stock_code = product_b
CROSS JOIN total WHERE baskets * 100 >= total.n
"""
