"""Retail invoice lines: cleaning, counts and customers per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainline.operators.ranking import with_score
from grainline.session import materialized

RETAIL_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date string, unit_price double, customer_id int, country string"
)


def is_clean(customer: str = "customer_id", description: str = "description") -> Column:
    """A line names a customer (not NULL, not 0) and has a non-empty description.

    A NULL in either column makes the predicate NULL, which ``where`` and
    ``count_if`` both treat as false. Kept as plain comparisons so that the
    Parquet scan receives them as pushed filters. A description of only
    spaces is kept.
    """
    c, d = F.col(customer), F.col(description)
    return c.isNotNull() & (c != 0) & d.isNotNull() & (d != "")


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Lines that name a customer and have a description; rows unchanged."""
    return lines.where(is_clean())


def cleaning_counts(lines: DataFrame) -> DataFrame:
    """One row: total lines and lines kept by cleaning, in a single scan."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(is_clean()).alias("clean_rows")
    )


def customers_by_country(clean: DataFrame) -> DataFrame:
    """Exact distinct customers per country.

    Spark plans a distinct count as two aggregations: first by (country,
    customer), which spreads a dominant country over all customers' hash
    buckets, then per country over already-distinct pairs. No country's lines
    ever sit in one task.
    """
    return clean.groupBy(F.col("country").alias("Country")).agg(
        F.count_distinct("customer_id").alias("countOfCustomer")
    )


def top_countries(by_country: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with most distinct customers; ties by country ascending."""
    return by_country.orderBy(F.col("countOfCustomer").desc(), F.col("Country").asc()).limit(k)


def approx_customers_by_country(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per country estimated with HyperLogLog++.

    Each task keeps a fixed-size sketch per country and sketches merge, so
    memory does not grow with the number of customers. ``rsd`` is the
    relative standard deviation (0.01: about 1%).
    """
    return clean.groupBy(F.col("country").alias("Country")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approxCustomers")
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Per country and calendar month of the invoice: sales, cancellations and net.

    ``invoice_date`` is ``M/d/yyyy H:mm`` text; lines whose date does not
    parse count under a NULL month. Amounts are quantity times unit price in exact
    decimals: sales over invoices not starting with 'C', cancellations (negative)
    over those that do, net over both. Partial aggregation leaves one row per
    country and month per task before the shuffle.
    """
    when = F.try_to_timestamp(F.col("invoice_date"), F.lit("M/d/yyyy H:mm"))
    amount = F.col("quantity").cast("decimal(18,0)") * F.col("unit_price").cast("decimal(18,4)")
    cancelled = F.col("invoice_no").startswith("C")
    return (
        clean.select(
            F.col("country"),
            F.trunc(F.to_date(when), "month").alias("month"),
            amount.alias("amount"),
            cancelled.alias("cancelled"),
        )
        .groupBy("country", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.when(~F.col("cancelled"), F.col("amount"))), F.lit(0)).alias("sales"),
            F.coalesce(F.sum(F.when(F.col("cancelled"), F.col("amount"))), F.lit(0)).alias(
                "cancellations"
            ),
            F.sum("amount").alias("net"),
        )
        .select(
            "country",
            "month",
            "lines",
            F.col("sales").cast("decimal(38,4)").alias("sales"),
            F.col("cancellations").cast("decimal(38,4)").alias("cancellations"),
            F.col("net").cast("decimal(38,4)").alias("net"),
        )
    )


# Month, day and hour with one or two digits, as in 7/4/2020 9:05.
INVOICE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]$"


def invoice_day(text: Column) -> Column:
    """The calendar day of an invoice date; NULL if the text is no such date."""
    return F.when(text.rlike(INVOICE_DATE_PATTERN), F.try_to_date(F.substring_index(text, " ", 1), "M/d/yyyy"))


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month (``cohort``), how many buy in each month since.

    Takes cleaned lines and leaves out cancellations and lines without a readable date. A customer's
    months are made distinct before they are counted, so no customer or country fills a task.
    """
    month = F.trunc(invoice_day(F.col("invoice_date")), "month")
    bought = clean.where(~F.col("invoice_no").startswith("C")).select("customer_id", month.alias("month"))
    months = bought.where("month is not null").distinct().groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    counts = (
        months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("customers"))
    )
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))


def returned_purchases(clean: DataFrame) -> DataFrame:
    """For every returned unit, the invoice on which the customer bought it.

    Takes cleaned lines with a readable date. A return takes back units of the same customer and product
    that were bought before it and are not returned yet, the oldest first. Units that no purchase
    explains have no ``purchase_invoice``.

    Purchases and returns are laid out on one line of units. How many returned units found no
    purchase so far is the lowest point that the stock has reached below zero, which running
    sums give; each stretch between two invoice ends then belongs to one purchase and one return.
    """
    product = ["customer_id", "stock_code"]
    day, time = invoice_day(F.col("invoice_date")), F.split(F.substring_index("invoice_date", " ", -1), ":")
    minute = F.get(time, F.lit(0)).try_cast("int") * 60 + F.get(time, F.lit(1)).try_cast("int")
    back = F.col("invoice_no").startswith("C")
    events = (
        clean.where((back & (F.col("quantity") < 0)) | (~back & (F.col("quantity") > 0)))
        .select(*product, "invoice_no", day.alias("day"), minute.alias("minute"), back.alias("back"), F.abs(F.col("quantity").cast("long")).alias("units"))
        .where("day is not null")
        .groupBy(*product, "day", "minute", "back", "invoice_no")
        .agg(F.sum("units").alias("units"))
    )
    so_far = Window.partitionBy(*product).orderBy("day", "minute", "back", "invoice_no").rowsBetween(Window.unboundedPreceding, 0)
    sums = events.select(
        *product, "day", "minute", "back", "invoice_no", "units",
        F.sum(F.when(~F.col("back"), F.col("units")).otherwise(0)).over(so_far).alias("bought"),
        F.sum(F.when(F.col("back"), F.col("units")).otherwise(0)).over(so_far).alias("returned"),
    )
    missing = F.greatest(F.lit(0), F.max(F.col("returned") - F.col("bought")).over(so_far))
    sums = sums.withColumn("missing", missing)
    before = F.lag("missing", 1, 0).over(Window.partitionBy(*product).orderBy("day", "minute", "back", "invoice_no"))
    sums = sums.withColumn("unexplained", F.when(F.col("back"), F.col("missing") - before).otherwise(0))
    # Where on the line of bought units an invoice ends.
    ends = sums.where("not back or units > unexplained").select(
        *product,
        F.when(F.col("back"), F.col("returned") - F.col("missing")).otherwise(F.col("bought")).alias("end"),
        F.when(~F.col("back"), F.col("invoice_no")).alias("purchase"),
        F.when(F.col("back"), F.col("invoice_no")).alias("return"),
    )
    ends = ends.groupBy(*product, "end").agg(F.max("purchase").alias("purchase"), F.max("return").alias("return"))
    # The next end of each kind, taken backwards: a frame that only grows is read once, one that shrinks anew for each row.
    backwards = Window.partitionBy(*product).orderBy(F.desc("end"))
    onward = backwards.rowsBetween(Window.unboundedPreceding, 0)
    stretches = ends.select(
        *product,
        F.last("purchase", ignorenulls=True).over(onward).alias("purchase_invoice"),
        F.last("return", ignorenulls=True).over(onward).alias("return_invoice"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"),
    )
    unexplained = sums.where("unexplained > 0").select(
        *product, F.lit(None).cast("string").alias("purchase_invoice"), F.col("invoice_no").alias("return_invoice"), F.col("unexplained").alias("units")
    )
    return (
        stretches.where("return_invoice is not null")
        .unionByName(unexplained)
        .groupBy(*product, "purchase_invoice", "return_invoice")
        .agg(F.sum("units").alias("quantity"))
    )


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Recency, frequency and revenue per customer, each scored 1 to 5 against all customers.

    Takes cleaned lines and leaves cancellations out; repeated lines count each time.
    ``last_purchase`` is the latest readable day, ``invoices`` the number of distinct invoices, and
    ``revenue`` the exact sum of quantity times unit price (four decimal places; a price that is no
    finite number counts as 0). Scores: see :func:`grainline.operators.ranking.with_score`.

    Lines are first summed up per invoice, so a customer with very many lines is spread over
    their invoices.
    """
    price = F.col("unit_price").try_cast("decimal(27,4)")
    amount = F.coalesce(F.col("quantity").cast("decimal(10,0)") * price, F.lit(0).cast("decimal(38,4)"))
    invoices = (
        clean.where(~F.col("invoice_no").startswith("C"))
        .groupBy("customer_id", "invoice_no")
        .agg(F.max(invoice_day(F.col("invoice_date"))).alias("day"), F.sum(amount).alias("revenue"))
    )
    customers = invoices.groupBy("customer_id").agg(
        F.max("day").alias("last_purchase"),
        F.count("*").alias("invoices"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
    )
    customers = materialized(customers, "customers")
    for column, score in (("last_purchase", "recency"), ("invoices", "frequency"), ("revenue", "revenue")):
        customers = with_score(customers, column, f"{score}_score")
    return customers


# The same results as DuckDB SQL, over a view ``retail_lines``.
CLEAN_TRANSACTIONS_SQL = """
SELECT * FROM retail_lines
WHERE customer_id IS NOT NULL AND customer_id <> 0
  AND description IS NOT NULL AND description <> ''
"""

CLEANING_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM retail_lines) AS total_rows,
       (SELECT count(*) FROM ({CLEAN_TRANSACTIONS_SQL})) AS clean_rows
"""

CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT country AS Country, count(DISTINCT customer_id) AS countOfCustomer
FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY country
"""

TOP_COUNTRIES_SQL = f"""
SELECT * FROM ({CUSTOMERS_BY_COUNTRY_SQL}) ORDER BY countOfCustomer DESC, Country ASC LIMIT 10
"""

MONTHLY_REVENUE_SQL = f"""
SELECT country, month, count(*) AS lines,
  CAST(coalesce(sum(amount) FILTER (WHERE NOT cancelled), 0) AS DECIMAL(38, 4)) AS sales,
  CAST(coalesce(sum(amount) FILTER (WHERE cancelled), 0) AS DECIMAL(38, 4)) AS cancellations,
  CAST(sum(amount) AS DECIMAL(38, 4)) AS net
FROM (
  SELECT country,
    date_trunc('month', try_strptime(invoice_date, '%m/%d/%Y %H:%M'))::DATE AS month,
    CAST(quantity AS DECIMAL(18, 0)) * CAST(unit_price AS DECIMAL(18, 4)) AS amount,
    starts_with(invoice_no, 'C') AS cancelled
  FROM ({CLEAN_TRANSACTIONS_SQL}))
GROUP BY country, month
"""

CUSTOMER_RFM_SQL = f"""
WITH customers AS (
  SELECT customer_id, max(try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE) AS last_purchase,
    count(DISTINCT invoice_no) AS invoices,
    CAST(sum(quantity * CASE WHEN isfinite(unit_price) THEN CAST(unit_price AS DECIMAL(18, 4)) ELSE 0 END)
      AS DECIMAL(38, 4)) AS revenue
  FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE NOT starts_with(invoice_no, 'C') GROUP BY customer_id),
ranked AS (
  SELECT *, count(*) OVER () AS n,
    count(*) OVER (ORDER BY last_purchase NULLS FIRST) AS r,
    count(*) OVER (ORDER BY invoices) AS f,
    count(*) OVER (ORDER BY revenue) AS m
  FROM customers)
SELECT customer_id, last_purchase, invoices, revenue, CAST((5 * r + n - 1) // n AS INT) AS recency_score,
  CAST((5 * f + n - 1) // n AS INT) AS frequency_score, CAST((5 * m + n - 1) // n AS INT) AS revenue_score
FROM ranked
"""

CUSTOMER_COHORTS_SQL = f"""
WITH months AS (
  SELECT DISTINCT customer_id, date_trunc('month', try_strptime(invoice_date, '%m/%d/%Y %H:%M'))::DATE AS month
  FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE NOT starts_with(invoice_no, 'C')),
firsts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM months WHERE month IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort, month, count(*) AS customers, cohort_size, count(*) / cohort_size::DOUBLE AS share
FROM firsts JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""
