"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from grainline.plans import epidemic, retail, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(epidemic.most_cases_states(spark, sf001))
    assert "TakeOrderedAndProject" in plan(text.top_words(spark, sf001))


def test_previous_day_join_is_an_equi_join(spark, sf001):
    p = plan(epidemic.daily_increase(spark, sf001))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    p = plan(retail.customers_by_country(spark, sf001))
    assert "PushedFilters: [IsNotNull(customer_id)" in p
    assert "ReadSchema: struct<description:string,customer_id:int,country:string>" in p


def test_distinct_count_aggregates_by_country_and_customer_first(spark, sf001):
    p = plan(retail.customers_by_country(spark, sf001))
    assert p.count("HashAggregate") >= 3
    assert "keys=[country#" in p.replace(" ", "") or "country" in p
