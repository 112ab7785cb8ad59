"""Physical-plan guards: no cross products, no nested-loop joins, no
row-at-a-time Python, and filters that reach the scan."""

from __future__ import annotations

import re

import pytest

from marquee import jobs
from marquee.sources.star import read_star

READ_ONLY_JOBS = [
    "cinema_sales_rank", "director_movie_rank", "city_browser_rank", "state_browser_rank",
    "top_movies_by_gender",
    "top_cinemas_by_city", "weekly_sales_moving_avg", "top_moving_avg_weeks",
    "city_peak_moving_avg", "calendar_dimension", "customer_dimension_build",
    "cinema_dimension_build", "promotion_dimension_build", "showing_dimension_build",
    "age_at_purchase", "table_counts", "dedupe_transactions", "dedupe_customer_dimension",
    "fact_orphan_keys", "customer_natural_key_duplicates", "standardize_fact_categories",
    "fact_profile", "validate_fact_rows", "fact_quarantine_summary", "missing_city_weeks",
    "late_arrival_profile", "sales_by_age_band_at_purchase", "city_weekly_sales",
    "city_weekly_moving_avg", "weekly_sales_exponential_smoothing", "monthly_sales_by_genre",
    "top_directors_by_year", "promotion_type_effect", "online_share_by_city_year",
    "paymethod_mix_by_channel", "sales_by_day_period", "cinema_yoy_growth",
    "movie_sales_after_release", "hall_size_ticket_totals", "genre_rank_by_city",
    "weekly_sales_year_over_year", "sales_cube_city_genre_year", "top_customers_by_city",
    "repeat_customer_share", "customer_spend_summary", "customer_cohort_retention",
    "approx_distinct_customers_by_city_year", "approx_unit_price_quantiles_by_city",
    "sampled_sales_estimate_by_year", "seeded_uniform",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_product_or_python(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", ["cinema_sales_rank", "top_movies_by_gender",
                                  "top_cinemas_by_city", "weekly_sales_moving_avg",
                                  "city_peak_moving_avg", "missing_city_weeks"])
def test_year_filters_reach_the_scan(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert "GreaterThanOrEqual(date_key," in plan and "LessThanOrEqual(date_key," in plan


def test_cube_expands_aggregated_rows(spark, sf01):
    plan = _plan(jobs.sales_cube_city_genre_year(spark, sf01))
    # Below (after, in the text) the expansion, sales are already summed per group.
    assert "partial_sum" in plan[plan.index("Expand"):]


@pytest.mark.parametrize("name", ["cinema_sales_rank", "city_browser_rank", "genre_rank_by_city"])
def test_fact_is_reduced_before_dimension_joins(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    join_at = min(plan.find("BroadcastHashJoin") if "BroadcastHashJoin" in plan else 10 ** 9,
                  plan.find("SortMergeJoin") if "SortMergeJoin" in plan else 10 ** 9)
    # The fact's partial aggregate sits below (after, in the text) the first join.
    assert "partial_" in plan[join_at:]


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(jobs.city_browser_rank(spark, sf01))
    scan = [line for line in plan.split("\n") if "transaction_ft" in line][0]
    assert "sold_at" not in scan and "customer_key" not in scan and "browser" in scan


def test_wide_table_joins_growing_dimensions_first(spark, sf001):
    plan = jobs.detail.wide_sales_table(read_star(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    outermost_first = re.findall(r"Join LeftOuter, \((\w+)_key#", plan)
    assert outermost_first == ["showing", "promotion", "cinema", "movie", "customer"]
