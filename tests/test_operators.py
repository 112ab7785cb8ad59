"""Operators that avoid a single task or a shuffle of the fact."""

from __future__ import annotations

import pytest
from marquee.plans import quality
from marquee.sources.star import read_star


def test_orphans_are_found_without_shuffling_the_fact(spark, sf01):
    """Customers are too large to broadcast here; the few absent keys are not."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "20000")
    try:
        plan = quality.validate_fact_rows(read_star(spark, sf01))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert plan.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
