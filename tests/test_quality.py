"""Repair steps of the quality jobs: quarantine split and customer re-pointing."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.plans import quality
from marquee.sources.star import Star, read_star


def test_rule_split_is_a_partition_of_the_fact(spark, odd):
    star = read_star(spark, odd)
    clean, quarantined = quality.split_by_rules(star)
    n = star.fact.count()
    assert clean.count() + quarantined.count() == n
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert clean.select(*star.fact.columns).exceptAll(star.fact).count() == 0
    assert clean.where(~F.col("tickets_sold").between(1, 6)).count() == 0


def test_canonical_customers_and_repointed_fact(spark):
    customers = spark.createDataFrame(
        [(1, 100, "A"), (7, 100, "A"), (3, 200, "B"), (9, 300, "C")],
        "customer_key bigint, customer_id bigint, name string")
    fact = spark.createDataFrame([(7, 1.0), (1, 2.0), (3, 3.0), (42, 4.0)],
                                 "customer_key bigint, total double")
    kept = sorted(r.customer_key for r in quality.canonical_customers(customers).collect())
    assert kept == [1, 3, 9]
    moved = sorted((r.customer_key, r.total) for r in
                   quality.repoint_fact_customers(fact, customers).collect())
    assert moved == [(1, 1.0), (1, 2.0), (3, 3.0), (42, 4.0)]
    flags = {r.customer_key: (r.canonical_key, r.is_duplicate) for r in
             quality.dedupe_customer_dimension(Star(customer_dt=customers)).collect()}
    assert flags == {1: (1, False), 7: (1, True), 3: (3, False), 9: (9, False)}


def test_repair_writes(spark, odd, scratch):
    star = read_star(spark, odd)
    quality.write_rule_split(star, f"{scratch}/split")
    quality.write_customer_repair(star, f"{scratch}/repair")
    clean = spark.read.parquet(f"{scratch}/split/outcome=clean").count()
    bad = spark.read.parquet(f"{scratch}/split/outcome=quarantine").where("reason IS NOT NULL").count()
    assert clean + bad == star.fact.count()
    customers = spark.read.parquet(f"{scratch}/repair/customer_dt")
    assert customers.count() == customers.select("customer_id").distinct().count()
    fact = spark.read.parquet(f"{scratch}/repair/transaction_ft")
    assert fact.count() == star.fact.count()
    dup_keys = (quality.dedupe_customer_dimension(star).where("is_duplicate")
                .select("customer_key"))
    assert fact.join(dup_keys, "customer_key").count() == 0
