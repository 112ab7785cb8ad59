"""Generator properties: sizes, domains, shares and repeatability."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pyspark.sql import functions as F

from marquee.functions.draws import seeded_uniform
from marquee.plans import generate as g
from marquee.sources import warehouse
from tests.oracle import assert_matches_sql


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_seeded_uniform_matches_sql(spark, sf01):
    from marquee import jobs
    assert_matches_sql(jobs.seeded_uniform(spark, sf01), sf01, g.SEEDED_UNIFORM_SQL)


def test_seeded_uniform_known_value(spark):
    import hashlib
    h = int(hashlib.md5(b"42:tickets:7").hexdigest()[:8], 16)
    got = spark.range(7, 8).select(seeded_uniform("id", "tickets", 42)).first()[0]
    assert got == (h + 0.5) / 2 ** 32


def test_generation_ignores_partitioning(spark):
    a = g.generate_movie_dimension(spark, 300, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = g.generate_movie_dimension(spark, 300, seed=7).repartition(5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert _same(a, b)
    assert not _same(a, g.generate_movie_dimension(spark, 300, seed=8))


def test_customer_properties(spark):
    n = 4000
    as_of = dt.date(2026, 12, 31)
    df = g.generate_customer_dimension(spark, n, as_of=as_of)
    r = df.agg(F.count("*").alias("n"), F.countDistinct("customer_key").alias("k"),
               F.min("customer_key").alias("lo"), F.max("customer_key").alias("hi"),
               F.min("dob").alias("oldest"), F.max("dob").alias("youngest"),
               F.avg((F.col("gender") == "M").cast("int")).alias("m"),
               F.sum(F.col("address").contains("\n").cast("int")).alias("nl")).first()
    assert (r.n, r.k, r.lo, r.hi) == (n, n, 1, n)
    assert r.oldest >= dt.date(1946, 12, 31) and r.youngest <= dt.date(2011, 12, 31)
    assert abs(r.m - 0.5) <= 2.5 / math.sqrt(n)
    assert r.nl == 0
    nulls = df.select([F.sum(F.col(c).isNull().cast("int")) for c in df.columns]).first()
    assert all(v == 0 for v in nulls)


def test_showing_cap_and_hours(spark):
    assert [r.hour for r in g.generate_showing_dimension(spark, 4).orderBy("showing_key")
            .collect()] == [0, 0, 0, 1]
    df = g.generate_showing_dimension(spark, 100)
    assert df.count() == 72
    assert df.where(~F.col("show_time").rlike("^[0-2][0-9]:(00|15|30|45):00$")).count() == 0


def test_promotion_and_cinema_domains(spark):
    p = g.generate_promotion_dimension(spark, 600)
    assert p.where((F.col("promotion_type") == "None") & (F.col("discount") != 0)).count() == 0
    assert p.where((F.col("promotion_type") != "None")
                   & ~F.col("discount").between(5, 35)).count() == 0
    c = g.generate_cinema_dimension(spark, 600)
    assert c.where(~F.col("hall_capacity").between(80, 350)).count() == 0
    assert c.select("city", "state").distinct().count() == 12


def test_fact_properties(spark):
    n = 200_000
    c = g.generate_customer_dimension(spark, 500)
    m = g.generate_movie_dimension(spark, 40)
    ci = g.generate_cinema_dimension(spark, 30)
    p = g.generate_promotion_dimension(spark, 20)
    s = g.generate_showing_dimension(spark)
    f = g.generate_sales_fact(c, m, ci, p, s, n)
    r = f.agg(
        F.count("*").alias("n"), F.countDistinct("transaction_id").alias("ids"),
        F.min("transaction_id").alias("lo"), F.max("transaction_id").alias("hi"),
        F.avg(F.col("promotion_key").isNotNull().cast("int")).alias("promo"),
        F.avg(F.col("is_online").cast("int")).alias("online"),
        F.avg("tickets_sold").alias("tickets"),
        F.sum((F.col("browser").isNull() != ~F.col("is_online")).cast("int")).alias("bad_browser"),
        F.sum((F.col("is_online") & (F.col("paymethod") == "Cash")).cast("int")).alias("cash_online"),
        F.min("total_price").alias("pmin"), F.max("total_price").alias("pmax"),
    ).first()
    assert (r.n, r.ids, r.lo, r.hi) == (n, n, 10_000_000, 10_000_000 + n - 1)
    tol = 0.0025 * math.sqrt(1_000_000 / n)
    assert abs(r.promo - 0.35) <= tol and abs(r.online - 0.45) <= tol
    assert abs(r.tickets - 1.80) <= 0.006 * math.sqrt(1_000_000 / n)
    assert r.bad_browser == 0 and r.cash_online == 0
    assert float(r.pmin) >= 6.0 and float(r.pmax) <= 180.0
    for dim, key in [(c, "customer_key"), (m, "movie_key"), (ci, "cinema_key"),
                     (p, "promotion_key"), (s, "showing_key")]:
        assert f.where(F.col(key).isNotNull()).join(dim, key, "left_anti").count() == 0


def test_fact_samples_sparse_keys(spark):
    # A dimension whose keys have gaps: only existing keys may be drawn.
    sparse = spark.createDataFrame([(k,) for k in [5, 17, 99, 1000]], "customer_key bigint")
    m = g.generate_movie_dimension(spark, 5)
    ci = g.generate_cinema_dimension(spark, 5)
    p = g.generate_promotion_dimension(spark, 5)
    s = g.generate_showing_dimension(spark)
    f = g.generate_sales_fact(sparse, m, ci, p, s, 2000)
    keys = {r[0] for r in f.select("customer_key").distinct().collect()}
    assert keys == {5, 17, 99, 1000}


def test_generated_rows_take_the_types_of_a_stored_table(spark):
    form = spark.createDataFrame([], "customer_key int, dob timestamp, name string").schema
    rows = g.in_form_of(g.generate_customer_dimension(spark, 10), form)
    types = dict(rows.dtypes)
    assert (types["customer_key"], types["dob"], types["customer_id"]) == ("int", "timestamp", "bigint")
    assert rows.columns[-1] == "age_group" and rows.where("customer_key IS NULL").count() == 0


def test_populate_synthetic_warehouse(spark, scratch):
    target = f"{scratch}/wh"
    audit = warehouse.populate_synthetic_warehouse(
        spark, target, customers=300, movies=20, cinemas=10, promotions=8, showings=100,
        facts=5000).first()
    assert tuple(audit) == (4748, 300, 20, 10, 8, 72, 5000)
    fact = spark.read.parquet(f"{target}/transaction_ft")
    assert "sale_year" in fact.columns
    try:
        warehouse.populate_synthetic_warehouse(spark, target, facts=10)
        raise AssertionError("second population was not refused")
    except warehouse.LoadRefused:
        pass


def test_fact_identical_at_any_parallelism(spark):
    # Customer keys with gaps, so the sampler numbers them through a join.
    customers = spark.createDataFrame([(k,) for k in range(3, 600, 7)], "customer_key bigint")
    dims = (g.generate_movie_dimension(spark, 30), g.generate_cinema_dimension(spark, 12),
            g.generate_promotion_dimension(spark, 9), g.generate_showing_dimension(spark))
    a = g.generate_sales_fact(customers, *dims, n=5000, seed=3)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = g.generate_sales_fact(customers.repartition(5), *dims, n=5000, seed=3)
        assert _same(a, b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("name", ["generate_showing_dimension", "generate_promotion_dimension",
                                  "generate_cinema_dimension", "generate_customer_dimension",
                                  "generate_movie_dimension", "generate_sales_fact"])
def test_simple_generators_match_sql(spark, sf01, name):
    from marquee import jobs
    sql = getattr(g, name.upper() + "_SQL")
    assert_matches_sql(getattr(jobs, name)(spark, sf01), sf01, sql)
