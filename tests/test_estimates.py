"""Estimates and models against brute-force answers and their error bounds."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from marquee import jobs
from tests.conftest import DATA_ROOT
from tests.oracle import duckdb_rows

_DAY = "(DATE '2013-12-31' + CAST(f.date_key AS INTEGER))"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_distinct_customers_within_five_percent(spark, folder):
    got = {(r.city, r.sale_year): (r.txn_count, r.approx_customers)
           for r in jobs.approx_distinct_customers_by_city_year(spark, folder).collect()}
    _, rows = duckdb_rows(folder, f"""
        SELECT c.city, CAST(year({_DAY}) AS INTEGER), count(*), count(DISTINCT f.customer_key)
        FROM transaction_ft f JOIN cinema_dt c USING (cinema_key) GROUP BY 1, 2""")
    assert len(got) == len(rows)
    for city, year, n, exact in rows:
        txn, approx = got[(city, year)]
        assert txn == n
        assert abs(approx - exact) <= 0.05 * exact


def test_unit_price_quantiles_rank_error(spark, folder):
    got = {r.city: r for r in jobs.approx_unit_price_quantiles_by_city(spark, folder).collect()}
    _, rows = duckdb_rows(folder, """
        SELECT c.city, list(CAST(f.total_price AS DOUBLE) / f.tickets_sold ORDER BY 1)
        FROM transaction_ft f JOIN cinema_dt c USING (cinema_key)
        WHERE f.total_price IS NOT NULL AND f.tickets_sold > 0 GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for city, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[city]
        assert r.priced_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (city, q, v)
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_sampled_estimates_within_bounds(spark):
    folder = f"{DATA_ROOT}/sf0.1"  # smaller tables have too few rows a year for the bound
    f, checked = 0.01, 0
    got = {r.sale_year: r for r in jobs.sampled_sales_estimate_by_year(spark, folder).collect()}
    _, rows = duckdb_rows(folder, f"""
        SELECT CAST(year({_DAY}) AS INTEGER), count(*), sum(coalesce(f.total_price, 0)),
               sum(coalesce(f.total_price, 0) * coalesce(f.total_price, 0))
        FROM transaction_ft f GROUP BY 1""")
    for year, t, s, s2 in rows:
        if t < 100 / f:
            continue
        r = got[year]
        assert abs(r.est_txn - t) <= 4 * math.sqrt(t * (1 - f) / f)
        assert abs(r.est_sales - float(s)) <= 4 * math.sqrt(float(s2) * (1 - f) / f)
        checked += 1
    assert checked >= 10


def test_heavy_hitters_exact_set(spark, folder):
    theta = 0.0005
    got = {r.customer_key: r.approx_share for r in
           jobs.heavy_hitter_customers(spark, folder).collect()}
    _, rows = duckdb_rows(folder, """
        SELECT customer_key, count(*) / (SELECT count(*) FROM transaction_ft)
        FROM transaction_ft GROUP BY 1""")
    for key, share in rows:
        if share >= theta:
            assert key in got and abs(got[key] - share) <= theta / 2
        if share < theta / 2:
            assert key not in got


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    pairs = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_propensity_held_out_auc(spark, sf01):
    scored = {r.transaction_id: r.p_online for r in
              jobs.online_purchase_propensity(spark, sf01).collect()}
    con = duckdb.connect()
    labels = dict(con.execute(f"""
        SELECT transaction_id, is_online FROM '{sf01}/transaction_ft.parquet'
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) = 1""").fetchall())
    held = [t for t in labels if t % 10 == 0]
    assert set(scored) == set(held)
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    assert _auc([scored[t] for t in held], [labels[t] for t in held]) >= 0.60


def test_forecast_beats_flat_mean(spark, sf01):
    fc = {(r.city, r.year_week): r.forecast_sales
          for r in jobs.weekly_sales_forecast(spark, sf01).collect()}
    weeks = sorted({w for _, w in fc})
    assert weeks[0] == 202601 and weeks[-1] == 202613 and len(weeks) == 13
    _, actual_rows = duckdb_rows(sf01, f"""
        SELECT c.city, CAST(yearweek({_DAY}) AS INTEGER), sum(f.total_price)
        FROM transaction_ft f JOIN cinema_dt c USING (cinema_key) GROUP BY 1, 2""")
    actual = {(c, w): float(s or 0) for c, w, s in actual_rows}
    cities = {c for c, _ in fc}
    recent = [w for w in sorted({w for _, w in actual}) if w <= 202552][-52:]
    base = {c: sum(actual.get((c, w), 0.0) for w in recent) / 52 for c in cities}
    mae = sum(abs(fc[k] - actual.get(k, 0.0)) for k in fc) / len(fc)
    mae_base = sum(abs(base[c] - actual.get((c, w), 0.0)) for c, w in fc) / len(fc)
    assert mae <= 1.05 * mae_base


def test_kmeans_segments_cover_customers(spark, sf01):
    seg = jobs.customer_segments_kmeans(spark, sf01)
    rows = seg.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.segment for r in rows} <= set(range(4))
    con = duckdb.connect()
    n = con.execute(f"""SELECT count(DISTINCT c.customer_id)
        FROM '{sf01}/transaction_ft.parquet' f JOIN '{sf01}/customer_dt.parquet' c
        USING (customer_key)""").fetchone()[0]
    assert len(ids) == n
