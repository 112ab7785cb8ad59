"""Streaming queries on small arrival folders built by the tests.

The sales below are made up for the tests: a handful of rows with repeats,
a re-sent sale, a late row and a heartbeat.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.schema import CINEMA_DT, FACT_TEXT_LINES, TRANSACTION_FT
from marquee.sources import text_export
from marquee.sources.id_ranges import files_near, stored_ids_near
from marquee.sources.star import read_star
from marquee.streaming import queries as q
from marquee.streaming.sources import export_file_arrivals, sale_arrivals


def _sale(tid, day_key, sold, loaded, price="10.00", online=True, browser="Chrome", cinema=1):
    return (tid, day_key, 1, 1, cinema, None, 1, "Card", online, browser if online else None, 1,
            None if price is None else Decimal(price), sold, loaded)


T0 = dt.datetime(2018, 3, 5, 10, 0)
K0 = (T0.date() - dt.date(2013, 12, 31)).days
H = dt.timedelta(hours=1)


def _batches():
    first = [_sale(1, K0, T0, T0 + H), _sale(2, K0, T0, T0 + H), _sale(2, K0, T0, T0 + H)]
    second = [_sale(1, K0, T0, T0 + 5 * H, price="99.00"),  # re-sent later: dropped
              _sale(3, K0 + 1, T0 + 24 * H, T0 + 30 * H, price=None)]
    third = [_sale(4, K0 + 5, T0 + 120 * H, T0 + 121 * H),
             _sale(5, K0, T0, T0 + 122 * H, browser="chrome")]  # arrives late
    return [first, second, third]


def _stage(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, TRANSACTION_FT).coalesce(1).write.mode("append").parquet(folder)


def test_new_ids_open_few_fact_files(spark, scratch):
    fact = f"{scratch}/fact"

    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "transaction_id long")

    def append(low):
        rows = spark.range(low, low + 100, 1, 1).selectExpr("id AS transaction_id", "2014 + id % 2 AS sale_year")
        rows.write.mode("append").partitionBy("sale_year").parquet(fact)

    assert files_near(spark, fact, ids(5)) == []
    for batch in range(8):
        append(batch * 100)
    assert len(files_near(spark, fact, ids(900, 901))) == 0
    append(800)  # not in the table of ranges yet, as after a stop
    assert len(files_near(spark, fact, ids(*range(900, 950)))) == 0
    assert len(files_near(spark, fact, ids(*range(900, 950), 120))) == 2
    assert len(files_near(spark, fact, ids(0, 850, None))) == 3  # odd ids of the first batch start at 1
    near = stored_ids_near(spark, fact, ids(850, 10_000))
    assert near.count() == 100 and near.where("transaction_id = 850").count() == 1


def test_running_totals_count_every_row(spark, scratch):
    arrivals = f"{scratch}/in"
    _stage(spark, arrivals, _batches())
    q.run_until_done(q.weekly_sales(sale_arrivals(spark, arrivals, 1), f"{scratch}/w",
                                    f"{scratch}/c1"))
    weeks = {r.year_week: (r.txn_count, r.week_sales)
             for r in q.read_result(spark, f"{scratch}/w").collect()}
    assert weeks == {201810: (7, Decimal("149.00"))}
    cinemas = spark.createDataFrame([(1, 1, "C1", "Town", "ST", 100, "a")], CINEMA_DT)
    q.run_until_done(q.city_browser_counts(sale_arrivals(spark, arrivals, 1), cinemas,
                                           f"{scratch}/b", f"{scratch}/c2"))
    ranks = {(r.browser, r.txn_count, r.browser_rank)
             for r in q.read_result(spark, f"{scratch}/b").collect()}
    assert ranks == {("Chrome", 6, 1), ("chrome", 1, 2)}
    q.run_until_done(q.daily_sales_on_time(sale_arrivals(spark, arrivals, 1), f"{scratch}/d",
                                           f"{scratch}/c3"))
    days = {r.sale_day: tuple(r)[1:] for r in q.read_result(spark, f"{scratch}/d").collect()}
    assert days[T0.date()] == (4, Decimal("129.00"), 1, Decimal("10.00"))


def test_hourly_windows_close_and_drop_late_rows(spark, scratch):
    arrivals = f"{scratch}/in"
    first, second, third = _batches()
    beat = [tuple([None] * 12 + [T0 + 300 * H, None])]
    # The late sale arrives in a batch of its own, after the watermark moved.
    _stage(spark, arrivals, [first, second, third[:1], third[1:], beat])
    q.run_until_done(q.hourly_sales_watermarked(sale_arrivals(spark, arrivals, 1),
                                                f"{scratch}/h", f"{scratch}/c"))
    got = {r.window_start: (r.txn_count, r.window_sales)
           for r in spark.read.parquet(f"{scratch}/h").collect()}
    # Sale 5 (sold at T0) arrives after sale 4 moved the watermark past T0: it
    # may be dropped; every row inside the allowance must count.
    assert got[T0] in {(4, Decimal("129.00")), (5, Decimal("139.00"))}
    assert got[T0 + 24 * H] == (1, None)
    assert got[T0 + 120 * H] == (1, Decimal("10.00"))
    assert len(got) == 3


def test_text_export_stream_matches_batch_merge(spark, sf001, scratch):
    star = read_star(spark, sf001)
    files = f"{scratch}/files"
    import os
    os.makedirs(files)
    by_file = {}
    for r in star.text_lines.orderBy("source_file", "line_no").collect():
        by_file.setdefault(r.source_file, []).append(r.line)
    for name, lines in by_file.items():
        with open(f"{files}/{name}", "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    q.run_until_done(q.text_export_ingest(export_file_arrivals(spark, files, 1),
                                          f"{scratch}/fact", f"{scratch}/q",
                                          f"{scratch}/c", base_fact=star.fact))
    streamed = spark.read.parquet(f"{scratch}/fact")
    good, _ = text_export.split_lines(star.text_lines)
    batch = text_export.new_sales(good, star.fact.select("transaction_id"))
    cols = batch.columns
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*cols)).count() == 0
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert quarantined.count() + good.count() == star.text_lines.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    _ = FACT_TEXT_LINES


def test_weekly_totals_survive_restart(spark, sf001, scratch):
    fact = read_star(spark, sf001).fact
    arrivals, out, ckpt = f"{scratch}/in", f"{scratch}/w", f"{scratch}/c"
    early = fact.where(F.col("loaded_at") < F.lit(dt.datetime(2020, 1, 1)))
    late = fact.where(F.col("loaded_at") >= F.lit(dt.datetime(2020, 1, 1)))
    early.write.parquet(arrivals)
    q.run_until_done(q.weekly_sales(sale_arrivals(spark, arrivals, 1), out, ckpt))
    # Stopped; the rest of the sales arrive and the query restarts.
    late.write.mode("append").parquet(arrivals)
    q.run_until_done(q.weekly_sales(sale_arrivals(spark, arrivals, 1), out, ckpt))
    got = {r.year_week: (r.txn_count, r.week_sales) for r in q.read_result(spark, out).collect()}
    want = {r.year_week: (r.n, r.s) for r in q.weekly_sales_totals(fact).groupBy("year_week")
            .agg(F.sum("txn_count").alias("n"),
                 F.sum("week_sales").cast("decimal(22,2)").alias("s")).collect()}
    assert got == want


def test_export_stream_restart_adds_nothing_twice(spark, sf001, scratch):
    star = read_star(spark, sf001)
    files = f"{scratch}/files"
    import os
    os.makedirs(files)
    lines = [r.line for r in star.text_lines.orderBy("line_no").collect()]
    half = len(lines) // 2
    # The export split into two files that arrive one after the other.
    parts = [("export_a.tsv", lines[:half]), ("export_b.tsv", lines[half:])]
    fact, quarantine, ckpt = f"{scratch}/fact", f"{scratch}/q", f"{scratch}/c"
    for i, (name, part) in enumerate(parts):
        with open(f"{files}/{name}", "w", newline="") as fh:
            fh.write("\n".join(part) + "\n")
        os.utime(f"{files}/{name}", (1_600_000_000 + i, 1_600_000_000 + i))
        q.run_until_done(q.text_export_ingest(export_file_arrivals(spark, files, 1), fact,
                                              quarantine, ckpt, base_fact=star.fact))
    appended = spark.read.parquet(fact)
    n = appended.count()
    assert n == appended.select("transaction_id").distinct().count()
    good, bad = text_export.split_lines(star.text_lines)
    expected_new = good.join(star.fact.select("transaction_id"), "transaction_id", "left_anti")
    assert n == expected_new.select("transaction_id").distinct().count()
    assert spark.read.parquet(quarantine).count() == bad.count()
