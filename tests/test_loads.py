"""Loads, exports, the guard and the text export path."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from marquee.schema import FACT_TEXT_LINES
from marquee.sources import text_export, warehouse
from marquee.sources.star import read_star


def _lines(spark, texts):
    return spark.createDataFrame([("f.tsv", i + 1, t) for i, t in enumerate(texts)],
                                 FACT_TEXT_LINES)


def test_every_line_is_parsed_or_quarantined(spark):
    # Invented export lines, including deliberately broken ones.
    texts = [
        "1\t2\t3\t4\t\\N\t6\t7\tCard \tt\tChrome\t2\t20.50",
        "1\t2\t3\t4\t5\t6\t8\tCash\tf\t\\N\t-1\t-9.99",
        "",
        "date_key\tcustomer_key\tmovie_key\tcinema_key\tpromotion_key\tshowing_key\t"
        "transaction_id\tpaymethod\tis_online\tbrowser\ttickets_sold\ttotal_price",
        "1\t2\t3\t4\t5\t6\t9\tCash\tf\t\\N\t2\t20.50\textra",
        "1\t2\t3\t4\t5\t6\t10\tCash\tf\t\\N\t2",
        "1\t2\t3\t4\t5\t6\t11\tCash\tf\t\\N\ttwo\t20.50",
        "1\t2\t3\t4\t5\t6\t12\tCash\tf\t\\N\t2\t20,50",
        "1\t2\t3\t4\t5\t6\t13\tCash\tf\t\\N\t2\t20.50\r",
        "1\t\\N\t3\t4\t5\t6\t14\tCash\tf\t\\N\t2\t20.50",
        "1\t2\t3\t4\t5\t6\t15\t\\N\tx\t\\N\t\\N\t\\N",
    ]
    good, bad = text_export.split_lines(_lines(spark, texts))
    good_rows = {r.line_no: r for r in good.collect()}
    bad_rows = {r.line_no: r.reason for r in bad.collect()}
    assert set(good_rows) | set(bad_rows) == set(range(1, len(texts) + 1))
    assert not set(good_rows) & set(bad_rows)
    assert set(good_rows) == {1, 2}
    assert good_rows[1].paymethod == "Card " and good_rows[1].promotion_key is None
    assert good_rows[2].total_price == Decimal("-9.99") and good_rows[2].tickets_sold == -1
    assert bad_rows == {3: "empty_line", 4: "bad_date_key", 5: "field_count", 6: "field_count",
                        7: "bad_tickets_sold", 8: "bad_total_price", 9: "bad_total_price",
                        10: "missing_customer_key", 11: "bad_is_online"}


def test_lines_of_a_file_read_in_several_splits_keep_their_numbers(spark, scratch):
    # Made-up text with an empty line, a carriage return and no newline at the end of the second file.
    texts = {"a.tsv": [f"line {i}" * (i % 7) + "\r" * (i % 2) for i in range(500)] + [""], "b.tsv": ["x", "", "y"]}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write("\n".join(lines))
    texts["a.tsv"].pop()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = text_export.read_text_export(spark, scratch)
        assert text_export.file_lines(spark.read, scratch).select("split").distinct().count() > 5
        found = {(r.source_file, r.line_no): r.line for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}


def test_export_then_parse_round_trip(spark, sf01, scratch):
    fact = read_star(spark, sf01).fact
    folder = f"{scratch}/export"
    text_export.write_fact_text(fact, folder)
    lines = text_export.read_text_export(spark, folder)
    assert lines.count() == fact.count()
    good, bad = text_export.split_lines(lines)
    assert bad.count() == 0
    cols = [f.name for f in text_export.PARSED_FACT.fields]
    assert good.select(*cols).exceptAll(fact.select(*cols)).count() == 0
    assert fact.select(*cols).exceptAll(good.select(*cols)).count() == 0


def test_stored_ids_are_not_sorted_for_many_new_ids(spark, monkeypatch):
    # Made-up sales: ids 0 to 49, each on two lines; the even ones below 40 are stored.
    parsed = spark.range(100).selectExpr("'f.tsv' AS source_file", "id AS line_no", *(
        f"CAST({'id % 50' if f.name == 'transaction_id' else '1'} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in text_export.PARSED_FACT.fields))
    stored = spark.range(0, 40, 2).withColumnRenamed("id", "transaction_id")
    monkeypatch.setattr(text_export, "BROADCAST_IDS", 99)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = text_export.new_sales(parsed, stored)
        joins = [line for line in new._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftSemi" in line]
        found = sorted(r.transaction_id for r in new.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert joins and all("ShuffledHashJoin" in line for line in joins)
    assert found == [i for i in range(50) if i % 2 or i >= 40]


def test_merge_is_idempotent(spark, sf01, scratch):
    star = read_star(spark, sf01)
    args = (spark, star.text_lines, f"{scratch}/fact", f"{scratch}/q")
    first = text_export.merge_text_export(*args, f"{scratch}/s1", base_fact=star.fact)
    n = first.count()
    assert n > 0
    again = text_export.merge_text_export(*args, f"{scratch}/s2", base_fact=star.fact)
    assert again.count() == 0
    fact = spark.read.parquet(f"{scratch}/fact")
    assert fact.count() == n
    assert fact.select("transaction_id").distinct().count() == n


def test_second_load_is_refused(spark, sf001, scratch):
    target = f"{scratch}/wh"
    audit = warehouse.load_warehouse(spark, read_star(spark, sf001), target).first()
    assert audit.fact_rows > 0
    listing = sorted(p.name for p in __import__("pathlib").Path(target).rglob("*"))
    with pytest.raises(warehouse.LoadRefused):
        warehouse.load_warehouse(spark, read_star(spark, sf001), target)
    assert sorted(p.name for p in __import__("pathlib").Path(target).rglob("*")) == listing
    guard = warehouse.fact_row_count(spark, target).first()
    assert guard.allowed is False and guard.fact_rows == audit.fact_rows


def test_guard_on_missing_fact(spark, scratch):
    row = warehouse.fact_row_count(spark, f"{scratch}/nothing").first()
    assert row.fact_rows == 0 and row.allowed is True


def test_fact_files_are_bounded_and_partitioned(spark, sf01, scratch):
    target = f"{scratch}/wh"
    warehouse.load_warehouse(spark, read_star(spark, sf01), target)
    fact = spark.read.parquet(f"{target}/transaction_ft")
    assert "sale_year" in fact.columns
    per_file = fact.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 200_000
    mismatched = fact.where(F.year(F.date_add(F.lit(dt.date(2013, 12, 31)),
                                              F.col("date_key").cast("int")))
                            != F.col("sale_year")).count()
    assert mismatched == 0


@pytest.mark.parametrize("stop_after", [0, 3, 6])
def test_resume_matches_uninterrupted_load(spark, sf001, scratch, stop_after):
    star = read_star(spark, sf001)
    full = f"{scratch}/full"
    warehouse.load_warehouse(spark, star, full)
    stopped = f"{scratch}/stopped"
    tables = warehouse.warehouse_tables(spark, star)
    for t in warehouse.LOAD_ORDER[:stop_after]:
        warehouse.write_table(tables[t](), stopped, t)
    # A partly written next table, without its completion marker.
    nxt = warehouse.LOAD_ORDER[stop_after]
    tables[nxt]().limit(5).write.parquet(warehouse.table_dir(stopped, nxt))
    audit = warehouse.resume_warehouse_load(spark, star, stopped)
    assert audit.first() == warehouse.audit_counts(spark, full).first()
    for t in warehouse.LOAD_ORDER:
        a = spark.read.parquet(warehouse.table_dir(full, t))
        b = spark.read.parquet(warehouse.table_dir(stopped, t)).select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    with pytest.raises(warehouse.LoadRefused):
        warehouse.resume_warehouse_load(spark, star, stopped)


def test_append_dimension_keeps_rows_and_columns(spark, sf001, scratch):
    from marquee.plans.dimensions import cinema_dimension_build
    cinemas = cinema_dimension_build(read_star(spark, sf001).cinema)
    target = f"{scratch}/wh"
    warehouse.append_dimension(cinemas.limit(10), target, "cinema_dt")
    # Columns in another order, plus one the table does not have.
    shuffled = cinemas.select(*reversed(cinemas.columns)).withColumn("extra", F.lit(1))
    warehouse.append_dimension(shuffled, target, "cinema_dt")
    out = spark.read.parquet(f"{target}/cinema_dt")
    assert out.columns == cinemas.columns
    assert out.count() == 10 + cinemas.count()
    with pytest.raises(ValueError):
        warehouse.append_dimension(cinemas.drop("city"), target, "cinema_dt")


def test_an_empty_fact_folder_may_be_loaded(spark, scratch):
    import os
    os.makedirs(f"{scratch}/transaction_ft")
    assert warehouse.fact_row_count(spark, scratch).first().asDict() == {"fact_rows": 0, "allowed": True}
    warehouse.require_empty(spark, scratch)


def test_merging_nothing_new_twice(spark, sf01, scratch):
    from marquee.sources import text_export
    from marquee.sources.star import read_star
    star = read_star(spark, sf01)
    lines = star.text_lines.limit(200)
    everything = text_export.split_lines(lines)[0]
    for _ in range(2):
        added = text_export.merge_text_export(
            spark, lines, f"{scratch}/fact", f"{scratch}/bad", f"{scratch}/staging", base_fact=everything)
        assert added.count() == 0
