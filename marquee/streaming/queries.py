"""Streaming queries over arriving sales and export files.

* ``ingest_transactions`` appends first arrivals to the fact. Duplicate
  detection reads the fact itself instead of keeping every transaction id in
  streaming state: each micro-batch is deduplicated, the ids of those fact
  files that may hold the batch's ids are probed with them (a semi join the
  small batch side can broadcast, so stored ids are never shuffled), and only
  unseen sales are appended. The fact is the state, so state never outgrows the
  table, and a replayed batch after a crash finds its rows already there and
  appends nothing (idempotent, exactly-once in effect).
* Running totals (weekly, daily on-time, city browsers, top titles) are
  streaming aggregations whose state holds one row per week, day, city and
  browser, or title; every row counts however late. Each trigger publishes a
  new version of the small result table, which ``read_result`` reads.
* ``hourly_sales_watermarked`` keeps hourly windows open for two days behind
  the latest sale time and emits each window once, when it closes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.calendar import iso_year_week, sale_date, sale_year, utc_date, week_start
from marquee.operators.ranking import rank_within, top_n_per_group
from marquee.plans.quality import FACT_FIELDS
from marquee.schema import MONEY_SUM
from marquee.session import exists, hadoop_path
from marquee.sources import text_export
from marquee.sources.id_ranges import stored_ids_near

ON_TIME_MICROS = 48 * 3_600_000_000


def _sales(stream: DataFrame) -> DataFrame:
    """Real sales only (heartbeat rows have no transaction id)."""
    return stream.where(F.col("transaction_id").isNotNull())


def _publish_versions(result_dir: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """Writes every trigger's table to a folder of its own, so that readers always
    find a complete one. The last two written by this run are kept."""
    written: list[str] = []

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        version = f"{result_dir}/{epoch_id:012d}"
        out = batch if finish is None else finish(batch)
        out.write.mode("overwrite").parquet(version)
        written.append(version)
        if len(written) > 2:
            path, fs = hadoop_path(batch.sparkSession, written.pop(0))
            fs.delete(path, True)
    return write_batch


def read_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The latest complete table that a running aggregate has published."""
    path, fs = hadoop_path(spark, result_dir)
    versions = [str(entry.getPath()) for entry in fs.listStatus(path)]
    return spark.read.parquet(max(v for v in versions if exists(spark, f"{v}/_SUCCESS")))


def _run_complete(agg: DataFrame, result_dir: str, checkpoint: str,
                  finish: Callable[[DataFrame], DataFrame] | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    return (agg.writeStream.outputMode("complete")
            .foreachBatch(_publish_versions(result_dir, finish))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def weekly_sales_totals(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: txn_count and week_sales per ISO year_week."""
    day = sale_date("date_key")
    return _sales(stream).groupBy(iso_year_week(day).alias("year_week")).agg(
        F.min(day).alias("__first_day"),
        F.count(F.lit(1)).cast("bigint").alias("txn_count"),
        F.sum("total_price").alias("week_sales"))


def _finish_weekly(batch: DataFrame) -> DataFrame:
    return batch.select("year_week", week_start("__first_day").alias("week_start_date"),
                        "txn_count", F.col("week_sales").cast(MONEY_SUM).alias("week_sales"))


def weekly_sales(stream: DataFrame, result_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keeps the ISO-week totals at ``result_dir`` up to date."""
    return _run_complete(weekly_sales_totals(stream), result_dir, checkpoint, _finish_weekly,
                         trigger)


def city_browser_counts(stream: DataFrame, cinema: DataFrame, result_dir: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the per-city browser counts and ranks at ``result_dir`` up to date.

    The static cinema table is joined to the stream (stream-static join,
    broadcast when small); ranks are recomputed from the complete counts.
    """
    online = _sales(stream).where(F.col("is_online") & F.col("browser").isNotNull())
    joined = online.join(cinema.select("cinema_key", "city"), "cinema_key")
    counts = joined.groupBy("city", "browser").agg(
        F.count(F.lit(1)).cast("bigint").alias("txn_count"))

    def finish(batch: DataFrame) -> DataFrame:
        return rank_within(batch, ["city"], "txn_count", "browser_rank")

    return _run_complete(counts, result_dir, checkpoint, finish, trigger)


def daily_sales_on_time(stream: DataFrame, result_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keeps daily totals split by arrival within 48 hours of the sale."""
    sales = _sales(stream)
    delay = F.unix_micros("loaded_at") - F.unix_micros("sold_at")
    on_time = delay <= F.lit(ON_TIME_MICROS)
    agg = sales.groupBy(utc_date("sold_at").alias("sale_day")).agg(
        F.sum(on_time.cast("int")).cast("bigint").alias("on_time_txn"),
        F.sum(F.when(on_time, F.col("total_price"))).alias("__on_sales"),
        F.sum((~on_time).cast("int")).cast("bigint").alias("late_txn"),
        F.sum(F.when(~on_time, F.col("total_price"))).alias("__late_sales"))

    def finish(batch: DataFrame) -> DataFrame:
        zero = F.lit(0).cast(MONEY_SUM)
        return batch.select(
            "sale_day", "on_time_txn",
            F.coalesce(F.col("__on_sales").cast(MONEY_SUM), zero).alias("on_time_sales"),
            "late_txn",
            F.coalesce(F.col("__late_sales").cast(MONEY_SUM), zero).alias("late_sales"))

    return _run_complete(agg, result_dir, checkpoint, finish, trigger)


def top_titles_running(stream: DataFrame, movie: DataFrame, result_dir: str, checkpoint: str,
                       n: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the titles in the n highest distinct ticket totals up to date."""
    joined = _sales(stream).join(movie.select("movie_key", "title"), "movie_key")
    totals = joined.groupBy("title").agg(F.sum("tickets_sold").cast("bigint")
                                         .alias("tickets_sold"))

    def finish(batch: DataFrame) -> DataFrame:
        return top_n_per_group(batch, [], "tickets_sold", n, "title_rank")

    return _run_complete(totals, result_dir, checkpoint, finish, trigger)


def hourly_sales_watermarked(stream: DataFrame, result_dir: str, checkpoint: str,
                             lateness: str = "2 days",
                             trigger: dict | None = None) -> StreamingQuery:
    """Appends each UTC hour's sales to ``result_dir`` once the hour closes.

    Rows whose sale time is more than ``lateness`` behind the latest sale time
    seen may be dropped; state holds only the hours still open. Heartbeat rows
    move the watermark without being counted.
    """
    real = F.col("transaction_id").isNotNull()
    agg = (stream.withWatermark("sold_at", lateness)
           .groupBy(F.window("sold_at", "1 hour").alias("w"))
           .agg(F.sum(real.cast("int")).cast("bigint").alias("txn_count"),
                F.sum(F.when(real, F.col("total_price"))).alias("window_sales")))
    out = agg.where(F.col("txn_count") > 0).select(
        F.col("w.start").alias("window_start"), "txn_count",
        F.col("window_sales").cast(MONEY_SUM).alias("window_sales"))
    return (out.writeStream.outputMode("append").format("parquet")
            .option("path", result_dir).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def text_export_ingest(lines: DataFrame, fact_dir: str, quarantine_dir: str, checkpoint: str,
                       base_fact: DataFrame | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Parses the lines of arriving export files, appends invalid ones to the quarantine and
    appends sales whose id is neither in the fact nor appended before.

    Files arrive in source_file order, so the first line of an id wins across
    batches; inside a batch ``new_sales`` keeps the first (source_file,
    line_no). A replayed batch finds its ids already in the fact.
    """
    spark = lines.sparkSession

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        parsed = text_export.parse_lines(text_export.numbered_lines(batch)).persist()
        try:
            bad = parsed.where(F.col("reason").isNotNull()).select(
                "source_file", "line_no", "line", "reason")
            done = (spark.read.parquet(quarantine_dir).select("source_file", "line_no")
                    if exists(spark, quarantine_dir) else None)
            if done is not None:
                bad = bad.join(done, ["source_file", "line_no"], "left_anti")
            bad.write.mode("append").parquet(quarantine_dir)
            good = parsed.where(F.col("reason").isNull()).drop("line", "reason")
            stored = stored_ids_near(spark, fact_dir, good.select("transaction_id"))
            if base_fact is not None:
                stored = stored.unionByName(base_fact.select("transaction_id"))
            fresh = text_export.new_sales(good, stored)
            fresh.write.mode("append").partitionBy("sale_year").parquet(fact_dir)
        finally:
            parsed.unpersist()

    return (lines.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def run_until_done(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to process all input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


__all__ = ["weekly_sales", "city_browser_counts", "daily_sales_on_time",
           "top_titles_running", "hourly_sales_watermarked", "text_export_ingest",
           "read_result", "run_until_done"]
