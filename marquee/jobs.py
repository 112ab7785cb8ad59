"""Job entry points: one function per job, each taking (spark, source_dir).

``source_dir`` is a folder holding the raw star as Parquet tables named
transaction_ft, customer_dt, movie_dt, cinema_dt, promotion_dt, showing_dt and
fact_text_lines. Every job runs with its default parameters over the whole
folder and returns a DataFrame; jobs that write (loads, exports, streams)
write under a new folder in the cluster's shared folder
(``spark.checkpoint.dir``) and return their result or audit rows.

Run one from the command line with ``python -m marquee JOB SOURCE_DIR``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import (
    approximate, audiences, batch, customers, detail, dimensions, generate, models, quality, reports,
    sales, upkeep,
)
from marquee.schema import CINEMA_DT
from marquee.session import run_folder
from marquee.sources import jdbc, text_export, warehouse
from marquee.sources.star import read_star, stored_form, stored_forms, table_path


# --- the eight reports -------------------------------------------------------

def cinema_sales_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cinemas ranked inside each city by 2018 sales."""
    return reports.cinema_sales_rank(read_star(spark, source_dir))


def director_movie_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each director's titles ranked by sales to customers under 40 at purchase."""
    return reports.director_movie_rank(read_star(spark, source_dir))


def city_browser_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Browsers ranked inside each cinema city by online sales."""
    return reports.city_browser_rank(read_star(spark, source_dir))


def state_browser_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Browsers ranked inside each cinema state by online sales."""
    return reports.state_browser_rank(read_star(spark, source_dir))


def top_movies_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-10 distinct ticket totals of titles per gender in 2018, ties kept."""
    return reports.top_movies_by_gender(read_star(spark, source_dir))


def top_cinemas_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-5 distinct ticket totals of cinemas per city over 2014-2018, ties kept."""
    return reports.top_cinemas_by_city(read_star(spark, source_dir))


def weekly_sales_moving_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """2018 weekly sales with their trailing 8-week mean."""
    return reports.weekly_sales_moving_avg(read_star(spark, source_dir))


def top_moving_avg_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three 2018 weeks with the largest trailing 4-week mean."""
    return reports.top_moving_avg_weeks(read_star(spark, source_dir))


def city_peak_moving_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's peak trailing 4-week mean of weekly sales over 2010-2018."""
    return reports.city_peak_moving_avg(read_star(spark, source_dir))


# --- dimensions and audits ---------------------------------------------------

def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension covering 2014-2026 and every fact date_key."""
    return dimensions.calendar_dimension(spark, read_star(spark, source_dir).fact)


def customer_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with one-line addresses and age bands."""
    return dimensions.customer_dimension_build(read_star(spark, source_dir).customer)


def cinema_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cinema dimension with hall size bands."""
    return dimensions.cinema_dimension_build(read_star(spark, source_dir).cinema)


def promotion_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The promotion dimension with descriptions and discounts."""
    return dimensions.promotion_dimension_build(read_star(spark, source_dir).promotion)


def showing_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The show-slot dimension with the part of day."""
    return dimensions.showing_dimension_build(read_star(spark, source_dir).showing)


def age_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale of a known customer with the customer's age at purchase."""
    return dimensions.age_at_purchase(read_star(spark, source_dir))


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """A dense, repeatable key for each distinct customer natural key."""
    return dimensions.assign_surrogate_keys(read_star(spark, source_dir))


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One audit row with the row count of each star table."""
    return dimensions.table_counts(read_star(spark, source_dir))


# --- quality ------------------------------------------------------------------


def dedupe_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first arrival of each transaction id."""
    return quality.dedupe_transactions(read_star(spark, source_dir))


def dedupe_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer key with the canonical key of its natural key; writes the
    deduplicated dimension and the re-pointed fact to a new folder."""
    star = read_star(spark, source_dir)
    quality.write_customer_repair(star, run_folder(spark, "customer-repair"))
    return quality.dedupe_customer_dimension(star)


def fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension, sales whose key has no dimension row."""
    return quality.fact_orphan_keys(read_star(spark, source_dir))


def customer_natural_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys loaded under several customer keys."""
    return quality.customer_natural_key_duplicates(read_star(spark, source_dir))


def standardize_fact_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical payment-method and browser spellings per sale."""
    return quality.standardize_fact_categories(read_star(spark, source_dir))


def fact_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw fact's shares, means and coverage, one row per metric."""
    return quality.fact_profile(read_star(spark, source_dir))


def validate_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first warehouse rule each raw sale breaks, or null; writes the clean
    and the quarantined rows to a new folder."""
    checked = quality.write_rule_split(read_star(spark, source_dir), run_folder(spark, "rule-split"))
    return checked.select("transaction_id", "loaded_at", "reason")


def fact_quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale year and rule, the raw sale rows the warehouse rules quarantine."""
    return quality.fact_quarantine_summary(read_star(spark, source_dir))


def missing_city_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """City-weeks of 2014-2018 without any sale."""
    return quality.missing_city_weeks(read_star(spark, source_dir))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month, how late rows arrive after the sale."""
    return quality.late_arrival_profile(read_star(spark, source_dir))


# --- sales --------------------------------------------------------------------


def sales_by_age_band_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per year and age band at purchase."""
    return sales.sales_by_age_band_at_purchase(read_star(spark, source_dir))


def city_weekly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly sales per cinema city."""
    return sales.city_weekly_sales(read_star(spark, source_dir))


def city_weekly_moving_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's weekly sales with a trailing 4-week mean."""
    return sales.city_weekly_moving_avg(read_star(spark, source_dir))


def weekly_sales_exponential_smoothing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's weekly sales, exponentially smoothed."""
    return sales.weekly_sales_exponential_smoothing(read_star(spark, source_dir))


def monthly_sales_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets and sales per month and genre."""
    return sales.monthly_sales_by_genre(read_star(spark, source_dir))


def top_directors_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, directors in the five highest sales totals."""
    return sales.top_directors_by_year(read_star(spark, source_dir))


def promotion_type_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and price per ticket per promotion type."""
    return sales.promotion_type_effect(read_star(spark, source_dir))


def online_share_by_city_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online share of sales per city and year."""
    return sales.online_share_by_city_year(read_star(spark, source_dir))


def paymethod_mix_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment-method mix within each channel."""
    return sales.paymethod_mix_by_channel(read_star(spark, source_dir))


def sales_by_day_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by part of day and weekend or weekday."""
    return sales.sales_by_day_period(read_star(spark, source_dir))


def cinema_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cinema's yearly sales and growth on the previous year."""
    return sales.cinema_yoy_growth(read_star(spark, source_dir))


def movie_sales_after_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie, sales before, during and after its opening 28 days."""
    return sales.movie_sales_after_release(read_star(spark, source_dir))


def hall_size_ticket_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets and transactions per hall size band and year."""
    return sales.hall_size_ticket_totals(read_star(spark, source_dir))


def genre_rank_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genres ranked inside each city by tickets."""
    return sales.genre_rank_by_city(read_star(spark, source_dir))


def weekly_sales_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ISO week's sales next to the previous year's."""
    return sales.weekly_sales_year_over_year(read_star(spark, source_dir))


def sales_cube_city_genre_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales over every subset of city, genre and year."""
    return sales.sales_cube_city_genre_year(read_star(spark, source_dir))


def cast_member_sales_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """People in the movies' casts ranked by their movies' sales."""
    return sales.cast_member_sales_rank(read_star(spark, source_dir))


def net_sales_after_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with their linked refunds netted against them."""
    return detail.net_sales_after_refunds(read_star(spark, source_dir))


def wide_sales_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every sale with its dimensions' attributes to a new folder; the rows written."""
    path = run_folder(spark, "wide-sales")
    detail.wide_sales_table(read_star(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)


# --- customers ----------------------------------------------------------------


def top_customers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city, customers in the ten highest spending totals."""
    return customers.top_customers_by_city(read_star(spark, source_dir))


def repeat_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the share of customers buying at least twice."""
    return customers.repeat_customer_share(read_star(spark, source_dir))


def customer_spend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, sales, tickets, spend and first and last day."""
    return customers.customer_spend_summary(read_star(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by first-purchase year, active in each later year."""
    return customers.customer_cohort_retention(read_star(spark, source_dir))


# --- loads, exports and audits -------------------------------------------------

def run_all_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the eight reports into a new output folder; one row per report."""
    return batch.run_all_reports(read_star(spark, source_dir), run_folder(spark, "reports"))


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the raw star into a new warehouse folder; the count audit row."""
    return warehouse.load_warehouse(spark, read_star(spark, source_dir),
                                    run_folder(spark, "warehouse"))


def require_empty_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a load into the folder's fact table may start, with its row count."""
    return warehouse.fact_table_guard(spark, table_path(source_dir, "transaction_ft"))


def parse_fact_text_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the valid export lines; invalid lines go to a quarantine folder."""
    good, bad = text_export.split_lines(read_star(spark, source_dir).text_lines)
    bad.write.parquet(run_folder(spark, "quarantine"))
    return good


def export_fact_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the fact as tab-separated text files; returns the lines read back."""
    folder = run_folder(spark, "fact-text")
    text_export.write_fact_text(read_star(spark, source_dir).fact, folder)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def load_fact_from_text_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges the export's new sales into a fact folder; returns the added rows."""
    star = read_star(spark, source_dir)
    root = run_folder(spark, "text-merge")
    return text_export.merge_text_export(
        spark, star.text_lines, f"{root}/transaction_ft", f"{root}/quarantine",
        f"{root}/staging", base_fact=star.fact)


def _new_database() -> str:
    """The address of a new, empty database inside this process."""
    return f"jdbc:derby:memory:marquee_{uuid.uuid4().hex[:12]};create=true"


def relational_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the warehouse tables into an embedded in-process database and runs the
    eight reports on the tables read back; row counts of both."""
    return upkeep.relational_warehouse(spark, read_star(spark, source_dir), _new_database())


def update_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brings a new warehouse folder up to date: load, text export and reports."""
    return upkeep.update_warehouse(spark, read_star(spark, source_dir), run_folder(spark, "warehouse"))


def daily_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per cinema and day, kept by a new warehouse through a load and a merge."""
    return upkeep.daily_sales_rollup(spark, read_star(spark, source_dir), run_folder(spark, "warehouse"))


def append_missing_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads a new warehouse and gives each sale key without a dimension row a
    placeholder row; the appended keys."""
    star, folder = read_star(spark, source_dir), run_folder(spark, "warehouse")
    warehouse.load_warehouse(spark, star, folder)
    return upkeep.append_missing_dimension_rows(star.fact, folder)


def jdbc_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends cinema_dt to an embedded in-process database and reads it back."""
    url = _new_database()
    cinemas = read_star(spark, source_dir).cinema.select(*CINEMA_DT.fieldNames())
    return jdbc.roundtrip(cinemas, url, "cinema_dt", "cinema_key")


# --- synthetic generation -------------------------------------------------------

def seeded_uniform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repeatable draw of stream 'sale' (seed 42) for every transaction id."""
    return generate.seeded_uniform_draws(read_star(spark, source_dir).fact, "sale",
                                         id_col="transaction_id")


def generate_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """200,000 synthetic customers, with the column types of the folder's customer_dt."""
    return generate.in_form_of(generate.generate_customer_dimension(spark, 200_000), stored_form(spark, source_dir, "customer_dt"))


def generate_movie_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """5,000 synthetic movies, with the column types of the folder's movie_dt."""
    return generate.in_form_of(generate.generate_movie_dimension(spark, 5_000), stored_form(spark, source_dir, "movie_dt"))


def generate_cinema_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """300 synthetic cinemas, with the column types of the folder's cinema_dt."""
    return generate.in_form_of(generate.generate_cinema_dimension(spark, 300), stored_form(spark, source_dir, "cinema_dt"))


def generate_promotion_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """200 synthetic promotions, with the column types of the folder's promotion_dt."""
    return generate.in_form_of(generate.generate_promotion_dimension(spark, 200), stored_form(spark, source_dir, "promotion_dt"))


def generate_showing_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 72 synthetic show slots, with the column types of the folder's showing_dt."""
    return generate.in_form_of(generate.generate_showing_dimension(spark, 72), stored_form(spark, source_dir, "showing_dt"))


def generate_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """A million synthetic sales whose keys are sampled from the folder's dimensions."""
    star = read_star(spark, source_dir)
    return generate.generate_sales_fact(star.customer, star.movie, star.cinema,
                                        star.promotion, star.showing)


def populate_synthetic_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """A synthetic warehouse of the default sizes in a new folder, with the column types
    of the source folder's tables; the count audit row."""
    return warehouse.populate_synthetic_warehouse(
        spark, run_folder(spark, "synthetic-warehouse"), forms=stored_forms(spark, source_dir))


# --- estimates and models ------------------------------------------------------

def similar_movies_by_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each movie, the five movies whose customers overlap its own most."""
    return audiences.similar_movies_by_audience(read_star(spark, source_dir))


def approx_distinct_customers_by_city_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and year, transactions and an HLL estimate of distinct customers."""
    return approximate.approx_distinct_customers_by_city_year(read_star(spark, source_dir))


def approx_unit_price_quantiles_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city, approximate median and 90th percentile of the price per ticket."""
    return approximate.approx_unit_price_quantiles_by_city(read_star(spark, source_dir))


def sampled_sales_estimate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly transactions and sales estimated from a 1% sample."""
    return approximate.sampled_sales_estimate_by_year(read_star(spark, source_dir))


def heavy_hitter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys holding at least 0.05% of all sale rows, with their share."""
    return approximate.heavy_hitter_customers(read_star(spark, source_dir))


def online_purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out sales scored with a learned probability of buying online."""
    return models.online_purchase_propensity(read_star(spark, source_dir))


def weekly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's weekly sales forecast for the 13 weeks after ISO week 2025-52."""
    return models.weekly_sales_forecast(read_star(spark, source_dir))


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and spending."""
    return models.customer_segments_kmeans(read_star(spark, source_dir))


def movie_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten movies that suit each customer best among those not yet bought."""
    return models.movie_recommendations(read_star(spark, source_dir))
