"""Synthetic star generation as distributed jobs.

Every table starts from ``spark.range`` and every value is a seeded draw of
(seed, column stream, row id) - see ``marquee.functions.draws`` - so the
same parameters give identical tables at any partition count or cluster
size, and no row ever passes through the driver. Names, titles and
addresses are assembled from invented syllables, never taken from real
people.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.bands import (
    age_group, approx_age_years, day_period, hall_size, time_of_day,
)
from marquee.functions.calendar import sale_year
from marquee.functions.draws import (
    bernoulli, clipped_lognormal, line_total, null_unless, seeded_uniform, uniform_choice,
    uniform_date, uniform_int, uniform_real, weighted_choice,
)
from marquee.functions.text import join_names, label, title_case
from marquee.operators.keys import dense_keys
from marquee.schema import (
    BROWSERS, CALENDAR_END, CALENDAR_START, CITIES, COUNTRIES, DIRECTOR_COUNT,
    FIRST_TRANSACTION_ID, GENRES, LANGUAGES, MAX_SHOWINGS, PAYMETHODS_OFFLINE,
    PAYMETHODS_ONLINE, PROMOTION_TYPES, SLOTS_PER_HOUR, STARS, TICKET_WEIGHTS,
)

DEFAULT_AS_OF = _dt.date(2026, 12, 31)
ROWS_PER_PARTITION = 1_000_000

# Invented syllables that names, titles and places are assembled from.
ONSETS = ["Al", "Bra", "Cor", "Da", "El", "Fen", "Gal", "Har", "Is", "Jo", "Ka", "Lor", "Mar",
          "Nel", "Or", "Pe", "Quin", "Ro", "Sa", "Tor", "Ul", "Ve", "Wyn", "Xa", "Yor", "Zel"]
ENDINGS = ["an", "en", "ia", "o", "is", "eth", "ur", "ine", "el", "a", "ric", "ora"]
FAMILY_ENDINGS = ["wood", "field", "ford", "mere", "dale", "brook", "stone", "vale", "ton",
                  "by", "wick", "holt"]
TITLE_SYLLABLES = ["bar", "cel", "dun", "far", "gol", "hest", "ith", "jor", "kel", "lum", "mor",
                   "nax", "ost", "pel", "quar", "rin", "sol", "tav", "umb", "vex", "wen", "yr"]
STREET_SUFFIXES = ["St", "Ave", "Rd", "Ln", "Blvd", "Ct", "Way", "Dr"]
STATE_CODES = ["AZ", "CA", "CO", "FL", "GA", "IL", "ME", "NY", "OH", "OR", "PA", "TX", "WA"]


def _rows(spark: SparkSession, n: int) -> DataFrame:
    """ids 0..n-1 in partitions of at most a million rows, spread over at least
    the cluster's default parallelism. Values depend on the id only, so the
    partition count changes file layout, never table content."""
    parts = max(1, -(-n // ROWS_PER_PARTITION), min(n, spark.sparkContext.defaultParallelism))
    return spark.range(0, n, 1, parts)


def _u(stream: str | Column, seed: int, row: str | Column = "id") -> Column:
    return seeded_uniform(row, stream, seed)


def _word(prefix: str, seed: int, row: str | Column = "id") -> Column:
    """An invented capitalised word of two title syllables."""
    first = uniform_choice(_u(F.concat(F.lit(prefix), F.lit("_a")), seed, row), TITLE_SYLLABLES)
    second = uniform_choice(_u(F.concat(F.lit(prefix), F.lit("_b")), seed, row), TITLE_SYLLABLES)
    return F.initcap(F.concat(first, second))


def person_name(prefix: str | Column, seed: int, row: str | Column = "id") -> Column:
    """An invented 'First Last' name."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix

    def u(tag: str) -> Column:
        return _u(F.concat(p, F.lit(tag)), seed, row)

    first = F.concat(uniform_choice(u("_fo"), ONSETS), uniform_choice(u("_fe"), ENDINGS))
    last = F.concat(uniform_choice(u("_lo"), ONSETS), F.lower(uniform_choice(u("_le"), ENDINGS)),
                    uniform_choice(u("_lf"), FAMILY_ENDINGS))
    return F.concat_ws(" ", first, last)


def street_address(prefix: str, seed: int) -> Column:
    """An invented street address: number, street name and suffix."""
    number = uniform_int(_u(f"{prefix}_no", seed), 1, 99999).cast("string")
    return F.concat_ws(" ", number, _word(f"{prefix}_street", seed),
                       uniform_choice(_u(f"{prefix}_sfx", seed), STREET_SUFFIXES))


def postal_address(prefix: str, seed: int) -> Column:
    """An invented one-line postal address: street, town, state and ZIP code."""
    zip_code = F.lpad(uniform_int(_u(f"{prefix}_zip", seed), 501, 99950).cast("string"), 5, "0")
    town = _word(f"{prefix}_town", seed)
    state = uniform_choice(_u(f"{prefix}_state", seed), STATE_CODES)
    return F.concat_ws(", ", street_address(prefix, seed), town,
                       F.concat_ws(" ", state, zip_code))


def in_form_of(generated: DataFrame, form: T.StructType) -> DataFrame:
    """Generated rows with the types that a stored table has for the same columns.

    Derived columns that the table lacks are kept as they are.
    """
    types = {f.name: f.dataType for f in generated.schema.fields} | {f.name: f.dataType for f in form.fields}
    return generated.select(*[F.col(c).cast(types[c]).alias(c) for c in generated.columns])


def generate_customer_dimension(spark: SparkSession, n: int = 200_000, seed: int = 42,
                                as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """n customers keyed 1..n with invented names and addresses, birth dates
    giving ages 15 to 80 at ``as_of``, gender M or F, and the age band."""
    dob = uniform_date(_u("dob", seed), F.add_months(F.lit(as_of), -80 * 12),
                       F.add_months(F.lit(as_of), -15 * 12))
    return _rows(spark, n).select(
        (F.col("id") + 1).alias("customer_key"),
        (F.col("id") + 1).alias("customer_id"),
        person_name("name", seed).alias("name"),
        dob.alias("dob"),
        postal_address("addr", seed).alias("address"),
        F.when(_u("gender", seed) < 0.5, F.lit("M")).otherwise(F.lit("F")).alias("gender"),
    ).withColumn("age_group", age_group(approx_age_years("dob", F.lit(as_of))))


def generate_movie_dimension(spark: SparkSession, n: int = 5_000, seed: int = 42) -> DataFrame:
    """n movies keyed 1..n: release date 2000-2026, language, star, country,
    genre and director drawn uniformly, 2 to 6 invented cast names and an
    invented two-word title."""
    cast_size = uniform_int(_u("cast_size", seed), 2, 6).cast("int")
    cast = F.transform(F.sequence(F.lit(1), cast_size),
                       lambda i: person_name(F.concat(F.lit("cast"), i.cast("string")), seed))
    director = F.concat(F.lit("Director "),
                        uniform_int(_u("director", seed), 1, DIRECTOR_COUNT).cast("string"))
    return _rows(spark, n).select(
        (F.col("id") + 1).alias("movie_key"),
        (F.col("id") + 1).alias("movie_id"),
        uniform_date(_u("release", seed), _dt.date(2000, 1, 1), _dt.date(2026, 12, 31))
        .alias("release_date"),
        uniform_choice(_u("language", seed), LANGUAGES).alias("language"),
        uniform_choice(_u("star", seed), STARS).alias("star"),
        join_names(cast).alias("movie_cast"),
        uniform_choice(_u("country", seed), COUNTRIES).alias("country"),
        title_case(_word("title1", seed), _word("title2", seed)).alias("title"),
        uniform_choice(_u("genre", seed), GENRES).alias("genre"),
        director.alias("director"),
    )


def generate_cinema_dimension(spark: SparkSession, n: int = 300, seed: int = 42) -> DataFrame:
    """n cinemas keyed 1..n named 'Cinema <id>', in one of twelve city and
    state pairs, with 80 to 350 seats, the hall size band and a street address."""
    pairs = F.array(*[F.struct(F.lit(c).alias("city"), F.lit(s).alias("state"))
                      for c, s in CITIES])
    pick = F.get(pairs, F.floor(_u("city", seed) * F.lit(len(CITIES))).cast("int"))
    capacity = uniform_int(_u("capacity", seed), 80, 350).cast("int")
    return _rows(spark, n).select(
        (F.col("id") + 1).alias("cinema_key"),
        (F.col("id") + 1).alias("cinema_id"),
        label(F.lit("Cinema"), (F.col("id") + 1).cast("string")).alias("cinema_name"),
        pick["city"].alias("city"), pick["state"].alias("state"),
        capacity.alias("hall_capacity"),
        hall_size(capacity).alias("hall_size"),
        street_address("street", seed).alias("address"),
    )


def generate_promotion_dimension(spark: SparkSession, n: int = 200, seed: int = 42) -> DataFrame:
    """n promotions keyed 1..n of six equally likely types; discount 0 for
    'None', otherwise uniform on 5 to 35 rounded to cents."""
    kind = uniform_choice(_u("promo_type", seed), PROMOTION_TYPES)
    discount = F.when(kind == F.lit("None"), F.lit(0)).otherwise(
        F.round(uniform_real(_u("discount", seed), 5.0, 35.0), 2))
    return _rows(spark, n).select(
        (F.col("id") + 1).alias("promotion_key"),
        (F.col("id") + 1).alias("promotion_id"),
        kind.alias("promotion_type"),
        F.concat(kind, F.lit(" promotion")).alias("description"),
        discount.cast("decimal(5,2)").alias("discount"),
    )


def generate_showing_dimension(spark: SparkSession, n: int = MAX_SHOWINGS,
                               seed: int = 42) -> DataFrame:
    """min(n, 72) show slots: three per hour from midnight, each at a random
    quarter hour, dated 2014-01-01, with the part of day."""
    m = min(n, MAX_SHOWINGS)
    hour = (F.col("id") / F.lit(SLOTS_PER_HOUR)).cast("int")
    minute = uniform_choice(_u("minute", seed), [0, 15, 30, 45])
    return _rows(spark, m).select(
        (F.col("id") + 1).alias("showing_key"),
        (F.col("id") + 1).alias("showing_id"),
        F.lit(_dt.date(2014, 1, 1)).alias("show_date"),
        time_of_day(hour, minute).alias("show_time"),
        hour.alias("hour"),
        day_period(hour).alias("period"),
    )


def _key_stats(dims: list[tuple[DataFrame, str]]) -> list[tuple[int, int, int]]:
    """(min, max, distinct count) of each dimension key, in one job."""
    parts = None
    for i, (dim, key) in enumerate(dims):
        one = dim.agg(F.min(key).alias("lo"), F.max(key).alias("hi"),
                      F.count_distinct(key).alias("m")).select(F.lit(i).alias("i"), "lo", "hi", "m")
        parts = one if parts is None else parts.unionByName(one)
    rows = {r["i"]: (r["lo"], r["hi"], r["m"]) for r in parts.collect()}
    return [rows[i] for i in range(len(dims))]


def _key_sampler(dim: DataFrame, key: str, stats: tuple[int, int, int], ordinal: Column,
                 rows: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: the dimension key at position ``ordinal`` (0-based) of the
    dimension's distinct keys.

    Dense keys (min..max without gaps) map arithmetically with no join; other
    key sets are numbered by ``dense_keys`` and joined on the position.
    """
    lo, hi, m = stats
    if m == 0:
        raise ValueError(f"cannot sample {key}: the dimension is empty")
    position = (F.floor(ordinal * F.lit(m))).cast("bigint")
    if hi - lo + 1 == m:
        return rows.withColumn(name, F.lit(lo).cast("bigint") + position)
    numbered = dense_keys(dim, key, "__pos").select(
        (F.col("__pos") - 1).alias(f"__pos_{name}"), F.col(key).alias(name))
    return (rows.withColumn(f"__pos_{name}", position)
            .join(numbered, f"__pos_{name}", "left").drop(f"__pos_{name}"))


def generate_sales_fact(customer: DataFrame, movie: DataFrame, cinema: DataFrame,
                        promotion: DataFrame, showing: DataFrame, n: int = 1_000_000,
                        seed: int = 42, days: int = 4748) -> DataFrame:
    """n ticket sales with transaction ids 10,000,000 upward, keys sampled
    uniformly with replacement from each dimension (a promotion in 35% of
    sales), 45% online with a browser, channel-specific payment methods,
    1 to 6 tickets and a clipped lognormal unit price."""
    spark = customer.sparkSession
    rows = _rows(spark, n)
    rows = rows.select(
        "id",
        (F.lit(FIRST_TRANSACTION_ID) + F.col("id")).alias("transaction_id"),
        uniform_int(_u("date_key", seed), 1, days).alias("date_key"),
    )
    keyed = [(customer, "customer_key", "customer"), (movie, "movie_key", "movie"),
             (cinema, "cinema_key", "cinema"), (promotion, "promotion_key", "promotion"),
             (showing, "showing_key", "showing")]
    stats = _key_stats([(dim, key) for dim, key, _ in keyed])
    for (dim, key, stream), st in zip(keyed, stats):
        rows = _key_sampler(dim, key, st, _u(stream, seed), rows, key)
    online = bernoulli(_u("online", seed), 0.45)
    tickets = weighted_choice(_u("tickets", seed), [1, 2, 3, 4, 5, 6], TICKET_WEIGHTS)
    unit = clipped_lognormal(_u("price_a", seed), _u("price_b", seed))
    out = rows.select(
        "transaction_id", "date_key", "customer_key", "movie_key", "cinema_key",
        null_unless(bernoulli(_u("promoted", seed), 0.35), F.col("promotion_key"))
        .alias("promotion_key"),
        "showing_key",
        F.when(online, uniform_choice(_u("pay_online", seed), PAYMETHODS_ONLINE))
        .otherwise(uniform_choice(_u("pay_offline", seed), PAYMETHODS_OFFLINE)).alias("paymethod"),
        online.alias("is_online"),
        null_unless(online, uniform_choice(_u("browser", seed), BROWSERS)).alias("browser"),
        tickets.cast("int").alias("tickets_sold"),
        line_total(unit, tickets).alias("total_price"),
    )
    return out.withColumn("sale_year", sale_year())


def seeded_uniform_draws(ids: DataFrame, stream: str, seed: int = 42,
                         id_col: str = "id") -> DataFrame:
    """(id, u) for every distinct id: the repeatable uniform draw of the stream."""
    distinct = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return distinct.select("id", seeded_uniform("id", stream, seed).alias("u"))


SEEDED_UNIFORM_SQL = """
SELECT DISTINCT transaction_id AS id,
  (CAST(('0x' || substr(md5('42:sale:' || CAST(transaction_id AS VARCHAR)), 1, 8)) AS UBIGINT)
   + 0.5) / 4294967296.0 AS u
FROM transaction_ft WHERE transaction_id IS NOT NULL
"""

__all__ = ["generate_customer_dimension", "generate_movie_dimension", "generate_cinema_dimension",
           "generate_promotion_dimension", "generate_showing_dimension", "generate_sales_fact",
           "seeded_uniform_draws", "CALENDAR_START", "CALENDAR_END"]


def _u_sql(stream: str, seed: int = 42, row: str = "id") -> str:
    return (f"((CAST(('0x' || substr(md5('{seed}:{stream}:' || CAST({row} AS VARCHAR)), 1, 8))"
            f" AS UBIGINT) + 0.5) / 4294967296.0)")


def _pick_sql(values: list, stream: str) -> str:
    items = ", ".join(repr(v) for v in values)
    return f"([{items}][CAST(floor({_u_sql(stream)} * {len(values)}) AS INTEGER) + 1])"


def _int_sql(stream: str, lo: int, hi: int) -> str:
    return f"CAST({lo} + floor({_u_sql(stream)} * {hi - lo + 1}) AS BIGINT)"


def _word_sql(prefix: str) -> str:
    w = f"({_pick_sql(TITLE_SYLLABLES, prefix + '_a')} || {_pick_sql(TITLE_SYLLABLES, prefix + '_b')})"
    return f"(upper(left({w}, 1)) || substr({w}, 2))"


_CITY_PAIRS = ", ".join(f"{{'city': '{c}', 'state': '{s}'}}" for c, s in CITIES)

GENERATE_SHOWING_DIMENSION_SQL = f"""
SELECT id + 1 AS showing_key, id + 1 AS showing_id, DATE '2014-01-01' AS show_date,
  printf('%02d:%02d:00', CAST(id // 3 AS INTEGER), {_pick_sql([0, 15, 30, 45], 'minute')})
    AS show_time,
  CAST(id // 3 AS INTEGER) AS hour,
  CASE WHEN id // 3 BETWEEN 6 AND 11 THEN 'Morning' WHEN id // 3 BETWEEN 12 AND 17
       THEN 'Afternoon' ELSE 'Night' END AS period
FROM (SELECT range AS id FROM range(72))
"""

GENERATE_PROMOTION_DIMENSION_SQL = f"""
WITH t AS (SELECT range AS id, {_pick_sql(PROMOTION_TYPES, 'promo_type')} AS kind
           FROM range(200))
SELECT id + 1 AS promotion_key, id + 1 AS promotion_id, kind AS promotion_type,
  kind || ' promotion' AS description,
  CAST(CASE WHEN kind = 'None' THEN 0 ELSE round(5.0 + {_u_sql('discount')} * 30.0, 2) END
       AS DECIMAL(5,2)) AS discount
FROM t
"""

GENERATE_CINEMA_DIMENSION_SQL = f"""
WITH t AS (
  SELECT range AS id,
    [{_CITY_PAIRS}][CAST(floor({_u_sql('city')} * {len(CITIES)}) AS INTEGER) + 1] AS pair,
    CAST({_int_sql('capacity', 80, 350)} AS INTEGER) AS cap
  FROM range(300))
SELECT id + 1 AS cinema_key, id + 1 AS cinema_id, 'Cinema ' || CAST(id + 1 AS VARCHAR) AS cinema_name,
  pair.city AS city, pair.state AS state, cap AS hall_capacity,
  CASE WHEN cap < 140 THEN 'Small' WHEN cap < 240 THEN 'Mid' ELSE 'Large' END AS hall_size,
  CAST({_int_sql('street_no', 1, 99999)} AS VARCHAR) || ' ' || {_word_sql('street_street')}
    || ' ' || {_pick_sql(STREET_SUFFIXES, 'street_sfx')} AS address
FROM t
"""


def _person_sql(prefix: str) -> str:
    """The SQL of ``person_name``; ``prefix`` is a SQL string expression."""
    def u(tag: str) -> str:
        stream = f"{prefix} || '{tag}'"
        return (f"((CAST(('0x' || substr(md5('42:' || {stream} || ':' || CAST(id AS VARCHAR)), 1, 8))"
                f" AS UBIGINT) + 0.5) / 4294967296.0)")

    def pick(values: list, tag: str) -> str:
        items = ", ".join(repr(v) for v in values)
        return f"[{items}][CAST(floor({u(tag)} * {len(values)}) AS INTEGER) + 1]"

    first = f"({pick(ONSETS, '_fo')} || {pick(ENDINGS, '_fe')})"
    last = f"({pick(ONSETS, '_lo')} || lower({pick(ENDINGS, '_le')}) || {pick(FAMILY_ENDINGS, '_lf')})"
    return f"({first} || ' ' || {last})"


GENERATE_CUSTOMER_DIMENSION_SQL = f"""
WITH t AS (
  SELECT range AS id,
    DATE '1946-12-31' + CAST(floor({_u_sql('dob')} * (DATE '2011-12-31' - DATE '1946-12-31' + 1))
                             AS INTEGER) AS dob
  FROM range(200000))
SELECT id + 1 AS customer_key, id + 1 AS customer_id, {_person_sql("'name'")} AS name, dob,
  CAST({_int_sql('addr_no', 1, 99999)} AS VARCHAR) || ' ' || {_word_sql('addr_street')} || ' '
    || {_pick_sql(STREET_SUFFIXES, 'addr_sfx')} || ', ' || {_word_sql('addr_town')} || ', '
    || {_pick_sql(STATE_CODES, 'addr_state')} || ' '
    || lpad(CAST({_int_sql('addr_zip', 501, 99950)} AS VARCHAR), 5, '0') AS address,
  CASE WHEN {_u_sql('gender')} < 0.5 THEN 'M' ELSE 'F' END AS gender,
  CASE WHEN floor((DATE '2026-12-31' - dob) / 365) <= 20 THEN '0-20'
       WHEN floor((DATE '2026-12-31' - dob) / 365) <= 30 THEN '21-30'
       WHEN floor((DATE '2026-12-31' - dob) / 365) <= 40 THEN '31-40'
       WHEN floor((DATE '2026-12-31' - dob) / 365) <= 50 THEN '41-50' ELSE '51+' END AS age_group
FROM t
"""

GENERATE_MOVIE_DIMENSION_SQL = f"""
WITH t AS (SELECT range AS id, {_int_sql('cast_size', 2, 6)} AS k
           FROM range(5000))
SELECT id + 1 AS movie_key, id + 1 AS movie_id,
  DATE '2000-01-01' + CAST(floor({_u_sql('release')} * (DATE '2026-12-31' - DATE '2000-01-01' + 1))
                           AS INTEGER) AS release_date,
  {_pick_sql(LANGUAGES, 'language')} AS language, {_pick_sql(STARS, 'star')} AS star,
  array_to_string(list_transform(range(1, k + 1),
      lambda i: {_person_sql("'cast' || CAST(i AS VARCHAR)")}), ', ') AS movie_cast,
  {_pick_sql(COUNTRIES, 'country')} AS country,
  {_word_sql('title1')} || ' ' || {_word_sql('title2')} AS title,
  {_pick_sql(GENRES, 'genre')} AS genre,
  'Director ' || CAST({_int_sql('director', 1, DIRECTOR_COUNT)} AS VARCHAR) AS director
FROM t
"""


def _tickets_sql() -> str:
    edges, total = [], 0.0
    for w in TICKET_WEIGHTS[:-1]:
        total += w
        edges.append(total)
    arms = " ".join(f"WHEN {_u_sql('tickets')} < {e!r} THEN {i + 1}" for i, e in enumerate(edges))
    return f"CASE {arms} ELSE {len(TICKET_WEIGHTS)} END"


def _sampled_key_sql(table: str, key: str, stream: str) -> str:
    keys = f"(SELECT list(DISTINCT {key} ORDER BY {key}) FROM {table} WHERE {key} IS NOT NULL)"
    return f"{keys}[CAST(floor({_u_sql(stream)} * len({keys})) AS INTEGER) + 1]"


GENERATE_SALES_FACT_SQL = f"""
WITH t AS (
  SELECT range AS id, {_u_sql('online')} < 0.45 AS online, {_tickets_sql()} AS tickets,
    least(greatest(exp(2.3 + 0.25 * sqrt(-2.0 * ln({_u_sql('price_a')}))
                       * cos({2 * math.pi!r} * {_u_sql('price_b')})), 6.0), 30.0) AS unit
  FROM range(1000000))
SELECT {FIRST_TRANSACTION_ID} + id AS transaction_id, {_int_sql('date_key', 1, 4748)} AS date_key,
  {_sampled_key_sql('customer_dt', 'customer_key', 'customer')} AS customer_key,
  {_sampled_key_sql('movie_dt', 'movie_key', 'movie')} AS movie_key,
  {_sampled_key_sql('cinema_dt', 'cinema_key', 'cinema')} AS cinema_key,
  CASE WHEN {_u_sql('promoted')} < 0.35
       THEN {_sampled_key_sql('promotion_dt', 'promotion_key', 'promotion')} END AS promotion_key,
  {_sampled_key_sql('showing_dt', 'showing_key', 'showing')} AS showing_key,
  CASE WHEN online THEN {_pick_sql(PAYMETHODS_ONLINE, 'pay_online')}
       ELSE {_pick_sql(PAYMETHODS_OFFLINE, 'pay_offline')} END AS paymethod,
  online AS is_online,
  CASE WHEN online THEN {_pick_sql(BROWSERS, 'browser')} END AS browser,
  CAST(tickets AS INTEGER) AS tickets_sold,
  CAST(round_even(unit * tickets, 2) AS DECIMAL(12,2)) AS total_price,
  CAST(year(DATE '2013-12-31' + CAST({_int_sql('date_key', 1, 4748)} AS INTEGER)) AS INTEGER)
    AS sale_year
FROM t
"""
