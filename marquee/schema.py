"""Declared schemas, vocabularies and fixed constants of the cinema star.

Raw tables are always read with these schemas, never inferred, so a job sees
the same types whatever files it is pointed at.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Day zero of the fact's date_key: date_key 1 is 2014-01-01.
DATE_KEY_EPOCH = _dt.date(2013, 12, 31)

# Calendar span of the warehouse's date dimension.
CALENDAR_START = _dt.date(2014, 1, 1)
CALENDAR_END = _dt.date(2026, 12, 31)

# Vocabularies of the sales channels (canonical spellings).
BROWSERS = ["Chrome", "Safari", "Firefox", "Edge", "Opera", "Brave"]
PAYMETHODS_ONLINE = ["Card", "ApplePay", "GooglePay", "PayPal"]
PAYMETHODS_OFFLINE = ["Cash", "Card"]
PAYMETHODS = ["Card", "ApplePay", "GooglePay", "PayPal", "Cash"]

# City and state pairs used when generating cinemas.
CITIES = [
    ("New York", "NY"), ("Los Angeles", "CA"), ("Chicago", "IL"), ("Houston", "TX"),
    ("Phoenix", "AZ"), ("Philadelphia", "PA"), ("San Antonio", "TX"), ("San Diego", "CA"),
    ("Dallas", "TX"), ("San Jose", "CA"), ("Austin", "TX"), ("Jacksonville", "FL"),
]

# Movie attribute pools used when generating movies.
LANGUAGES = ["English", "Spanish", "French", "Arabic", "Hindi", "Korean", "Japanese"]
GENRES = ["Action", "Comedy", "Drama", "Sci-Fi", "Horror", "Romance", "Thriller", "Animation"]
COUNTRIES = ["USA", "UK", "France", "India", "Korea", "Japan", "Canada", "Egypt"]
STARS = ["Star A", "Star B", "Star C", "Star D", "Star E"]
DIRECTOR_COUNT = 400  # directors are named "Director 1" .. "Director 400"

# Promotion types; "None" is a real type name, not a missing value.
PROMOTION_TYPES = ["None", "Student", "Weekend", "Holiday", "Member", "BOGO"]

# Ticket count distribution of a purchase: 1..6 tickets with these weights.
TICKET_WEIGHTS = [0.55, 0.25, 0.10, 0.06, 0.03, 0.01]

# Show slots: three per hour from midnight, at most 72.
SLOTS_PER_HOUR = 3
MAX_SHOWINGS = 72

# Transaction ids of generated sales start here.
FIRST_TRANSACTION_ID = 10_000_000

# Largest fact file the warehouse writes, in rows.
FACT_ROWS_PER_FILE = 200_000

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
DISCOUNT = T.DecimalType(5, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACT_COLUMNS = [
    "date_key", "customer_key", "movie_key", "cinema_key", "promotion_key",
    "showing_key", "transaction_id", "paymethod", "is_online", "browser",
    "tickets_sold", "total_price",
]

TRANSACTION_FT = _struct(
    ("transaction_id", T.LongType()),
    ("date_key", T.LongType()),
    ("customer_key", T.LongType()),
    ("movie_key", T.LongType()),
    ("cinema_key", T.LongType()),
    ("promotion_key", T.LongType()),
    ("showing_key", T.LongType()),
    ("paymethod", T.StringType()),
    ("is_online", T.BooleanType()),
    ("browser", T.StringType()),
    ("tickets_sold", T.IntegerType()),
    ("total_price", MONEY),
    ("sold_at", T.TimestampType()),
    ("loaded_at", T.TimestampType()),
)

CUSTOMER_DT = _struct(
    ("customer_key", T.LongType()),
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("dob", T.DateType()),
    ("address", T.StringType()),
    ("gender", T.StringType()),
)

MOVIE_DT = _struct(
    ("movie_key", T.LongType()),
    ("movie_id", T.LongType()),
    ("release_date", T.DateType()),
    ("language", T.StringType()),
    ("star", T.StringType()),
    ("movie_cast", T.StringType()),
    ("country", T.StringType()),
    ("title", T.StringType()),
    ("genre", T.StringType()),
    ("director", T.StringType()),
)

CINEMA_DT = _struct(
    ("cinema_key", T.LongType()),
    ("cinema_id", T.LongType()),
    ("cinema_name", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("hall_capacity", T.IntegerType()),
    ("address", T.StringType()),
)

PROMOTION_DT = _struct(
    ("promotion_key", T.LongType()),
    ("promotion_id", T.LongType()),
    ("promotion_type", T.StringType()),
    ("discount", DISCOUNT),
)

SHOWING_DT = _struct(
    ("showing_key", T.LongType()),
    ("showing_id", T.LongType()),
    ("show_date", T.DateType()),
    ("show_time", T.StringType()),
    ("hour", T.IntegerType()),
)

FACT_TEXT_LINES = _struct(
    ("source_file", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
)

REFUND_LINKS = _struct(
    ("refund_transaction_id", T.LongType()),
    ("original_transaction_id", T.LongType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "transaction_ft": TRANSACTION_FT,
    "customer_dt": CUSTOMER_DT,
    "movie_dt": MOVIE_DT,
    "cinema_dt": CINEMA_DT,
    "promotion_dt": PROMOTION_DT,
    "showing_dt": SHOWING_DT,
    "fact_text_lines": FACT_TEXT_LINES,
    "refund_links": REFUND_LINKS,
}

# The twelve columns of a parsed export line, with their types.
PARSED_FACT = _struct(
    ("date_key", T.LongType()),
    ("customer_key", T.LongType()),
    ("movie_key", T.LongType()),
    ("cinema_key", T.LongType()),
    ("promotion_key", T.LongType()),
    ("showing_key", T.LongType()),
    ("transaction_id", T.LongType()),
    ("paymethod", T.StringType()),
    ("is_online", T.BooleanType()),
    ("browser", T.StringType()),
    ("tickets_sold", T.IntegerType()),
    ("total_price", MONEY),
)
