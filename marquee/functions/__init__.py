"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

All of them are built from native Spark functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from marquee.functions.bands import (
    age_group,
    age_years,
    approx_age_years,
    day_period,
    hall_size,
    promotion_description,
    promotion_discount,
    time_of_day,
)
from marquee.functions.calendar import (
    date_id,
    date_key_range,
    day_name,
    in_years,
    is_weekend,
    iso_year_week,
    month_name,
    sale_date,
    sale_year,
    utc_date,
    week_start,
)

__all__ = [
    "age_group", "age_years", "approx_age_years", "day_period", "hall_size",
    "promotion_description", "promotion_discount", "time_of_day",
    "date_id", "date_key_range", "day_name", "in_years", "is_weekend", "iso_year_week",
    "month_name", "sale_date", "sale_year", "utc_date", "week_start",
    
]
