"""Date functions whose results are independent of time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_date,
    date_from_unix_date,
    lit,
    month,
    monthname,
    quarter,
    trunc,
    unix_seconds,
    year,
)

from tillhouse.functions.measures import floor_to_multiple

SECONDS_PER_DAY = 86_400


def day_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def as_of_date(as_of: date | None) -> Column:
    """Return the run's reference date: ``as_of`` if given, otherwise the session's current date."""
    return day_literal(as_of) if as_of else current_date()


def age_in_year(birth_date: str, as_of: date | None) -> Column:
    """Return the age reached during the as-of year, whether or not the birthday has passed."""
    return year(as_of_date(as_of)) - year(birth_date)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def month_diff(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of month boundaries between two dates."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Return the year, quarter and month of a date, with English quarter and month labels."""
    return {
        "year": year(day),
        "quarter": quarter(day),
        "quarter_name": concat(lit("Q"), quarter(day).cast("string")),
        "month": month(day),
        "month_name": monthname(day),
    }


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date. A plain cast would use the session time zone."""
    midnight_seconds = floor_to_multiple(unix_seconds(timestamp), SECONDS_PER_DAY)
    return date_from_unix_date((midnight_seconds / SECONDS_PER_DAY).cast("int"))
