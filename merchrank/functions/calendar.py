"""Calendar Column expressions over ``DATE`` columns (no time zone involved)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchrank.functions.numeric import col_of


def period(date: str | Column) -> Column:
    """The ``yyyy-MM`` month of a date."""
    return F.date_format(col_of(date), "yyyy-MM")


def weekday(date: str | Column) -> Column:
    """Day of week, Sunday = 1 through Saturday = 7."""
    return F.dayofweek(col_of(date))


def is_weekend(date: str | Column) -> Column:
    """1 on Saturday or Sunday, else 0."""
    return F.when(weekday(date).isin(1, 7), 1).otherwise(0)


def calendar_columns(date: str | Column = "order_datetime") -> dict[str, Column]:
    """period, year, month, weekday and is_weekend of a date column."""
    d = col_of(date)
    return {
        "period": period(d),
        "year": F.year(d),
        "month": F.month(d),
        "weekday": weekday(d),
        "is_weekend": is_weekend(d),
    }


def day_number(date: str | Column) -> Column:
    """Days since 1970-01-01, for range frames over calendar days."""
    return F.unix_date(col_of(date))
