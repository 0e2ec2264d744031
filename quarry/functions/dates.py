"""Date parsing and formatting."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

# Month abbreviations accepted in 'Mon d, yyyy' dates, exactly as written.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

LONG_DATE_PATTERN = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r") [0-9]{1,2}, [0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_date(c: Column) -> Column:
    """Text in the form 'Mon d, yyyy' or 'yyyy-mm-dd' as a date; anything else,
    impossible dates included, is NULL. Each value is read on its own, so the result
    never depends on row order. The regular expressions are case-sensitive, which
    Spark's own pattern parser is not."""
    return (F.when(c.rlike(LONG_DATE_PATTERN), F.try_to_date(c, "MMM d, yyyy"))
            .when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd")))


def parse_us_date(c: Column) -> Column:
    """Text in the form 'MM/dd/yyyy' as a date, else NULL."""
    return F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))


def format_dates(df: DataFrame, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Every date or timestamp column rendered as text, columns picked from the schema."""
    kinds = (DateType, TimestampType, TimestampNTZType)
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]
    return df.withColumns({n: F.date_format(F.col(f"`{n}`"), fmt) for n in names}) if names else df


def days_until(c: Column, as_of: str | _dt.date) -> Column:
    """Signed whole days from ``as_of`` to the date ``c``."""
    return F.datediff(c, F.lit(str(as_of)).cast("date"))


def truncate_month(c: Column) -> Column:
    """First day of the month."""
    return F.trunc(c, "month")
