"""Parse and format raw feed strings. Malformed input becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    ltrim,
    nanvl,
    trim,
    try_to_date,
    when,
)

# Spark's casts alone are too lenient: they accept "2021" as a date and "1d" as a number.
_DATE = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|\z)"
_NUMBER_CHARACTERS = "0123456789.-+eE "


def readable_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a valid date, YYYY-MM-DD by default, ignoring surrounding spaces and any time part."""
    if pattern:
        return try_to_date(trim(text), pattern)
    return when(text.rlike(_DATE), text).try_cast("date")


def readable_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, fraction and exponent as a double."""
    has_only_numeric_chars = ltrim(text, lit(_NUMBER_CHARACTERS)) == ""
    number = when(has_only_numeric_chars, text).try_cast("double")
    # Adding x - x turns an overflow to infinity into NaN, and a negative zero into zero.
    return nanvl(number + (number - number), lit(None))


def is_negative_number(text: Column) -> Column:
    """Check for a valid negative number, without parsing the many values with no minus sign."""
    # With a plain AND, Spark would parse the number first, as a common subexpression.
    return when(~text.contains("-"), False).otherwise(readable_number(text) < 0)


def feed_date_text(day: Column) -> Column:
    """Format a date as a feed timestamp: midnight with no time zone."""
    return concat(day.cast("string"), lit("T00:00:00.000"))


def whole_number_text(number: Column) -> Column:
    """Truncate a number of any magnitude to an integer string without scientific notation."""
    overflow_fallback = when(number.isNotNull(), format_string("%.0f", number))
    return coalesce(number.try_cast("bigint").cast("string"), overflow_fallback)
