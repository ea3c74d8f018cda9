"""Parse numbers and dates from strings. Invalid input yields null and never fails a job.

Every cast is guarded by a regex because Spark's own casts are too permissive: they accept
'1234567d' and 'nan' as doubles and '2024-8' as a date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    when,
)

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
GROUPED_NUMBER = r"[+-]?[0-9]++(?:,[0-9]++)*+(?:\.[0-9]*+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` if it fully matches `pattern` and fits `data_type`; otherwise return null."""
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def drop_thousands_commas(text: Column) -> Column:
    """Remove thousands separators ('60,324' to '60324'), leaving non-numeric text unchanged."""
    is_grouped = text.contains(",") & is_full_match(text, GROUPED_NUMBER)
    return when(is_grouped, replace(text, lit(","))).otherwise(text)


def drop_plus_sign(text: Column) -> Column:
    """Remove a leading plus sign ('+12' to '12'), leaving non-numeric text unchanged."""
    has_plus_sign = text.startswith("+") & is_full_match(text, GROUPED_NUMBER)
    return when(has_plus_sign, substr(text, lit(2))).otherwise(text)


def whole_number(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint."""
    return cast_if_matches(text, "[+-]?[0-9]+", "bigint")


def decimal_number(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a double."""
    return cast_if_matches(text, DECIMAL_NUMBER, "double")


def extract_number(text: Column | str, pattern: str, data_type: str = "int") -> Column:
    """Extract the first capture group of `pattern` and cast it to `data_type`."""
    digits = regexp_extract(text, pattern, 1)
    return when(digits != "", digits.try_cast(data_type))


def extract_leading_number(text: Column | str) -> Column:
    """Extract the leading integer: 1 from the score '1 (4)', 27 from the age '27-123'."""
    return extract_number(text, r"\A([0-9]+)")


def iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def parse_iso_or_day_first_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd or dd/MM/yyyy format."""
    return iso_date(
        regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    )
