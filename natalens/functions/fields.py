"""Lenient parsers for the registry's text fields. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_SECONDS_PER_DAY = 86_400


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string as a double. A plain cast would also accept 'NaN', 'Infinity' and '12D'."""
    return _null_unless_matches(text, _DECIMAL).cast("double")


def parse_weight(text: Column | str) -> Column:
    """Parse a weight in grams, returning null if it is malformed, out of range or the unknown sentinel."""
    grams = parse_decimal(text)
    return F.when((grams > 0) & (grams < 9999), grams)


def parse_bounded_int(text: Column | str, min_value: int, max_value: int) -> Column:
    """Parse an unsigned integer, returning null if it is outside the inclusive bounds."""
    value = _null_unless_matches(text, r"^ *[0-9]{1,9} *\z").cast("int")
    return F.when(value.between(min_value, max_value), value)


def extract_year_digits(date_text: Column | str) -> Column:
    """Extract the last four digits of a ddMMyyyy field without validating the day or month."""
    return _null_unless_matches(F.substring(date_text, -4, 4), "^[0-9]{4}")


def parse_year(date_text: Column | str) -> Column:
    return extract_year_digits(date_text).cast("int")


def parse_date(date_text: Column | str) -> Column:
    """Parse a ddMMyyyy field as a date, returning null if it is invalid or before 1900."""
    parts = (
        F.substring(date_text, 5, 4),
        F.substring(date_text, 3, 2),
        F.substring(date_text, 1, 2),
    )
    is_well_formed = F.rlike(date_text, F.lit(r"^[0-9]{4}(19|[2-9][0-9])[0-9]{2}\z"))
    return F.when(is_well_formed, F.concat_ws("-", *parts).try_cast("date"))


def parse_date_lenient(date_text: Column | str) -> Column:
    """Parse like ``parse_date``, but also accept ISO format, slash separators and a missing leading zero."""
    day_first = F.regexp_replace(
        date_text, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$3$2$1"
    )
    digits = _null_unless_matches(F.replace(day_first, F.lit("/")), r"^[0-9]{7,8}\z")
    fallback_date = F.regexp_replace(
        F.lpad(digits, 8, "0"), "(..)(..)(....)", "$3-$2-$1"
    ).try_cast("date")
    return F.coalesce(parse_date(date_text), fallback_date)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def icd_category(cause_code: Column | str) -> Column:
    return F.substring(cause_code, 1, 3)


def state_code(municipality_code: Column | str) -> Column:
    return F.substring(municipality_code, 1, 2)


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    column = F.col(text) if isinstance(text, str) else text
    return F.when(F.rlike(column, F.lit(pattern)), column)
