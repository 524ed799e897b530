"""Cleaning and strict parsing of the feed's text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STORED_NAME_LENGTH = 50
PLAIN_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip_quotes(text: Column | str) -> Column:
    """Remove all leading and trailing double quotes, preserving inner quotes and whitespace."""
    return F.btrim(text, F.lit('"'))


def truncate_name(text: Column | str, length: int = STORED_NAME_LENGTH) -> Column:
    """Truncate an event name to `length` code points to match its stored form."""
    return F.substring(text, 1, length)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that `pattern` matches all of `text`, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_plain_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double. Exponents, plus signs, commas, spaces or other characters yield null."""
    return F.when(is_full_match(text, PLAIN_DECIMAL), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or not a valid calendar date."""
    return F.when(is_full_match(text, ISO_DATE), text.try_cast("date"))


def words(text: Column | str) -> Column:
    """Tokenize `text` into lowercase runs of letters and digits, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
