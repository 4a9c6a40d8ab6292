"""Cleaning and strict parsing of manually entered text. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmart.functions import ColumnOrName, as_column
from shopmart.functions.money import AMOUNT_TYPE

# Accepted input formats. Spark's casts are more lenient: they would accept 1e3 or 2024-1-5
# and silently round 1.005.
_INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
_PRICE_PATTERN = r"\A-?[0-9]{1,9}(\.[0-9]{1,2})?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_DAY_FIRST_TIMESTAMP_PATTERN = (
    r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def strip_padding(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and tabs, returning null if the result is empty."""
    return null_if_empty(F.btrim(text, F.lit(" \t")))


def trim_upper(text: ColumnOrName) -> Column:
    """Trim spaces and convert to uppercase, returning null if blank."""
    return F.upper(null_if_empty(F.trim(text)))


def trim_lower(text: ColumnOrName) -> Column:
    """Trim spaces and convert to lowercase, returning null if blank."""
    return F.lower(null_if_empty(F.trim(text)))


def digits_only(text: ColumnOrName) -> Column:
    """Keep only ASCII digits, returning null if there are none."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]+", ""))


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark."""
    text = as_column(text)
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    composed = F.java_method(normalizer, F.lit("compose"), text, F.lit(False))
    return F.when(F.octet_length(text) > F.length(text), composed).otherwise(text)


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign followed by one to nine ASCII digits as an int."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a number with at most two decimal places as a decimal amount."""
    return F.when(text.rlike(_PRICE_PATTERN), text.try_cast(AMOUNT_TYPE))


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm`` format."""
    reordered = F.regexp_replace(text, _DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1 $4:00")
    iso = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_DAY_FIRST_TIMESTAMP_PATTERN), reordered
    )
    return iso.try_cast("timestamp_ntz")
