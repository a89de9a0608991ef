"""Strict parsers for text fields. Each returns null for malformed input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length, in characters, of the binary header that the transport prepends to each key and payload.
FRAME_PREFIX_LENGTH = 6

# Spark's casts accept far more than the feeds allow ('1d', 'inf', a date with no time), so validate the format first.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:NaN|Infinity|(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\s*+\z"
)
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def strip_frame_prefix(
    text: Column | str, prefix_length: int = FRAME_PREFIX_LENGTH
) -> Column:
    """Remove the first `prefix_length` characters, returning null if the result is empty."""
    return F.nullif(F.substr(text, F.lit(prefix_length + 1)), F.lit(""))


def to_number(text: Column, data_type: str = "double") -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def parse_timestamp_ntz(text: Column, pattern: str) -> Column:
    """Parse `text` as TIMESTAMP_NTZ, or return null unless it fully matches the regex `pattern` and is a valid time."""
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))
