"""Column expressions for parsing the fields of comma-separated records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\f\r"

# In Java regular expressions, \s matches exactly ASCII_WHITESPACE.
_SIGNED_INTEGER = r"\A\s*+[+-]?[0-9]++\s*+\z"
_UNSIGNED_MILLIS = r"\A\s*+[0-9]{1,15}\s*+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace. Other Unicode whitespace is preserved."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def to_integer(text: Column) -> Column:
    """Parse a signed 64-bit decimal integer with optional whitespace padding; null if invalid.

    The regex check runs first because a cast alone accepts control characters, and because a
    failed cast incurs the cost of an exception for each row.
    """
    return F.when(text.rlike(_SIGNED_INTEGER), text.try_cast("long"))


def to_unsigned_millis(text: Column) -> Column:
    """Parse an unsigned 1-15 digit integer with optional whitespace padding; null if invalid."""
    return F.when(text.rlike(_UNSIGNED_MILLIS), text.try_cast("long"))


def get_attribute(name: str) -> Column:
    """Return the named message attribute, or null if it is missing."""
    return F.try_element_at("attributes", F.lit(name))


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
