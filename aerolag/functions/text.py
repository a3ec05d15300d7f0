"""String cleaning and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Reject these letters explicitly, since a cast accepts "7d", "7f", "NaN", "Infinity" and "0x1p3".
INVALID_NUMBER_CHARS = "[dfnxDFNX]"

_INTEGER_PATTERN = r"^\s*+[+-]?+\d++\s*+\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw_bytes.cast("string"))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def parse_number(text: Column) -> Column:
    """Parse a decimal or scientific literal as a double, or return null if invalid."""
    return F.when(~text.rlike(INVALID_NUMBER_CHARS), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer literal as a bigint, or return null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_digits(text: Column, at_most: int) -> Column:
    """Parse one to ``at_most`` ASCII digits as an int, or return null for any other input."""
    return F.when(text.rlike(rf"^[0-9]{{1,{at_most}}}\z"), text.try_cast("int"))
