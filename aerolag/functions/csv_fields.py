"""Parsing of CSV lines whose schema is not known in advance.

Spark's CSV reader applies one schema to all files by position and cannot distinguish an empty last
field from a missing one. Supporting a different header per file requires the fields as an array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.functions.text import strip_whitespace

# Strings treated as null, matched exactly.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BYTE_ORDER_MARK = "\ufeff"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_PLAIN_LINE = r'^[^"]*+(?:(?<![^,])"[^",]*+"(?![^,])[^"]*+)*+\z'
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_CONTENT})?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_CONTENT})"?+(.*)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Fields may be quoted, with inner quotes escaped by doubling."""
    # Fast path: nearly all lines have no embedded commas or quotes and can be split on commas.
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_PLAIN_LINE), F.split(F.replace(line, F.lit('"')), ","))
        .otherwise(F.transform(raw_fields, _unquote))
    )


def parse_header(line: Column) -> Column:
    """Parse a header into trimmed, lowercase column names with spaces replaced by underscores."""
    return F.transform(
        split_fields(F.btrim(line, F.lit(_BYTE_ORDER_MARK))),
        lambda name: F.translate(F.lower(strip_whitespace(name)), " ", "_"),
    )


def field_value_sql(field: str) -> str:
    """Return a SQL expression that converts null tokens in ``field`` to null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"if({field} IN ({tokens}), NULL, {field})"


def _unquote(field: Column) -> Column:
    content, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
