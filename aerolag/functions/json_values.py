"""Strictly typed JSON access using Spark's variant type.

A variant preserves what ``from_json`` with a fixed schema loses: whether a key was absent or null,
whether a value was a string or a number, and whether the document was truncated.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

_END_SENTINEL = "aerolag: end of document"
# The ``schema_of_variant`` type names compatible with each Spark data type.
_JSON_TYPES = {
    StringType(): ("STRING",),
    BooleanType(): ("BOOLEAN",),
    IntegerType(): ("BIGINT",),
    LongType(): ("BIGINT",),
    DoubleType(): ("DECIMAL", "BIGINT", "DOUBLE"),
}


@dataclass(frozen=True)
class JsonValue:
    """The value at ``path`` in the SQL expression ``variant``. Index it to access nested values."""

    variant: str
    path: str = "$"

    def __getitem__(self, step: str | int) -> Self:
        segment = f"[{step}]" if isinstance(step, int) else f".{step}"
        return replace(self, path=self.path + segment)

    def is_absent(self) -> Column:
        """Return whether the value is missing. An explicit JSON ``null`` counts as present."""
        return F.expr(f"{self._get_sql('variant')} IS NULL")

    def is_object(self) -> Column:
        """Return whether the value is a JSON object, including an empty one."""
        return F.expr(f"{self._get_sql('struct<>')} IS NOT NULL")

    def inner_arrays(self) -> Column:
        """Cast the value to an array of variant arrays. Non-array elements become null."""
        return F.expr(self._get_sql("array<array<variant>>"))

    def typed(self, data_type: DataType) -> Column:
        """Cast the value to ``data_type``, or return null if its JSON type does not match.

        Integers are accepted as doubles. An array matches only if all its non-null elements do.
        """
        return F.expr(self._typed_sql(data_type))

    def _typed_sql(self, data_type: DataType) -> str:
        if self.path != "$":
            # Extract first so Spark evaluates the path once for both the type check and the cast.
            return JsonValue(self._get_sql("variant"))._typed_sql(data_type)
        if isinstance(data_type, ArrayType):
            array_sql = self._get_sql("array<variant>")
            item_sql = JsonValue("item")._typed_sql(data_type.elementType)
            type_check = f"forall({array_sql}, item -> is_variant_null(item) OR {item_sql} IS NOT NULL)"
        else:
            type_names = ", ".join(f"'{name}'" for name in _JSON_TYPES[data_type])
            type_check = f"substring_index(schema_of_variant({self.variant}), '(', 1) IN ({type_names})"
        return f"if({type_check}, {self._get_sql(data_type.simpleString())}, NULL)"

    def _get_sql(self, type_name: str) -> str:
        return f"try_variant_get({self.variant}, '{self.path}', '{type_name}')"


@dataclass(frozen=True)
class JsonDocument:
    """A column of JSON documents produced by ``parse``.

    Spark ignores anything after the first JSON value, so each document is wrapped in an array with
    an end sentinel. Trailing content then either fails to parse or displaces the sentinel.
    """

    column: str

    @staticmethod
    def parse(text: Column) -> Column:
        """Parse JSON text into a variant array of the document and the end sentinel."""
        return F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(f', "{_END_SENTINEL}"]'))
        )

    def __getitem__(self, key: str) -> JsonValue:
        return JsonValue(self.column)[0][key]

    def is_object(self) -> Column:
        """Return whether the entire document is a single well-formed JSON object."""
        has_sentinel = F.try_variant_get(self.column, "$[1]", "string").eqNullSafe(
            _END_SENTINEL
        )
        return has_sentinel & JsonValue(self.column)[0].is_object()
