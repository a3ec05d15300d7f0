"""Repair of the rare well-formed JSON objects that Spark's parser rejects.

The parser fails on duplicate keys unless the session allows them, and always on keys over 50,000
characters, numbers over 1,000 digits, strings over 20 million characters or nesting deeper than
1,000 levels. In each case, the rest of the response is still usable.
"""

import json
import re
import sys
from math import isfinite

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_KEY_LENGTH = 10_000
_MAX_INTEGER_LENGTH = 100
_MAX_STRING_LENGTH = 10_000_000
_MAX_NESTING_DEPTH = 100
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)


def repair_json_column(text: Column) -> Column:
    """Apply ``repair_json`` to a column. Pass null for rows that do not need repair."""

    def repair_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [text and repair_json(text) for text in batch.to_pylist()], pa.string()
        )

    return F.arrow_udf(repair_batch, "string")(F.make_valid_utf8(text))


def repair_json(text: str) -> str | None:
    """Rewrite JSON to fit the parser's limits, or return None if it is malformed.

    Duplicate keys keep their last value, and oversized keys are dropped. Oversized strings and
    numbers that overflow a double become null. Arrays and objects 100 levels deep are emptied.
    """
    try:
        return json.dumps(_enforce_limits(_parse_json(_truncate_nesting(text))))
    except ValueError:
        return None


def _parse_json(text: str) -> object:
    def parse_int(literal: str) -> int | float:
        return int(literal) if len(literal) <= _MAX_INTEGER_LENGTH else float(literal)

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_int=parse_int, parse_constant=reject_constant)


def _truncate_nesting(text: str) -> str:
    """Validate and empty deeply nested containers, innermost first, to limit recursion depth."""
    buffers, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            depth += 1
            if depth == len(buffers) * _MAX_NESTING_DEPTH:
                buffers[-1].append(text[offset : token.start()])
                buffers.append([])
                offset = token.start()
        elif token[0] in ("]", "}"):
            if depth == (len(buffers) - 1) * _MAX_NESTING_DEPTH > 0:
                container = "".join(buffers.pop()) + text[offset : token.end()]
                buffers[-1].append(
                    "[]" if isinstance(_parse_json(container), list) else "{}"
                )
                offset = token.end()
            depth -= 1
    return "".join(buffers[0]) + text[offset:] if len(buffers) == 1 else ""


def _enforce_limits(value: object) -> object:
    match value:
        case dict():
            return {
                key: _enforce_limits(v)
                for key, v in value.items()
                if len(key) <= _MAX_KEY_LENGTH
            }
        case list():
            return list(map(_enforce_limits, value))
        case str() if len(value) > _MAX_STRING_LENGTH:
            return None
        case float() if not isfinite(value):
            return None
    return value
