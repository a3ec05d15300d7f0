"""Parse aircraft positions from position API responses. Supports batch and streaming input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.conditions import all_of
from aerolag.functions.flights import callsign_carrier
from aerolag.functions.geo import BoundingBox
from aerolag.functions.json_values import JsonValue
from aerolag.functions.text import strip_whitespace
from aerolag.operators.projection import filter_without_pushdown
from aerolag.sources.responses import BODY, with_body
from aerolag.sources.schemas import POSITION_SCHEMA, STATE_VECTOR_SCHEMA


@dataclass(frozen=True)
class Coverage:
    """Tracking scope: aircraft registered in ``country`` and flying inside ``area``."""

    area: BoundingBox
    country: str

    def filters(self) -> dict[str, Column]:
        """Return the ordered predicates a state vector must satisfy to be kept as a position."""
        return {
            "in_box": self.area.contains(F.col("latitude"), F.col("longitude")),
            "airborne": ~F.col("on_ground"),
            "domestic": F.col("origin_country") == self.country,
            "kept": strip_whitespace(F.col("callsign")) != "",
        }


# Bounding box of the contiguous United States, and the country name used in state vectors.
UNITED_STATES = Coverage(
    BoundingBox(south=24.396308, north=49.384358, west=-125.0, east=-66.93457),
    "United States",
)


def explode_vectors(responses: DataFrame) -> DataFrame:
    """Explode each response's ``states`` array, keeping a single row if it has no elements.

    Adds ``has_body``, ``vector_no`` (1-based), ``is_vector`` (whether the element is an array) and
    the typed fields. A missing or mistyped field becomes null without affecting the others.
    """
    passthrough_cols = [name for name in responses.columns if name != "payload"]
    vectors = F.when(F.col("has_body"), BODY["states"].inner_arrays())
    exploded_df = (
        with_body(responses)
        .withColumn("has_body", BODY.is_object())
        .select(
            *passthrough_cols,
            "has_body",
            F.posexplode_outer(vectors).alias("index", "vector"),
        )
    )
    fields = (
        JsonValue(f"get(vector, {index})").typed(field.dataType).alias(field.name)
        for index, field in enumerate(STATE_VECTOR_SCHEMA)
    )
    return exploded_df.select(
        *passthrough_cols,
        "has_body",
        (F.col("index") + 1).alias("vector_no"),
        F.isnotnull("vector").alias("is_vector"),
        *fields,
    )


def positions(
    responses: DataFrame, *passthrough_cols: str, coverage: Coverage = UNITED_STATES
) -> DataFrame:
    """Return the positions of airborne aircraft with a callsign within ``coverage``.

    Positions are not deduplicated. ``passthrough_cols`` lists additional response columns, or
    ``vector_no``, to include in the output.
    """
    return (
        filter_without_pushdown(
            explode_vectors(responses), all_of(coverage.filters().values())
        )
        .withColumn("callsign", F.upper(strip_whitespace(F.col("callsign"))))
        .withColumn("airline_icao", callsign_carrier(F.col("callsign")))
        .select(*POSITION_SCHEMA.names, *passthrough_cols)
    )
