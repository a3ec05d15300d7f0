"""Edge-case tests for the column functions. All input strings are synthetic."""

import csv
from datetime import date
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from aerolag.functions import flights, instants
from aerolag.functions.csv_fields import parse_header, split_fields
from aerolag.functions.geo import great_circle_km
from aerolag.functions.json_values import JsonDocument
from aerolag.functions.text import parse_number, strip_whitespace
from tests import builders as make


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression on column ``x``, keyed by input value."""

    def evaluate(expression, data_type, values):
        df = make.make_df(spark, f"x {data_type}", [(value,) for value in values])
        return dict(
            zip(values, df.select(expression).toArrow()[0].to_pylist(), strict=True)
        )

    return evaluate


def test_parse_number_accepts_only_decimal_literals(apply):
    valid = {"7": 7.0, " -7.50 ": -7.5, ".5": 0.5, "5.": 5.0, "+1E3": 1000.0}
    invalid = ("", "7d", "7F", "0x1p3", "Infinity", "inf", "NAN", "12 min", "1,5", None)
    expected = valid | dict.fromkeys(invalid)
    assert apply(parse_number(F.col("x")), "string", expected) == expected


def test_hhmm_to_hour_does_not_wrap_at_midnight(apply):
    expected = {"0005": 0, "930.0": 9, "0975": 9, "2400": 24, "-5": -1, None: 0}
    expected |= {"noon": None, "": None, "1e30": None}
    assert apply(flights.hhmm_to_hour(F.col("x")), "string", expected) == expected


def test_hhmm_to_minutes_validates_all_values_up_to_four_digits(apply):
    def to_minutes(hhmm):
        hours, minutes = divmod(int(hhmm), 100)
        return hours * 60 + minutes if minutes < 60 and int(hhmm) <= 2400 else None

    hhmm_values = [
        str(n).zfill(width) for width in (1, 2, 3, 4) for n in range(10**width)
    ]
    expected = {hhmm: to_minutes(hhmm) for hhmm in hhmm_values}
    expected |= dict.fromkeys(["", "930.0", " 930", "930\n", "00930", "٩٣٠", None])
    assert apply(flights.hhmm_to_minutes(F.col("x")), "string", expected) == expected


def test_flight_date_is_null_for_invalid_dates(spark):
    def try_make_date(*parts):
        try:
            return date(*parts)
        except (TypeError, ValueError):
            return None

    days = [None, -1, 0, 1, 28, 29, 30, 31, 32]
    date_parts = list(product([None, 1900, 2000, 2023, 2024], [None, *range(14)], days))
    df = make.make_df(spark, "year smallint, month tinyint, day tinyint", date_parts)
    dates = df.select(flights.flight_date()).toArrow()[0].to_pylist()
    assert dates == [try_make_date(*ymd) for ymd in date_parts]


def test_unknown_values_fall_into_default_bucket(apply):
    hours = {5: "evening", 6: "morning", 9: "morning", 10: "midday", 14: "midday"}
    hours |= {
        15: "afternoon",
        19: "afternoon",
        20: "evening",
        24: "evening",
        None: "evening",
    }
    miles = {
        499.0: "short",
        500.0: "medium",
        1499.0: "medium",
        1500.0: "long",
        None: "long",
    }
    days = {5: 0, 6: 1, 7: 1, 8: 0, None: 0}
    assert apply(flights.time_of_day(F.col("x")), "int", hours) == hours
    assert apply(flights.distance_category(F.col("x")), "double", miles) == miles
    assert apply(flights.is_weekend(F.col("x")), "int", days) == days


def test_split_fields_matches_stdlib_csv_reader(apply):
    rng = Random(3)
    lines = {
        "".join(rng.choices('ab ,,""é', k=rng.randint(1, 12))) for _ in range(3000)
    }
    lines.add('"' + 'long, ""quoted"" ' * 5000 + '",end')
    expected = {line: next(csv.reader([line])) for line in lines}
    assert apply(split_fields(F.col("x")), "string", expected) == expected


def test_header_names_are_normalised(apply):
    header = '\ufeff IATA Code ,"Fleet  Size",\tAIRLINE'
    names = apply(parse_header(F.col("x")), "string", [header])[header]
    assert names == ["iata_code", "fleet__size", "airline"]


def test_strips_only_leading_and_trailing_unicode_whitespace(apply):
    expected = {"\t a b\xa0\n": "a b", "\u3000": "", None: None}
    assert apply(strip_whitespace(F.col("x")), "string", expected) == expected


def test_timestamp_functions_use_utc_regardless_of_session_time_zone(apply):
    ts = make.at(23, minutes=59, microseconds=1)
    assert apply(instants.utc_date("x"), "timestamp", [ts]) == {ts: date(2025, 3, 8)}
    assert apply(instants.utc_hour("x"), "timestamp", [ts]) == {ts: 23}
    assert apply(instants.floor_timestamp("x", instants.HOUR), "timestamp", [ts]) == {
        ts: make.at(23)
    }


def test_great_circle_distance_handles_antipode_and_date_line(apply):
    start = F.struct(F.lit(0.0).alias("latitude"), F.lit(179.5).alias("longitude"))
    end = F.struct(F.lit(0.0).alias("latitude"), F.col("x").alias("longitude"))
    expected = {179.5: 0.0, -179.5: 111.195, -0.5: 20015.087}
    distances = apply(great_circle_km(start, end), "double", expected)
    assert distances == pytest.approx(expected, abs=1e-3)


def read_json(spark, extract, texts):
    df = make.make_df(spark, "text string", [(text,) for text in texts])
    parsed_df = df.withColumn("document", JsonDocument.parse(F.col("text")))
    return dict(parsed_df.select("text", extract(JsonDocument("document"))).collect())


def test_is_object_requires_single_complete_json_object(spark):
    invalid = (
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}, {}',
        '{"a": 1}]',
        "[{}]",
        "null",
        "7",
        "",
        None,
    )
    expected = {"{}": True, ' {"a": [1]}\n': True} | dict.fromkeys(invalid, False)
    assert read_json(spark, JsonDocument.is_object, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "suiting"),
    [
        (StringType(), {'"7"': "7"}),
        (BooleanType(), {"true": True}),
        (IntegerType(), {"7": 7}),
        (LongType(), {"7": 7, "3000000000": 3_000_000_000}),
        (DoubleType(), {"7": 7.0, "7.5": 7.5, "1e-3": 0.001, "3000000000": 3e9}),
        (ArrayType(IntegerType()), {"[7, null]": [7, None]}),
    ],
    ids=str,
)
def test_json_type_mismatch_returns_null(spark, data_type, suiting):
    values = (
        '"7"',
        "true",
        "7",
        "7.5",
        "1e-3",
        "3000000000",
        "[7, null]",
        '["7"]',
        "{}",
        "null",
    )
    expected = {f'{{"a": {value}}}': suiting.get(value) for value in values} | {
        "{}": None
    }
    assert (
        read_json(spark, lambda body: body["a"].typed(data_type), expected) == expected
    )
