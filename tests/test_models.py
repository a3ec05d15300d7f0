"""Test the staging, feature and summary models against hand-computed results."""

import pytest

from aerolag.plans.history.audit import audit_table
from aerolag.plans.history.load import with_delay_label
from aerolag.plans.models.build import build_models
from aerolag.plans.models.features import (
    FEATURES_TABLE,
    build_flight_features,
    compute_group_statistics,
)
from aerolag.plans.models.staging import stage_flights
from aerolag.plans.models.summary import (
    SUMMARY_TABLE,
    delay_summary,
    sort_by_delay_rate,
)
from tests import builders as make
from tests.comparison import assert_same_rows

COLUMNS = (
    "flight_number year month day day_of_week airline origin_airport destination_airport "
    "scheduled_departure departure_delay distance cancelled"
).split()
FLIGHTS = [
    (1, 2025, 1, 1, 4, " Q1 ", "AAA", "BBB", "0559", 15, 1500, 0),
    (2, 2025, 1, 3, 6, "Q1", "AAA", "BBB", "0600", 14, 1499, 0),
    (3, 2025, 1, 4, 7, "Q1", "AAA", "CCC", "0959", -5, 500, 0),
    (4, 2025, 2, 31, 1, "Q2", "CCC", "AAA", "1000", None, 499, 0),
    (5, 2025, 2, 2, 1, "Q2", "CCC", "AAA", "1459", 60, None, 0),
    (6, 2025, 2, 3, None, None, "CCC", None, "1500", 30, 300, 0),
    (7, 2025, 2, 4, 3, "Q2", None, "AAA", "1959", 0, 300, 0),
    (8, 2025, 1, 5, 1, "Q3", "BBB", "AAA", None, None, 1900, 0),
    (9, 2025, 1, 6, 2, "Q1", "BBB", "AAA", "2400", 1, 1900, 0),
    (10, 2025, 1, 7, 3, "Q1", "AAA", "BBB", "0800", 65, 1900, 1),
    (11, 2025, 1, 7, 3, "Q1", "AAA", "BBB", "0800", 0, 1900, None),
    (12, None, 1, 7, 3, "Q1", "AAA", "BBB", "0800", 0, 1900, 0),
    (13, 2025, 13, 7, 3, "Q1", "AAA", "BBB", "0800", 0, 1900, 0),
    (14, 2025, 1, 0, 3, "Q1", "AAA", "BBB", "0800", 0, 1900, 0),
]


@pytest.fixture(scope="module")
def flights(spark):
    return make.table(spark, "flights", (dict(zip(COLUMNS, row)) for row in FLIGHTS))


def test_audit_counts_flights_dropped_by_staging(flights):
    assert_same_rows(
        audit_table("flights", with_delay_label(flights)), [("flights", 14, 15.0, 4)]
    )


def test_features_are_null_when_join_key_is_null(flights):
    features = build_flight_features(stage_flights(flights)).select(
        "flight_number",
        "scheduled_hour",
        "is_delayed",
        "delay_minutes",
        "time_of_day",
        "is_weekend",
        "distance_category",
        "airline_avg_delay_min",
        "route_total_flights",
        "dow_delay_rate",
    )
    expected = [
        (1, 5, 1, 15.0, "evening", 0, "long", 6.25, 2, 1.0),
        (2, 6, 0, 14.0, "morning", 1, "medium", 6.25, 2, 0.0),
        (3, 9, 0, 0.0, "morning", 1, "medium", 6.25, 1, 0.0),
        (4, 10, 0, 0.0, "midday", 0, "short", 30.0, 2, 1 / 3),
        (5, 14, 1, 60.0, "midday", 0, "long", 30.0, 2, 1 / 3),
        (6, 15, 1, 30.0, "afternoon", 0, "short", None, None, None),
        (7, 19, 0, 0.0, "afternoon", 0, "short", 30.0, None, 0.0),
        (8, 0, 0, 0.0, "evening", 0, "long", None, 2, 1 / 3),
        (9, 24, 0, 1.0, "evening", 0, "long", 6.25, 2, 0.0),
    ]
    assert_same_rows(features, expected)


def test_statistics_from_another_period_avoid_target_leakage(flights):
    staged_df = stage_flights(flights)
    january_stats = compute_group_statistics(staged_df.filter("month = 1"))
    features = build_flight_features(staged_df.filter("month = 2"), january_stats)
    actual = features.filter("flight_number = 5").select(
        "airline_delay_rate", "dow_delay_rate"
    )
    assert_same_rows(actual, [(None, 0.0)])


def test_summary_sorts_each_dimension_by_descending_delay_rate(flights):
    summary = sort_by_delay_rate(delay_summary(stage_flights(flights))).collect()
    assert [row for row in summary if row["dimension"] != "hour"] == [
        ("airline", "Q2", 3, 1, 33.3, 30.0),
        ("airline", "Q1", 4, 1, 25.0, 6.3),
        ("airline", "Q3", 1, 0, 0.0, None),
        ("airport", "CCC", 3, 2, 66.7, 45.0),
        ("airport", "AAA", 3, 1, 33.3, 8.0),
        ("airport", "BBB", 2, 0, 0.0, 1.0),
        ("month", "2", 4, 2, 50.0, 30.0),
        ("month", "1", 5, 1, 20.0, 6.3),
    ]
    assert len(summary) == 17


def test_summary_rounds_half_away_from_zero(spark):
    delays = [15.0] * 23 + [0.0] * 56 + [-365.0]
    raw_df = make.table(
        spark, "flights", (make.flight(departure_delay=delay) for delay in delays)
    )
    summary = delay_summary(stage_flights(raw_df)).select(
        "delay_rate_pct", "avg_delay_min"
    )
    assert summary.distinct().collect() == [(28.8, -0.3)]


def test_rebuild_after_interruption_leaves_no_stale_data(spark, store, stops, flights):
    build_models(make.table(spark, "flights", [make.flight(airline="gone")]), store)
    with stops.after_commit(store.path(FEATURES_TABLE)):
        build_models(flights, store)
    report = build_models(flights, store)

    expected_tables = [(FEATURES_TABLE, "table", 9, 3), (SUMMARY_TABLE, "table", 17, 3)]
    assert_same_rows(report, [("stg_flights", "view", 9, 3), *expected_tables])
    assert_same_rows(
        spark.table(SUMMARY_TABLE), delay_summary(spark.table("stg_flights"))
    )
