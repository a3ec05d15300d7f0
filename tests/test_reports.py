"""Test features, data quality checks and reports on small inputs with hand-computed results."""

import pytest

from aerolag.learning.air_time import fit_air_time
from aerolag.plans.features.aircraft import find_inbound_legs, find_delay_chains
from aerolag.plans.features.congestion import compute_origin_congestion
from aerolag.plans.features.prior import with_prior_rates
from aerolag.plans.features.timeline import timed_flights
from aerolag.plans.quality.codes import repair_codes
from aerolag.plans.quality.deliveries import count_corrections_per_column
from aerolag.plans.reports.airlines import rank_airlines_by_month
from aerolag.plans.reports.weather import aggregate_daily_weather
from tests import builders as make
from tests.comparison import assert_same_rows
from tests.shuffles import count_shuffled_bytes


@pytest.fixture
def timed(spark):
    """Return a factory for timestamped flights at UTC-5 airports, with record IDs starting at 1."""
    airports = ({"iata_code": code, "utc_offset_hours": -5} for code in ("AAA", "BBB"))
    airports_df = make.table(spark, "airports", airports)

    def build_flights(*changes):
        flights = (
            make.flight(record_id=n, **change)
            for n, change in enumerate(changes, start=1)
        )
        return timed_flights(make.table(spark, "flights", flights), airports_df)

    return build_flights


def make_departure_fields(clock, delay=0.0, **changes):
    return {"scheduled_departure": clock, "departure_delay": delay, **changes}


def test_local_times_are_converted_to_utc_timestamps(timed):
    flights = timed(
        make_departure_fields("2400", -0.5),
        make_departure_fields("0975"),
        make_departure_fields("0800", month=2, day=30),
    )
    expected = [(make.at(29), make.at(29, minutes=-1)), (None, None), (None, None)]
    assert_same_rows(flights.select("scheduled_utc", "departed_utc"), expected)


def test_prior_rates_exclude_same_day_flights(timed):
    flights = timed(
        make_departure_fields("0600", 30.0, day=1),
        make_departure_fields("2200", day=1),
        make_departure_fields("0600", day=2),
    )
    prior_rates = with_prior_rates(flights).select(
        "record_id", "route_prior_flights", "route_delay_rate"
    )
    assert_same_rows(prior_rates, [(1, 0, None), (2, 0, None), (3, 2, 0.5)])


def test_duplicate_record_is_not_its_own_inbound_leg(timed):
    flights = timed(
        make_departure_fields("0800"),
        make_departure_fields("0800"),
        make_departure_fields("1000", origin_airport="BBB"),
    )
    inbound_legs = find_inbound_legs(flights).drop("inbound_arrival_delay_min")
    assert_same_rows(
        inbound_legs, [(1, None, None, None), (2, None, None, None), (3, 2, 30.0, True)]
    )


def test_on_time_leg_ends_delay_chain(timed):
    return_route = {"origin_airport": "BBB", "destination_airport": "AAA"}
    flights = timed(
        make_departure_fields("0600", 50.0),
        make_departure_fields("0800", 40.0, late_aircraft_delay=35.0, **return_route),
        make_departure_fields("1000", 20.0, late_aircraft_delay=15.0),
        make_departure_fields("1200", 5.0, **return_route),
        make_departure_fields("1400", 60.0, late_aircraft_delay=10.0),
    )
    assert_same_rows(find_delay_chains(flights), [(1, "N1", "AAA", 50.0, 3, 50.0)])


def test_on_time_leg_attributes_are_not_shuffled(timed):
    days = range(1, 29)
    uniform_df = timed(*(make_departure_fields("0800", day=n) for n in days))
    varied_df = timed(
        *(
            make_departure_fields("0800", n / 3, day=n, destination_airport=f"X{n}")
            for n in days
        )
    )
    assert count_shuffled_bytes(find_delay_chains(varied_df)) == count_shuffled_bytes(
        find_delay_chains(uniform_df)
    )


# An aircraft's legs are partitioned by time period; one boundary falls on the 12th at 19:00.
@pytest.mark.parametrize("day", [8, 12])
def test_delay_chains_use_latest_records_and_break_at_nulls(timed, day):
    def make_leg(tail, clock, delay=30.0, **changes):
        defaults = {"destination_airport": "AAA", "late_aircraft_delay": 10.0}
        return make_departure_fields(
            clock, delay, tail_number=tail, day=day, **defaults | changes
        )

    flights = timed(
        *(
            make_leg("N1", "1700"),
            make_leg("N1", "1800", 0.0),
            make_leg("N1", "1800"),
            make_leg("N1", "2000"),
        ),
        *(
            make_leg("N2", "1700"),
            make_leg("N2", "1800"),
            make_leg("N2", "1800", 0.0),
            make_leg("N2", "2000"),
        ),
        *(make_leg("N3", "1700"), make_leg("N3", "1900", None), make_leg("N3", "2000")),
        *(make_leg("N4", "1700", destination_airport=None), make_leg("N4", "2000")),
        *(make_leg("N5", "1700"), make_leg("N5", "2000", late_aircraft_delay=None)),
        *(make_leg(tail, clock) for tail in (None, " ") for clock in ("1700", "2000")),
    )
    assert_same_rows(
        find_delay_chains(flights.union(flights)), [(1, "N1", "AAA", 30.0, 3, 20.0)]
    )


def test_early_departure_is_excluded_from_its_own_recent_departures(timed):
    flights = timed(
        make_departure_fields("0800", 20.0),
        make_departure_fields("0830", -5.0),
        make_departure_fields("0901"),
    )
    assert_same_rows(
        compute_origin_congestion(flights),
        [(1, 1, 0, None), (2, 1, 1, 1.0), (3, 0, 2, 0.5)],
    )


def test_ranking_looks_back_exactly_one_calendar_month(timed):
    flights = timed(
        make_departure_fields("0800", 30.0, year=2024, month=12),
        {"month": 1},
        {"month": 3},
    )
    ranking = rank_airlines_by_month(flights).select("month", "previous_delay_rate")
    assert_same_rows(ranking, [(12, None), (1, 1.0), (3, None)])


def test_air_time_regression_has_zero_error_on_linear_data(timed):
    flights = timed(
        *({"distance": miles, "air_time": 20 + miles / 8} for miles in (80, 800, 2400))
    )
    assert_same_rows(fit_air_time(flights), [("Q1", 3, 20.0, 0.125, 0.0)])


def test_numeric_airport_code_is_replaced_only_when_unambiguous(spark):
    iata_rows = [(1, "AAA"), (1, "\taaa"), (1, "CCC"), (2, "BBB")]
    numeric_rows = [
        (1, "10001"),
        (1, "10002"),
        (2, "10002"),
        (3, "10003"),
        (3, "10001"),
    ]
    flights = (
        make.flight(flight_number=n, origin_airport=code)
        for n, code in iata_rows + numeric_rows
    )
    repaired_df = repair_codes(make.table(spark, "flights", flights)).orderBy(
        "record_id"
    )
    origins = [row["origin_airport"] for row in repaired_df.collect()]
    assert origins == [
        "AAA",
        "AAA",
        "CCC",
        "BBB",
        "AAA",
        "10002",
        "10002",
        "10003",
        "AAA",
    ]


def test_corrections_are_counted_against_latest_stored_record(spark):
    flight_key = {"year": 2025, "month": 3, "day": 8, "flight_number": 1}
    flight_key |= {"airline": "Q1", "origin_airport": "AAA"}
    stored_rows = [
        flight_key | {"record_id": 1, "air_time": 5.0},
        flight_key | {"record_id": 2, "distance": 400.0, "taxi_in": 4.0},
    ]
    lines = [
        ",".join([*flight_key, "air_time", "distance"]),
        "2025,3,8,1,Q1,AAA,60,410",
    ]
    flights = make.table(spark, "flights", stored_rows)
    actual = count_corrections_per_column(flights, make.make_delivery(spark, lines))
    assert_same_rows(
        actual, [("air_time", 1, 0, 0), ("taxi_in", 0, 1, 0), ("distance", 0, 0, 1)]
    )


def test_multiple_polls_per_hour_do_not_double_count_rainfall(spark):
    rain_by_hour = {0: 1.0, 0.25: 3.0, 0.5: None, 1: 0.5}
    polls = (
        {"airport_code": "AAA", "fetched_at": make.at(h), "rain_1h_mm": rain_by_hour[h]}
        for h in rain_by_hour
    )
    daily_weather = aggregate_daily_weather(make.table(spark, "weather_current", polls))
    assert_same_rows(
        daily_weather.select("observations", "rain_mm", "snow_mm"), [(4, 2.5, None)]
    )
