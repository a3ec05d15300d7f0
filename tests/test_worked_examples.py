"""End-to-end query tests on small inputs, with expected rows hand-computed from query descriptions.

Each example covers a boundary value, a null, and a tie or duplicate.
"""

from dataclasses import dataclass
from datetime import date
from math import log

import pytest

from aerolag.catalog import find_queries
from tests import builders as make
from tests.builders import at, flight, position
from tests.comparison import assert_same_rows
from tests.parallel import run_ahead

UTC_AIRPORTS = [{"iata_code": "AAA", "utc_offset_hours": 0}]
AIRLINES = [
    {"icao_code": "QQA", "iata_code": code, "airline": name}
    for code, name in (("Q2", "Quill"), ("Q1", None), (None, "Quince"))
]
DELAY_CAUSES = ("air_system", "security", "airline", "late_aircraft", "weather")


@dataclass(frozen=True)
class Example:
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def seen(time, code="AAA", **readings):
    return {"airport_code": code, "fetched_at": time, **readings}


def late(delay_minutes=15.0, **overrides):
    return flight(departure_delay=delay_minutes, **overrides)


EXAMPLES = {
    "feed_preview": Example(
        {
            "weather_current": [
                seen(at(1), "a"),
                seen(at(1), "B"),
                *[seen(at(), temp_f=5.0)] * 9,
            ],
            "live_flights": [
                position(at()),
                position(at(1), icao24="z", callsign="NEW"),
            ],
        },
        "feed row_no airport_code temp_f callsign",
        [
            ("weather", 1, "B", None, None),
            ("weather", 2, "a", None, None),
            *(("weather", row_no, "AAA", 5.0, None) for row_no in range(3, 11)),
            ("live", 1, None, None, "NEW"),
            ("live", 2, None, None, "QQA1"),
        ],
    ),
    "flights_latest_reports": Example(
        {
            "flights": [
                flight(record_id=record_id, airline=airline)
                for record_id, airline in enumerate(
                    ["Q1", "Q1", " Q1 ", "q1", "\tQ1", None, None]
                )
            ]
        },
        "record_id airline report_count",
        [(2, " Q1 ", 3), (3, "q1", 1), (4, "\tQ1", 1), (5, None, 1), (6, None, 1)],
    ),
    "staging_reconciliation": Example(
        {
            "flights": [
                *(late(month=2, day=31), late(14.0, airline="Q1 "), late(None)),
                *(
                    late(cancelled=1, year=None),
                    flight(cancelled=None),
                    flight(cancelled=2),
                ),
                *(flight(year=None, month=13), flight(month=0, day=0)),
                late(None, airline=None, day=32),
            ]
        },
        "airline_iata outcome row_count delayed_flights avg_departure_delay",
        [
            ("Q1", "kept", 3, 1, 14.5),
            ("Q1", "cancelled", 1, 1, 15.0),
            ("Q1", "unknown_status", 2, 0, 0.0),
            ("Q1", "no_year", 1, 0, 0.0),
            ("Q1", "bad_month", 1, 0, 0.0),
            (None, "bad_day", 1, 0, None),
        ],
    ),
    "flight_consistency_checks": Example(
        {
            "flights": [
                flight(
                    scheduled_departure="2400",
                    taxi_out=5.0,
                    taxi_in=5.0,
                    elapsed_time=70.5,
                ),
                flight(day=None, scheduled_departure=None, air_time=None),
                flight(record_id=-1, month=2, day=29, scheduled_departure="2401"),
                flight(record_id=-2, day_of_week=7, air_time=0.0),
                flight(record_id=-3, taxi_out=5.0, taxi_in=5.0, elapsed_time=70.75),
                flight(
                    record_id=-4,
                    arrival_delay=6.0,
                    **{f"{c}_delay": 1.0 for c in DELAY_CAUSES},
                ),
            ]
        },
        "record_id rule",
        [
            *((-1, "calendar_date"), (-1, "scheduled_clock")),
            *(
                (-2, "weekday"),
                (-2, "air_time_positive"),
                (-3, "elapsed_sum"),
                (-4, "cause_sum"),
            ),
        ],
    ),
    "state_filter_funnel": Example(
        {
            "state_responses": [
                make.make_state_response(
                    at(),
                    *[make.vector(longitude=-125.0)] * 2,
                    make.vector(callsign="\xa0"),
                    make.vector(origin_country="Canada"),
                    make.vector(on_ground=None),
                    make.vector(longitude=-125.01),
                    status=399,
                ),
                make.make_state_response(at(), make.vector(), status=400),
                make.make_state_response(at(), payload=None),
                make.make_state_response(at()),
                make.make_state_response(at(), make.vector(callsign=None)),
            ]
        },
        "outcome vectors in_box airborne domestic kept",
        [
            ("ok", 6, 5, 4, 3, 2),
            *(
                (outcome, 0, 0, 0, 0, 0)
                for outcome in ("failed_call", "bad_payload", "no_states")
            ),
            ("none_kept", 1, 1, 1, 1, 0),
        ],
    ),
    "weather_poll_gaps": Example(
        {
            "weather_current": [
                *map(seen, (at(), at(1.5), at(1.5), at(3, seconds=1))),
                seen(at(2), "BBB"),
            ]
        },
        "airport_code gap_start gap_end gap_minutes",
        [("AAA", at(1.5), at(3, seconds=1), 90)],
    ),
    "latest_airport_weather": Example(
        {
            "weather_current": [
                *(seen(at(-1), temp_f=50.0), seen(at()), seen(at())),
                seen(at(seconds=9.9), "aaa"),
            ],
            "monitored_airports": [
                make.make_monitored_airport("AAA"),
                make.make_monitored_airport("BBB"),
            ],
        },
        "airport_code fetched_at temp_f age_seconds",
        [("AAA", at(), None, 9), ("BBB", None, None, None)],
    ),
    "airport_delay_map": Example(
        {
            "flights": [
                late(arrival_delay=15.0),
                late(None),
                late(14.0, destination_airport=None),
            ],
            "airports": [
                {"iata_code": "AAA", "airport": "Alder", "latitude": None},
                {"iata_code": "AAA", "airport": "Aspen", "latitude": 40.0},
            ],
        },
        "airport_code airport_name latitude departures arrivals "
        "departure_delay_rate arrival_delay_rate",
        [
            ("AAA", "Alder", 40.0, 3, 0, 1 / 3, None),
            ("BBB", None, None, 0, 2, None, 0.5),
        ],
    ),
    "delay_cube": Example(
        {
            "flights": [
                *[late(distance=500.0)] * 2,
                late(None, distance=1499.0, airline=None),
            ]
        },
        "rolled_up airline_iata distance_category total_flights delayed_flights avg_delay_min",
        [
            (
                airline_bit + other_bits,
                airline,
                None if other_bits % 2 else "medium",
                *measures,
            )
            for airline_bit, airline, *measures in (
                (0, "Q1", 2, 2, 15.0),
                (0, None, 1, 0, None),
                (8, None, 3, 2, 15.0),
            )
            for other_bits in range(8)
        ],
    ),
    "delay_cause_breakdown": Example(
        {
            "flights": [
                flight(weather_delay=10.0, airline_delay=0.0, security_delay=99.0),
                flight(weather_delay=10.0, airline_delay=20.0, air_system_delay=-5.0),
                *(flight(month=4), flight(airline=None, weather_delay=7.0)),
            ]
        },
        "month cause affected_flights cause_minutes share",
        [
            *((3, "weather", 2, 20.0, 0.5), (3, "airline", 1, 20.0, 0.5)),
            *((3, "late_aircraft", 0, 0.0, 0.0), (3, "air_system", 0, 0.0, 0.0)),
            *(
                (4, cause, 0, 0.0, None)
                for cause in DELAY_CAUSES
                if cause != "security"
            ),
        ],
    ),
    "cancellation_summary": Example(
        {
            "flights": [
                *(
                    flight(cancelled=1, diverted=1, cancellation_reason=r)
                    for r in [*"AABDa", None]
                ),
                *(flight(diverted=1, cancellation_reason="C"), flight(day=31)),
                *(flight(cancelled=2), flight(origin_airport=None), flight(day=32)),
            ]
        },
        "scheduled_flights cancelled_flights diverted_flights cancellation_rate "
        "by_carrier by_weather by_air_system by_security by_unknown",
        [(8, 6, 1, 0.75, 2, 1, 0, 1, 2)],
    ),
    "worst_routes_per_airline": Example(
        {
            "flights": [
                *(late(5.0, destination_airport=code) for code in "aIHGFEDCBA"),
                *(
                    late(minutes, destination_airport="Z")
                    for minutes in (15.0, -30.0, None)
                ),
                late(99.0, destination_airport=None),
            ]
        },
        "route_rank destination_airport total_flights delay_rate total_delay_minutes",
        [
            (1, "Z", 3, 1 / 3, 15.0),
            *((n, c, 1, 0.0, 5.0) for n, c in enumerate("ABCDEFGHI", 2)),
        ],
    ),
    "daily_delay_trend": Example(
        {
            "flights": [
                *(
                    late(day=1),
                    late(day=1),
                    late(month=2, day=30),
                    late(origin_airport=None),
                ),
                *(late(None, day=day) for day in (7, 8, 29, 30)),
            ]
        },
        "flight_date total_flights delay_rate week_flights week_delay_rate baseline_delay_rate",
        [
            (date(2025, 3, 1), 2, 1.0, 2, 1.0, None),
            (date(2025, 3, 7), 1, 0.0, 3, 2 / 3, 1.0),
            (date(2025, 3, 8), 1, 0.0, 2, 0.0, 2 / 3),
            (date(2025, 3, 29), 1, 0.0, 1, 0.0, 0.5),
            (date(2025, 3, 30), 1, 0.0, 2, 0.0, 0.0),
        ],
    ),
    "delay_by_weather": Example(
        {
            "flights": [
                *(late(scheduled_departure="0300"), late(scheduled_departure="0301")),
                *(late(None), late(scheduled_departure="0900")),
            ],
            "airports": UTC_AIRPORTS,
            "weather_current": [
                *[seen(at(), weather_main="Fog")] * 2,
                *(seen(at(8), weather_main="Clear"), seen(at(9))),
            ],
        },
        "weather_main total_flights delayed_flights delay_rate avg_delay_min lift",
        [("Fog", 1, 1, 1.0, 15.0, 2.0), ("Clear", 1, 0, 0.0, None, 0.0)],
    ),
    "bad_weather_spells": Example(
        {
            "weather_current": [
                *[seen(at(8), visibility_m=1599)] * 2,
                seen(at(9.5), wind_speed_mph=25.0),
                seen(at(11, seconds=1), weather_main="Snow"),
                seen(at(12), visibility_m=1600),
            ],
            "flights": [
                late(),
                late(scheduled_departure="1029", cancelled=1),
                late(scheduled_departure="1030"),
            ],
            "airports": UTC_AIRPORTS,
        },
        "first_seen last_seen observations scheduled_flights cancelled_flights delayed_flights",
        [
            (at(8), at(9.5), 2, 2, 1, 1),
            (at(11, seconds=1), at(11, seconds=1), 1, 0, 0, 0),
        ],
    ),
    "airborne_now": Example(
        {
            "live_flights": [
                *(position(at(0.5), velocity=90.0), position(at(1)), position(at(1))),
                position(
                    at(seconds=1), icao24="private", airline_icao="N12", velocity=50.0
                ),
                position(at(), icao24="landed"),
            ],
            "airlines": AIRLINES,
        },
        "icao24 airline_name velocity fetched_at",
        [("a1", "Quill", None, at(1)), ("private", None, 50.0, at(seconds=1))],
    ),
    "live_flight_history": Example(
        {
            "live_flights": [
                position(at(), callsign=c) for c in ("QQA01", "QQA1234567890", "N12")
            ],
            "airlines": AIRLINES,
            "flights": [
                late(destination_airport="CCC"),
                *(flight(destination_airport=code) for code in ("BBB", None, None)),
                flight(flight_number=None),
            ],
        },
        "callsign airline_iata flight_number airline_delay_rate past_flights past_delay_rate "
        "usual_destination",
        [
            ("QQA01", "Q1", 1, 0.2, 4, 0.25, "BBB"),
            ("QQA1234567890", "Q1", None, 0.2, 0, None, None),
            ("N12", None, None, None, 0, None, None),
        ],
    ),
    "airspace_density": Example(
        {
            "live_flights": [
                *[position(at(), latitude=40.0, longitude=-100.2, velocity=100.0)] * 2,
                position(
                    at(0.9),
                    icao24="a2",
                    latitude=40.9,
                    longitude=-101.0,
                    velocity=200.0,
                ),
                position(at(1), latitude=40.0, longitude=-100.0),
                position(at(2), latitude=40.0),
            ]
        },
        "hour_start cell_lat cell_lon aircraft carriers avg_velocity",
        [(at(), 40, -101, 2, 1, 150.0), (at(1), 40, -100, 1, 1, None)],
    ),
    "approx_frequent_delayed_routes": Example(
        {
            "flights": [
                *(late(destination_airport=code) for code in "A" * 2993 + "BBBCCCD"),
                *(late(destination_airport=None), late(14.0), late(None)),
            ]
        },
        "destination_airport estimated_delayed_flights all_delayed_flights",
        [("A", 2993, 3000), ("B", 3, 3000), ("C", 3, 3000)],
    ),
    "feature_drift": Example(
        {
            "flights": [late(14.0, destination_airport=None, distance=1500.0)],
            "flight_csv_lines": make.make_csv_lines(
                "YEAR,MONTH,DAY,CANCELLED,AIRLINE,SCHEDULED_DEPARTURE,DEPARTURE_DELAY",
                "2025,3,8,0,Q1,0859,15",
                file_id=1,
            ),
        },
        "feature history_flights delivered_flights unseen_flights stability_index",
        [
            # With additive smoothing (0.5 per value), the shares shift from 3/4, 1/4 to 1/4, 3/4.
            ("is_delayed", 1, 1, 1, log(3)),
            *(
                (f, 1, 1, 0, 0.0)
                for f in ("airline_iata", "scheduled_hour", "distance_category")
            ),
            *(
                (feature, 1, 0, 0, None)
                for feature in ("origin_airport", "day_of_week")
            ),
        ],
    ),
    "weather_coverage": Example(
        {
            "flights": [
                *(
                    flight(scheduled_departure=hhmm)
                    for hhmm in ("0300", "0300", "0301", None)
                ),
                *(flight(origin_airport="BBB"), flight(origin_airport=None)),
            ],
            "airports": UTC_AIRPORTS,
            "weather_current": [seen(at())],
            "monitored_airports": [make.make_monitored_airport()],
        },
        "origin_airport is_monitored total_flights timed_flights observed_flights coverage",
        [("AAA", True, 4, 3, 2, 0.5), ("BBB", False, 1, 0, 0, 0.0)],
    ),
    "implausible_temperatures": Example(
        {
            "weather_current": [
                *(
                    seen(at(h), temp_f=t)
                    for h, t in enumerate([-10.0, 40.0, 40.0, 41.0, None])
                ),
                *[seen(at(23), temp_f=90.5)] * 9,
                seen(at(24), temp_f=999.0),
            ]
        },
        "fetched_at temp_f median_temp_f",
        [(at(23), 90.5, 40.0)],
    ),
}


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    queries = find_queries()

    def run_query(name):
        data_dir = make.write_data_dir(base_dir / name, **EXAMPLES[name].tables)
        return queries[name](spark, data_dir).toArrow()

    with run_ahead(request, run_query, "name") as get_result:
        yield get_result


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(result_of, name):
    example = EXAMPLES[name]
    assert_same_rows(result_of(name).select(example.columns.split()), example.rows)
