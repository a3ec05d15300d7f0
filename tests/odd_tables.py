"""Edge-case tables with many nulls, ties, duplicates and boundary values.

All rows, including the corrupted lines and payloads, are synthetic. Values are sampled from
short lists and timestamps from a half-hour grid, so exact ties and boundary values are common.
"""

from datetime import date, datetime, timedelta
from random import Random

from aerolag.sources.schemas import FLIGHT_RECORD_SCHEMA
from tests import builders as make

_AIRPORTS = [
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    " BBB ",
    "CCC",
    "DDD",
    "aaa",
    "\tAAA",
    "",
    None,
]
_NUMERIC_AIRPORT_ROUTES = [
    ("10001", "10002", 1),
    (" 10001", "AAA", 2),
    ("10003", "10002", 99),
]
_CLOCK_TIMES = ["2400", "930", "930.0", "0975", "2401", "5", "noon", "", None]
_DELAYS = [
    -120.0,
    -30.0,
    -0.25,
    0.0,
    0.0,
    14.0,
    14.5,
    15.0,
    15.0,
    30.0,
    90.0,
    1440.0,
    None,
]
_CAUSE_MINUTES = [None, 0.0, -3.0, 15.0, 30.0, 30.0]
_CONDITIONS = ["Clear", "Clear", "Rain", "Snow", "snow", "Thunderstorm", None]
_CALLSIGNS = [
    "QQA1",
    "QQA1",
    "QQA1",
    "QQA02",
    "QQB3",
    "QQA",
    "N1",
    "QQA1234567890",
    "ZZZ1",
]
_LATITUDES = [40.0, 40.5, 40.999, 24.396308, 49.384358, 49.4, -33.0, 89.9, None]
_LONGITUDES = [-100.0, -100.2, -99.5, -99.0, -125.0, -66.93457, -66.9, 179.9, None]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    flights = [_random_flight(rng) for _ in range(900)]
    # Skew the data: a third of all rows are duplicates of a single flight.
    flights += [make.flight(departure_delay=20.0) for _ in range(450)]
    flights += [
        make.flight(
            origin_airport=origin, destination_airport=destination, flight_number=number
        )
        for origin, destination, number in _NUMERIC_AIRPORT_ROUTES
    ]
    return {
        "flights": flights,
        "flight_csv_lines": [
            line for n in (1, 2, 5) for line in _random_flight_file(rng, n)
        ],
        "dimension_csv_lines": _build_lookup_files(),
        "airlines": _rows_to_dicts(
            ("iata_code", "airline", "icao_code"),
            ("Q1", "Quill Air", "QQA"),
            ("Q1", "Quill Air", "QQA"),
            ("Q2", "Éclair", "QQB"),
            ("Q3", "Zephyr", "QQB"),
            (None, None, "ZZZ"),
            ("Q9", "Nowhere", None),
        ),
        "airports": _rows_to_dicts(
            ("iata_code", "airport", "latitude", "longitude", "utc_offset_hours"),
            ("AAA", "Alder", 40.0, None, -5),
            ("AAA", "Acorn", 41.0, -100.0, -6),
            ("BBB", None, 40.0, -99.0, -6),
            ("CCC", "Cedar", None, None, None),
            ("", "Blank", 0.0, 0.0, 9),
            (None, "Lost", 1.0, 1.0, 0),
        ),
        "monitored_airports": [
            make.make_monitored_airport("AAA", 40.0, -100.0),
            make.make_monitored_airport("BBB", 40.0, -99.0),
            make.make_monitored_airport("EEE", 21.0, -158.0),
        ],
        "weather_responses": [_random_weather_response(rng) for _ in range(400)],
        "state_responses": [_random_state_response(rng) for _ in range(150)],
        "weather_current": _replace_ties_with_duplicates(
            [_random_observation(rng) for _ in range(260)], "airport_code"
        ),
        "live_flights": _replace_ties_with_duplicates(
            [_random_position(rng) for _ in range(400)], "icao24"
        ),
    }


def _rows_to_dicts(columns: tuple[str, ...], *rows: tuple) -> list[dict]:
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _replace_ties_with_duplicates(rows: list[dict], key: str) -> list[dict]:
    """Replace each row with the first row that has the same key and ``fetched_at``."""
    first_seen: dict[tuple, dict] = {}
    return [first_seen.setdefault((row[key], row["fetched_at"]), row) for row in rows]


def _sample_with_edge_cases(
    rng: Random, typical: object, *edge_cases: object
) -> object:
    return typical if rng.random() < 0.9 else rng.choice(edge_cases)


def _random_timestamp(rng: Random) -> datetime:
    return make.at(
        rng.randrange(140) / 2, microseconds=_sample_with_edge_cases(rng, 0, 1, -1)
    )


def _random_flight(rng: Random) -> dict:
    day = date(2025, 3, 8) + timedelta(
        days=rng.choice([0, 0, 0, 1, 1, 2, -6, -7, -28, -70, -200])
    )
    hhmm = f"{rng.randrange(24):02d}{rng.choice(['00', '30'])}"
    causes = ("air_system", "security", "airline", "late_aircraft", "weather")
    return make.flight(
        year=_sample_with_edge_cases(rng, day.year, day.year, None),
        month=_sample_with_edge_cases(rng, day.month, 1, 2, 0, 13, None),
        day=_sample_with_edge_cases(rng, day.day, 31, 31, 0, 32, None),
        day_of_week=_sample_with_edge_cases(rng, day.isoweekday(), 1, 9, None),
        airline=rng.choice(
            ["Q1", "Q1", "Q1", " Q1", "Q2", "Q2", "q1", "Q1\xa0", "", None]
        ),
        flight_number=rng.choice([1, 2, 3, None]),
        tail_number=rng.choice(["N1", "N1", "N1 ", "N2", "N3", " ", None]),
        origin_airport=rng.choice(_AIRPORTS),
        destination_airport=rng.choice(_AIRPORTS),
        scheduled_departure=_sample_with_edge_cases(rng, hhmm, *_CLOCK_TIMES),
        departure_delay=rng.choice(_DELAYS),
        arrival_delay=rng.choice(_DELAYS),
        scheduled_time=rng.choice([90.0, 45.5, None]),
        taxi_out=rng.choice([10.0, 10.5, None]),
        taxi_in=5.0,
        air_time=rng.choice([60.0, 61.0, 200.0, 0.0, -5.0, None]),
        elapsed_time=75.0,
        distance=rng.choice([499.0, 500.0, 1499.0, 1500.0, 0.0, None]),
        diverted=_sample_with_edge_cases(rng, 0, 1, None),
        cancelled=_sample_with_edge_cases(rng, 0, 1, 1, 2, None),
        cancellation_reason=rng.choice(["A", "B", "C", "D", "a", None]),
        **{f"{cause}_delay": rng.choice(_CAUSE_MINUTES) for cause in causes},
    )


def _random_flight_file(rng: Random, file_id: int) -> list[dict]:
    columns = rng.sample(
        [*FLIGHT_RECORD_SCHEMA.names[:-1], "remark"], len(FLIGHT_RECORD_SCHEMA)
    )
    header = ",".join(
        rng.choice([name.upper(), f'"{name}"', f" {name.title().replace('_', ' ')} "])
        for name in columns
    )

    def format_field(value: object) -> str:
        if rng.random() < 0.01:
            return rng.choice(
                ["7.5", "300", "12 min", "1e39", '"1,5"', '"say ""hi"""', "7.0"]
            )
        if value is None:
            return rng.choice(["", '""', "NA", '"null"', "#N/A N/A"])
        return _sample_with_edge_cases(rng, str(value), f'"{value}"')

    def generate_record() -> bytes:
        flight = _random_flight(rng)
        fields = [format_field(flight.get(name)) for name in columns]
        line = ",".join(
            _sample_with_edge_cases(rng, fields, fields[:9], [*fields, ""], [])
        ).encode()
        return _sample_with_edge_cases(rng, line, line.replace(b"N2", b"N\xff2"))

    return make.make_csv_lines(
        header, *(generate_record() for _ in range(120)), file_id=file_id
    )


def _build_lookup_files() -> list[dict]:
    airlines = make.make_csv_lines(
        " IATA Code ,Fleet  Size,Unused,Rating.Avg",
        "Q1,12,NA,4",
        "",
        '"Q""2",-3,,4.5',
        "Q3,text in a record that is too wide,,,",
        "Q4",
        file_name="airlines.csv",
    )
    airports = make.make_csv_lines(
        "Code,Runways",
        b"Caf\xe9 ,2",
        "007,unknown",
        "007,unknown",
        file_name="airports.csv",
    )
    return airlines + airports


def _random_weather_response(rng: Random) -> dict:
    body = make.make_weather_body(
        rng.choice(_CONDITIONS),
        main=_sample_with_edge_cases(
            rng, {"temp": rng.choice([-3, 70.25, "n/a", None])}, {}, None, make.ABSENT
        ),
        wind=_sample_with_edge_cases(
            rng, {"speed": rng.choice([0, 25.0, True, None]), "deg": 7.5}, [], "calm"
        ),
        visibility=rng.choice([1599, 1600, 10000, "900", None, make.ABSENT]),
        rain=_sample_with_edge_cases(
            rng, rng.choice([{"1h": 2}, {"1h": None}, {"3h": 1.5}, make.ABSENT]), None
        ),
        snow=_sample_with_edge_cases(rng, make.ABSENT, {"1h": 0.25}, 3),
    )
    return make.make_weather_response(
        _random_timestamp(rng),
        _sample_with_edge_cases(
            rng,
            body,
            body[:40],
            "",
            "[]",
            "<html>",
            None,
            make.make_weather_body(weather=[None]),
        ),
        airport_code=_sample_with_edge_cases(
            rng, rng.choice(["AAA", "AAA", "BBB"]), "aaa", "ZZZ", "EEE"
        ),
        status=_sample_with_edge_cases(rng, 200, 399, 400, None),
    )


def _random_state_response(rng: Random) -> dict:
    def generate_state() -> object:
        callsign = rng.choice(_CALLSIGNS)
        vector = make.vector(
            icao24=_sample_with_edge_cases(
                rng, rng.choice(["a1", "a1", "a2", "A1"]), None, 7
            ),
            callsign=_sample_with_edge_cases(
                rng, f"{callsign} ", f"\t{callsign.lower()}\xa0", " \n", None
            ),
            origin_country=_sample_with_edge_cases(
                rng, "United States", "Canada", "united states", None
            ),
            latitude=rng.choice([40, *_LATITUDES]),
            longitude=rng.choice([-100, *_LONGITUDES]),
            on_ground=_sample_with_edge_cases(rng, False, True, None, "false", 0),
            velocity=rng.choice([200.5, 90, "n/a", None]),
            sensors=rng.choice([None, [], [1, 2], "none"]),
        )
        return _sample_with_edge_cases(
            rng, vector, vector[:9], [*vector, 1], [], None, "text"
        )

    states = [generate_state() for _ in range(rng.randrange(12))]
    response = make.make_state_response(_random_timestamp(rng), *states, *states[:1])
    bad_payloads = (
        response["payload"][:-3],
        '{"states": null}',
        '{"states": {}}',
        "{}",
        "[]",
        None,
    )
    return response | {
        "payload": _sample_with_edge_cases(rng, response["payload"], *bad_payloads),
        "status": _sample_with_edge_cases(rng, 200, 503, None),
    }


def _random_observation(rng: Random) -> dict:
    return {
        "airport_code": rng.choice(["AAA", "AAA", "AAA", "BBB", "aaa"]),
        "fetched_at": _random_timestamp(rng),
        "temp_f": rng.choice([-10.0, 55.5, 9999.0, None]),
        "visibility_m": rng.choice([1599, 1600, 10000, None]),
        "wind_speed_mph": rng.choice([3.0, 24.99, 25.0, None]),
        "weather_main": rng.choice(_CONDITIONS),
        "rain_1h_mm": rng.choice([0.0, 1.5, None]),
        "snow_1h_mm": 0.1,
    }


def _random_position(rng: Random) -> dict:
    callsign = rng.choice(_CALLSIGNS)
    return make.position(
        _random_timestamp(rng),
        icao24=rng.choice(["a1", "a1", "a1", "a2", "A1", "a3"]),
        callsign=callsign,
        airline_icao=callsign[:3],
        latitude=rng.choice(_LATITUDES),
        longitude=rng.choice(_LONGITUDES),
        baro_altitude=rng.choice([900.0, 11000.0, None]),
        velocity=rng.choice([90.0, 240.0, None]),
    )
