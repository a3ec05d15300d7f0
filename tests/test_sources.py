"""Test ingestion of CSV files and API responses. All files and payloads are synthetic."""

import gzip

import pytest

from aerolag.sources.dimension_csv import SOURCE_LINE_COLUMN, parse_dimension_records
from aerolag.sources.flight_csv import (
    parse_flight_records,
    parsed_files,
    get_rejected_records,
)
from aerolag.sources.monitored import default_monitored_airports
from aerolag.sources.responses import read_responses
from aerolag.sources.schemas import TABLE_SCHEMAS
from aerolag.sources.state_feed import explode_vectors, positions
from aerolag.sources.text_files import CsvFiles, read_lines
from aerolag.sources.weather_feed import observations, get_rejected_responses
from tests import builders as make
from tests.comparison import assert_same_rows


def test_flight_columns_are_mapped_by_per_file_header(spark):
    files = make.make_delivery(
        spark,
        [
            "YEAR,AIRLINE,SCHEDULED_DEPARTURE,Remark",
            '2025," Q""1, x",0005,ignored',
            "",
            "2024.0",
        ],
        ['"Scheduled Departure", airline ,year', b'NA,Q\xff,"null"'],
    )
    records = parse_flight_records(files).select(
        "year", "airline", "scheduled_departure", "day"
    )
    expected = [(2025, ' Q"1, x', "0005", None), (2024, None, None, None)]
    assert_same_rows(records, [*expected, (None, "Q\ufffd", None, None)])


def test_each_record_is_loaded_or_rejected_with_leftmost_error(spark):
    errors_by_line = {
        "1,7.0,13": None,
        "1,-128,127": None,
        "3e38,,": None,
        "1,2,3,": ("too_many_fields", None),
        "x,2,3,4": ("too_many_fields", None),
        "1,7.5,300": ("bad_number", "day"),
        "1,7,128": ("bad_number", "month"),
        "12 min,7.5,3": ("bad_number", "distance"),
        "1e39,7,3": ("bad_number", "distance"),
        "inf,7,3": ("bad_number", "distance"),
        " ,7,3": ("bad_number", "distance"),
    }
    files = make.make_delivery(spark, ["DISTANCE,DAY,MONTH", *errors_by_line])
    rejected_df = get_rejected_records(files).select("raw_line", "reason", "bad_column")
    assert_same_rows(
        rejected_df, [(line, *error) for line, error in errors_by_line.items() if error]
    )
    assert_same_rows(
        parse_flight_records(files, "line_no").select("line_no"), [(2,), (3,), (4,)]
    )


@pytest.fixture
def split_files(spark, tmp_path):
    """Write CSV files; return a session that reads them in many splits and the expected flights."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    csv_lines = [
        "FLIGHT_NUMBER,AIRLINE",
        *(f"{line_no},Q1" for line_no in range(2, 400)),
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(csv_lines).encode("utf-8-sig"))
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"airline,flight number\n\nQ2,3\n")
    )
    return session, [*(("Q1", line_no) for line_no in range(2, 400)), ("Q2", 3)]


def test_splits_use_their_file_header_and_preserve_line_numbers(split_files, tmp_path):
    session, flights = split_files
    with parsed_files(session, str(tmp_path)) as parsed:
        assert_same_rows(parsed.records.select("airline", "flight_number"), flights)
        assert parsed.records.filter("line_no != flight_number").isEmpty()


def test_only_first_line_of_file_is_treated_as_header(spark, tmp_path):
    make.write_csv_dir(
        tmp_path, **{"a b%": ["AIRLINE", "AIRLINE", "Q1"]}, c=["AIRLINE"], d=[]
    )
    with parsed_files(spark, str(tmp_path)) as parsed:
        assert_same_rows(
            parsed.records.select("line_no", "airline"), [(2, "AIRLINE"), (3, "Q1")]
        )


def test_multi_split_file_has_low_read_amplification(spark, tmp_path):
    def get_bytes_read():
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    session = spark.newSession()
    csv_path = tmp_path / "flights.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    csv_path.write_text("DAY,REMARK\n" + f"1,{'x' * 2000}\n" * 10_000)
    bytes_before = get_bytes_read()
    with parsed_files(session, str(csv_path)) as parsed:
        assert parsed.records.count() == 10_000
    assert 1 <= (get_bytes_read() - bytes_before) / csv_path.stat().st_size < 1.15


def test_lines_are_numbered_across_splits(split_files, tmp_path):
    session, flights = split_files
    records = parse_flight_records(
        CsvFiles.of_lines(read_lines(session, str(tmp_path))), "line_no"
    )
    assert_same_rows(records.select("airline", "line_no"), flights)
    assert records.filter("line_no != flight_number").isEmpty()


def test_dimension_schema_inference_picks_narrowest_type(spark):
    lines = [
        "IATA Code,Gates,Height,Unused,,gates",
        "007,3,1,NA,a,b",
        "x,N/A,2.5",
        "1,2,3,4,5,6,7",
    ]
    records = parse_dimension_records(make.make_delivery(spark, lines)).drop(
        SOURCE_LINE_COLUMN
    )
    assert records.dtypes == [
        ("iata_code", "string"),
        ("gates", "bigint"),
        ("height", "double"),
        ("unused", "double"),
        ("column_5", "string"),
        ("gates_6", "string"),
    ]
    assert_same_rows(
        records, [("007", 3, 1.0, None, "a", "b"), ("x", None, 2.5, None, None, None)]
    )


def make_weather_inputs(spark, payloads, **overrides):
    responses = [
        make.make_weather_response(
            make.at(), payload, response_id=response_id, **overrides
        )
        for response_id, payload in enumerate(payloads)
    ]
    return (
        make.table(spark, "weather_responses", responses),
        make.table(
            spark,
            "monitored_airports",
            [make.make_monitored_airport(), make.make_monitored_airport()],
        ),
    )


def test_complete_weather_response_is_flattened(spark):
    readings = (71.5, 60, 1015, 10000, 8.5, 14.0, 270, 75, "Rain", "as it is", 0.5, 0.0)
    observations_df = observations(
        *make_weather_inputs(spark, [make.make_weather_body()])
    )
    assert_same_rows(observations_df, [("AAA", make.at(), *readings)])


def test_missing_rain_defaults_to_zero_but_null_rain_stays_null(spark):
    sections = (make.ABSENT, {}, {"3h": 2}, {"1h": None}, {"1h": "2"}, {"1h": 2})
    payloads = [make.make_weather_body(rain=section, main={}) for section in sections]
    observations_df = observations(*make_weather_inputs(spark, payloads), "response_id")
    expected = enumerate([0.0, 0.0, 0.0, None, None, 2.0])
    assert_same_rows(observations_df.select("response_id", "rain_1h_mm"), expected)


def test_weather_response_is_rejected_with_first_validation_error(spark):
    reasons_by_payload = {
        make.make_weather_body()[:-1]: "bad_payload",
        "<html>busy</html>": "bad_payload",
        None: "bad_payload",
        make.make_weather_body(wind=None, weather=[]): "missing_section",
        make.make_weather_body(clouds=[]): "missing_section",
        make.make_weather_body(weather=[], rain=None): "no_condition",
        make.make_weather_body(weather={"main": "Rain"}): "no_condition",
        make.make_weather_body(snow=None): "bad_precipitation",
    }
    rejected_df = get_rejected_responses(
        *make_weather_inputs(spark, [*reasons_by_payload, make.make_weather_body()])
    )
    assert_same_rows(
        rejected_df.select("payload", "reason"), reasons_by_payload.items()
    )


EDGE_CASE_JSON_MEMBERS = (
    '"main": 1, "states": 2, "unused": 3, "unused": 4',
    f'"{"k" * 60_000}": 1',
    f'"unused": {"[" * 30_000}"]"{"]" * 30_000}',
    f'"unused": [{"7" * 1001}, {"7" * 5000}, 0.{"7" * 1001}]',
)
MALFORMED_JSON_MEMBERS = (
    '"a": 1, "a": NaN',
    f'"a": {"[" * 1100}x{"]" * 1100}',
    f'"a": {"[" * 1100}',
)


@pytest.mark.parametrize("streamed", [False, True])
def test_valid_edge_case_json_is_parsed_and_malformed_json_is_dropped(
    spark, tmp_path, streamed
):
    def write_and_read_feed(feed, response):
        members = (*EDGE_CASE_JSON_MEMBERS, *MALFORMED_JSON_MEMBERS)
        payloads = [f"{{{member}, {response['payload'][1:]}\n" for member in members]
        payloads += [payload[:-2] for payload in payloads]
        rows = (response | {"payload": payload} for payload in payloads)
        make.write_table(tmp_path / feed / "1.parquet", feed, rows)
        reader = spark.readStream if streamed else spark.read
        return reader.schema(TABLE_SCHEMAS[feed]).parquet(str(tmp_path / feed))

    weather = write_and_read_feed(
        "weather_responses",
        make.make_weather_response(make.at(), make.make_weather_body()),
    )
    states = write_and_read_feed(
        "state_responses", make.make_state_response(make.at(), make.vector())
    )
    monitored_airports = make.table(
        spark, "monitored_airports", [make.make_monitored_airport()]
    )
    actual = (
        observations(weather, monitored_airports)
        .select("temp_f")
        .union(positions(states)[["velocity"]])
    )
    if streamed:
        writer = actual.writeStream.trigger(availableNow=True)
        output_dir = str(tmp_path / "out")
        checkpoint_dir = str(tmp_path / "checkpoint")
        writer.start(
            output_dir, "parquet", checkpointLocation=checkpoint_dir
        ).awaitTermination()
        actual = spark.read.parquet(output_dir)
    assert_same_rows(actual, [(71.5,), (200.0,)] * len(EDGE_CASE_JSON_MEMBERS))


def test_positions_include_only_airborne_domestic_aircraft_with_callsign_in_bounds(
    spark,
):
    included_vectors = [
        make.vector(callsign="qqa123  ", longitude=-125),
        make.vector(callsign="\tn1\xa0", latitude=49.384358, velocity="n/a"),
    ]
    excluded_vectors = [
        *(make.vector(callsign=callsign) for callsign in (None, " \n")),
        *(make.vector(on_ground=on_ground) for on_ground in (True, None, "false")),
        *(
            make.vector(origin_country=country)
            for country in ("Canada", "united states")
        ),
        *(make.vector(latitude=latitude) for latitude in (21.3, None)),
    ]
    snapshots = [
        make.make_state_response(make.at(), *included_vectors, *excluded_vectors)
    ]
    snapshots.append(make.make_state_response(make.at(), *included_vectors, status=500))
    positions_df = positions(make.table(spark, "state_responses", snapshots))
    expected = [("QQA123", "QQA", 200.0), ("N1", "N1", None)]
    assert_same_rows(
        positions_df.select("callsign", "airline_icao", "velocity"), expected
    )


def test_explode_preserves_array_position_of_short_and_long_vectors(spark):
    snapshot = make.make_state_response(
        make.at(), None, ["b2"], "text", [*make.vector(spi=True), 9]
    )
    vectors = explode_vectors(make.table(spark, "state_responses", [snapshot])).filter(
        "is_vector"
    )
    expected = [(2, "b2", None), (4, "a1", True)]
    assert_same_rows(vectors.select("vector_no", "icao24", "spi"), expected)


def test_missing_landing_directory_returns_empty_dataframe(spark, tmp_path):
    responses = read_responses(spark, str(tmp_path / "absent"), "state_responses")
    assert (responses.columns, responses.count()) == (
        TABLE_SCHEMAS["state_responses"].names,
        0,
    )


def test_fifty_distinct_airports_are_monitored_by_default(spark):
    airports = default_monitored_airports(spark)
    assert (
        airports.schema.simpleString()
        == TABLE_SCHEMAS["monitored_airports"].simpleString()
    )
    assert airports.select("airport_code").distinct().count() == 50
