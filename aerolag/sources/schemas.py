"""Schema definitions for all inputs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_TINYINT = ByteType()
_INT = IntegerType()
_BIGINT = LongType()
_FLOAT = FloatType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schema of a flight CSV file. Times of day are HHMM strings, to preserve leading zeros.
FLIGHT_RECORD_SCHEMA = _schema(
    year=ShortType(),
    month=_TINYINT,
    day=_TINYINT,
    day_of_week=_TINYINT,
    airline=_TEXT,
    flight_number=_INT,
    tail_number=_TEXT,
    origin_airport=_TEXT,
    destination_airport=_TEXT,
    scheduled_departure=_TEXT,
    departure_time=_TEXT,
    departure_delay=_FLOAT,
    taxi_out=_FLOAT,
    wheels_off=_TEXT,
    scheduled_time=_FLOAT,
    elapsed_time=_FLOAT,
    air_time=_FLOAT,
    distance=_FLOAT,
    wheels_on=_TEXT,
    taxi_in=_FLOAT,
    scheduled_arrival=_TEXT,
    arrival_time=_TEXT,
    arrival_delay=_FLOAT,
    diverted=_TINYINT,
    cancelled=_TINYINT,
    cancellation_reason=_TEXT,
    air_system_delay=_FLOAT,
    security_delay=_FLOAT,
    airline_delay=_FLOAT,
    late_aircraft_delay=_FLOAT,
    weather_delay=_FLOAT,
)

# The fields of an aircraft state vector, in the order returned by the position API.
STATE_VECTOR_SCHEMA = _schema(
    icao24=_TEXT,
    callsign=_TEXT,
    origin_country=_TEXT,
    time_position=_BIGINT,
    last_contact=_BIGINT,
    longitude=_DOUBLE,
    latitude=_DOUBLE,
    baro_altitude=_DOUBLE,
    on_ground=_BOOLEAN,
    velocity=_DOUBLE,
    true_track=_DOUBLE,
    vertical_rate=_DOUBLE,
    sensors=ArrayType(_INT),
    geo_altitude=_DOUBLE,
    squawk=_TEXT,
    spi=_BOOLEAN,
    position_source=_INT,
)

OBSERVATION_SCHEMA = _schema(
    airport_code=_TEXT,
    fetched_at=_TIMESTAMP,
    temp_f=_DOUBLE,
    humidity_pct=_BIGINT,
    pressure_hpa=_BIGINT,
    visibility_m=_BIGINT,
    wind_speed_mph=_DOUBLE,
    wind_gust_mph=_DOUBLE,
    wind_deg=_BIGINT,
    cloud_pct=_BIGINT,
    weather_main=_TEXT,
    weather_desc=_TEXT,
    rain_1h_mm=_DOUBLE,
    snow_1h_mm=_DOUBLE,
)

POSITION_SCHEMA = _schema(
    icao24=_TEXT,
    callsign=_TEXT,
    airline_icao=_TEXT,
    longitude=_DOUBLE,
    latitude=_DOUBLE,
    baro_altitude=_DOUBLE,
    geo_altitude=_DOUBLE,
    velocity=_DOUBLE,
    true_track=_DOUBLE,
    vertical_rate=_DOUBLE,
    on_ground=_BOOLEAN,
    fetched_at=_TIMESTAMP,
)

_RESPONSE_FIELDS = {
    "response_id": _BIGINT,
    "started_at": _TIMESTAMP,
    "fetched_at": _TIMESTAMP,
    "status": _INT,
    "payload": _TEXT,
}

TABLE_SCHEMAS = {
    "flights": StructType([StructField("record_id", _BIGINT), *FLIGHT_RECORD_SCHEMA]),
    "flight_csv_lines": _schema(file_id=_BIGINT, line_no=_BIGINT, line=BinaryType()),
    "dimension_csv_lines": _schema(file_name=_TEXT, line_no=_BIGINT, line=BinaryType()),
    "airlines": _schema(iata_code=_TEXT, airline=_TEXT, icao_code=_TEXT),
    "airports": _schema(
        iata_code=_TEXT,
        airport=_TEXT,
        city=_TEXT,
        state=_TEXT,
        country=_TEXT,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        utc_offset_hours=_INT,
    ),
    "monitored_airports": _schema(
        airport_code=_TEXT, latitude=_DOUBLE, longitude=_DOUBLE
    ),
    "weather_responses": _schema(**_RESPONSE_FIELDS, airport_code=_TEXT),
    "state_responses": _schema(**_RESPONSE_FIELDS),
    "weather_current": OBSERVATION_SCHEMA,
    "weather_recent": OBSERVATION_SCHEMA,
    "live_flights": POSITION_SCHEMA,
}
