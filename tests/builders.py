"""Test data builders. All codes, names and payloads are synthetic."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolag.sources.schemas import STATE_VECTOR_SCHEMA, TABLE_SCHEMAS
from aerolag.sources.text_files import CsvFiles

# Sentinel for a key to omit from a payload.
ABSENT = object()

_ids = count(1)


def at(hours: float = 0, **more: float) -> datetime:
    """Return a timestamp offset from midnight UTC on 8 March 2025, the day before a DST change."""
    return datetime(2025, 3, 8, tzinfo=UTC) + timedelta(hours=hours, **more)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of the input table ``name``; omitted columns are null."""
    return spark.createDataFrame(_make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_table(path: Path, name: str, rows: Iterable[Mapping], age: int = 0) -> None:
    """Write rows of the input table ``name`` as one Parquet file, backdated by ``age`` seconds."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(name, rows), path)
    mtime = path.stat().st_mtime - age
    os.utime(path, (mtime, mtime))


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a data directory, leaving unspecified tables empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def flight(**changes: object) -> dict:
    """Build a raw flight record, defaulting to a completed, on-time flight."""
    defaults = {
        "record_id": next(_ids),
        "year": 2025,
        "month": 3,
        "day": 8,
        "day_of_week": 6,
        "airline": "Q1",
        "flight_number": 1,
        "tail_number": "N1",
        "origin_airport": "AAA",
        "destination_airport": "BBB",
        "scheduled_departure": "0800",
        "departure_delay": 0.0,
        "scheduled_time": 90.0,
        "air_time": 60.0,
        "distance": 400.0,
        "diverted": 0,
        "cancelled": 0,
    }
    return defaults | changes


def make_csv_lines(*lines: str | bytes, **file_key: object) -> list[dict]:
    """Build numbered line records for the file identified by ``file_id`` or ``file_name``."""
    return [
        {
            **file_key,
            "line_no": line_no,
            "line": line if isinstance(line, bytes) else line.encode(),
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def make_delivery(spark: SparkSession, *files: Iterable[str | bytes]) -> CsvFiles:
    """Build ``CsvFiles`` from the lines of each file, with files given in delivery order."""
    lines = (
        line
        for file_id, file in enumerate(files)
        for line in make_csv_lines(*file, file_id=file_id)
    )
    return CsvFiles.of_lines(table(spark, "flight_csv_lines", lines))


def write_csv_dir(csv_dir: Path, **files: Iterable[str]) -> str:
    """Write each list of lines as ``NAME.csv``."""
    csv_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (csv_dir / f"{name}.csv").write_text("\n".join(lines))
    return str(csv_dir)


def make_weather_body(condition: str | None = "Rain", **changes: object) -> str:
    """Build a complete JSON response body for the weather API."""
    defaults = {
        "main": {"temp": 71.5, "humidity": 60, "pressure": 1015},
        "visibility": 10000,
        "wind": {"speed": 8.5, "gust": 14, "deg": 270},
        "clouds": {"all": 75},
        "weather": [{"main": condition, "description": "as it is"}, {"main": "Mist"}],
        "rain": {"1h": 0.5},
    }
    return json.dumps(
        {key: v for key, v in (defaults | changes).items() if v is not ABSENT}
    )


def make_weather_response(
    fetched_at: datetime, payload: str | None, **changes: object
) -> dict:
    """Build a raw weather response record for airport AAA."""
    return _make_response(fetched_at, payload) | {"airport_code": "AAA"} | changes


def vector(**changes: object) -> list:
    """Build the state vector of an airborne, identified aircraft inside the coverage area."""
    defaults = {
        "icao24": "a1",
        "callsign": "QQA1",
        "origin_country": "United States",
        "longitude": -100.0,
        "latitude": 40.0,
        "on_ground": False,
        "velocity": 200.0,
    }
    return [(defaults | changes).get(name) for name in STATE_VECTOR_SCHEMA.names]


def make_state_response(
    fetched_at: datetime, *vectors: object, **changes: object
) -> dict:
    """Build a raw aircraft snapshot response from state vectors."""
    return (
        _make_response(fetched_at, json.dumps({"time": 0, "states": vectors})) | changes
    )


def position(fetched_at: datetime, **changes: object) -> dict:
    """Build a row of the live positions table."""
    defaults = {
        "icao24": "a1",
        "callsign": "QQA1",
        "airline_icao": "QQA",
        "on_ground": False,
    }
    return defaults | {"fetched_at": fetched_at} | changes


def make_monitored_airport(
    code: str = "AAA", latitude: float = 40.0, longitude: float = -100.0
) -> dict:
    """Build a monitored airport record."""
    return {"airport_code": code, "latitude": latitude, "longitude": longitude}


def _make_response(fetched_at: datetime, payload: str | None) -> dict:
    return {
        "response_id": next(_ids),
        "started_at": fetched_at.replace(minute=0, second=0, microsecond=0),
        "fetched_at": fetched_at,
        "status": 200,
        "payload": payload,
    }


def _make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
