"""Tests that streaming jobs produce the same table regardless of arrival order or restarts."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from aerolag.plans.feeds.live import LIVE_TABLE, live_table
from aerolag.plans.feeds.weather import WEATHER_TABLE
from aerolag.plans.models.summary import SUMMARY_TABLE
from aerolag.sources.tables import read_table
from aerolag.storage.store import Store, Table
from aerolag.streaming import aircraft, ingest, scoring, summary, traffic, weather
from aerolag.streaming.landing import read_landing, replay_table
from tests import builders as make
from tests.comparison import assert_same_rows
from tests.parallel import run_ahead

WEATHER = "weather_responses"
STATES = "state_responses"
MONITORED = "monitored_airports"


@dataclass(frozen=True)
class StreamingJob:
    start: Callable
    table: str
    streamed: tuple[str, ...]
    looked_up: tuple[str, ...] = ()

    def run(self, landing_dir: Path, data_dir: str, store: Store) -> None:
        streams = (
            read_landing(store.spark, str(landing_dir / name), name)
            for name in self.streamed
        )
        lookup_dfs = (
            read_table(store.spark, data_dir, name) for name in self.looked_up
        )
        self.start(*streams, *lookup_dfs, store).awaitTermination()


# Streaming jobs, keyed by the name of the query that defines their expected final table.
JOBS = {
    "weather_ingest_stream": StreamingJob(
        ingest.start_weather_ingest, WEATHER_TABLE, (WEATHER,), (MONITORED,)
    ),
    "live_flights_ingest_stream": StreamingJob(
        ingest.start_live_ingest, LIVE_TABLE, (STATES,)
    ),
    "mart_delay_summary": StreamingJob(
        summary.start_delay_summary, SUMMARY_TABLE, ("flights",)
    ),
    "weather_windows_stream": StreamingJob(
        weather.start_weather_windows, weather.WINDOWS_TABLE, (WEATHER,), (MONITORED,)
    ),
    "weather_changes_stream": StreamingJob(
        weather.start_weather_changes, weather.CHANGES_TABLE, (WEATHER,), (MONITORED,)
    ),
    "airline_traffic_stream": StreamingJob(
        traffic.start_carrier_traffic, traffic.CARRIER_TRAFFIC_TABLE, (STATES,)
    ),
    "airport_traffic_weather_stream": StreamingJob(
        traffic.start_airport_board,
        traffic.AIRPORT_BOARD_TABLE,
        (STATES, WEATHER),
        (MONITORED,),
    ),
    "latest_positions_stream": StreamingJob(
        aircraft.start_latest_positions, aircraft.LATEST_POSITIONS_TABLE, (STATES,)
    ),
    "aircraft_sessions_stream": StreamingJob(
        aircraft.start_aircraft_sessions, aircraft.SESSIONS_TABLE, (STATES,)
    ),
}
SCORING_JOB = StreamingJob(
    scoring.start_live_scoring, scoring.SCORES_TABLE, (STATES,), ("flights", "airlines")
)


def split_into_out_of_order_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into three batches: the oldest third, the newest third, then the middle."""
    sorted_rows = sorted(
        rows, key=lambda row: row.get("fetched_at") or row["record_id"]
    )
    batch_size = len(sorted_rows) // 3
    return [
        sorted_rows[:batch_size],
        sorted_rows[-batch_size:],
        sorted_rows[batch_size:-batch_size],
    ]


@pytest.fixture(scope="module")
def table_after_stops(request, spark, stops, tmp_path_factory, odd_rows, odd_dir):
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}

    def run_with_failures(name):
        job = JOBS[name]
        landing_dir = job_dirs[name] / "landing"
        store = Store(spark, str(job_dirs[name] / "store"))
        injected_failures = (
            stops.before_commit(store.root),
            stops.after_commit(store.root),
            stops.after_commit(store.path(job.table)),
        )
        for batch_index, failure in enumerate(injected_failures):
            for table in job.streamed:
                rows = split_into_out_of_order_batches(odd_rows[table])[batch_index]
                make.write_table(
                    landing_dir / table / f"{batch_index}.parquet", table, rows
                )
            with failure:
                job.run(landing_dir, odd_dir, store)
            job.run(landing_dir, odd_dir, store)
        return store.read(job.table).toArrow()

    with run_ahead(request, run_with_failures, "name") as get_result:
        yield get_result


def test_late_sighting_merges_sessions_across_midnight(store, tmp_path, odd_dir):
    job = JOBS["aircraft_sessions_stream"]

    def ingest_and_read_sessions(*hours):
        snapshots = [
            make.make_state_response(make.at(hour), make.vector()) for hour in hours
        ]
        make.write_table(tmp_path / STATES / f"{hours[0]}.parquet", STATES, snapshots)
        job.run(tmp_path, odd_dir, store)
        return store.read(job.table).select("first_seen", "last_seen", "sightings")

    separate_sessions = [(make.at(22), make.at(22), 1), (make.at(27), make.at(27), 1)]
    assert_same_rows(ingest_and_read_sessions(22, 27), separate_sessions)
    assert_same_rows(ingest_and_read_sessions(24.5), [(make.at(22), make.at(27), 3)])


def test_late_sighting_rewrites_only_affected_hour_partition(store, tmp_path, odd_dir):
    job = JOBS["aircraft_sessions_stream"]

    def ingest_and_list_files(*hours):
        snapshots = [
            make.make_state_response(make.at(hour), make.vector()) for hour in hours
        ]
        make.write_table(tmp_path / STATES / f"{hours[0]}.parquet", STATES, snapshots)
        job.run(tmp_path, odd_dir, store)
        return set(store.read(job.table).inputFiles())

    files_before = ingest_and_list_files(2, 12, 22, 32)
    files_after = ingest_and_list_files(1)
    assert len(files_before & files_after) == 3
    expected_sessions = [(1, 2, 2), (12, 12, 1), (22, 22, 1), (32, 32, 1)]
    assert_same_rows(
        store.read(job.table).select("first_seen", "last_seen", "sightings"),
        [
            (make.at(first), make.at(last), sightings)
            for first, last, sightings in expected_sessions
        ],
    )


def test_rejects_new_checkpoint_for_populated_table(store, tmp_path, odd_dir):
    class FreshCheckpointStore(Store):
        def path(self, name):
            return super().path("new_checkpoints" if name == "checkpoints" else name)

    job = JOBS["live_flights_ingest_stream"]
    snapshot = make.make_state_response(make.at(), make.vector())
    make.write_table(tmp_path / STATES / "1.parquet", STATES, [snapshot])
    job.run(tmp_path, odd_dir, store)
    with pytest.raises(Exception, match="another checkpoint"):
        job.run(tmp_path, odd_dir, FreshCheckpointStore(store.spark, store.root))


@pytest.fixture(scope="module")
def rows_read_per_batch(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("costs")
    original_read = Table.read
    rows_read = Counter()
    lookup_dir = make.write_data_dir(
        base_dir / "lookups", monitored_airports=[make.make_monitored_airport()]
    )

    def read_and_count_rows(table, *partitions):
        df = original_read(table, *partitions)
        if table.path.endswith(("_evidence", aircraft.SESSIONS_TABLE)):
            rows_in_files = sum(
                pq.read_metadata(file).num_rows for file in df.inputFiles()
            )
            rows_read[str(Path(table.path).parent)] += rows_in_files
        return df

    def measure_rows_read(name):
        landing_dir = base_dir / name
        store = Store(spark, str(base_dir / name / "store"))

        def ingest_batch(*hours):
            timestamps = list(map(make.at, hours))
            rows_by_feed = {
                STATES: [
                    make.make_state_response(ts, make.vector()) for ts in timestamps
                ],
                WEATHER: [
                    make.make_weather_response(ts, make.make_weather_body())
                    for ts in timestamps
                ],
            }
            for feed, rows in rows_by_feed.items():
                make.write_table(landing_dir / feed / f"{hours[0]}.parquet", feed, rows)
            JOBS[name].run(landing_dir, lookup_dir, store)
            return rows_read.pop(store.root, 0)

        ingest_batch(*range(12))
        earlier_rows_read = ingest_batch(12, 4.5)
        ingest_batch(*range(13, 30))
        return earlier_rows_read, ingest_batch(30, 22.5)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", read_and_count_rows)
        with run_ahead(request, measure_rows_read, "name") as get_result:
            yield get_result


@pytest.mark.parametrize(
    "name",
    [
        "aircraft_sessions_stream",
        "airline_traffic_stream",
        "airport_traffic_weather_stream",
        "weather_changes_stream",
        "weather_windows_stream",
    ],
)
def test_rows_read_for_late_data_do_not_grow_with_history(rows_read_per_batch, name):
    earlier_rows_read, later_rows_read = rows_read_per_batch(name)
    assert 0 < later_rows_read == earlier_rows_read < 12


def test_live_ingest_deletes_expired_partition_files_while_running(
    spark, store, tmp_path
):
    for day in range(4):
        snapshot = make.make_state_response(make.at(days=2 * day), make.vector())
        make.write_table(
            tmp_path / STATES / f"{day}.parquet", STATES, [snapshot], age=4 - day
        )
    stream_df = read_landing(spark, str(tmp_path / STATES), STATES, files_per_batch=1)
    ingest.start_live_ingest(stream_df, store).awaitTermination()

    table = live_table(store)
    assert table.version() == 4
    assert_same_rows(table.read().select("fetched_at"), [(make.at(days=6),)])
    assert len(list(Path(table.path).rglob("*.parquet"))) == 2


def test_live_scoring_resumes_with_original_model_and_scores_exactly_once(
    store, stops, tmp_path
):
    def write_flight_history(dir_name, late_airline):
        flights = [
            make.flight(
                airline=airline,
                day=day,
                departure_delay=60.0 * (airline == late_airline),
            )
            for airline in ("Q1", "Q2")
            for day in range(1, 29)
        ]
        airlines = [
            {"iata_code": f"Q{n}", "icao_code": f"QQ{c}"} for n, c in ("1A", "2B")
        ]
        return make.write_data_dir(
            tmp_path / dir_name, flights=flights, airlines=airlines
        )

    def write_snapshot(file_number):
        vectors = (
            make.vector(callsign=callsign)
            for callsign in ("qqa1 ", "QQB1", "N123XY", " ")
        )
        snapshot = make.make_state_response(make.at(), *vectors)
        make.write_table(
            tmp_path / STATES / f"{file_number}.parquet", STATES, [snapshot]
        )

    write_snapshot(1)
    with stops.after_commit(store.path(SCORING_JOB.table)):
        SCORING_JOB.run(
            tmp_path, write_flight_history("first", late_airline="Q1"), store
        )
    write_snapshot(2)
    SCORING_JOB.run(tmp_path, write_flight_history("second", late_airline="Q2"), store)

    grouped_scores = store.read(SCORING_JOB.table).groupBy(
        "callsign", "airline_iata", "delay_probability"
    )
    ranked_rows = (
        grouped_scores.count()
        .orderBy("delay_probability")
        .drop("delay_probability")
        .collect()
    )
    assert ranked_rows == [("QQB1", "Q2", 2), ("N123XY", None, 2), ("QQA1", "Q1", 2)]


def test_processing_time_trigger_ingests_new_files_while_running(
    spark, store, tmp_path
):
    (tmp_path / "flights").mkdir()
    flights_df = read_landing(spark, str(tmp_path / "flights"), "flights")
    query = summary.start_delay_summary(flights_df, store, every="1 second")
    try:
        for file_number in (1, 2):
            make.write_table(tmp_path / "draft", "flights", [make.flight()])
            (tmp_path / "draft").rename(tmp_path / "flights" / f"{file_number}.parquet")
            query.processAllAvailable()
            assert store.read(SUMMARY_TABLE).first()["total_flights"] == file_number
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] < 8


def test_replay_table_emits_all_rows_across_batches(spark, tmp_path, odd_rows, odd_dir):
    batch_sizes = []
    (
        replay_table(spark, odd_dir, WEATHER, batches=3)
        .writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        .option("checkpointLocation", str(tmp_path))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == len(odd_rows[WEATHER])
