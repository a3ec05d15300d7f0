"""Tests for appends, retention and compaction of the feed tables."""

import pytest

from aerolag.plans.feeds.hourly import run_feeds
from aerolag.plans.feeds.live import (
    LIVE_TABLE,
    append_positions,
    expire_positions,
    live_table,
)
from aerolag.plans.feeds.weather import (
    WEATHER_TABLE,
    compact_weather,
    ingest_weather,
    read_weather_between,
    weather_table,
)
from aerolag.storage.store import ConcurrentWriteError
from tests import builders as make
from tests.comparison import assert_same_rows

CUTOFF = make.at(minutes=30)
JUST_BEFORE_CUTOFF = make.at(minutes=30, microseconds=-1)
NOW = make.at(24, minutes=30)


@pytest.fixture
def sightings(spark):
    return lambda *timestamps: make.table(
        spark, LIVE_TABLE, map(make.position, timestamps)
    )


@pytest.fixture
def monitored(spark):
    return make.table(
        spark,
        "monitored_airports",
        [make.make_monitored_airport("AAA"), make.make_monitored_airport("BBB")],
    )


def collect_fetch_times(df):
    return sorted(df.select("fetched_at").toArrow()[0].to_pylist())


def test_append_expires_positions_older_than_one_day(store, sightings):
    table = live_table(store)
    table.replace(sightings(make.at(-5), JUST_BEFORE_CUTOFF, CUTOFF, CUTOFF))
    append_positions(sightings(NOW), table)
    assert collect_fetch_times(table.read()) == [CUTOFF, CUTOFF, NOW]


def test_empty_append_does_not_expire_positions(store, sightings):
    table = live_table(store)
    table.replace(sightings(JUST_BEFORE_CUTOFF, NOW))
    append_positions(sightings(), table)
    assert (collect_fetch_times(table.read()), table.version()) == (
        [JUST_BEFORE_CUTOFF, NOW],
        1,
    )


def test_late_data_does_not_move_retention_cutoff_back(store, sightings):
    append_positions(sightings(NOW), live_table(store))
    append_positions(sightings(JUST_BEFORE_CUTOFF, CUTOFF), live_table(store))
    assert collect_fetch_times(store.read(LIVE_TABLE)) == [CUTOFF, NOW]


def test_expiry_preserves_unexpired_rows_after_failure_and_retry(
    store, stops, sightings
):
    live_table(store).replace(sightings(make.at(-5), JUST_BEFORE_CUTOFF, CUTOFF, NOW))
    with stops.before_commit(store.root):
        expire_positions(live_table(store))
    for _ in range(2):
        expire_positions(live_table(store))
        assert collect_fetch_times(store.read(LIVE_TABLE)) == [CUTOFF, NOW]
    expire_positions(live_table(store), clock=make.at(100))
    assert collect_fetch_times(store.read(LIVE_TABLE)) == []


def test_weather_history_keeps_duplicates_until_compaction(
    spark, store, stops, monitored
):
    history = weather_table(store)
    timestamps = [make.at(days=-10), make.at()]
    batch = [
        make.make_weather_response(ts, make.make_weather_body()) for ts in timestamps
    ]
    for responses in (batch, batch, [make.make_weather_response(make.at(), None)]):
        ingest_weather(
            make.table(spark, "weather_responses", responses), monitored, history
        )
    with stops.before_commit(store.root):
        compact_weather(history)
    assert (collect_fetch_times(history.read()), history.version()) == (
        sorted(timestamps * 2),
        2,
    )

    compact_weather(history, since=make.at(days=-7))
    assert collect_fetch_times(history.read()) == [timestamps[0], *timestamps]
    compact_weather(history)
    assert collect_fetch_times(history.read()) == timestamps
    assert len(history.read().inputFiles()) == 2


def test_rows_appended_during_compaction_are_not_lost(spark, store, monkeypatch):
    def append(ts):
        rows = [{"airport_code": "AAA", "fetched_at": ts}]
        weather_table(store).append(make.table(spark, WEATHER_TABLE, rows))

    def read_with_concurrent_append(months):
        snapshot_df = weather_table(store).read(months)
        append(make.at(1))
        return snapshot_df

    append(make.at())
    table = weather_table(store)
    monkeypatch.setattr(table, "read", read_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        compact_weather(table)
    assert collect_fetch_times(store.read(WEATHER_TABLE)) == [make.at(), make.at(1)]


def test_weather_range_read_prunes_month_partitions(spark, store):
    history = weather_table(store)
    timestamps = [make.at(days=-60), make.at(), make.at(1)]
    rows = ({"airport_code": "AAA", "fetched_at": ts} for ts in timestamps)
    history.replace(make.table(spark, WEATHER_TABLE, rows))
    range_df = read_weather_between(history, make.at(), make.at(1))
    assert (collect_fetch_times(range_df), len(range_df.inputFiles())) == (
        [make.at()],
        1,
    )


def test_retry_with_new_responses_writes_no_duplicates(spark, store, stops, monitored):
    weather = [make.make_weather_response(make.at(), make.make_weather_body())]
    states = [
        make.make_state_response(make.at(), make.vector(), make.vector(icao24="a2"))
    ]

    def run():
        feeds = {"weather_responses": weather, "state_responses": states}
        return run_feeds(
            *(make.table(spark, *feed) for feed in feeds.items()), monitored, store
        )

    with stops.after_commit(store.path(WEATHER_TABLE)):
        run()
    weather.append(make.make_weather_response(make.at(1), make.make_weather_body()))
    with stops.after_commit(store.path(LIVE_TABLE)):
        run()
    states.append(make.make_state_response(make.at(2), make.vector(), status=None))

    counts = {0: (1, 2, 2), 1: (1, 2, 0), 2: (0, 2, 0)}
    for _ in range(2):
        assert_same_rows(
            run(), [(make.at(hour), "success", *counts[hour]) for hour in counts]
        )
    assert collect_fetch_times(store.read(WEATHER_TABLE)) == [make.at(), make.at(1)]
    assert collect_fetch_times(store.read(LIVE_TABLE)) == [make.at(), make.at()]
