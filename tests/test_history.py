"""Tests for loading, merging and publishing synthetic flight history across reruns and failures."""

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from aerolag.plans.history.audit import audit_store
from aerolag.plans.history.flow import load_history, serve_history
from aerolag.plans.history.load import (
    CSV_QUARANTINE,
    load_flight_files,
    load_report,
    store_flights,
)
from aerolag.plans.history.merge import plan_merge
from aerolag.plans.models import refresh
from aerolag.plans.models.features import FEATURES_TABLE
from aerolag.plans.models.publish import PublishError, publish_tables
from aerolag.plans.models.summary import SUMMARY_TABLE
from aerolag.storage.database import Database
from aerolag.storage.history import FLIGHTS_TABLE, FlightHistory
from aerolag.storage.serving import ServingFolder
from aerolag.storage.store import ConcurrentWriteError, Store
from tests import builders as make
from tests.comparison import assert_same_rows
from tests.parallel import run_ahead

HEADER = "YEAR,MONTH,DAY,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DEPARTURE_DELAY,CANCELLED"
STORED_FLIGHTS = [
    make.flight(flight_number=1, departure_delay=20.0),
    make.flight(flight_number=1, departure_delay=25.0, airline=" Q1"),
    make.flight(flight_number=2, airline="Q2"),
    make.flight(flight_number=None),
    make.flight(month=1),
]
# Updates flight 1 twice, cancels flight 2 and inserts flight 3. One record has a null merge key.
DELIVERED_FILES = (
    [
        HEADER,
        "2025,3,8,Q1,3,AAA,45,0",
        "2025,3,8,Q1,,AAA,99,0",
        "2025,3,8,Q1,1,AAA,90,0",
    ],
    [HEADER, "2025,3,8,Q1 ,1,AAA,3,0", "2025,3,8,Q2,2,AAA,,1"],
)


@pytest.fixture
def csv_dir(tmp_path):
    return make.write_csv_dir(
        tmp_path / "csv",
        airlines=["IATA Code,Airline", "Q1,Quill Air", "Q1,Quill Air"],
        airports=["IATA Code,Latitude", "AAA,40.5"],
        flights=[
            HEADER,
            "2025,3,8,Q1,1,AAA,30,0",
            "2025,3,8,Q1,2,AAA,15,1",
            "2025,3,8,Q1,x",
        ],
    )


def test_rerun_retries_failed_load_and_skips_completed_load(store, stops, csv_dir):
    expected = [
        ("airlines", 2, None, None),
        ("airports", 1, None, None),
        ("flights", 2, 22.5, 2),
    ]
    with stops.before_commit(store.path(FLIGHTS_TABLE)):
        load_history(csv_dir, store)
    assert_same_rows(load_history(csv_dir, store), expected)

    make.write_csv_dir(Path(csv_dir), airlines=["Other"], flights=[HEADER])
    assert_same_rows(load_history(csv_dir, store), expected)
    assert store.read("airports").dtypes == [
        ("iata_code", "string"),
        ("latitude", "double"),
    ]


def test_reload_is_atomic_and_accounts_for_every_record(store, stops, csv_dir, caplog):
    load_flight_files(csv_dir, store)
    lines = [
        HEADER,
        "2025,4,1,Q2,7,AAA,15,1",
        "",
        HEADER,
        "2025,4,1,Q2,8,AAA,0,0,extra",
    ]
    make.write_csv_dir(Path(csv_dir), flights=lines, flights_none=[HEADER])
    with stops.before_commit(store.path(FLIGHTS_TABLE)):
        load_flight_files(csv_dir, store, reload=True)
    assert FlightHistory(store).read().count() == 2

    load_flight_files(csv_dir, store, reload=True)
    assert_same_rows(FlightHistory(store).read().select("flight_number"), [(7,)])
    quarantine_df = store.read(CSV_QUARANTINE).select("line_no", "reason", "bad_column")
    assert_same_rows(
        quarantine_df, [(4, "bad_number", "year"), (5, "too_many_fields", None)]
    )
    assert_same_rows(
        load_report(store).drop("file_id"), [(3, 1, 1, 1, 1, 1), (0, 0, 0, 0, 0, 1)]
    )
    assert "2 records cannot be loaded" in caplog.text


def test_quoted_breaks_option_parses_multiline_fields(store, tmp_path):
    lines = [
        "TAIL_NUMBER,DAY",
        '"two ""or""',
        "",
        'more",1',
        '"plain",2',
        '"never closed,3',
    ]
    load_flight_files(
        make.write_csv_dir(tmp_path, flights=lines), store, quoted_breaks=True
    )
    loaded_df = FlightHistory(store).read().select("tail_number", "day")
    assert_same_rows(
        loaded_df, [('two "or"\n\nmore', 1), ("plain", 2), ("never closed,3", None)]
    )


def test_missing_flight_files_raise_without_creating_table(store, serving, tmp_path):
    with pytest.raises(FileNotFoundError, match="flights"):
        serve_history(str(tmp_path), store, serving)
    assert not store.table(FLIGHTS_TABLE).exists()


def test_audit_continues_after_unreadable_table(spark, store):
    store.save("airports", spark.range(3))
    counts_df = audit_store(store, ["airlines", "airports"]).select(
        "table_name", "row_count"
    )
    assert_same_rows(counts_df, [("airlines", None), ("airports", 3)])


def test_pipeline_resumes_after_failure_in_each_stage(store, serving, stops, csv_dir):
    for directory in (
        store.path(FLIGHTS_TABLE),
        store.path(FEATURES_TABLE),
        serving.root,
    ):
        with stops.before_commit(directory):
            serve_history(csv_dir, store, serving)
    assert serve_history(csv_dir, store, serving) == {SUMMARY_TABLE: 4}
    airline_df = serving.read(SUMMARY_TABLE).filter("dimension = 'airline'")
    assert_same_rows(airline_df, [("airline", "Q1", 1, 1, 100.0, 30.0)])


@pytest.fixture(params=["folder", "database"])
def any_serving(request, spark, serving):
    """Return a serving backend: a folder or an in-memory Derby database in the Spark JVM."""
    if request.param == "folder":
        return serving
    return Database(spark, f"jdbc:derby:memory:{uuid4().hex};create=true")


def test_publish_overwrites_target_unless_source_is_empty(spark, store, any_serving):
    current_rows = [("q1", 1.5), ("Q1", None), ("Q1 ", 2.0), ("", 0.0)]
    for rows in ([("outdated", 1.0)], current_rows, current_rows, []):
        store.save("rates", make.make_df(spark, "code string, rate double", rows))
        published_counts = publish_tables(store, any_serving, ["rates"])
        assert published_counts == ({"rates": len(rows)} if rows else {})
    assert_same_rows(any_serving.read("rates"), current_rows)


def test_parquet_readers_see_only_latest_published_version(spark, store, serving):
    for df in (spark.range(100, numPartitions=4), spark.range(2)):
        store.save(SUMMARY_TABLE, df)
        publish_tables(store, ServingFolder(spark, serving.root))
    assert_same_rows(pq.read_table(serving.root), [(0,), (1,)])
    assert_same_rows(spark.read.parquet(serving.root), [(0,), (1,)])


def test_publish_fails_on_row_count_mismatch(spark, store, serving):
    class LossyServingFolder(ServingFolder):
        def save(self, name, df):
            return super().save(name, df.limit(1))

    store.save(SUMMARY_TABLE, spark.range(2))
    with pytest.raises(PublishError):
        publish_tables(store, LossyServingFolder(spark, serving.root))


def list_stored_files(store):
    return set(Path(store.path(FLIGHTS_TABLE)).rglob("*.parquet"))


def test_repeated_merge_is_idempotent_and_writes_no_data_files(spark, store):
    store_flights(make.table(spark, "flights", STORED_FLIGHTS), store)
    merge = plan_merge(store, make.make_delivery(spark, *DELIVERED_FILES))
    merge.commit()
    expected = [
        ("Q1 ", 1, 3.0, "updated"),
        ("Q2", 2, None, "updated"),
        ("Q1", 3, 45.0, "inserted"),
        ("Q1", None, 0.0, "untouched"),
        ("Q1", 1, 0.0, "untouched"),
    ]
    columns = ("airline", "flight_number", "departure_delay", "merge_action")
    assert_same_rows(merge.outcome().select(*columns), expected)
    with pytest.raises(ConcurrentWriteError):
        merge.commit()

    rows_before = FlightHistory(store).read().toArrow()
    files_before = list_stored_files(store)
    plan_merge(store, make.make_delivery(spark, *DELIVERED_FILES)).commit()
    assert_same_rows(FlightHistory(store).read(), rows_before)
    assert list_stored_files(store) == files_before
    assert len(rows_before["record_id"].drop_null().unique()) == len(expected)


def test_merge_across_all_months_writes_only_changed_rows_until_compaction(
    spark, store
):
    months = range(1, 7)
    history = FlightHistory(store)
    flights = (
        make.flight(month=month, flight_number=n) for month in months for n in range(20)
    )
    store_flights(make.table(spark, "flights", flights), store)
    for delay in (30, 5):
        files_before = list_stored_files(store)
        corrections = [
            HEADER,
            *(f"2025,{month},8,Q1,0,AAA,{delay},0" for month in months),
        ]
        plan_merge(store, make.make_delivery(spark, corrections)).commit()
        assert (
            sum(
                pq.read_metadata(f).num_rows
                for f in list_stored_files(store) - files_before
            )
            == 6
        )

    rows_before = history.read().toArrow()
    assert sorted(rows_before["departure_delay"].to_pylist()) == [0] * 114 + [5] * 6
    history.compact()
    assert_same_rows(history.table.read().drop("revision"), rows_before)


def test_correcting_outlier_delay_leaves_no_rounding_error_in_mean(spark, store):
    delays = enumerate([10.0, 20.0, 1e20, 2e-30, 40.0])
    flights = (
        make.flight(flight_number=n, departure_delay=delay) for n, delay in delays
    )
    store_flights(make.table(spark, "flights", flights), store)
    correction = make.make_delivery(spark, [HEADER, "2025,3,8,Q1,2,AAA,30,0"])
    airline_df = refresh.refresh_summary(store, correction).filter(
        "dimension = 'airline'"
    )
    assert_same_rows(airline_df, [("airline", "Q1", 5, 3, 60.0, 20.0)])


@pytest.fixture(scope="module")
def summary_after_stop(request, spark, stops, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refresh")

    def fail_and_retry_refresh(table):
        store = Store(spark, str(base_dir / table))
        store_flights(make.table(spark, "flights", STORED_FLIGHTS), store)
        refresh.summarize_history(store)
        with stops.after_commit(store.path(table)):
            refresh.refresh_summary(store, make.make_delivery(spark, *DELIVERED_FILES))
        return refresh.refresh_summary(
            store, make.make_delivery(spark, *DELIVERED_FILES)
        )

    with run_ahead(request, fail_and_retry_refresh, "table") as get_result:
        yield get_result


@pytest.mark.parametrize("table", [refresh.TOTALS_TABLE, FLIGHTS_TABLE, SUMMARY_TABLE])
def test_refresh_counts_delivery_exactly_once_after_failure_at_any_commit(
    summary_after_stop, table
):
    airline_df = summary_after_stop(table).filter("dimension = 'airline'")
    assert_same_rows(airline_df, [("airline", "Q1", 4, 1, 25.0, 12.0)])


def test_full_refresh_runs_only_if_another_job_changed_history(
    spark, store, monkeypatch
):
    def refresh_and_count_flights():
        summary_df = refresh.refresh_summary(
            store, make.make_delivery(spark, *DELIVERED_FILES)
        )
        return summary_df.filter("dimension = 'airport'").first()["total_flights"]

    store_flights(make.table(spark, "flights", STORED_FLIGHTS), store)
    refresh.summarize_history(store)
    with monkeypatch.context() as patch:
        patch.setattr(
            refresh, "summarize_history", lambda _: pytest.fail("it started over")
        )
        assert refresh_and_count_flights() == 4
    store_flights(make.table(spark, "flights", STORED_FLIGHTS[:1]), store)
    assert refresh_and_count_flights() == 2
