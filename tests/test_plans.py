"""Test the physical plan properties that queries need to scale to large inputs."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from aerolag.operators.grouping import last_per_key
from aerolag.operators.lookup import BROADCAST_LIMIT_SETTING, materialise_lookup
from aerolag.plans.features.aircraft import delay_chains, inbound_aircraft_features
from aerolag.plans.feeds.weather import weather_table
from aerolag.plans.history.load import store_flights
from aerolag.plans.history.lookups import look_up
from aerolag.plans.models.features import build_flight_features
from aerolag.plans.models.staging import stg_flights
from aerolag.plans.models.summary import delay_summary
from aerolag.sources.flight_csv import parse_flight_records
from aerolag.sources.state_feed import positions
from aerolag.sources.tables import scan_table
from aerolag.sources.text_files import CsvFiles
from aerolag.sources.weather_feed import observations
from aerolag.storage.layouts import Layout
from aerolag.storage.scratch import materialize
from aerolag.storage.store import Store


@pytest.fixture
def session(spark):
    """Return an isolated session whose plans show scan metadata without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture
def store(session, tmp_path):
    return Store(session, str(tmp_path))


def explain_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffles(plan):
    return len(re.findall(r"\bExchange\b", plan))


def test_summary_uses_one_pruned_scan_and_one_shuffle(session, odd_dir):
    plan = explain_plan(delay_summary(stg_flights(session, odd_dir)))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert "EqualTo(cancelled,0)" in plan
    assert "tail_number" not in plan


def test_features_are_joined_without_shuffling_flights(session, odd_dir):
    plan = explain_plan(build_flight_features(stg_flights(session, odd_dir)))
    assert (
        plan.count("FileScan"),
        plan.count("BroadcastHashJoin"),
        count_shuffles(plan),
    ) == (1, 6, 0)


def test_computed_sort_key_is_evaluated_before_sort(session):
    sorted_df = Layout(sort_by=("id % 3", "id")).arrange(
        session.range(6, numPartitions=1)
    )
    (sort_node,) = (
        line for line in explain_plan(sorted_df).splitlines() if "Sort" in line
    )
    assert "%" not in sort_node
    assert sorted_df.collect() == [(0,), (3,), (1,), (4,), (2,), (5,)]


def test_csv_records_are_tokenized_once_without_shuffle(session, odd_dir):
    files = CsvFiles.of_lines(scan_table(session, odd_dir, "flight_csv_lines"))
    plan = explain_plan(
        parse_flight_records(files).filter("cancelled = 0 AND month > 1"), "formatted"
    )
    assert (plan.count("regexp_extract_all"), count_shuffles(plan)) == (1, 0)
    assert "Python" not in plan


def test_python_fallback_parses_only_payloads_rejected_by_jvm_parser(session, odd_dir):
    states, weather, monitored_airports = (
        scan_table(session, odd_dir, name)
        for name in ("state_responses", "weather_responses", "monitored_airports")
    )
    for df in (positions(states), observations(weather, monitored_airports)):
        plan = explain_plan(df.dropna())
        assert (plan.count("parseJson"), plan.count("Python")) == (2, 1)
        assert re.search(r"ArrowEvalPython .*CASE WHEN \(isnull\(body", plan)


def test_history_lookups_use_partition_pruning_and_predicate_pushdown(
    session, store, odd_dir
):
    store_flights(scan_table(session, odd_dir, "flights"), store)
    stored_df = scan_table(session, store.root, "flights")
    plan = explain_plan(look_up(stored_df, year=2025, month=3, origin_airport="AAA"))
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ = 3", plan)
    assert "EqualTo(origin_airport,AAA)" in plan


def count_scanned_rows(df):
    """Run a single-scan query and return the scan's output row count. Requires AQE to be disabled."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_all_lookup_types_skip_most_pages_in_single_month_file(session, store):
    def make_code_expr(seed):
        return f"concat(char(65 + pmod(hash(id, {seed}), 26)), 'X')"

    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    flights = session.range(1_000_000).selectExpr(
        "2025 AS year",
        "3 AS month",
        "int(1 + pmod(hash(id, 0), 31)) AS day",
        f"{make_code_expr(1)} AS airline",
        f"{make_code_expr(2)} AS origin_airport",
        f"{make_code_expr(3)} AS destination_airport",
        "float(id % 19) AS departure_delay",
    )
    stored_df = store_flights(materialize(flights), store)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    code_filters = (
        {name: "KX"} for name in ("airline", "origin_airport", "destination_airport")
    )
    for filters in (
        *code_filters,
        {"year": 2025, "month": 3, "day": 11},
        {"is_delayed": 1},
    ):
        assert count_scanned_rows(look_up(stored_df, **filters)) < 500_000, filters


def test_weather_filter_by_airport_skips_data_for_other_airports(session, store):
    observations_df = session.range(100_000).selectExpr(
        "string(id % 50) AS airport_code", "timestamp_seconds(id * 50) AS fetched_at"
    )
    weather_table(store).replace(observations_df)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        count_scanned_rows(weather_table(store).read().filter("airport_code = '17'"))
        <= 5_000
    )


def test_inbound_legs_scan_flights_once_without_self_join(session, odd_dir):
    plan = explain_plan(inbound_aircraft_features(session, odd_dir))
    assert (plan.count("flights.parquet"), plan.count("Join")) == (1, 1)


def test_isolated_legs_are_filtered_before_chain_aggregation(session, odd_dir):
    plan = explain_plan(delay_chains(session, odd_dir))
    aggregate_input_plan = plan.rpartition("SortAggregate")[2]
    assert re.search(r"Filter .*_next_joins", aggregate_input_plan)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", aggregate_input_plan)


def test_last_per_key_applies_partial_group_limit_before_shuffle(session, odd_dir):
    flights = scan_table(session, odd_dir, "flights")
    plan = explain_plan(last_per_key(flights, ["airline"], ["record_id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_broadcast_depends_on_measured_size(session):
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    facts = session.range(100)

    def explain_join(text_length):
        lookup_df = session.range(10).withColumn(
            "note", F.repeat(F.lit("x"), text_length)
        )
        return explain_plan(facts.join(materialise_lookup(lookup_df), "id", "left"))

    assert "BroadcastHashJoin" in explain_join(text_length=10)
    assert "Broadcast" not in explain_join(text_length=2000)


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(session):
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    facts = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "hash(id)"
    )
    lookup_df = session.range(100).withColumn("known", F.lit(True))
    joined_df = facts.join(materialise_lookup(lookup_df), "id", "left")
    assert len(joined_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in explain_plan(joined_df)
