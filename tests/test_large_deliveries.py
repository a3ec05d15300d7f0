"""Merging batches too large to broadcast does not shuffle unchanged flights. All data is synthetic."""

import pytest

from aerolag.operators.lookup import BROADCAST_LIMIT_SETTING, sparse_join
from aerolag.plans.history import merge
from aerolag.plans.history.load import store_flights
from aerolag.plans.models.names import open_store
from aerolag.plans.models.staging import STAGING_VIEW
from aerolag.storage.store import Store
from tests import builders as make
from tests.comparison import assert_same_rows
from tests.shuffles import count_rows_per_scan, count_shuffled_rows

HEADER = "YEAR,MONTH,DAY,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DEPARTURE_DELAY,CANCELLED"
STORED_ROW_COUNT = 3000


def session_with_limit(spark, broadcast_limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def store(spark, tmp_path):
    store = Store(session_with_limit(spark, 1000), str(tmp_path))
    flights = (
        make.flight(flight_number=number)
        for number in (None, *range(1, STORED_ROW_COUNT))
    )
    store_flights(make.table(store.spark, "flights", flights), store)
    return store


def delayed(store, flight_numbers):
    return make.make_delivery(
        store.spark, [HEADER, *(f"2025,3,8,Q1 ,{n},AAA,45,0" for n in flight_numbers)]
    )


@pytest.mark.parametrize(
    ("limit", "key_type"),
    [(0, "int"), (32, "int"), (1000, "int"), (1000, "long"), (10**6, "int")],
)
def test_sparse_join_matches_regular_join_for_any_filter_size(spark, limit, key_type):
    session = session_with_limit(spark, limit)
    join_keys = ["code", "number"]
    key_pairs = [
        (number, code) for number in (None, 7, *range(200)) for code in ("a", "", None)
    ]
    lookup_rows = [
        (*pair, index) for index, pair in enumerate(key_pairs[::7] + key_pairs[:6])
    ]
    left_df = make.make_df(session, "number int, code string", key_pairs)
    lookup_df = make.make_df(
        session, f"number {key_type}, code string, value int", lookup_rows
    )
    for how in ("left", "semi"):
        actual = sparse_join(left_df, lookup_df, join_keys, how)
        expected = left_df.join(lookup_df, join_keys, how)
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected.toArrow())


def test_merge_matches_and_labels_flights_without_shuffling_history(store, monkeypatch):
    monkeypatch.setattr(merge, "materialize", lambda df: df)
    replaced_df = merge.plan_merge(store, delayed(store, range(1, 61))).replaced
    assert count_shuffled_rows(replaced_df) < STORED_ROW_COUNT / 4
    assert_same_rows(
        replaced_df.select("flight_number"), [(number,) for number in range(1, 61)]
    )

    insert_plan = merge.plan_merge(
        store, delayed(store, range(STORED_ROW_COUNT, STORED_ROW_COUNT + 60))
    )
    insert_plan.commit()
    action_counts = insert_plan.outcome().groupBy("merge_action").count()
    assert count_shuffled_rows(action_counts) < STORED_ROW_COUNT / 4
    assert_same_rows(action_counts, [("untouched", STORED_ROW_COUNT), ("inserted", 60)])


def test_merge_outcome_with_many_updates_scans_history_at_most_twice(store):
    update_plan = merge.plan_merge(store, delayed(store, range(1, 61)))
    update_plan.commit()
    action_counts = (
        update_plan.outcome().groupBy("merge_action", "departure_delay").count()
    )
    assert sum(count_rows_per_scan(action_counts)) <= 2 * STORED_ROW_COUNT + 60
    assert_same_rows(
        action_counts,
        [("untouched", 0.0, STORED_ROW_COUNT - 60), ("updated", 45.0, 60)],
    )


def test_merge_outcome_with_mostly_inserts_scans_history_once(store):
    merge_plan = merge.plan_merge(
        store, delayed(store, range(STORED_ROW_COUNT - 2, STORED_ROW_COUNT + 60))
    )
    merge_plan.commit()
    assert sorted(count_rows_per_scan(merge_plan.outcome())) == [62, STORED_ROW_COUNT]


def test_staging_applies_corrections_without_shuffling_history(spark, store):
    merge.plan_merge(store, delayed(store, range(1, 61))).commit()
    reopened_store = Store(session_with_limit(spark, 1000), store.root)
    open_store(reopened_store)
    delay_counts = (
        reopened_store.spark.table(STAGING_VIEW).groupBy("departure_delay_min").count()
    )
    assert count_shuffled_rows(delay_counts) < STORED_ROW_COUNT / 4
    assert_same_rows(delay_counts, [(0.0, STORED_ROW_COUNT - 60), (45.0, 60)])
