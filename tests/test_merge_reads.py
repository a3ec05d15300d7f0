"""Test that merges avoid redundant scans of the flight history. All data is synthetic."""

import pytest

from aerolag.plans.history.load import store_flights
from aerolag.plans.history.merge import plan_merge
from aerolag.storage.history import FlightHistory
from tests import builders as make
from tests.comparison import assert_same_rows

HEADER = "YEAR,MONTH,DAY,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DEPARTURE_DELAY,CANCELLED"


def plan_merge_for_delays(store, delays):
    lines = (f"2025,3,8,Q1,{number},AAA,{delay},0" for number, delay in delays.items())
    return plan_merge(store, make.make_delivery(store.spark, [HEADER, *lines]))


def test_max_record_id_uses_aggregate_pushdown(spark, store, monkeypatch):
    stored_df = store_flights(make.table(spark, "flights", [make.flight()]), store)
    merge = plan_merge_for_delays(store, {2: 45})
    plans = []
    original_first = type(stored_df).first
    original_conf = spark.conf.getAll

    def spy_first(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_first(df)

    monkeypatch.setattr(type(stored_df), "first", spy_first)
    merge.commit()
    assert ["PushedAggregation: [MAX(record_id)]" in plan for plan in plans] == [True]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("ids", "new_id"), [((7, 90, 90), 91), ((7, None), 8), ((-5,), -4), ((), 1)]
)
def test_inserted_flight_gets_next_id_across_month_partitions(
    spark, store, ids, new_id
):
    flights = (
        make.flight(record_id=n, month=month) for month, n in enumerate(ids, start=3)
    )
    store_flights(make.table(spark, "flights", flights), store)
    plan_merge_for_delays(store, {2: 45}).commit()
    assert_same_rows(
        FlightHistory(store).read().select("record_id"), zip([*ids, new_id])
    )


def test_merge_outcome_includes_prior_corrections_duplicates_and_null_keys(
    spark, store
):
    def select_outcome(merge):
        return merge.outcome().select(
            "flight_number", "departure_delay", "merge_action"
        )

    flights = (
        make.flight(record_id=1, flight_number=n) for n in (1, 1, 2, 3, 4, 4, None)
    )
    store_flights(make.table(spark, "flights", flights), store)
    first_merge = plan_merge_for_delays(store, {1: 10, 2: 10, 3: 10, 5: 10, 6: 10})
    first_merge.commit()
    second_merge = plan_merge_for_delays(store, {2: 10, 3: 20, 5: 20, 7: 20, "": 20})
    second_merge.commit()

    rows = [
        (1, 10),
        (2, 10),
        (3, 20),
        (4, 0),
        (4, 0),
        (5, 20),
        (6, 10),
        (7, 20),
        (None, 0),
    ]
    for merge, updated, inserted in (
        (second_merge, (2, 3, 5), (7,)),
        (first_merge, (1, 2, 3), (5, 6)),
    ):
        actions = dict.fromkeys(updated, "updated") | dict.fromkeys(
            inserted, "inserted"
        )
        expected = [(n, float(delay), actions.get(n, "untouched")) for n, delay in rows]
        assert_same_rows(select_outcome(merge), expected)
