"""Test the delay models on held-out flights from a synthetic year with known delay causes.

Delays are driven by evening departures, one specific airline and strong wind.
"""

import numpy as np
import pytest

from aerolag.catalog import find_queries
from aerolag.learning.prediction import train_classifier
from aerolag.learning.scoring import compute_calibration
from aerolag.plans.models.staging import stage_flights
from tests import builders as make
from tests.comparison import assert_same_rows

EDGE_CASE_OVERRIDES = (
    {"airline": None, "origin_airport": None, "day_of_week": None},
    {"airline": "never seen", "destination_airport": ""},
    {"scheduled_departure": "noon", "distance": None, "departure_delay": None},
    {"distance": 1e30},
)
HEADER = "YEAR,MONTH,DAY,CANCELLED,AIRLINE,SCHEDULED_DEPARTURE"
DELIVERED_LINES = (
    "2025,3,1,0,Q1,0600",
    "2025,3,1,0,Q2,2200",
    "2025,3,1,0,,",
    "2025,3,1,1,Q1,0600",
)


def run_query(spark, name, data_dir):
    return find_queries()[name](spark, data_dir).toArrow().to_pandas()


def test_probability_of_one_falls_into_last_calibration_bin(spark):
    scores = [(0.0, 0), (0.25, 1), (0.5, 0), (1.0, 1)]
    bins = compute_calibration(
        make.make_df(spark, "delay_probability double, is_delayed int", scores), 2
    )
    assert bins.collect() == [(0.0, 0.5, 2, 0.125, 0.5), (0.5, 1.0, 2, 0.75, 0.5)]


def test_classifier_trained_without_delays_predicts_zero_probability(spark):
    staged_df = stage_flights(
        make.table(spark, "flights", [make.flight(), make.flight()])
    )
    assert_same_rows(
        train_classifier(staged_df).score(staged_df, "p").select("p"), [(0.0,), (0.0,)]
    )
