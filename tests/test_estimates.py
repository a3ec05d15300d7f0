"""Tests that check sketches, influence scores and clusters against brute-force results."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from aerolag.learning.airport_peers import (
    PROFILE_COLUMNS,
    airport_delay_clusters,
    cluster_profiles,
)
from aerolag.plans.models.features import with_buckets
from aerolag.plans.models.staging import ROUTE, stg_flights
from aerolag.plans.models.summary import DIMENSIONS
from aerolag.plans.reports.distributions import (
    DELAY_PERCENTILES,
    estimate_aircraft_per_airport,
    estimate_summary_quantiles,
)
from aerolag.plans.reports.network import airport_delay_influence
from tests import brute_force
from tests import builders as make


@pytest.fixture(scope="module")
def varied(spark, odd_rows, tmp_path_factory):
    """Stage edge-case flights plus enough distinct aircraft and delays to exceed sketch capacity."""
    rng = Random(6)
    extra_flights = [
        make.flight(
            month=rng.randint(1, 2),
            tail_number=f"N{rng.randrange(60_000)}",
            departure_delay=rng.lognormvariate(2, 1.5) - 10,
        )
        for _ in range(90_000)
    ]
    data_dir = tmp_path_factory.mktemp("varied")
    return stg_flights(
        spark,
        make.write_data_dir(data_dir, flights=odd_rows["flights"] + extra_flights),
    )


def test_quantile_rank_error_is_within_half_a_percent(varied):
    delays = defaultdict(list)
    for flight in varied.dropna(subset="departure_delay_min").toArrow().to_pylist():
        for dimension, (key,) in DIMENSIONS.items():
            if flight[key] is not None:
                delays[dimension, str(flight[key])].append(
                    flight["departure_delay_min"]
                )

    for row in estimate_summary_quantiles(varied).collect():
        values = np.array(delays.pop(row[:2]))
        assert row["measured_flights"] == len(values)
        for name, fraction in DELAY_PERCENTILES.items():
            assert np.mean(values < row[name]) <= fraction + 0.005
            assert np.mean(values <= row[name]) >= fraction - 0.005
    assert not delays


def test_distinct_aircraft_estimate_is_within_five_percent(varied):
    tails_by_group = defaultdict(list)
    for flight in varied.dropna(subset="origin_airport").toArrow().to_pylist():
        for period in ("all", f"{flight['year']}-{flight['month']:02d}"):
            tails_by_group[flight["origin_airport"], period].append(
                flight["tail_number"]
            )

    for row in estimate_aircraft_per_airport(varied).collect():
        tail_numbers = tails_by_group.pop(row[:2])
        assert row["total_flights"] == len(tail_numbers)
        assert row["aircraft"] == pytest.approx(
            len(set(tail_numbers) - {None, ""}), rel=0.05
        )
    assert not tails_by_group


def test_influence_matches_pagerank_on_reversed_routes(
    spark_without_broadcast, odd_dir
):
    flights_df = stg_flights(spark_without_broadcast, odd_dir).dropna(subset=ROUTE)
    reversed_edges = flights_df.select(*reversed(ROUTE), "is_delayed").collect()
    result = airport_delay_influence(spark_without_broadcast, odd_dir).collect()

    influence = {row["airport_code"]: row["influence"] for row in result}
    assert influence == pytest.approx(brute_force.page_rank(reversed_edges), abs=1e-9)
    for code, delayed_departures, _ in result:
        assert delayed_departures == sum(
            is_delayed for _, origin, is_delayed in reversed_edges if origin == code
        )


def test_each_airport_is_assigned_to_nearest_centroid(spark, odd_dir):
    flights_pdf = with_buckets(stg_flights(spark, odd_dir)).toArrow().to_pandas()
    overall = flights_pdf.groupby("origin_airport")["is_delayed"].agg(["mean", "size"])
    rates = flights_pdf.pivot_table("is_delayed", "origin_airport", "time_of_day")[
        list(PROFILE_COLUMNS)
    ]
    expected = rates.apply(lambda column: column.fillna(overall["mean"]))[
        overall["size"] >= 20
    ]

    result = (
        airport_delay_clusters(spark, odd_dir).toPandas().set_index("origin_airport")
    )
    result = result.sort_index()
    cluster_ids = result.pop("cluster_id").to_numpy()
    assert list(result.index) == list(expected.index)
    assert np.allclose(result, expected)

    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = result.groupby(cluster_ids).mean().to_numpy()
    distances = np.linalg.norm(result.to_numpy()[:, None] - centroids[None], axis=2)
    assert list(distances.argmin(axis=1)) == list(cluster_ids)


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    schema = ", ".join(
        ["code string", *(f"{name} double" for name in PROFILE_COLUMNS.values())]
    )
    profiles = [
        (code, *[rate] * 4) for code, rate in {"a": 0.1, "b": 0.4, "c": 0.1}.items()
    ]
    clustered_df = cluster_profiles(make.make_df(spark, schema, profiles))
    assert dict(clustered_df.select("code", "cluster_id").collect()) == {
        "a": 0,
        "b": 1,
        "c": 0,
    }
