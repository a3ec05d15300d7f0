"""Test the generic operators against brute-force results on data with key skew, ties and nulls."""

import math
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolag.functions.geo import EARTH_RADIUS_KM
from aerolag.functions.instants import HOUR, MINUTE
from aerolag.operators.graph import connected_components, page_rank, shortest_paths
from aerolag.operators.grouping import aggregate_grouping_sets, last_per_key
from aerolag.operators.sequences import (
    MovingSum,
    find_runs,
    with_moving_sums,
    with_previous,
)
from aerolag.operators.spatial import join_nearest, join_within
from tests import brute_force
from tests import builders as make
from tests.comparison import assert_same_rows

SERIES_SCHEMA = "key string, time timestamp, value int"
SKEWED_KEYS = ["hot", "hot", "hot", "a", "b", "c"]


@pytest.fixture
def series():
    """Return rows that are unique on (key, time) and sorted in that order."""
    rng = Random(1)
    key_times = {
        (rng.choice(SKEWED_KEYS), make.at(minutes=10 * rng.randrange(300)))
        for _ in range(300)
    }
    return [
        (key, time, rng.choice([1, 1, 1, 2, None])) for key, time in sorted(key_times)
    ]


def test_previous_row_is_found_across_empty_periods(spark, series):
    lagged_df = with_previous(
        make.make_df(spark, SERIES_SCHEMA, series),
        key="key",
        time="time",
        columns=["value"],
        period=HOUR,
    )
    expected = [
        (*row, *(previous[1:] if previous[0] == row[0] else (None, None)))
        for previous, row in pairwise([(None,), *series])
    ]
    assert_same_rows(lagged_df.select("key", "time", "value", "previous.*"), expected)


@pytest.mark.parametrize("period", [10 * MINUTE, 2 * HOUR, 1000 * HOUR])
def test_runs_are_independent_of_period_boundaries(spark, series, period):
    runs = []
    for row in series:
        last_row = runs[-1][-1] if runs else None
        if (
            last_row
            and last_row[0] == row[0]
            and row[2] is not None
            and last_row[2] == row[2]
        ):
            runs[-1].append(row)
        else:
            runs.append([row])

    runs_df = find_runs(
        make.make_df(spark, SERIES_SCHEMA, series),
        key="key",
        time="time",
        continues=lambda previous, current: previous["value"] == current["value"],
        step=lambda previous, current: current["value"],
        period=period,
        min_length=2,
    )
    expected = [
        (
            run[0][0],
            run[0][1],
            run[-1][1],
            len(run),
            float(sum(row[2] for row in run[1:])),
        )
        for run in runs
        if len(run) > 1
    ]
    actual = runs_df.select("key", "first.time", "last.time", "length", "step_total")
    assert_same_rows(actual, expected)


def test_moving_sums_span_adjacent_periods(spark, series):
    frames = {
        "around": (-30 * MINUTE, 30 * MINUTE),
        "before": (-2 * HOUR, -10 * MINUTE),
    }
    actual = with_moving_sums(
        make.make_df(spark, SERIES_SCHEMA, series),
        key="key",
        time="time",
        sums={name: MovingSum("value", *frame) for name, frame in frames.items()},
        period=HOUR,
    )

    def sum_window(key, time, start, end):
        return sum(
            v or 0 for k, t, v in series if k == key and time + start <= t <= time + end
        )

    expected = [
        (*row, *(sum_window(*row[:2], *frame) for frame in frames.values()))
        for row in series
    ]
    assert_same_rows(actual, expected)


def test_last_per_key_preserves_nulls(spark, series):
    latest_df = last_per_key(
        make.make_df(spark, SERIES_SCHEMA, series * 2), ["key"], ["time"]
    )
    assert_same_rows(latest_df, {row[0]: row for row in series}.values())


def test_null_key_excludes_row_only_from_affected_grouping_sets(spark):
    df = make.make_df(
        spark, "a string, b string", [("x", "y"), ("x", None), (None, None)]
    )
    counts = aggregate_grouping_sets(
        df, {"first": ["a"], "both": ["a", "b"]}, F.count("*")
    )
    assert_same_rows(counts, [("first", "x", None, 2), ("both", "x", "y", 1)])


@pytest.fixture
def places(spark):
    """Return points and sites spread across the globe, with their pairwise distances."""
    rng = Random(5)

    def generate_locations(count):
        edge_cases = [(90.0, 0.0), (0.0, 179.9), (0.0, -179.9), (0.0, -179.9)]
        random_coords = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        return [
            (location_id, *coords)
            for location_id, coords in enumerate(edge_cases + random_coords)
        ]

    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    def great_circle_km(point, site):
        return (
            2
            * EARTH_RADIUS_KM
            * math.asin(math.dist(to_unit_vector(*point), to_unit_vector(*site)) / 2)
        )

    points = generate_locations(200)
    sites = generate_locations(12)
    coords_schema = "latitude double, longitude double"
    return (
        make.make_df(spark, f"point int, {coords_schema}", [*points, (-1, None, 3.0)]),
        make.make_df(spark, f"site int, {coords_schema}", sites),
        [
            (p[0], s[0], great_circle_km(p[1:], s[1:]))
            for p, s in product(points, sites)
        ],
    )


def test_join_within_matches_all_sites_in_radius(places):
    points, sites, distances = places
    joined_df = join_within(points, sites, "site", 2500.0).select(
        "point", "site", "distance_km"
    )
    assert_same_rows(joined_df, [pair for pair in distances if pair[2] <= 2500])


def test_join_nearest_finds_closest_site_at_any_distance(places):
    points, sites, distances = places
    farthest_first = sorted(
        distances, key=lambda pair: (pair[2], pair[1]), reverse=True
    )
    joined_df = join_nearest(points, sites, "site").select(
        "point", "site", "distance_km"
    )
    assert_same_rows(joined_df, {pair[0]: pair for pair in farthest_first}.values())


def test_page_rank_handles_cycles_self_loops_and_dangling_nodes(spark):
    edges = [("a", "b", 3), ("b", "a", 1), ("c", "a", 2), ("c", "c", 2), ("c", "d", 1)]
    edges += [("e", "f", 0)]
    ranks = page_rank(
        make.make_df(spark, "source string, target string, weight int", edges)
    )
    assert dict(ranks.collect()) == pytest.approx(
        brute_force.page_rank(edges), abs=1e-9
    )


def test_shortest_paths_minimizes_cost_and_hops_independently(spark):
    edges = [(node, node + 1, 1.0) for node in range(4)] + [
        (0, 4, 9.0),
        (4, 0, 1.0),
        (7, 0, 1.0),
    ]
    paths = shortest_paths(
        make.make_df(spark, "source int, target int, cost double", edges),
        make.make_df(spark, "start int", [(0,), (9,)]),
    )
    assert_same_rows(
        paths, [(0, 1, 1.0, 1), (0, 2, 2.0, 2), (0, 3, 3.0, 3), (0, 4, 4.0, 1)]
    )


def test_connected_components_span_long_chains_regardless_of_edge_direction(spark):
    chain = Random(1).sample(range(300), 300)
    edges = [edge[:: (-1) ** index] for index, edge in enumerate(pairwise(chain))] + [
        (301, 300)
    ]
    components = connected_components(
        make.make_df(spark, "node int", [(node,) for node in range(303)]),
        make.make_df(spark, "source int, target int", edges),
    )
    assert dict(components.collect()) == dict.fromkeys(chain, 0) | {
        300: 300,
        301: 300,
        302: 302,
    }
