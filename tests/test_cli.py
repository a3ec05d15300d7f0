"""End-to-end CLI tests, from synthetic input files to stored tables."""

import json

import pytest

from aerolag.catalog import find_queries
from aerolag.cli import main
from aerolag.plans.feeds.live import LIVE_TABLE
from aerolag.plans.feeds.weather import WEATHER_TABLE
from aerolag.plans.models.summary import SUMMARY_TABLE
from aerolag.streaming.weather import WINDOWS_TABLE
from tests import builders as make
from tests.comparison import assert_same_rows

HEADER = "YEAR,MONTH,DAY,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DEPARTURE_DELAY,CANCELLED"


def run(*args):
    main(list(map(str, args)))


def test_loads_merges_publishes_and_scores_history(spark, store, serving, tmp_path):
    csv_dir = make.write_csv_dir(
        tmp_path / "csv",
        airlines=["IATA Code", "Q1"],
        airports=["IATA Code", "BBB"],
        flights=[HEADER, "2025,3,8,Q1,1,AAA,0,0", "2025,3,8,Q1,2,AAA,0,0"],
        delivery=[HEADER, "2025,3,8,Q1,2,AAA,50,0", "2025,3,8,Q1,3,AAA,late,0"],
    )
    delivery_path = f"{csv_dir}/delivery.csv"
    run("load", csv_dir, store.root)
    run("build", store.root)
    run("merge", delivery_path, store.root)
    run("publish", store.root, serving.root)
    airline_df = serving.read(SUMMARY_TABLE).filter("dimension = 'airline'")
    assert_same_rows(airline_df, [("airline", "Q1", 2, 1, 50.0, 25.0)])

    def run_and_read(command, *args):
        run(command, *args, "--output", tmp_path / command)
        return spark.read.parquet(str(tmp_path / command))

    run("train", store.root)
    run("train", store.root, "--model", "regressor")
    scored_row = run_and_read("score", delivery_path, store.root).first()
    assert scored_row["flight_number"] == 2 and scored_row["predicted_minutes"] >= 0
    assert (
        run_and_read("features", delivery_path, store.root).first()[
            "airline_delay_rate"
        ]
        == 0
    )
    delays_df = run_and_read("sql", store.root, "SELECT delay_minutes FROM stg_flights")
    assert_same_rows(delays_df, [(0.0,), (50.0,)])
    assert (
        run_and_read("rejects", delivery_path).first()["bad_column"]
        == "departure_delay"
    )
    assert run_and_read("query", "unknown_codes", store.root).first()["code"] == "AAA"


def test_ingests_landed_json_for_default_airports(store, tmp_path, capsys):
    responses_by_feed = {
        "weather_responses": [
            make.make_weather_response(
                make.at(), make.make_weather_body(), airport_code=code
            )
            for code in ("ATL", "ATL", "AAA")
        ],
        "state_responses": [make.make_state_response(make.at(), make.vector())],
    }
    for feed, responses in responses_by_feed.items():
        (tmp_path / feed).mkdir()
        lines = (
            json.dumps(row, default=lambda ts: ts.isoformat()) for row in responses
        )
        (tmp_path / feed / "1.json").write_text("\n".join(lines))

    run("feeds", tmp_path, store.root, "--format", "json")
    run("compact", store.root)
    run("expire", store.root)
    run("stream", "weather-windows", tmp_path, store.root, "--format", "json")
    assert_same_rows(store.read(WEATHER_TABLE).select("fetched_at"), [(make.at(),)])
    assert (store.read(LIVE_TABLE).count(), store.read(WINDOWS_TABLE).count()) == (1, 3)

    capsys.readouterr()
    run("unused", store.root, WEATHER_TABLE)
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_lists_every_query_with_its_docstring(capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in find_queries().items()
    }


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        run("query", "no_such_query", "anywhere")
