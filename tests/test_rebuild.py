"""Test reopening a store, merging into it and rebuilding its models. All data is synthetic."""

from aerolag.plans.models.build import reopen_and_rebuild
from aerolag.storage.store import Table
from tests import builders as make
from tests.comparison import assert_same_rows
from tests.shuffles import count_rows_per_scan

HEADER = "YEAR,MONTH,DAY,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DEPARTURE_DELAY,CANCELLED"


def test_reports_row_counts_per_phase_and_scans_unchanged_models_once(
    spark, tmp_path, monkeypatch
):
    reports, original_append = [], Table.append

    def spy_append(table, df, **options):
        if "phase" in df.columns:
            reports.append(df)
        original_append(table, df, **options)

    monkeypatch.setattr(Table, "append", spy_append)
    duplicate_flight = make.flight()
    null_airline_flight = make.flight(airline=None, departure_delay=20.0)
    new_lines = (f"2025,3,8,Q1,{number},AAA,0,0" for number in (2, 3, ""))
    lines = make.make_csv_lines(
        HEADER, "2025,3,8,Q1,1,AAA,45,0", "", *new_lines, file_id=1
    )
    data_dir = make.write_data_dir(
        tmp_path,
        flights=[duplicate_flight, duplicate_flight, null_airline_flight],
        flight_csv_lines=lines,
    )
    expected = [
        ("opened", "stg_flights", 3, 1),
        ("opened", "int_flight_features", 3, 1),
        ("opened", "mart_delay_summary", 4, 1),
        ("merged", "stg_flights", 4, 2),
        ("merged", "int_flight_features", 3, 1),
        ("merged", "mart_delay_summary", 4, 1),
        ("rebuilt", "stg_flights", 4, 2),
        ("rebuilt", "int_flight_features", 4, 2),
        ("rebuilt", "mart_delay_summary", 5, 2),
    ]
    assert_same_rows(reopen_and_rebuild(spark, data_dir), expected)
    # Three models with two versions each, plus one scan of the corrections by post-merge staging.
    assert sum(len(count_rows_per_scan(report)) for report in reports) == 3 * 2 + 1
