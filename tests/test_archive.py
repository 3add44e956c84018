"""Imported and rescored forecasts."""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote_plus

import pytest

from roadlens.plans import archive
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_rescoring_matches_sql(spark, data_root, which):
    root = f"{data_root}/{which}"
    df = archive.forecast_rescoring(spark, root)
    assert df.count() > 0
    assert_same_rows(df, duck(root), archive.FORECAST_RESCORING_SQL)


def test_archive_folders_name_scenario_and_day(spark, tmp_path):
    head = "id,segment_id,datetime,cluster_num,velocity,travel_time,accident\n"
    files = {
        ("a+b c/d%20é", "road_july_3", "part-0.csv"): "1,5,2024-07-09T18:15:00.000Z, 2 ,0.1,4.87,0\n2,5,2024-07-09 18:30:00,,,-1.0,\n",
        ("a+b c/d%20é", "road_july_3", "part-1.csv"): "3,5,soon,x,1.0,1.0,1\n",
        ("007", "some_road_june_30", "part-0.csv"): "1,6,,1,1.0,1.0,0\n",
        ("007", "road_june_30", "notes.csv"): "9,9,,1,1.0,1.0,0\n",
        ("007", "road_june_31", "part-0.csv"): "9,9,,1,1.0,1.0,0\n",
        ("007", "drafts", "part-0.csv"): "9,9,,1,1.0,1.0,0\n",
    }
    for (scenario, day, name), rows in files.items():
        folder = tmp_path / "archive" / quote_plus(scenario) / day
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(head + rows)
    for _ in range(2):
        got = archive.import_forecast_archive(spark, str(tmp_path / "archive"), str(tmp_path / "table"), 2024)
    day = dt.date(2024, 7, 3)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a+b c/d%20é", day, 1, 5, dt.datetime(2024, 7, 9, 18, 15), 2, 0.1, 4.87, 0),
        ("a+b c/d%20é", day, 2, 5, dt.datetime(2024, 7, 9, 18, 30), None, None, -1.0, None),
        ("a+b c/d%20é", day, 3, 5, None, None, 1.0, 1.0, 1),
        ("007", dt.date(2024, 6, 30), 1, 6, None, 1, 1.0, 1.0, 0),
    ], key=str)
