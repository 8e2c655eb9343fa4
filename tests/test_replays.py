"""Readings sent again count once in gold, and only the columns that count them change when more are sent."""

import pytest

from sqlcheck import assert_matches_sql, rows_of
from dcpulse.operators import replays
from dcpulse.sources.tables import read_dimension, read_feed


def build(spark, data_dir, root, again=0):
    sensors, power = (read_feed(spark, data_dir, feed) for feed in ("sensor", "power"))
    for _ in range(again):
        sensors, power = sensors.union(sensors), power.union(power)
    return replays.gold_without_replays(sensors, power, *(read_dimension(spark, data_dir, d) for d in ("dim_rack", "dim_facility")), str(root))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_same_as_sql(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(build(spark, data_dir, tmp_path), data_dir, replays.GOLD_WITHOUT_REPLAYS_SQL)


def test_sending_everything_again_changes_no_gold(spark, odd, tmp_path):
    once, twice = build(spark, odd, tmp_path / "once"), build(spark, odd, tmp_path / "twice", again=1)
    counts = ("replayed_rows", "replayed_power_kw")
    assert rows_of(once.drop(*counts)) == rows_of(twice.drop(*counts)) and rows_of(once) != rows_of(twice)
    for name in ("rack_performance", "facility_summary"):
        a, b = (spark.read.parquet(f"{tmp_path}/{run}/gold/{name}") for run in ("once", "twice"))
        assert rows_of(a) == rows_of(b) != []
