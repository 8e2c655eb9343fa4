"""Gold roll-ups: a hand-computed fixture and SQL statements of the same results at scale."""

import datetime as dt

import pytest

from sqlcheck import _key, assert_matches_sql, rows_of
from dcpulse import jobs
from dcpulse.operators import gold, silver
from dcpulse.sources.tables import read_dimension, read_feed

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Made-up silver-level rows on 2024-01-01: fan-out, hour edges, a zero-power rack,
# an unknown rack, a sensor without power and a power row without time.
SENSORS = [
    ("north-a", at(5), "temperature", "Normal", 20.0),
    ("north-a", at(15), "temperature", "Normal", 30.0),
    ("north-a", at(15), "humidity", "Normal", 40.0),
    ("north-a", at(25), "temperature", "FAULT", 0.0),
    ("north-b", at(10), "temperature", "Normal", 42.0),
    ("south-a", at(70), "temperature", "Offline", 0.0),
    ("east-b", at(30), "temperature", "Normal", 25.0),
    ("east-a", at(130), "humidity", "Normal", 50.0),
]
POWER = [
    ("north-a", at(0), 10.0, 3.0),
    ("north-a", T0 + dt.timedelta(minutes=59, seconds=59.999), 14.0, 3.0),
    ("north-b", at(20), 15.0, 6.0),
    ("south-a", at(60), 10.0, 2.5),
    ("east-a", at(120), 0.0, 0.0),
    ("nowhere", at(0), 99.0, 9.0),
    ("south-a", None, 12.0, 3.0),
]


@pytest.fixture(scope="module")
def fixture(spark):
    sensors = spark.createDataFrame(
        [("S1", r, t, s, "C", v, ts) for r, ts, t, s, v in SENSORS],
        "sensor_id string, rack_id string, type string, status string, unit string, value double, timestamp timestamp",
    )
    deploy = sensors.where("status = 'Normal'")
    refresh = sensors.drop("status")
    power = spark.createDataFrame(
        [(r, p, 230.0, None, c, ts) for r, ts, p, c in POWER],
        "rack_id string, power_kw double, voltage_v double, current_a double, cooling_kw double, timestamp timestamp",
    )
    dim_rack = spark.createDataFrame(
        [(rack, rack.split("-")[0], f"row {i}", 7.5 + i) for i, rack in enumerate(["north-a", "north-b", "south-a", "east-a", "east-b"])],
        "rack_id string, facility_id string, position string, capacity_kw double",
    )
    dim_facility = spark.createDataFrame(
        [("north", "inland", "Hilltop", 1), ("south", "inland", "Old mill", 2), ("east", "coast", "Harbour", None)],
        "facility_id string, datacenter_id string, name string, floors int",
    )
    return {"deploy": deploy, "refresh": refresh, "power": power, "dim_rack": dim_rack, "dim_facility": dim_facility}


def _hour(h):
    return dt.datetime(2024, 1, 1, h)


def test_rack_performance_fixture(fixture):
    f = fixture
    deploy = rows_of(gold.rack_performance(f["deploy"], f["power"], f["dim_rack"]))
    assert deploy == sorted([
        ("north", "north-a", _hour(0), 25.0, 40.0, 12.0, 3.0, 1.25, 0.75),
        ("north", "north-b", _hour(0), 42.0, None, 15.0, 6.0, 1.4, 0.6),
        ("east", "east-a", _hour(2), None, 50.0, 0.0, 0.0, None, None),
    ], key=_key)
    refresh = rows_of(gold.rack_performance(f["refresh"], f["power"], f["dim_rack"]))
    assert refresh == sorted([
        ("north", "north-a", _hour(0), 16.666667, 40.0, 12.0, 3.0, 1.25, 0.75),
        ("north", "north-b", _hour(0), 42.0, None, 15.0, 6.0, 1.4, 0.6),
        ("south", "south-a", _hour(1), 0.0, None, 10.0, 2.5, 1.25, 0.75),
        ("east", "east-a", _hour(2), None, 50.0, 0.0, 0.0, None, None),
    ], key=_key)


def test_facility_summary_fixture(fixture):
    f = fixture
    deploy = rows_of(gold.facility_summary(f["deploy"], f["power"], f["dim_rack"], f["dim_facility"], "deploy"))
    assert deploy == sorted([
        ("north", _hour(0), 87.0, 28.4, 2, 1.275862),
        ("south", _hour(1), 10.0, None, 1, 1.25),
        ("east", _hour(2), 0.0, None, 1, None),
        ("south", None, 12.0, None, 1, 1.25),
    ], key=_key)
    refresh = rows_of(gold.facility_summary(f["refresh"], f["power"], f["dim_rack"], f["dim_facility"], "refresh"))
    assert refresh == sorted([
        ("north", _hour(0), 24.666667, 20.285714, 2, 1.27027),
        ("south", _hour(1), 10.0, 0.0, 1, 1.25),
        ("east", _hour(2), 0.0, None, 1, None),
        ("south", None, 12.0, None, 1, 1.25),
    ], key=_key)


def test_datacenter_efficiency_fixture(fixture):
    f = fixture
    got = rows_of(gold.datacenter_efficiency(f["power"], f["dim_rack"], f["dim_facility"]))
    assert got == sorted([
        ("inland", dt.datetime(2024, 1, 1), 49.0, 34.5, 14.5, 1.295918, 0.704082),
        ("coast", dt.datetime(2024, 1, 1), 0.0, 0.0, 0.0, None, None),
        ("inland", None, 12.0, 9.0, 3.0, 1.25, 0.75),
    ], key=_key)


def test_pue_plus_efficiency_is_two(spark, sf01):
    for r in jobs.rack_performance(spark, sf01).where("pue IS NOT NULL").collect():
        assert abs(r.pue + r.efficiency - 2.0) < 1e-9


GOLD_QUERIES = [
    (jobs.rack_performance, gold.RACK_PERFORMANCE_SQL),
    (jobs.rack_performance_refresh, gold.RACK_PERFORMANCE_REFRESH_SQL),
    (jobs.facility_summary, gold.FACILITY_SUMMARY_SQL),
    (jobs.facility_summary_scaled, gold.FACILITY_SUMMARY_SCALED_SQL),
    (jobs.datacenter_efficiency, gold.DATACENTER_EFFICIENCY_SQL),
    (jobs.rack_hour_type_means, gold.RACK_HOUR_TYPE_MEANS_SQL),
    (jobs.active_racks, gold.ACTIVE_RACKS_SQL),
    (jobs.facility_power_hourly, gold.FACILITY_POWER_HOURLY_SQL),
]


@pytest.mark.parametrize("query,sql", GOLD_QUERIES, ids=[q.__name__ for q, _ in GOLD_QUERIES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_gold_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_gold_plans_join_partials_not_readings(spark, sf01, capsys):
    sensors = silver.silver_sensor_readings(read_feed(spark, sf01, "sensor"))
    power = silver.silver_power_data(read_feed(spark, sf01, "power"))
    dims = [read_dimension(spark, sf01, name) for name in ("dim_rack", "dim_facility")]
    gold.facility_summary(sensors, power, *dims).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Both sides are aggregated before the one join between them.
    assert plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin") <= 1
    assert plan.count("HashAggregate") >= 4


DIMENSION_JOINS = [
    "datacenter_avg_pue",
    "datacenter_efficiency",
    "datacenter_efficiency_trend",
    "datacenter_kpis",
    "datacenter_power_cooling_trend",
    "datacenter_tab",
    "facility_cooling_vs_weather",
    "facility_power_hourly",
]


@pytest.mark.parametrize("name", DIMENSION_JOINS)
def test_feeds_are_not_broadcast(spark, sf01, name, monkeypatch, capsys):
    stored = jobs._stored
    monkeypatch.setattr(jobs, "_stored", lambda df, *args, **named: (df.explain(), stored(df, *args, **named))[1])
    getattr(jobs, name)(spark, sf01).explain()
    plan = capsys.readouterr().out
    assert "dim_rack.parquet" in plan and "BuildLeft" not in plan  # dimensions are on the right


def test_buckets_are_utc_whatever_the_session_zone(spark, sf01):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_matches_sql(jobs.datacenter_efficiency(spark, sf01), sf01, gold.DATACENTER_EFFICIENCY_SQL)
        assert_matches_sql(jobs.rack_performance(spark, sf01), sf01, gold.RACK_PERFORMANCE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
