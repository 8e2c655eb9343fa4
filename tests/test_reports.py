"""Operations reports, the dashboard's opening numbers, and pruning by date."""

import datetime as dt
import os
import random
import tempfile

import pytest

from sqlcheck import assert_matches_sql, rows_of
from dcpulse import jobs
from dcpulse.operators import losses, reports, views
from dcpulse.plans import build
from dcpulse.sources.tables import DIMENSIONS, FEEDS, read_dimension, read_feed, store

REPORTS = {
    "rack_incidents": reports.RACK_INCIDENTS_SQL,
    "energy_report": reports.ENERGY_REPORT_SQL,
    "rack_hour_coverage": reports.RACK_HOUR_COVERAGE_SQL,
    "sensor_inventory_audit": reports.SENSOR_INVENTORY_AUDIT_SQL,
    "landing_delay": reports.LANDING_DELAY_SQL,
    "facility_peak_demand": reports.FACILITY_PEAK_DEMAND_SQL,
    "trace_lost_rows": losses.TRACE_LOST_ROWS_SQL,
}
RACK_HOURS = ("facility_id string, rack_id string, time_window timestamp, avg_temp_c double, avg_humidity double, avg_power_kw double, "
              "avg_cooling_kw double, pue double, efficiency double")
SENSORS = "sensor_id string, rack_id string, type string, value double, timestamp timestamp"
METERS = "rack_id string, power_kw double, cooling_kw double, timestamp timestamp"
RACKS = "rack_id string, facility_id string"


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reports_match_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, REPORTS[name])


def test_incidents_run_across_midnight_and_end_at_gaps(spark):
    # Made-up hours: hot over midnight, a cool hour, an inefficient hour, a missing hour, a hot one; and an hour without values.
    hours = [(4, 22, 45.0, None), (4, 23, 42.0, 0.9), (5, 0, 50.0, 0.5), (5, 1, 20.0, 0.9), (5, 2, None, 0.6), (5, 4, 41.5, 0.9), (5, 5, 41.0, 0.69), (5, 6, None, None)]
    rp = spark.createDataFrame([("F1", "R1", at(d, h), t, None, None, None, None, e) for d, h, t, e in hours], RACK_HOURS)
    found = sorted(tuple(r)[2:] for r in reports.rack_incidents(rp).withColumns({c: reports.wall_clock(c) for c in ("start_time", "end_time")}).collect())
    day = lambda d, h: at(d, h).replace(tzinfo=None)
    assert found == [(day(4, 22), day(5, 1), 3, 50.0, 0.5), (day(5, 2), day(5, 3), 1, None, 0.6), (day(5, 4), day(5, 5), 1, 41.5, 0.9)]


def test_energy_is_mean_power_by_hour_and_adds_up(spark):
    power = spark.createDataFrame([
        ("R1", 10.0, 2.0, at(4, 1)), ("R1", 20.0, None, at(4, 1, 30)), ("R1", 5.0, 1.0, at(4, 2)), ("R2", 8.0, 4.0, at(4, 1)), ("R2", None, None, at(4, 5)),
        ("R9", 99.0, 9.0, at(4, 1)), ("R2", 99.0, 9.0, None)], METERS)
    racks = spark.createDataFrame([("R1", "F1"), ("R2", "F2"), ("R9", "F9")], RACKS)
    facilities = spark.createDataFrame([("F1", "DC1"), ("F2", "DC1")], "facility_id string, datacenter_id string")
    found = {(r.level, r.id): (r.rack_hours, r.energy_kwh, r.cooling_kwh, r.pue) for r in reports.energy_report(power, racks, facilities).collect()}
    total = (3, 28.0, 7.0, 1.25)
    assert found == {("rack", "R1"): (2, 20.0, 3.0, 1.15), ("facility", "F1"): (2, 20.0, 3.0, 1.15), ("rack", "R2"): (1, 8.0, 4.0, 1.5),
                     ("facility", "F2"): (1, 8.0, 4.0, 1.5), ("datacenter", "DC1"): total, ("all", None): total}


def test_peak_demand_fills_missing_hours(spark):
    # Made-up readings: R1 is silent at 2:00 and keeps its 10 kW, so both racks together draw most then, and as much again at 4:00.
    power = spark.createDataFrame([("R1", 8.0, None, at(4, 1)), ("R1", 12.0, None, at(4, 1, 5)), ("R2", 5.0, None, at(4, 2)), ("R1", 4.0, None, at(4, 3)),
                                   ("R2", 11.0, None, at(4, 4)), ("R3", 1.0, None, at(4, 1)), ("R9", 99.0, None, at(4, 1))], METERS)
    racks = spark.createDataFrame([("R1", "F1", 20.0), ("R2", "F1", 5.0), ("R3", "F2", 7.0), ("R4", "F2", None), ("R5", "F3", 3.0)], RACKS + ", capacity_kw double")
    found = reports.facility_peak_demand(power, racks).withColumn("peak_time", reports.wall_clock("peak_time"))
    assert sorted(map(tuple, found.collect())) == [
        ("F1", at(4, 2).replace(tzinfo=None), 15.0, 25.0, 10.0), ("F2", at(4, 1).replace(tzinfo=None), 1.0, 7.0, None), ("F3", None, None, 3.0, None)]


def test_hours_of_a_day_are_covered_once_each(spark):
    sensors = spark.createDataFrame([("S1", "R1", "temperature", None, at(4, 0)), ("S1", "R1", "humidity", 1.0, at(4, 23)), ("S1", "R9", "humidity", 1.0, at(7, 1))], SENSORS)
    power = spark.createDataFrame([("R1", None, None, at(4, 23, 59)), ("R1", 1.0, 1.0, at(5, 2)), ("R1", 1.0, 1.0, at(5, 2)), ("R1", 1.0, 1.0, None)], METERS)
    found = reports.rack_hour_coverage(sensors, power, spark.createDataFrame([("R1", "F1"), ("R2", "F2")], RACKS))
    assert sorted((r[1], r[2].day, *r[3:]) for r in found.collect()) == [
        ("R1", 4, 1, 1, 0, 22), ("R1", 5, 0, 0, 1, 23), ("R2", 4, 0, 0, 0, 24), ("R2", 5, 0, 0, 0, 24)]


def test_sensors_silent_unregistered_and_misplaced(spark):
    sent = [("S1", "R1", "humidity", 1.0, at(4, 1)), ("S1", "R2", "humidity", 1.0, at(4, 3)), ("S1", None, None, 1.0, None), ("s1", "R1", "humidity", 1.0, None), (None, "R1", "humidity", 1.0, None)]
    register = spark.createDataFrame([("S1", "R1", "humidity"), ("S2", "R1", "temperature"), ("S3", None, None)], "sensor_id string, rack_id string, type string")
    found = reports.sensor_inventory_audit(spark.createDataFrame(sent, SENSORS), register).drop("last_reading")
    assert sorted(map(tuple, found.collect())) == [
        ("S1", True, "R1", 3, 2, 1), ("S2", True, "R1", 0, 0, 0), ("S3", True, None, 0, 0, 0), ("s1", False, None, 1, None, None)]


def test_percentiles_are_exact_in_uneven_groups(spark):
    rng = random.Random(4)
    groups = {"big": [rng.choice((-1, 1)) * rng.getrandbits(rng.randint(1, 45)) for _ in range(4001)], "ties": [7] * 10 + [-3] * 10, "one": [5]}
    rows = spark.createDataFrame([(k, v) for k, some in groups.items() for v in [*some, None]] + [("none", None)], "k string, v long")
    found = {(r.k, r.percent): r.v for r in reports.exact_percentiles(rows, ["k"], "v", [50, 95, 100]).collect()}
    assert found == {(k, p): sorted(some)[-(-len(some) * p // 100) - 1] for k, some in groups.items() for p in (50, 95, 100)}


def test_headlines_come_from_one_state_of_a_built_root(spark, data_root):
    small, root = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="headlines-")
    build.deploy_build(spark, {f: read_feed(spark, small, f) for f in FEEDS}, {n: read_dimension(spark, small, n) for n in DIMENSIONS}, root)
    found = {(r.view, r.item, r.measure): r.value for r in build.dashboard_headlines(spark, root).collect()}
    expected = {("datacenter", None, c): v for c, v in jobs.datacenter_kpis(spark, small).first().asDict().items()}
    expected |= {("datacenter", r.datacenter_id, "avg_pue"): r.avg_pue for r in jobs.datacenter_avg_pue(spark, small).collect()}
    expected |= {("facility", r.facility_id, c): v for r in jobs.facility_performance(spark, small).collect() for c, v in r.asDict().items() if c != "facility_id"}
    rp = jobs.rack_performance(spark, small)
    expected |= {("rack", None, "alert_rows"): views.rack_alerts(rp).count(), ("rack", None, "broken_rows"): views.broken_sensors(rp).count()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v) for k, v in expected.items() if v is not None)
    before = build.snapshot(spark, root)
    rows = rows_of(before.gold("datacenter_efficiency"))
    late = spark.createDataFrame([('{"rack_id":"R0001","power_kw":5.0,"cooling_kw":1.0,"timestamp":"2026-03-05T10:00:00"}',)], "raw_payload string")  # made up
    build.land_raw_payloads(late, root, "power")
    build.refresh(spark, root)
    assert rows_of(before.gold("datacenter_efficiency")) == rows != rows_of(build.read_gold(spark, root, "datacenter_efficiency"))


def test_date_filters_prune_stored_tables(spark, tmp_path):
    rp = spark.createDataFrame([("F1", "R1", at(d, h), 50.0, None, None, None, None, 0.5) for d in range(1, 9) for h in (0, 5)], RACK_HOURS)
    stored = store(rp, str(tmp_path), "gold", "rack_performance", "time_window", dated=True)
    kept = views.rack_alerts(stored, "2026-03-03", "2026-03-04")
    assert kept.count() == 3 and kept.columns == views.rack_alerts(rp).columns
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan.split("PartitionFilters: [")[1]
