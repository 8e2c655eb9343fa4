"""Reliability and calibration of sensors, and the power drawn at each reading."""

import datetime as dt

import pytest

from sqlcheck import assert_matches_sql
from dcpulse import jobs
from dcpulse.functions.time import wall_clock
from dcpulse.operators import sensors

STATEMENTS = {
    "sensor_reliability": sensors.SENSOR_RELIABILITY_SQL,
    "sensor_calibration_check": sensors.SENSOR_CALIBRATION_CHECK_SQL,
    "power_at_reading": sensors.POWER_AT_READING_SQL,
}


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_same_as_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, STATEMENTS[name])


def test_faults_run_over_midnight_until_the_next_normal_moment(spark):
    # Made-up readings: S1 fails over midnight, recovers after 3 hours, fails for 1 hour and at last for good.
    sent = [("S1", "Normal", at(4, 20)), ("S1", "FAULT", at(4, 22)), ("S1", "Offline", at(4, 23)), ("S1", "WARNING", at(5, 0)), ("S1", "Normal", at(5, 1)),
            ("S1", "Normal", at(5, 2)), ("S1", "FAULT", at(5, 2)), ("S1", "Normal", at(5, 3)), ("S1", "FAULT", at(6, 1)), ("S1", "FAULT", at(6, 1)),
            ("S1", "normal", at(6, 2)), ("S1", "Normal", None), (None, "FAULT", at(4, 1)), ("S2", "Normal", at(4, 1))]
    found = sensors.sensor_reliability(spark.createDataFrame(sent, "sensor_id string, status string, timestamp timestamp"))
    assert sorted(map(tuple, found.collect())) == [("S1", 8, 5, 3, True, 2.0), ("S2", 1, 0, 0, False, None)]


def test_a_sensor_is_compared_with_the_others_of_its_rack(spark):
    # Made-up readings: S1 reads 3 more than the mean of S2 and S3; S4 has no other sensor; S5 sends under another rack.
    sent = [("S1", "R1", 10.0, 1), ("S1", "R1", 12.0, 1), ("S2", "R1", 7.0, 1), ("S3", "R1", 9.0, 1), ("S4", "R2", 50.0, 1), ("S5", "R1", 99.0, 1), ("S2", "R1", 5.0, 2)]
    rows = spark.createDataFrame([(s, r, "humidity", v, at(4, h)) for s, r, v, h in sent], "sensor_id string, rack_id string, type string, value double, timestamp timestamp")
    register = spark.createDataFrame([(f"S{i}", "R1" if i < 4 else "R2", "humidity", dt.date(2026, 3, i) if i < 5 else None) for i in range(1, 6)],
                                     "sensor_id string, rack_id string, type string, calibration_date date")
    found = sensors.sensor_calibration_check(rows, register).drop("rack_id", "type")
    assert sorted(map(tuple, found.collect())) == [("S1", 1, 3.0, 3), ("S2", 1, -3.0, 2), ("S3", 1, 0.0, 1), ("S4", 0, None, 0), ("S5", 0, None, None)]


def test_power_is_the_latest_before_the_reading_however_old(spark):
    power = [("R1", 5.0, at(4, 1)), ("R1", 7.0, at(4, 1)), ("R1", 8.0, at(6, 2, 30)), ("R1", None, at(6, 2, 10)), (None, 9.0, at(4, 0)), ("R2", 9.0, at(4, 0))]
    times = [at(4, 0, 59), at(4, 1), at(6, 2, 29), at(6, 2, 30), at(9, 0)]
    readings = [("S1", "R1", "temperature", 20.0, t) for t in times] + [("S2", None, "temperature", 20.0, at(9, 0)), ("S3", "R1", "humidity", 20.0, at(9, 0))]
    found = sensors.power_at_reading(
        spark.createDataFrame(readings, "sensor_id string, rack_id string, type string, value double, timestamp timestamp"),
        spark.createDataFrame(power, "rack_id string, power_kw double, timestamp timestamp")).orderBy("sensor_id", "timestamp")
    plain = [t and t.replace(tzinfo=None) for t in (None, at(4, 1), at(4, 1), at(6, 2, 30), at(6, 2, 30), None)]
    rows = found.select(wall_clock("power_time"), "power_kw").collect()
    assert [tuple(r) for r in rows] == list(zip(plain, [None, 6.0, 6.0, 8.0, 8.0, None]))
