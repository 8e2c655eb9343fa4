"""Quality reports and approximate statistics."""

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql, duck
from dcpulse import jobs
from dcpulse.operators import approx, dimensions, quality

QUALITY_QUERIES = [
    ("check_keys", dimensions.CHECK_KEYS_SQL),
    ("payload_field_profile", quality.PAYLOAD_FIELD_PROFILE_SQL),
    ("duplicate_payloads", quality.DUPLICATE_PAYLOADS_SQL),
    ("unknown_rack_readings", quality.UNKNOWN_RACK_READINGS_SQL),
    ("feed_time_coverage", quality.FEED_TIME_COVERAGE_SQL),
    ("power_reading_consistency", quality.POWER_READING_CONSISTENCY_SQL),
    ("sensor_status_summary", quality.SENSOR_STATUS_SUMMARY_SQL),
    ("facility_weather_hourly", quality.FACILITY_WEATHER_HOURLY_SQL),
    ("heat_alert_pue_comparison", quality.HEAT_ALERT_PUE_COMPARISON_SQL),
    ("rack_capacity_utilization", quality.RACK_CAPACITY_UTILIZATION_SQL),
    ("facility_power_temp_correlation", quality.FACILITY_POWER_TEMP_CORRELATION_SQL),
    ("rack_outage_hours", quality.RACK_OUTAGE_HOURS_SQL),
    ("sensor_unit_mismatches", quality.SENSOR_UNIT_MISMATCHES_SQL),
    ("facility_cooling_vs_weather", quality.FACILITY_COOLING_VS_WEATHER_SQL),
]


@pytest.mark.parametrize("name,sql", QUALITY_QUERIES, ids=[n for n, _ in QUALITY_QUERIES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quality_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_check_keys_reports_duplicates_nulls_and_orphans(spark):
    # Made-up dimension rows with a duplicate key, a NULL key and an orphan.
    dims = {
        "dim_datacenter": spark.createDataFrame([("DC01", "a", None), ("DC01", "b", None), (None, "c", None)],
                                                "datacenter_id string, name string, location string"),
        "dim_facility": spark.createDataFrame([("F01", "DC01", "x", 1), ("F02", "DC09", "y", None)],
                                              "facility_id string, datacenter_id string, name string, floors int"),
        "dim_rack": spark.createDataFrame([("R1", "F01", "A", 1.0), ("R2", None, "B", None)],
                                          "rack_id string, facility_id string, position string, capacity_kw double"),
        "dim_sensor": spark.createDataFrame([], "sensor_id string, rack_id string, type string, unit string, "
                                                "calibration_date date"),
    }
    got = {(r.table_name, r.column_name, r.key_value, r.problem, r.row_count)
           for r in dimensions.check_keys(dims).collect()}
    assert got == {
        ("dim_datacenter", "datacenter_id", "DC01", "duplicate", 2),
        ("dim_datacenter", "datacenter_id", None, "null", 1),
        ("dim_facility", "datacenter_id", "DC09", "orphan", 1),
    }


def test_profile_states_add_up(spark, odd):
    for r in jobs.payload_field_profile(spark, odd).collect():
        assert r.ok_rows + r.missing_rows + r.null_rows + r.wrong_type_rows == r.rows_total


def test_correlation_is_null_for_flat_or_short_series(spark):
    # Made-up hourly facility rows: a flat series, a single row, no time, a perfect line.
    df = spark.createDataFrame(
        [("F1", "2026-03-01 00:00:00", 1.0, 5.0), ("F1", "2026-03-01 01:00:00", 2.0, 5.0),
         ("F2", "2026-03-01 00:00:00", 1.0, 2.0), ("F3", None, 1.0, 2.0),
         ("F4", "2026-03-01 00:00:00", 1.0, 1.0), ("F4", "2026-03-01 01:00:00", 2.0, 3.0)],
        "facility_id string, time_window string, total_power_kw double, avg_temp_c double",
    ).withColumn("time_window", F.col("time_window").cast("timestamp"))
    got = {r.facility_id: (r.pairs, r.correlation) for r in quality.facility_power_temp_correlation(df).collect()}
    assert got["F1"] == (2, None) and got["F2"] == (1, None) and got["F3"] == (0, None)
    assert got["F4"][0] == 2 and abs(got["F4"][1] - 1.0) < 1e-12


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_distinct_payloads_within_two_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(duck(data_dir).execute(
        "SELECT 'sensor', count(DISTINCT raw_payload) FROM sensor_raw UNION ALL "
        "SELECT 'power', count(DISTINCT raw_payload) FROM power_raw UNION ALL "
        "SELECT 'facility', count(DISTINCT raw_payload) FROM facility_raw").fetchall())
    for r in jobs.approx_distinct_payloads(spark, data_dir).collect():
        assert abs(r.distinct_estimate - exact[r.feed]) <= 0.02 * exact[r.feed]


def test_approx_active_sensors_within_five_percent(spark, sf01):
    sql = """SELECT r.facility_id, CAST(s.timestamp AS DATE), count(DISTINCT s.sensor_id)
             FROM ({silver}) s JOIN dim_rack r ON s.rack_id = r.rack_id
             WHERE s.sensor_id IS NOT NULL AND s.timestamp IS NOT NULL GROUP BY 1, 2"""
    from dcpulse.operators.silver import SILVER_SENSOR_READINGS_ALL_SQL

    exact = {(f, d): n for f, d, n in duck(sf01).execute(sql.format(silver=SILVER_SENSOR_READINGS_ALL_SQL)).fetchall()}
    got = {(r.facility_id, r.day): r.sensors_estimate for r in jobs.approx_active_sensors(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_land_near_their_rank(spark, sf01):
    from dcpulse.operators.silver import SILVER_SENSOR_READINGS_SQL

    sql = f"""SELECT s.rack_id, CAST(s.timestamp AS DATE) AS day, list(s.value ORDER BY s.value)
              FROM ({SILVER_SENSOR_READINGS_SQL}) s WHERE s.type = 'temperature' AND s.value IS NOT NULL
              AND s.timestamp IS NOT NULL AND s.rack_id IN (SELECT rack_id FROM dim_rack) GROUP BY 1, 2"""
    exact = {(r, d): v for r, d, v in duck(sf01).execute(sql).fetchall()}
    got = jobs.approx_rack_temp_quantiles(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.rack_id, r.day)]
        n = len(values)
        assert r.readings == n
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            import math

            target = math.ceil(q * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert values[lo - 1] <= est <= values[hi - 1]
    assert approx.QUANTILES == [0.5, 0.95, 0.99]
