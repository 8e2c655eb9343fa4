"""Silver typing against DuckDB statements of the same rules."""

import pytest

from sqlcheck import assert_matches_sql
from dcpulse import jobs
from dcpulse.operators import silver

SILVER_QUERIES = [
    (jobs.silver_sensor_readings, silver.SILVER_SENSOR_READINGS_SQL),
    (jobs.silver_sensor_readings_all, silver.SILVER_SENSOR_READINGS_ALL_SQL),
    (jobs.silver_power_data, silver.SILVER_POWER_DATA_SQL),
    (jobs.silver_power_data_as_written, silver.SILVER_POWER_DATA_AS_WRITTEN_SQL),
    (jobs.silver_facility_readings, silver.SILVER_FACILITY_READINGS_SQL),
    (jobs.quarantine_bad_payloads, silver.QUARANTINE_BAD_PAYLOADS_SQL),
]


@pytest.mark.parametrize("query,sql", SILVER_QUERIES, ids=[q.__name__ for q, _ in SILVER_QUERIES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_silver_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_as_written_power_has_no_time(spark, sf01):
    assert jobs.silver_power_data_as_written(spark, sf01).where("timestamp IS NOT NULL").count() == 0
