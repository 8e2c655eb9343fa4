"""Dashboard view queries: filter order, defaults, edge selections and DuckDB statements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from dcpulse import jobs
from dcpulse.operators import views

VIEW_QUERIES = [
    ("rack_performance_newest_first", views.RACK_PERFORMANCE_NEWEST_FIRST_SQL, True),
    ("facility_with_datacenter", views.FACILITY_WITH_DATACENTER_SQL, True),
    ("datacenter_options", views.DATACENTER_OPTIONS_SQL, False),
    ("date_bounds", views.DATE_BOUNDS_SQL, False),
    ("datacenter_kpis", views.DATACENTER_KPIS_SQL, False),
    ("datacenter_power_cooling_trend", views.DATACENTER_POWER_COOLING_TREND_SQL, True),
    ("datacenter_efficiency_trend", views.DATACENTER_EFFICIENCY_TREND_SQL, True),
    ("datacenter_avg_pue", views.DATACENTER_AVG_PUE_SQL, False),
    ("facility_options", views.FACILITY_OPTIONS_SQL, False),
    ("facility_performance", views.FACILITY_PERFORMANCE_SQL, False),
    ("facility_power_per_rack", views.FACILITY_POWER_PER_RACK_SQL, False),
    ("facility_rack_power_temp_trend", views.FACILITY_RACK_POWER_TEMP_TREND_SQL, True),
    ("facility_power_temp_trend", views.FACILITY_POWER_TEMP_TREND_SQL, True),
    ("facility_kpis", views.FACILITY_KPIS_SQL, False),
    ("facility_avg_pue", views.FACILITY_AVG_PUE_SQL, False),
    ("facility_pue_ranking", views.FACILITY_PUE_RANKING_SQL, True),
    ("pue_vs_target", views.PUE_VS_TARGET_SQL, False),
    ("pue_rating", views.PUE_RATING_SQL, False),
    ("facility_latest", views.FACILITY_LATEST_SQL, True),
    ("facility_chart_extents", views.FACILITY_CHART_EXTENTS_SQL, False),
    ("rack_alerts", views.RACK_ALERTS_SQL, True),
    ("broken_sensors", views.BROKEN_SENSORS_SQL, False),
    ("rack_facility_options", views.RACK_FACILITY_OPTIONS_SQL, False),
    ("rack_temperature_trend", views.RACK_TEMPERATURE_TREND_SQL, False),
    ("rack_efficiency_trend", views.RACK_EFFICIENCY_TREND_SQL, False),
    ("rack_chart_extents", views.RACK_CHART_EXTENTS_SQL, False),
    ("selection_counts", views.SELECTION_COUNTS_SQL, False),
    ("rack_hot_spots", views.RACK_HOT_SPOTS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", VIEW_QUERIES, ids=[n for n, _, _ in VIEW_QUERIES])
def test_view_matches_sql(spark, sf01, name, sql, ordered):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), sf01, sql, ordered)


@pytest.fixture(scope="module")
def days(spark):
    # Made-up daily datacenter rows around a month edge, with a NULL day.
    rows = [("DC01", dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc), 10.0 * d, 1.0 + d / 10, 0.9) for d in (1, 2, 3)]
    rows += [("DC02", dt.datetime(2026, 3, 3, 5, tzinfo=dt.timezone.utc), 5.0, 2.0, 0.5), ("DC02", None, 7.0, 1.2, 0.8)]
    df = spark.createDataFrame(rows, "datacenter_id string, time_window timestamp, total_power_kw double, pue double, "
                                     "efficiency double")
    return df.withColumn("cooling_kw", F.col("total_power_kw") * 0.3)


def test_end_day_keeps_only_its_midnight(days):
    kept = views.select_datacenter_days(days)
    assert sorted(r.total_power_kw for r in kept.collect()) == [10.0, 20.0, 30.0]


def test_empty_selection_keeps_nothing_and_kpis_sum_to_zero(days):
    kpis = views.datacenter_kpis(days, datacenters=[]).collect()[0]
    assert kpis.avg_pue is None and kpis.total_power_kw == 0.0 and kpis.total_cooling_kw == 0.0


def test_explicit_range_and_selection(days):
    kept = views.select_datacenter_days(days, ["DC02"], "2026-03-01", "2026-03-04")
    assert [r.total_power_kw for r in kept.collect()] == [5.0]


def test_scope_takes_one_of_datacenter_or_facilities(days):
    with pytest.raises(ValueError):
        views.filter_facility_scope(days, datacenter="DC01", facilities=["F01"])


def test_pue_bands_at_their_edges(spark):
    df = spark.createDataFrame([(v,) for v in (1.29, 1.3, 1.5, 1.6, 2.0, 2.01, None)], "avg_pue double")
    label, _ = views.pue_band(F.col("avg_pue"))
    got = [r[0] for r in df.select(label).collect()]
    assert got == ["Excellent", "Good", "Good", "Moderate", "Moderate", "Poor", None]


def test_target_flag_is_strict(spark):
    # Made-up facility-hours exactly at and just below the target.
    df = spark.createDataFrame([("F01", dt.datetime(2026, 3, 1), 1.5), ("F02", dt.datetime(2026, 3, 1), 1.49)],
                               "facility_id string, time_window timestamp, pue double")
    flags = {r.facility_id: r.efficient for r in views.pue_vs_target(df).collect()}
    assert flags == {"F01": False, "F02": True}


def test_rack_extents_of_an_empty_selection(spark, sf01):
    rp = jobs.rack_performance(spark, sf01)
    row = views.rack_chart_extents(rp, facilities=[]).collect()[0]
    assert (row.temp_lo, row.temp_hi, row.eff_lo, row.eff_hi) == (0.0, 1.0, 0.0, 1.0)


@pytest.mark.parametrize("name", ["datacenter_tab", "facility_tab", "rack_tab"])
def test_tabs_hold_every_panel(spark, sf01, name):
    panels = {r.panel for r in getattr(jobs, name)(spark, sf01).select("panel").distinct().collect()}
    assert "date_bounds" in panels and len(panels) >= 6


def test_whole_end_day_keeps_later_hours(days):
    kept = views.filter_date_range(days, "2026-03-01", "2026-03-03", whole_end_day=True)
    assert sorted(r.total_power_kw for r in kept.collect()) == [5.0, 10.0, 20.0, 30.0]


def test_hot_spot_needs_enough_racks_and_spread(spark):
    # Made-up rack-hours: one facility-hour with an outlier, one with two racks only, one flat.
    h = dt.datetime(2026, 3, 1, 5)
    rows = [("F1", f"R{i}", h, 20.0) for i in range(9)] + [("F1", "R9", h, 40.0)]
    rows += [("F2", "R20", h, 20.0), ("F2", "R21", h, 60.0)]
    rows += [("F3", f"R3{i}", h, 25.0) for i in range(5)]
    rp = spark.createDataFrame(rows, "facility_id string, rack_id string, time_window timestamp, avg_temp_c double")
    got = [(r.facility_id, r.rack_id, round(r.z_score, 6)) for r in views.rack_hot_spots(rp).collect()]
    assert got == [("F1", "R9", 3.0)]
