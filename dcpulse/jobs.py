"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
raw feeds (``sensor_raw``, ``power_raw``, ``facility_raw``) and the four
dimension tables as ``<name>.parquet``. Read-only jobs return a lazy
DataFrame; jobs that build tables write them under a fresh folder below the
session's ``spark.checkpoint.dir`` and return a DataFrame over what they
wrote. Parameters keep their documented defaults; call the operator
functions directly for other selections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcpulse.operators import approx, dimensions, gold, losses, quality, replays, reports, sensors, silver, views
from dcpulse.plans import build
from dcpulse.sources.tables import (
    DIMENSIONS,
    FEEDS,
    consecutive_slices,
    read_dimension,
    read_feed,
    read_input,
    spread,
    store,
    work_root,
)
from dcpulse.streaming import jobs as live


def _feeds(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {feed: read_feed(spark, d, feed) for feed in FEEDS}


def _dims(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {name: read_dimension(spark, d, name) for name in DIMENSIONS}


def _sensors(spark, d, profile=silver.DEPLOY) -> DataFrame:
    return silver.silver_sensor_readings(read_feed(spark, d, "sensor"), profile)


def _power(spark, d) -> DataFrame:
    return silver.silver_power_data(read_feed(spark, d, "power"))


def _dim(spark, d, name) -> DataFrame:
    return read_dimension(spark, d, name)


def _stored(df: DataFrame, name: str, dated: bool = True) -> DataFrame:
    """Write a gold table under a fresh root and return it as stored, by default with the event date that views filter by."""
    return store(df, work_root(df.sparkSession, name), "gold", name, "time_window", dated)


# ------------------------------------------------------------------ silver


def _silver_root(spark: SparkSession, data_dir: str, feeds: tuple[str, ...], profile: str = silver.DEPLOY) -> str:
    """Land feeds in a fresh root and type them into its silver and quarantine tables."""
    root = work_root(spark, "silver")
    build.start_generation(spark, root, profile)
    for feed in feeds:
        build.land_raw_payloads(read_feed(spark, data_dir, feed), root, feed)
    live.start_refresh(spark, root, available_now=True, gold=False).awaitTermination()
    return root


def silver_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sensor readings whose status is exactly 'Normal', with the status column."""
    return build.read_silver(spark, _silver_root(spark, data_dir, ("sensor",)), "sensor")


def silver_sensor_readings_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sensor readings of every status, without the status column."""
    return build.read_silver(spark, _silver_root(spark, data_dir, ("sensor",), silver.REFRESH), "sensor")


def silver_power_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed power readings, the time read from timestamp_ms or else the meters' ISO text."""
    return build.read_silver(spark, _silver_root(spark, data_dir, ("power",)), "power")


def silver_power_data_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed power readings with the time read only from timestamp_ms."""
    return silver.silver_power_data_as_written(read_feed(spark, data_dir, "power"))


def silver_facility_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed facility weather and grid-status readings."""
    return build.read_silver(spark, _silver_root(spark, data_dir, ("facility",)), "facility")


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of all three feeds that are not one JSON object, with the reason."""
    return build.read_quarantine(spark, _silver_root(spark, data_dir, tuple(FEEDS)))


# -------------------------------------------------------------------- gold


def _rack_performance(spark, d, profile=silver.DEPLOY) -> DataFrame:
    return gold.rack_performance(_sensors(spark, d, profile), _power(spark, d), _dim(spark, d, "dim_rack"))


def _facility_summary(spark, d, profile=silver.DEPLOY) -> DataFrame:
    return gold.facility_summary(
        _sensors(spark, d, profile), _power(spark, d), _dim(spark, d, "dim_rack"),
        _dim(spark, d, "dim_facility"), profile,
    )


def _datacenter_efficiency(spark, d) -> DataFrame:
    return gold.datacenter_efficiency(_power(spark, d), _dim(spark, d, "dim_rack"), _dim(spark, d, "dim_facility"))


def _facility_with_datacenter(spark, d) -> DataFrame:
    return views.facility_with_datacenter(_facility_summary(spark, d), _dim(spark, d, "dim_facility"))


def rack_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rack temperature, humidity, power, cooling, PUE and efficiency (deploy profile)."""
    return _rp(spark, data_dir, dated=False)


def rack_performance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rack metrics over sensor readings of every status (refresh profile)."""
    return _rp(spark, data_dir, silver.REFRESH, dated=False)


def rack_performance_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rack performance table, newest hour first."""
    return views.order_by_time(_rack_performance(spark, data_dir), True, "facility_id", "rack_id")


def facility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly facility power weighted by the sensor fan-out, temperature, racks and PUE (deploy)."""
    return _stored(_facility_summary(spark, data_dir), "facility_summary", dated=False)


def facility_summary_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly facility summary with power as mean power times active racks (refresh)."""
    return _stored(_facility_summary(spark, data_dir, silver.REFRESH), "facility_summary", dated=False)


def datacenter_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily datacenter power, IT load, cooling, PUE and efficiency."""
    return _stored(_datacenter_efficiency(spark, data_dir), "datacenter_efficiency", dated=False)


def rack_hour_type_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rack and hour: reading count and the mean of each reading type."""
    return gold.rack_hour_type_means(_sensors(spark, data_dir))


def active_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of racks reporting power per facility and hour."""
    return gold.active_racks(_power(spark, data_dir), _dim(spark, data_dir, "dim_rack"),
                             _dim(spark, data_dir, "dim_facility"))


def facility_power_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly facility power and cooling summed once per reading, with PUE."""
    return gold.facility_power_hourly(_power(spark, data_dir), _dim(spark, data_dir, "dim_rack"),
                                      _dim(spark, data_dir, "dim_facility"))


def facility_with_datacenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility summary rows with their datacenter, oldest first."""
    return _facility_with_datacenter(spark, data_dir)


# --------------------------------------------------------- datacenter view


def datacenter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datacenters offered by the datacenter view."""
    return views.datacenter_options(_datacenter_efficiency(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date of each gold table."""
    return views.date_bounds_table({
        "rack_performance": _rack_performance(spark, data_dir),
        "facility_summary": _facility_summary(spark, data_dir),
        "datacenter_efficiency": _datacenter_efficiency(spark, data_dir),
    })


def datacenter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline datacenter numbers over the default selection."""
    return views.datacenter_kpis(_stored(_datacenter_efficiency(spark, data_dir), "datacenter_efficiency"))


def datacenter_power_cooling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily power and cooling per datacenter over the default selection."""
    return views.datacenter_power_cooling_trend(_stored(_datacenter_efficiency(spark, data_dir), "datacenter_efficiency"))


def datacenter_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily efficiency per datacenter over the default selection."""
    return views.datacenter_efficiency_trend(_stored(_datacenter_efficiency(spark, data_dir), "datacenter_efficiency"))


def datacenter_avg_pue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily PUE per datacenter over the default selection."""
    return views.datacenter_avg_pue(_stored(_datacenter_efficiency(spark, data_dir), "datacenter_efficiency"))


def datacenter_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel of the datacenter view, as long rows."""
    return views.datacenter_tab(_stored(_datacenter_efficiency(spark, data_dir), "datacenter_efficiency"))


# ----------------------------------------------------------- facility view


def _fwd(spark, d) -> DataFrame:
    return _stored(_facility_with_datacenter(spark, d), "facility_with_datacenter")


def facility_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datacenter and facility pairs offered by the facility view."""
    return views.facility_options(_facility_with_datacenter(spark, data_dir))


def facility_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-facility totals and means over the default scope and dates."""
    return views.facility_performance(_fwd(spark, data_dir))


def facility_power_per_rack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly facility rows with power per active rack."""
    return views.facility_power_per_rack(_fwd(spark, data_dir))


def facility_rack_power_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly power per rack and mean temperature per facility."""
    return views.facility_rack_power_temp_trend(_fwd(spark, data_dir))


def facility_power_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly total power and mean temperature per facility, whole summary."""
    return views.facility_power_temp_trend(_facility_summary(spark, data_dir))


def facility_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of power, temperature, PUE and active racks over the whole summary."""
    return views.facility_kpis(_facility_summary(spark, data_dir))


def facility_avg_pue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly PUE per facility over the default scope and dates."""
    return views.facility_avg_pue(_fwd(spark, data_dir))


def facility_pue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities ranked by mean PUE, most efficient first."""
    return views.facility_pue_ranking(_fwd(spark, data_dir))


def pue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility's mean PUE flagged against the 1.5 target."""
    return views.pue_vs_target(_fwd(spark, data_dir))


def pue_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility's mean PUE with its efficiency band."""
    return views.pue_rating(_fwd(spark, data_dir))


def facility_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest facility-hours with datacenter and power per rack."""
    return views.facility_latest(_fwd(spark, data_dir))


def facility_chart_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded axis ranges of facility power per rack and temperature."""
    return views.facility_chart_extents(_fwd(spark, data_dir))


def facility_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel of the facility view, as long rows."""
    return views.facility_tab(_fwd(spark, data_dir))


# --------------------------------------------------------------- rack view


def _rp(spark, d, profile=silver.DEPLOY, dated=True) -> DataFrame:
    return _stored(_rack_performance(spark, d, profile), "rack_performance", dated)


def rack_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rack-hours hotter than 41 C or below 0.69 efficiency, newest first."""
    return views.rack_alerts(_rp(spark, data_dir))


def broken_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rack-hours with a zero mean temperature, power, efficiency or PUE (refresh profile)."""
    return views.broken_sensors(_rp(spark, data_dir, silver.REFRESH))


def rack_facility_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities offered by the rack view after its date filter."""
    return views.rack_facility_options(_rp(spark, data_dir))


def rack_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean temperature per rack."""
    return views.rack_temperature_trend(_rp(spark, data_dir))


def rack_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly efficiency per rack."""
    return views.rack_efficiency_trend(_rp(spark, data_dir))


def rack_chart_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded axis ranges of rack temperature and efficiency."""
    return views.rack_chart_extents(_rp(spark, data_dir))


def selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of alerts, broken-sensor rows and facilities selected."""
    rp = _rp(spark, data_dir)
    start, end = views.date_bounds(rp)
    return views.selection_counts(rp, _rp(spark, data_dir, silver.REFRESH), _fwd(spark, data_dir), start, end)


def rack_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rack-hours far hotter than the other racks of their facility in the same hour."""
    return views.rack_hot_spots(_rack_performance(spark, data_dir))


def rack_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel of the rack view, as long rows."""
    return views.rack_tab(_rp(spark, data_dir), _rp(spark, data_dir, silver.REFRESH))


# ------------------------------------------------------- quality and extras


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate or NULL primary keys and orphan foreign keys of the dimensions."""
    return dimensions.check_keys(_dims(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and expected key: rows present with the right type, missing, null or mistyped."""
    return quality.payload_field_profile(_feeds(spark, data_dir))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts received more than once per feed, with their copies."""
    return quality.duplicate_payloads(_feeds(spark, data_dir))


def unknown_rack_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose rack id is NULL or unknown to the rack dimension."""
    return quality.unknown_rack_readings(_sensors(spark, data_dir, silver.REFRESH), _power(spark, data_dir),
                                         _dim(spark, data_dir, "dim_rack"))


def feed_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: object rows, rows without a time, first and last event."""
    return quality.feed_time_coverage({
        "sensor": _sensors(spark, data_dir, silver.REFRESH),
        "power": _power(spark, data_dir),
        "facility": silver.silver_facility_readings(read_feed(spark, data_dir, "facility")),
    })


def power_reading_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rack: readings whose current can be checked and those that disagree."""
    return quality.power_reading_consistency(_power(spark, data_dir))


def sensor_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sensor readings per rack by exact status."""
    return quality.sensor_status_summary(silver.sensor_readings_with_status(read_feed(spark, data_dir, "sensor")))


def facility_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly outside weather and grid status per facility."""
    return quality.facility_weather_hourly(silver.silver_facility_readings(read_feed(spark, data_dir, "facility")))


def heat_alert_pue_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility: hourly PUE in heat-alert hours against the other hours."""
    weather = quality.facility_weather_hourly(silver.silver_facility_readings(read_feed(spark, data_dir, "facility")))
    return quality.heat_alert_pue_comparison(_facility_summary(spark, data_dir), weather)


def facility_cooling_vs_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility-hour's cooling share of power next to outside weather."""
    power = gold.facility_power_hourly(_power(spark, data_dir), _dim(spark, data_dir, "dim_rack"),
                                       _dim(spark, data_dir, "dim_facility"))
    weather = quality.facility_weather_hourly(silver.silver_facility_readings(read_feed(spark, data_dir, "facility")))
    return quality.facility_cooling_vs_weather(power, weather)


def rack_capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rack power as a share of rated capacity."""
    return quality.rack_capacity_utilization(_rack_performance(spark, data_dir), _dim(spark, data_dir, "dim_rack"))


def facility_power_temp_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of hourly facility power and temperature."""
    return quality.facility_power_temp_correlation(_facility_summary(spark, data_dir))


def rack_outage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rack-hours in which every sensor reading is Offline."""
    return quality.rack_outage_hours(silver.sensor_readings_with_status(read_feed(spark, data_dir, "sensor")))


def sensor_unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose unit does not match their type."""
    return quality.sensor_unit_mismatches(_sensors(spark, data_dir, silver.REFRESH))


def approx_rack_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median, 95th and 99th percentile of rack temperatures."""
    return approx.approx_rack_temp_quantiles(_sensors(spark, data_dir), _dim(spark, data_dir, "dim_rack"))


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: row count and estimated distinct raw texts."""
    return approx.approx_distinct_payloads(_feeds(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sensors reporting per facility and day."""
    return approx.approx_active_sensors(_sensors(spark, data_dir, silver.REFRESH), _dim(spark, data_dir, "dim_rack"))


# ------------------------------------------------------- operations reports


def rack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive alert hours of each rack as incidents, with their worst values."""
    return reports.rack_incidents(_rack_performance(spark, data_dir))


def energy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy in kWh and PUE of every rack, facility and datacenter, and of all together."""
    return reports.energy_report(_power(spark, data_dir), _dim(spark, data_dir, "dim_rack"), _dim(spark, data_dir, "dim_facility"))


def rack_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rack and day: hours with sensor and power readings, with one kind only, and without any."""
    return reports.rack_hour_coverage(_sensors(spark, data_dir), _power(spark, data_dir), _dim(spark, data_dir, "dim_rack"))


def sensor_inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor register against the feed: silent, unregistered and misplaced sensors."""
    return reports.sensor_inventory_audit(_sensors(spark, data_dir, silver.REFRESH), _dim(spark, data_dir, "dim_sensor"))


def landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late readings land, per feed and day of arrival."""
    return reports.landing_delay(spread(read_input(spark, data_dir, "landing_log")))


def sensor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each sensor fails, and how long it takes to report normally again."""
    return sensors.sensor_reliability(silver.sensor_readings_with_status(read_feed(spark, data_dir, "sensor")))


def sensor_calibration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each registered sensor reads from the others of its rack, and how long ago it was calibrated."""
    return sensors.sensor_calibration_check(_sensors(spark, data_dir), _dim(spark, data_dir, "dim_sensor"))


def power_at_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every temperature reading with the power its rack was drawing at that moment."""
    return sensors.power_at_reading(_sensors(spark, data_dir), _power(spark, data_dir))


def facility_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility's hour of highest power demand and the headroom left."""
    return reports.facility_peak_demand(_power(spark, data_dir), _dim(spark, data_dir, "dim_rack"))


def gold_without_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables with every re-sent reading counted once, and show what the re-sends had added."""
    return replays.gold_without_replays(
        read_feed(spark, data_dir, "sensor"), read_feed(spark, data_dir, "power"), _dim(spark, data_dir, "dim_rack"),
        _dim(spark, data_dir, "dim_facility"), work_root(spark, "once"))


def trace_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the sensor and power feeds by the step that loses them; the lost rows are kept in a table."""
    sent = [read_feed(spark, data_dir, feed).select(F.lit(feed).alias("feed"), "raw_payload") for feed in ("sensor", "power")]
    return losses.trace_lost_rows(sent[0].unionByName(sent[1]), _dim(spark, data_dir, "dim_rack"), f"{work_root(spark, 'losses')}/lost_rows")


# ------------------------------------------------- table-building jobs


def land_raw_payloads(spark: SparkSession, data_dir: str, feed: str = "sensor") -> DataFrame:
    """Land one feed (default: sensor) unchanged into a fresh bronze table and return it."""
    root = work_root(spark, "land")
    return build.land_raw_payloads(read_feed(spark, data_dir, feed), root, feed)


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dimension tables to a fresh root and return their row counts."""
    root = work_root(spark, "dimensions")
    return build.load_dimensions(_dims(spark, data_dir), root)


def deploy_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver, dimensions and gold in a fresh root; return the 13 tables' row counts."""
    root = work_root(spark, "deploy")
    return build.deploy_build(spark, _feeds(spark, data_dir), _dims(spark, data_dir), root)


def refresh_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a root, then reset and reload it with the refresh profile."""
    root = work_root(spark, "rebuild")
    build.deploy_build(spark, _feeds(spark, data_dir), _dims(spark, data_dir), root)
    return build.refresh_rebuild(spark, _feeds(spark, data_dir), root)


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a root and answer the opening numbers of all dashboard views from its stored tables."""
    root = work_root(spark, "dashboard")
    build.deploy_build(spark, _feeds(spark, data_dir), _dims(spark, data_dir), root)
    return build.dashboard_headlines(spark, root)


def refresh_late_data(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    """Build gold over the rows before ``split`` (default: half the power feed), then add the rest."""
    root = work_root(spark, "late")
    feeds = {feed: read_feed(spark, data_dir, feed, in_order=True) for feed in FEEDS}
    split = feeds["power"].count() // 2 if split is None else split
    halves = {feed: build.split_by_position(raw, split) for feed, raw in feeds.items()}
    build.load_dimensions(_dims(spark, data_dir), root)
    for part in (0, 1):
        for feed in FEEDS:
            build.land_raw_payloads(halves[feed][part], root, feed)
        build.refresh(spark, root)
    return build.read_gold(spark, root, "datacenter_efficiency")


def refresh_existing_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a root, land the later rows of the landing log in it, and show what changed in the facility summary."""
    root = work_root(spark, "refresh")
    build.deploy_build(spark, _feeds(spark, data_dir), _dims(spark, data_dir), root)
    return build.refresh_existing_root(spark, read_input(spark, data_dir, "landing_log"), root)


def resume_after_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a root while its stream runs, then land the landing log; the restarted stream keeps the tables current."""
    root = work_root(spark, "resume")
    build.deploy_build(spark, _feeds(spark, data_dir), _dims(spark, data_dir), root)
    live.start_refresh(spark, root)
    build.refresh_rebuild(spark, _feeds(spark, data_dir), root)
    landed = read_input(spark, data_dir, "landing_log")
    for feed in FEEDS:
        build.land_raw_payloads(landed.where(F.col("feed") == feed), root, feed)
    live.stop_streams(spark, root, caught_up=True)
    return build.read_gold(spark, root, "rack_performance")


# ------------------------------------------------------- streaming jobs

LIVE_CHUNKS = 4


def _run_streams(spark, data_dir, feeds, profile=silver.DEPLOY, gold_tables=True) -> str:
    """Land each feed in row-order slices; after each slice lands, a restarted stream catches up."""
    root = work_root(spark, "live")
    build.start_generation(spark, root, profile)
    if gold_tables:
        build.load_dimensions(_dims(spark, data_dir), root)
    slices = {feed: consecutive_slices(read_feed(spark, data_dir, feed, in_order=True), LIVE_CHUNKS) for feed in feeds}
    for i in range(LIVE_CHUNKS):
        for feed in feeds:
            build.land_raw_payloads(slices[feed][i], root, feed)
        live.start_refresh(spark, root, available_now=True, gold=gold_tables).awaitTermination()
    return root


def stream_silver_sensor(spark: SparkSession, data_dir: str, profile: str = silver.DEPLOY) -> DataFrame:
    """Stream the sensor feed, arriving in row-order slices, into its silver table."""
    return build.read_silver(spark, _run_streams(spark, data_dir, ("sensor",), profile, gold_tables=False), "sensor")


def stream_silver_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the power feed, arriving in row-order slices, into its silver table."""
    return build.read_silver(spark, _run_streams(spark, data_dir, ("power",), gold_tables=False), "power")


def stream_silver_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facility feed, arriving in row-order slices, into its silver table."""
    return build.read_silver(spark, _run_streams(spark, data_dir, ("facility",), gold_tables=False), "facility")


def stream_rack_performance(spark: SparkSession, data_dir: str, profile: str = silver.DEPLOY) -> DataFrame:
    """Keep rack performance current over streamed sensor and power slices."""
    return build.read_gold(spark, _run_streams(spark, data_dir, ("sensor", "power"), profile), "rack_performance")


def stream_facility_summary(spark: SparkSession, data_dir: str, profile: str = silver.DEPLOY) -> DataFrame:
    """Keep the facility summary current over streamed sensor and power slices."""
    return build.read_gold(spark, _run_streams(spark, data_dir, ("sensor", "power"), profile), "facility_summary")


def stream_datacenter_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep datacenter efficiency current over streamed power slices."""
    return build.read_gold(spark, _run_streams(spark, data_dir, ("power",)), "datacenter_efficiency")


def stream_rack_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rack alerts read from the streamed rack performance table."""
    return views.alert_rows(stream_rack_performance(spark, data_dir))


def stream_broken_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken-sensor rack-hours read from the streamed refresh-profile table."""
    return views.broken_rows(stream_rack_performance(spark, data_dir, silver.REFRESH))
