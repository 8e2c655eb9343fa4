"""Operations reports: incidents, energy, hours without data, the sensor register and landing delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dcpulse.functions.metrics import pue, safe_divide
from dcpulse.functions.payload import iso_utc_timestamp
from dcpulse.functions.time import utc_date, utc_hour, wall_clock
from dcpulse.operators.dimensions import in_hierarchy, lookup
from dcpulse.operators.gold import RACK_PERFORMANCE_SQL, power_hours, sensor_hours
from dcpulse.operators.silver import (
    SILVER_POWER_DATA_SQL,
    SILVER_SENSOR_READINGS_ALL_SQL,
    SILVER_SENSOR_READINGS_SQL,
    sql_iso_time,
    sql_ms_time,
    typed_feeds,
)
from dcpulse.operators.views import ALERT_MAX_TEMP, ALERT_MIN_EFFICIENCY, alert_rows
from dcpulse.sources.tables import FEEDS, ensure_checkpoint_dir

#: Seconds after which a reading counts as landed late.
FRESHNESS_SECONDS = 60
#: Hours whose demand differs by less from the highest count as equal to it.
PEAK_TOLERANCE_KW = 1e-6


def rack_incidents(rp: DataFrame, max_temp: float = ALERT_MAX_TEMP, min_efficiency: float = ALERT_MIN_EFFICIENCY) -> DataFrame:
    """Runs of consecutive alert hours of a rack, one row each, with the hottest and least efficient hour.

    An hour without a row, or whose row is no alert, ends a run; midnight does not.
    Consecutive hours share the difference between their number since the epoch and
    their number among the rack's alerts. A rack has one row per hour, however often
    its sensors report.
    """
    alerts = alert_rows(rp, max_temp, min_efficiency).withColumn("hour", (F.unix_seconds("time_window") / 3600).cast("long"))
    run = F.col("hour") - F.row_number().over(Window.partitionBy("facility_id", "rack_id").orderBy("hour"))
    return alerts.withColumn("run", run).groupBy("facility_id", "rack_id", "run").agg(
        F.min("time_window").alias("start_time"),
        F.timestamp_seconds((F.max("hour") + 1) * 3600).alias("end_time"),
        F.count("*").alias("hours"),
        F.max("avg_temp_c").alias("peak_temp_c"),
        F.min("efficiency").alias("lowest_efficiency"),
    ).drop("run")


def energy_report(power: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Daily energy and cooling energy in kWh of every rack, facility, datacenter and of all together, with PUE.

    A rack's energy in an hour is its mean power in that hour times one hour, so racks that
    report more often don't weigh more, and the racks of a level add up to it. Readings
    without a time, and of racks outside the hierarchy, are left out.
    """
    hours = in_hierarchy(power_hours(power.where("timestamp is not null")), dim_rack, dim_facility).select(
        "rack_id", "facility_id", "datacenter_id", utc_date("time_window").alias("day"),
        safe_divide(F.col("power_sum"), F.col("power_count")).alias("energy"), safe_divide(F.col("cooling_sum"), F.col("cooling_count")).alias("cooling"))
    levels = {"rack": "rack_id", "facility": "facility_id", "datacenter": "datacenter_id"}
    sets = [[F.col("day"), F.col(key)] for key in levels.values()] + [[F.col("day")]]
    level = F.coalesce(*[F.when(F.grouping(key) == 0, name) for name, key in levels.items()], F.lit("all"))
    sums = hours.groupingSets(sets, "day", *levels.values()).agg(
        level.alias("level"), F.count("energy").alias("rack_hours"), F.sum("energy").alias("energy_kwh"), F.sum("cooling").alias("cooling_kwh"))
    return sums.select(
        "level", F.coalesce(*levels.values()).alias("id"), "day", "rack_hours", "energy_kwh", "cooling_kwh",
        pue(F.col("energy_kwh"), F.col("cooling_kwh")).alias("pue"))


def facility_peak_demand(power: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Each facility's hour of highest demand, and the headroom that the capacity of its racks leaves.

    A rack draws its mean power of an hour until its next hour with readings, and nothing before
    its first. So a facility's demand is the running sum of its racks' changes, and no
    missing hour has to be filled in. Headroom needs the capacity of every rack.
    """
    sent = power.where("power_kw is not null and timestamp is not null")
    hours = lookup(sent.groupBy("rack_id", utc_hour("timestamp").alias("hour")).agg(F.avg("power_kw").alias("kw")), dim_rack.select("rack_id", "facility_id"), "rack_id")
    before = F.lag("kw", 1, 0.0).over(Window.partitionBy("rack_id").orderBy("hour"))
    changes = hours.withColumn("change", F.col("kw") - before).groupBy("facility_id", "hour").agg(F.sum("change").alias("change"))
    demand = changes.withColumn("kw", F.sum("change").over(Window.partitionBy("facility_id").orderBy("hour")))
    demand = demand.withColumn("peak", F.max("kw").over(Window.partitionBy("facility_id")))
    peaks = demand.where(F.col("kw") >= F.col("peak") - PEAK_TOLERANCE_KW).groupBy("facility_id").agg(
        F.min("hour").alias("peak_time"), F.first("peak").alias("peak_demand_kw"))
    capacity = dim_rack.groupBy("facility_id").agg(F.sum("capacity_kw").alias("capacity_kw"), F.bool_and(F.col("capacity_kw").isNotNull()).alias("complete"))
    return capacity.join(peaks, "facility_id", "left").select(
        "facility_id", "peak_time", "peak_demand_kw", "capacity_kw", F.when(F.col("complete"), F.col("capacity_kw") - F.col("peak_demand_kw")).alias("headroom_kw"))


def rack_hour_coverage(sensors: DataFrame, power: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """For every rack and day, in how many hours it sent sensor and power readings, one kind only, or nothing.

    The hours of a day are bits of a number that merge by OR. Every rack of the register
    has a row for each day on which any of them sent something.
    """
    racks = dim_rack.select("rack_id", "facility_id")
    kinds = [sensor_hours(sensors).select("rack_id", "time_window", F.lit("s").alias("kind")),
             power_hours(power.where("timestamp is not null")).select("rack_id", "time_window", F.lit("p").alias("kind"))]
    hours = lookup(kinds[0].unionByName(kinds[1]), racks.select("rack_id"), "rack_id", "left_semi")
    bit = F.call_function("shiftleft", F.lit(1), F.hour(wall_clock("time_window")))
    sent = hours.groupBy("rack_id", utc_date("time_window").alias("day")).agg(
        *[F.coalesce(F.bit_or(F.when(F.col("kind") == kind, bit)), F.lit(0)).alias(kind) for kind in "sp"])
    register = racks.agg(F.collect_list(F.struct("rack_id", "facility_id")))  # as long as the rack register
    grid = sent.select("day").distinct().select("day", F.inline(register.scalar()))
    s, p = (F.coalesce(kind, F.lit(0)) for kind in "sp")

    def count(bits: Column) -> Column:
        return F.bit_count(bits).cast("long")

    return grid.join(sent, ["rack_id", "day"], "left").select(
        "facility_id", "rack_id", "day", count(s.bitwiseAND(p)).alias("paired_hours"), count(s.bitwiseAND(F.bitwise_not(p))).alias("sensor_only_hours"),
        count(p.bitwiseAND(F.bitwise_not(s))).alias("power_only_hours"), (24 - count(s.bitwiseOR(p))).alias("silent_hours"))


def sensor_inventory_audit(sensors: DataFrame, dim_sensor: DataFrame) -> DataFrame:
    """Every sensor of the register or the feed: what it sent, and how much of that under another rack or type.

    Readings are counted by sensor, rack and type before they meet the register. Repeated
    readings count each time; readings without a sensor are left out.
    """
    sent = sensors.where("sensor_id is not null").groupBy("sensor_id", F.col("rack_id").alias("rack"), F.col("type").alias("kind")).agg(
        F.count("*").alias("n"), F.max("timestamp").alias("last"))
    register = dim_sensor.select("sensor_id", "rack_id", "type", F.lit(True).alias("known"))

    def other(sent: str, registered: str) -> Column:
        differs = ~F.coalesce(F.col(sent) == F.col(registered), F.lit(False))
        return F.when(F.first("known").isNotNull(), F.coalesce(F.sum(F.when(differs, F.col("n"))), F.lit(0)))

    return sent.join(register, "sensor_id", "full").groupBy("sensor_id").agg(
        F.first("known").isNotNull().alias("registered"), F.first("rack_id").alias("rack_id"), F.coalesce(F.sum("n"), F.lit(0)).alias("readings"),
        F.max("last").alias("last_reading"), other("rack", "rack_id").alias("other_rack_readings"), other("kind", "type").alias("other_type_readings"))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: list[int]) -> DataFrame:
    """Exact percentiles of a whole number per group: ``keys``, ``percent`` and ``value``.

    A percentile is the smallest value that at least that share of the group's rows
    don't exceed; rows without a value don't count. Rows are counted by the upper bits of
    their value, which tells in which range a percentile lies, then by the next 16 bits
    within that range, and so on. So a group is never sorted or gathered in one task,
    even if it holds most rows.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    sought = rows.groupBy(*keys).agg(F.count("*").alias("_n")).select(
        *keys, F.explode(F.array(*map(F.lit, percents))).alias("percent"), F.lit(None).cast("long").alias("_range"), "_n")
    sought = sought.withColumn("_rank", F.ceil(F.col("_n") * F.col("percent") / 100)).drop("_n")
    for shift in (32, 16, 0):
        inside = F.col("_range").isNull() | (F.shiftright("_value", shift + 16) == F.col("_range"))
        counts = rows.join(sought, keys).where(inside).groupBy(*keys, "percent", "_rank", F.shiftright("_value", shift).alias("_range")).agg(F.count("*").alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(*keys, "percent").orderBy("_range"))
        found = counts.withColumn("_upto", upto).where("_upto >= _rank and _upto - _n < _rank")
        sought = found.select(*keys, "percent", "_range", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"))
    return sought.select(*keys, "percent", F.col("_range").alias(value))


def landing_delay(log: DataFrame) -> DataFrame:
    """Per feed and day of arrival: rows landed, how many were late or ahead of their time, and the median and 95th percentile delay.

    ``log`` has ``received_at`` (a UTC wall clock), ``feed`` and ``raw_payload``. The delay runs
    from a reading's own time to its arrival; a row without such a time counts as landed
    only. Rows of unknown feeds are left out.
    """
    ensure_checkpoint_dir(log.sparkSession)
    rows = typed_feeds(log.where(F.col("feed").isin(*FEEDS)))
    time = F.when(F.col("reason").isNull(), F.coalesce("timestamp_ms", F.when(F.col("feed") == "power", iso_utc_timestamp(F.col("timestamp")))))
    delay = F.timestamp_diff("MICROSECOND", wall_clock(time), F.col("received_at").cast("timestamp_ntz"))
    delays = rows.select("feed", F.to_date("received_at").alias("day"), delay.alias("delay")).checkpoint()
    counts = delays.groupBy("feed", "day").agg(
        F.count("*").alias("landed_rows"), F.count("delay").alias("timed_rows"),
        F.count_if(F.col("delay") > FRESHNESS_SECONDS * 1_000_000).alias("late_rows"), F.count_if(F.col("delay") < 0).alias("ahead_rows"))
    percentiles = exact_percentiles(delays, ["feed", "day"], "delay", [50, 95]).groupBy("feed", "day").agg(
        *[(F.max(F.when(F.col("percent") == p, F.col("delay"))) / 1_000_000).alias(f"p{p}_delay_s") for p in (50, 95)])
    return counts.join(percentiles, ["feed", "day"], "left")


# DuckDB statements of the same results.

RACK_INCIDENTS_SQL = f"""WITH alerts AS (
  SELECT *, lag(time_window) OVER (PARTITION BY rack_id ORDER BY time_window) IS DISTINCT FROM time_window - INTERVAL 1 HOUR AS opens
  FROM ({RACK_PERFORMANCE_SQL}) WHERE coalesce(avg_temp_c > {ALERT_MAX_TEMP}, false) OR coalesce(efficiency < {ALERT_MIN_EFFICIENCY}, false)
), numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY rack_id ORDER BY time_window) AS incident FROM alerts)
SELECT facility_id, rack_id, min(time_window) AS start_time, max(time_window) + INTERVAL 1 HOUR AS end_time, count(*) AS hours,
  max(avg_temp_c) AS peak_temp_c, min(efficiency) AS lowest_efficiency FROM numbered GROUP BY facility_id, rack_id, incident"""

ENERGY_REPORT_SQL = " UNION ALL ".join(f"""SELECT '{level}' AS level, {key} AS id, day, count(kw) AS rack_hours, sum(kw) AS energy_kwh,
  sum(cooling) AS cooling_kwh, (sum(kw) + sum(cooling)) / nullif(sum(kw), 0) AS pue FROM (
  SELECT rack_id, facility_id, datacenter_id, timestamp::DATE AS day, date_trunc('hour', timestamp) AS hour, avg(power_kw) AS kw, avg(cooling_kw) AS cooling
  FROM ({SILVER_POWER_DATA_SQL}) JOIN dim_rack USING (rack_id) JOIN dim_facility USING (facility_id) WHERE timestamp IS NOT NULL
  GROUP BY ALL) GROUP BY ALL""" for level, key in (
    ("rack", "rack_id"), ("facility", "facility_id"), ("datacenter", "datacenter_id"), ("all", "NULL")))

FACILITY_PEAK_DEMAND_SQL = f"""WITH r AS (
  SELECT facility_id, rack_id, date_trunc('hour', timestamp) AS hour, avg(power_kw) AS kw FROM ({SILVER_POWER_DATA_SQL}) JOIN dim_rack USING (rack_id)
  WHERE power_kw IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), g AS (SELECT facility_id, hour, k.rack_id FROM (SELECT DISTINCT facility_id, hour FROM r) JOIN dim_rack k USING (facility_id)
), d AS (SELECT g.facility_id, g.hour, sum(kw) AS kw FROM g ASOF JOIN r ON g.rack_id = r.rack_id AND g.hour >= r.hour GROUP BY ALL
), p AS (SELECT facility_id, min(hour) AS peak_time, any_value(top) AS peak FROM (SELECT *, max(kw) OVER (PARTITION BY facility_id) AS top FROM d)
  WHERE kw >= top - {PEAK_TOLERANCE_KW} GROUP BY ALL)
SELECT facility_id, any_value(peak_time) AS peak_time, any_value(peak) AS peak_demand_kw, sum(capacity_kw) AS capacity_kw,
  CASE WHEN count(*) = count(capacity_kw) THEN sum(capacity_kw) - any_value(peak) END AS headroom_kw
FROM dim_rack LEFT JOIN p USING (facility_id) GROUP BY facility_id"""

RACK_HOUR_COVERAGE_SQL = f"""WITH sent AS (
  SELECT rack_id, date_trunc('hour', timestamp) AS hour, bool_or(sensor) AS s, bool_or(NOT sensor) AS p FROM (
    SELECT rack_id, timestamp, true AS sensor FROM ({SILVER_SENSOR_READINGS_SQL})
    UNION ALL SELECT rack_id, timestamp, false FROM ({SILVER_POWER_DATA_SQL}))
  WHERE timestamp IS NOT NULL AND rack_id IN (SELECT rack_id FROM dim_rack) GROUP BY ALL
), grid AS (SELECT rack_id, facility_id, day FROM dim_rack, (SELECT DISTINCT hour::DATE AS day FROM sent))
SELECT facility_id, g.rack_id, day, count(*) FILTER (WHERE s AND p) AS paired_hours, count(*) FILTER (WHERE s AND NOT p) AS sensor_only_hours,
  count(*) FILTER (WHERE p AND NOT s) AS power_only_hours, 24 - count(hour) AS silent_hours
FROM grid g LEFT JOIN sent ON sent.rack_id = g.rack_id AND hour::DATE = day GROUP BY ALL"""

SENSOR_INVENTORY_AUDIT_SQL = f"""WITH r AS (SELECT sensor_id, rack_id, type, timestamp FROM ({SILVER_SENSOR_READINGS_ALL_SQL}) WHERE sensor_id IS NOT NULL)
SELECT coalesce(r.sensor_id, d.sensor_id) AS sensor_id, d.sensor_id IS NOT NULL AS registered, d.rack_id, count(r.sensor_id) AS readings,
  max(timestamp) AS last_reading,
  CASE WHEN d.sensor_id IS NOT NULL THEN count(r.sensor_id) - count(*) FILTER (WHERE r.rack_id = d.rack_id) END AS other_rack_readings,
  CASE WHEN d.sensor_id IS NOT NULL THEN count(r.sensor_id) - count(*) FILTER (WHERE r.type = d.type) END AS other_type_readings
FROM r FULL JOIN dim_sensor d ON r.sensor_id = d.sensor_id GROUP BY r.sensor_id, d.sensor_id, d.rack_id"""


LANDING_DELAY_SQL = f"""SELECT feed, received_at::DATE AS day, count(*) AS landed_rows, count(delay) AS timed_rows,
  count(*) FILTER (WHERE delay > {FRESHNESS_SECONDS * 1_000_000}) AS late_rows, count(*) FILTER (WHERE delay < 0) AS ahead_rows,
  quantile_disc(delay, 0.5) / 1e6 AS p50_delay_s, quantile_disc(delay, 0.95) / 1e6 AS p95_delay_s
FROM (SELECT feed, received_at, epoch_us(received_at) - epoch_us(CASE WHEN json_valid(r) AND json_type(r) = 'OBJECT'
    THEN coalesce({sql_ms_time()}, CASE WHEN feed = 'power' THEN {sql_iso_time()} END) END) AS delay
  FROM (SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS r FROM landing_log WHERE feed IN ('sensor', 'power', 'facility')))
GROUP BY ALL"""
