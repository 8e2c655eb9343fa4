"""Gold layer: hourly rack, hourly facility and daily datacenter roll-ups.

The roll-ups pair sensor and power readings of the same rack and UTC hour.
Joining raw readings would emit sensors x meters rows per rack-hour, which
grows with the square of the sampling rate. Instead each side is first
reduced to one *partial* row per (facility, rack, hour) with sums and counts;
the partials join one-to-one and every output is a formula over them:

* sensor partial: ``sensor_rows`` (all rows), ``temp_sum``/``temp_count`` and
  ``humidity_sum``/``humidity_count`` over non-NULL values of each type;
* power partial: ``power_rows`` (all rows), ``power_sum``/``power_count`` and
  ``cooling_sum``/``cooling_count`` over non-NULL values.

For the facility summary each power row is weighted by the number of sensor
rows it pairs with (one when it pairs with none), which reproduces the
many-to-many left join of power and sensor readings exactly:
``total_power_kw = sum(power_sum * sensor_rows)`` and
``avg_temp_c = sum(temp_sum * power_rows) / sum(temp_count * power_rows)``.

The sums of a rack's hours add up and don't depend on where the rack is, so the
incremental jobs store them and place racks only when they roll them up. Both aggregations are
partial-plus-final hash aggregates, so a hot rack collapses map-side before
any shuffle, and both sides come out hash-partitioned on the same keys so
the partial join needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dcpulse.functions.metrics import efficiency, it_load, pue, safe_divide
from dcpulse.functions.time import utc_day, utc_hour
from dcpulse.operators.dimensions import in_hierarchy, lookup, rack_facility
from dcpulse.operators.silver import (
    DEPLOY,
    REFRESH,
    SILVER_POWER_DATA_SQL,
    SILVER_SENSOR_READINGS_ALL_SQL,
    SILVER_SENSOR_READINGS_SQL,
    check_profile,
)

PARTIAL_KEYS = ["facility_id", "rack_id", "time_window"]


def _typed(kind: str) -> Column:
    return F.when(F.col("type") == F.lit(kind), F.col("value"))


def sensor_hours(sensors: DataFrame) -> DataFrame:
    """Sensor readings summed up by rack and hour, whatever facility the rack is in.

    Readings without a time never pair with power, so they are left out.
    """
    rows = sensors.where("timestamp is not null and rack_id is not null")
    return rows.groupBy("rack_id", utc_hour("timestamp").alias("time_window")).agg(
        F.count(F.lit(1)).alias("sensor_rows"),
        F.sum(_typed("temperature")).alias("temp_sum"),
        F.count(_typed("temperature")).alias("temp_count"),
        F.sum(_typed("humidity")).alias("humidity_sum"),
        F.count(_typed("humidity")).alias("humidity_count"),
    )


def power_hours(power: DataFrame) -> DataFrame:
    """Power readings summed up by rack and hour; readings without a time form a NULL hour."""
    return power.where("rack_id is not null").groupBy("rack_id", utc_hour("timestamp").alias("time_window")).agg(
        F.count(F.lit(1)).alias("power_rows"),
        F.sum("power_kw").alias("power_sum"),
        F.count("power_kw").alias("power_count"),
        F.sum("cooling_kw").alias("cooling_sum"),
        F.count("cooling_kw").alias("cooling_count"),
    )


def merge_hours(hours: DataFrame) -> DataFrame:
    """Add up the sums and counts of the same rack and hour, e.g. from several batches."""
    keys = ["rack_id", "time_window"]
    return hours.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in hours.columns if c not in keys])


def placed(hours: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Partials: rack-hours with the facility that their rack is in; unknown racks drop out."""
    return lookup(hours, rack_facility(dim_rack), "rack_id")


def sensor_partials(sensors: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """One row per (facility, rack, hour) of sensor readings of known racks."""
    return placed(sensor_hours(sensors), dim_rack)


def power_partials(power: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """One row per (facility, rack, hour) of power readings of known racks."""
    return placed(power_hours(power), dim_rack)


def rack_performance_from_partials(sensor_parts: DataFrame, power_parts: DataFrame) -> DataFrame:
    """Hourly rack metrics from sensor and power partials (inner pairing)."""
    j = sensor_parts.join(power_parts.where(F.col("time_window").isNotNull()), PARTIAL_KEYS)
    p, c = F.col("power_sum"), F.col("cooling_sum")
    return j.select(
        "facility_id",
        "rack_id",
        "time_window",
        safe_divide(F.col("temp_sum"), F.col("temp_count")).alias("avg_temp_c"),
        safe_divide(F.col("humidity_sum"), F.col("humidity_count")).alias("avg_humidity"),
        safe_divide(p, F.col("power_count")).alias("avg_power_kw"),
        safe_divide(c, F.col("cooling_count")).alias("avg_cooling_kw"),
        pue(p, c).alias("pue"),
        efficiency(p, c).alias("efficiency"),
    )


def rack_performance(sensors: DataFrame, power: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Hourly per-rack temperature, humidity, power, cooling, PUE and efficiency.

    A sensor reading pairs with a power reading of the same rack in the same
    UTC hour; one row per rack-hour with at least one pair. Pass deploy-profile
    sensor readings for the deployed table, all readings for the refresh one.
    """
    return rack_performance_from_partials(
        sensor_partials(sensors, dim_rack), power_partials(power, dim_rack)
    )


def facility_summary_from_partials(
    sensor_parts: DataFrame,
    power_parts: DataFrame,
    dim_facility: DataFrame,
    profile: str = DEPLOY,
) -> DataFrame:
    """Hourly facility totals from partials, weighted by the sensor fan-out.

    ``deploy``: total_power_kw is the power sum over all sensor pairings.
    ``refresh``: total_power_kw is the mean power over pairings times the
    number of active racks.
    """
    check_profile(profile)
    known = lookup(power_parts, dim_facility.select("facility_id"), "facility_id", "left_semi")
    j = known.join(sensor_parts, PARTIAL_KEYS, "left")
    m = F.coalesce(F.col("sensor_rows"), F.lit(1))
    agg = j.groupBy("facility_id", "time_window").agg(
        F.sum(F.col("power_sum") * m).alias("sp"),
        F.sum(F.col("cooling_sum") * m).alias("sc"),
        F.sum(F.col("power_count") * m).alias("cp"),
        F.sum(F.col("temp_sum") * F.col("power_rows")).alias("st"),
        F.sum(F.col("temp_count") * F.col("power_rows")).alias("nt"),
        F.count(F.lit(1)).alias("racks_active"),
    )
    sp, sc = F.col("sp"), F.col("sc")
    if profile == DEPLOY:
        total = sp
    else:
        total = safe_divide(sp, F.col("cp")) * F.col("racks_active")
    return agg.select(
        "facility_id",
        "time_window",
        total.alias("total_power_kw"),
        safe_divide(F.col("st"), F.col("nt")).alias("avg_temp_c"),
        F.col("racks_active").cast("bigint").alias("racks_active"),
        pue(sp, sc).alias("pue"),
    )


def facility_summary(
    sensors: DataFrame,
    power: DataFrame,
    dim_rack: DataFrame,
    dim_facility: DataFrame,
    profile: str = DEPLOY,
) -> DataFrame:
    """Hourly facility totals: power, mean temperature, active racks and PUE.

    Every power reading of a known rack and facility pairs with each sensor
    reading of its rack-hour, or stands alone when there is none; so a power
    reading counts once per matching sensor reading.
    Readings without a time form a NULL-hour row.
    """
    return facility_summary_from_partials(
        sensor_partials(sensors, dim_rack), power_partials(power, dim_rack), dim_facility, profile
    )


def facility_summary_scaled(sensors, power, dim_rack, dim_facility) -> DataFrame:
    """The refresh-profile facility summary: mean power times active racks."""
    return facility_summary(sensors, power, dim_rack, dim_facility, REFRESH)


def _datacenter_metrics(agg: DataFrame) -> DataFrame:
    p, c = F.col("p"), F.col("c")
    return agg.select(
        "datacenter_id",
        "time_window",
        p.alias("total_power_kw"),
        it_load(p, c).alias("it_load_kw"),
        c.alias("cooling_kw"),
        pue(p, c).alias("pue"),
        efficiency(p, c).alias("efficiency"),
    )


def datacenter_efficiency(power: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Daily per-datacenter power, IT load, cooling, PUE and efficiency.

    Power readings of racks whose facility exists; the datacenter comes from
    the facility. Readings without a time form a NULL-day row.
    """
    return datacenter_efficiency_from_partials(power_partials(power, dim_rack), dim_facility)


def datacenter_efficiency_from_partials(power_parts: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Daily datacenter metrics rolled up from hourly power partials."""
    rows = lookup(power_parts, dim_facility.select("facility_id", "datacenter_id"), "facility_id")
    agg = rows.groupBy("datacenter_id", utc_day("time_window").alias("time_window")).agg(
        F.sum("power_sum").alias("p"), F.sum("cooling_sum").alias("c")
    )
    return _datacenter_metrics(agg)


def rack_hour_type_means(sensors: DataFrame) -> DataFrame:
    """One mean per reading type for each rack and UTC hour (NULLs form groups)."""
    return sensors.groupBy("rack_id", utc_hour("timestamp").alias("time_window")).agg(
        F.count(F.lit(1)).alias("reading_rows"),
        F.avg(_typed("temperature")).alias("temperature_mean"),
        F.avg(_typed("humidity")).alias("humidity_mean"),
    )


def active_racks(power: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Exact number of distinct racks reporting power per facility and UTC hour.

    Two grouping steps: (rack, hour) and then (facility, hour). Each
    is a partial-plus-final aggregate, so a rack sending a third of all rows
    collapses before the first shuffle.
    """
    hours = power.where("rack_id is not null").select("rack_id", utc_hour("timestamp").alias("time_window")).distinct()
    per_rack = in_hierarchy(hours, dim_rack, dim_facility).select("facility_id", "time_window", "rack_id").distinct()
    return per_rack.groupBy("facility_id", "time_window").agg(
        F.count(F.lit(1)).cast("bigint").alias("racks_active")
    )


def facility_power_hourly(power: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Hourly facility power and cooling summed once per reading, with PUE."""
    rows = in_hierarchy(power_hours(power), dim_rack, dim_facility)
    agg = rows.groupBy("facility_id", "time_window").agg(
        F.sum("power_rows").alias("power_rows"),
        F.sum("power_sum").alias("total_power_kw"),
        F.sum("cooling_sum").alias("cooling_kw"),
    )
    return agg.withColumn("pue", pue(F.col("total_power_kw"), F.col("cooling_kw")))


# DuckDB statements of the same results.

_RATIOS = "(used + cooled) / NULLIF(used, 0) AS pue, (used - cooled) / NULLIF(used, 0) AS efficiency"


def _sql_rack_performance(sensors: str) -> str:
    return f"""WITH climate AS (
  SELECT rack_id, date_trunc('hour', timestamp) AS time_window,
    avg(value) FILTER (WHERE type = 'temperature') AS avg_temp_c, avg(value) FILTER (WHERE type = 'humidity') AS avg_humidity
  FROM ({sensors}) GROUP BY ALL
), energy AS (
  SELECT rack_id, date_trunc('hour', timestamp) AS time_window, avg(power_kw) AS avg_power_kw,
    avg(cooling_kw) AS avg_cooling_kw, sum(power_kw) AS used, sum(cooling_kw) AS cooled
  FROM ({SILVER_POWER_DATA_SQL}) GROUP BY ALL
)
SELECT facility_id, rack_id, time_window, avg_temp_c, avg_humidity, avg_power_kw, avg_cooling_kw, {_RATIOS}
FROM climate JOIN energy USING (rack_id, time_window) JOIN dim_rack USING (rack_id)"""


RACK_PERFORMANCE_SQL = _sql_rack_performance(SILVER_SENSOR_READINGS_SQL)
RACK_PERFORMANCE_REFRESH_SQL = _sql_rack_performance(SILVER_SENSOR_READINGS_ALL_SQL)


def _sql_facility_summary(sensors: str, total: str) -> str:
    """Each power reading weighs as much as its rack has sensor readings in that hour, or 1 without any."""
    return f"""WITH climate AS (
  SELECT rack_id AS rack, date_trunc('hour', timestamp) AS hour, count(*) AS readings,
    sum(value) FILTER (WHERE type = 'temperature') AS degrees, count(value) FILTER (WHERE type = 'temperature') AS temperatures
  FROM ({sensors}) GROUP BY ALL
), energy AS (
  SELECT facility_id, rack_id, date_trunc('hour', timestamp) AS time_window, power_kw, cooling_kw
  FROM ({SILVER_POWER_DATA_SQL}) JOIN dim_rack USING (rack_id) SEMI JOIN dim_facility USING (facility_id)
), summed AS (
  SELECT facility_id, time_window, count(DISTINCT rack_id) AS racks_active, sum(degrees) / NULLIF(sum(temperatures), 0) AS avg_temp_c,
    sum(power_kw * coalesce(readings, 1)) AS used, sum(cooling_kw * coalesce(readings, 1)) AS cooled,
    sum(coalesce(readings, 1)) FILTER (WHERE power_kw IS NOT NULL) AS weight
  FROM energy LEFT JOIN climate ON rack = rack_id AND hour = time_window GROUP BY ALL
)
SELECT facility_id, time_window, {total} AS total_power_kw, avg_temp_c, racks_active, (used + cooled) / NULLIF(used, 0) AS pue FROM summed"""


FACILITY_SUMMARY_SQL = _sql_facility_summary(SILVER_SENSOR_READINGS_SQL, "used")
FACILITY_SUMMARY_SCALED_SQL = _sql_facility_summary(SILVER_SENSOR_READINGS_ALL_SQL, "used / weight * racks_active")

DATACENTER_EFFICIENCY_SQL = f"""WITH energy AS (
  SELECT datacenter_id, date_trunc('day', timestamp) AS time_window, sum(power_kw) AS used, sum(cooling_kw) AS cooled
  FROM ({SILVER_POWER_DATA_SQL}) JOIN dim_rack USING (rack_id) JOIN dim_facility USING (facility_id) GROUP BY ALL
)
SELECT datacenter_id, time_window, used AS total_power_kw, used - cooled AS it_load_kw, cooled AS cooling_kw, {_RATIOS} FROM energy"""

RACK_HOUR_TYPE_MEANS_SQL = f"""WITH s AS ({SILVER_SENSOR_READINGS_SQL})
SELECT rack_id, date_trunc('hour', timestamp) AS time_window, count(*) AS reading_rows,
  avg(CASE WHEN type = 'temperature' THEN value END) AS temperature_mean,
  avg(CASE WHEN type = 'humidity' THEN value END) AS humidity_mean
FROM s GROUP BY rack_id, date_trunc('hour', timestamp)"""

ACTIVE_RACKS_SQL = f"""WITH p AS ({SILVER_POWER_DATA_SQL})
SELECT r.facility_id, date_trunc('hour', p.timestamp) AS time_window, count(DISTINCT p.rack_id) AS racks_active
FROM p JOIN dim_rack r ON p.rack_id = r.rack_id JOIN dim_facility f ON r.facility_id = f.facility_id
GROUP BY r.facility_id, date_trunc('hour', p.timestamp)"""

FACILITY_POWER_HOURLY_SQL = f"""WITH p AS ({SILVER_POWER_DATA_SQL})
SELECT r.facility_id, date_trunc('hour', p.timestamp) AS time_window, count(*) AS power_rows,
  sum(p.power_kw) AS total_power_kw, sum(p.cooling_kw) AS cooling_kw,
  (sum(p.power_kw) + sum(p.cooling_kw)) / NULLIF(sum(p.power_kw), 0) AS pue
FROM p JOIN dim_rack r ON p.rack_id = r.rack_id JOIN dim_facility f ON r.facility_id = f.facility_id
GROUP BY r.facility_id, date_trunc('hour', p.timestamp)"""
