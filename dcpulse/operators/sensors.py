"""Single sensors and moments: how reliable and how well calibrated a sensor is, and the power drawn when it was read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dcpulse.functions.time import MICROS_PER_HOUR, utc_date, utc_hour
from dcpulse.operators.silver import SENSOR_WITH_STATUS_SQL, SILVER_POWER_DATA_SQL, SILVER_SENSOR_READINGS_SQL

#: The statuses that tell whether a sensor works; readings with another one say nothing about it.
STATUSES = ("Normal", "WARNING", "FAULT", "Offline")


def sensor_reliability(readings: DataFrame) -> DataFrame:
    """Per sensor: moments reported, faulty ones, faults, whether the last fault is open, and the median hours to recover.

    Readings of one sensor and time are one moment, faulty unless all are ``Normal``. A fault
    lasts from its first faulty moment to the next normal one. Moments are first reduced
    day by day to those where the state may have turned, so no task sorts all moments of a sensor.
    """
    used = readings.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("status").isin(*STATUSES))
    moments = used.groupBy("sensor_id", "timestamp").agg(F.bool_or(F.col("status") != "Normal").alias("faulty"))
    turns = moments.withColumn("day", utc_date("timestamp"))
    for keys in (["sensor_id", "day"], ["sensor_id"]):
        before = F.lag("faulty").over(Window.partitionBy(*keys).orderBy("timestamp"))
        turns = turns.withColumn("before", before).where("before is null or before <> faulty")
    recovered = F.lead("timestamp").over(Window.partitionBy("sensor_id").orderBy("timestamp"))
    hours = (F.unix_micros("recovered") - F.unix_micros("timestamp")) / MICROS_PER_HOUR
    faults = turns.withColumn("recovered", recovered).where("faulty").groupBy("sensor_id").agg(
        F.count("*").alias("faults"), F.bool_or(F.col("recovered").isNull()).alias("open_fault"), F.median(hours).alias("median_recovery_h"))
    totals = moments.groupBy("sensor_id").agg(F.count("*").alias("moments"), F.count_if("faulty").alias("faulty_moments"))
    return totals.join(faults, "sensor_id", "left").select(
        "sensor_id", "moments", "faulty_moments", F.coalesce("faults", F.lit(0)).alias("faults"),
        F.coalesce("open_fault", F.lit(False)).alias("open_fault"), "median_recovery_h")


def sensor_calibration_check(sensors: DataFrame, dim_sensor: DataFrame) -> DataFrame:
    """Per registered sensor: how far it typically reads from the others of its rack and type, and days since its calibration.

    Hourly means are compared, each with the plain mean of the other sensors' means in that
    hour; ``typical_offset`` is the median difference. Readings under another rack or type
    than registered are left out. Days count up to the last day with any reading used.
    """
    keys = ["sensor_id", "rack_id", "type"]
    used = sensors.where("value is not null and timestamp is not null").join(dim_sensor.select(*keys), keys, "left_semi")
    hours = used.groupBy(*keys, utc_hour("timestamp").alias("hour")).agg(F.avg("value").alias("mean"))
    peers = Window.partitionBy("rack_id", "type", "hour")
    others = F.count("*").over(peers) - 1
    offset = F.when(others > 0, F.col("mean") - (F.sum("mean").over(peers) - F.col("mean")) / others)
    offsets = hours.withColumn("offset", offset).groupBy("sensor_id").agg(F.count("offset").alias("hours"), F.median("offset").alias("typical_offset"))
    last_day = used.agg(F.max(utc_date("timestamp"))).scalar()
    return dim_sensor.join(offsets, "sensor_id", "left").select(
        *keys, F.coalesce("hours", F.lit(0)).alias("hours"), "typical_offset",
        F.date_diff(last_day, "calibration_date").cast("long").alias("days_since_calibration"))


def power_at_reading(sensors: DataFrame, power: DataFrame) -> DataFrame:
    """Every temperature reading with the latest power reading of its rack at or before that time, however old.

    Power readings of one rack and time count as their mean. Readings meet the power
    readings of their own hour; where none came before them in it, the last of an earlier hour
    counts, carried over from hour to hour. So a busy rack is spread over as many tasks as it has hours.
    """
    drawn = F.struct(F.col("timestamp").alias("power_time"), "power_kw")
    meters = power.where("rack_id is not null and timestamp is not null and power_kw is not null").groupBy("rack_id", "timestamp").agg(
        F.avg("power_kw").alias("power_kw")).select("rack_id", "timestamp", drawn.alias("drawn"))
    readings = sensors.where("type = 'temperature' and value is not null and timestamp is not null").select(
        "sensor_id", "rack_id", "timestamp", F.col("value").alias("temp_c"))
    rows = readings.unionByName(meters, allowMissingColumns=True).withColumn("hour", utc_hour("timestamp"))
    # Rows of equal time belong to each other's window, so a power reading of the same moment counts.
    latest = F.last("drawn", ignorenulls=True).over(Window.partitionBy("rack_id", "hour").orderBy("timestamp"))
    earlier = Window.partitionBy("rack_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("rack_id", "hour").agg(F.max("drawn").alias("last")).select(
        "rack_id", "hour", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = rows.withColumn("latest", latest).where("temp_c is not null").join(carried, ["rack_id", "hour"], "left")
    return found.withColumn("drawn", F.coalesce("latest", "carried")).select("sensor_id", "rack_id", "timestamp", "temp_c", "drawn.power_time", "drawn.power_kw")


# DuckDB statements of the same results.

SENSOR_RELIABILITY_SQL = f"""WITH m AS (
  SELECT sensor_id, timestamp, bool_or(status <> 'Normal') AS faulty FROM ({SENSOR_WITH_STATUS_SQL})
  WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND status IN {STATUSES} GROUP BY ALL
), n AS (SELECT *, min(CASE WHEN NOT faulty THEN timestamp END) OVER (
    PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered FROM m
), f AS (SELECT sensor_id, recovered, min(timestamp) AS began FROM n WHERE faulty GROUP BY sensor_id, recovered
), s AS (SELECT sensor_id, count(*) AS faults, bool_or(recovered IS NULL) AS open_fault,
    median((epoch_us(recovered) - epoch_us(began)) / 3.6e9) AS median_recovery_h FROM f GROUP BY sensor_id)
SELECT sensor_id, count(*) AS moments, count(*) FILTER (WHERE faulty) AS faulty_moments, coalesce(any_value(faults), 0) AS faults,
  coalesce(any_value(open_fault), false) AS open_fault, any_value(median_recovery_h) AS median_recovery_h
FROM m LEFT JOIN s USING (sensor_id) GROUP BY sensor_id"""

SENSOR_CALIBRATION_CHECK_SQL = f"""WITH h AS (
  SELECT sensor_id, rack_id, type, date_trunc('hour', timestamp) AS hour, avg(value) AS mean
  FROM ({SILVER_SENSOR_READINGS_SQL}) SEMI JOIN dim_sensor USING (sensor_id, rack_id, type)
  WHERE value IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), o AS (SELECT a.sensor_id, a.hour, any_value(a.mean) - avg(b.mean) AS away FROM h a JOIN h b
  ON a.rack_id = b.rack_id AND a.type = b.type AND a.hour = b.hour AND a.sensor_id <> b.sensor_id GROUP BY a.sensor_id, a.hour)
SELECT d.sensor_id, d.rack_id, d.type, count(away) AS hours, median(away) AS typical_offset,
  date_diff('day', any_value(calibration_date), (SELECT max(hour)::DATE FROM h)) AS days_since_calibration
FROM dim_sensor d LEFT JOIN o USING (sensor_id) GROUP BY d.sensor_id, d.rack_id, d.type"""

POWER_AT_READING_SQL = f"""SELECT s.sensor_id, s.rack_id, s.timestamp, s.value AS temp_c, p.timestamp AS power_time, p.power_kw
FROM (SELECT * FROM ({SILVER_SENSOR_READINGS_SQL}) WHERE type = 'temperature' AND value IS NOT NULL AND timestamp IS NOT NULL) s
ASOF LEFT JOIN (SELECT rack_id, timestamp, avg(power_kw) AS power_kw FROM ({SILVER_POWER_DATA_SQL})
  WHERE rack_id IS NOT NULL AND timestamp IS NOT NULL AND power_kw IS NOT NULL GROUP BY ALL) p
ON s.rack_id = p.rack_id AND s.timestamp >= p.timestamp"""
