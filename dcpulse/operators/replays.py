"""Gold tables in which a reading that was sent again counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dcpulse.functions.payload import iso_utc_timestamp
from dcpulse.functions.time import utc_day
from dcpulse.operators import gold
from dcpulse.operators.dimensions import in_hierarchy
from dcpulse.operators.silver import POWER_FIELDS, SILVER_POWER_DATA_SQL, silver_sensor_readings, typed_fields
from dcpulse.sources.tables import store, table_path


def gold_without_replays(sensor_raw: DataFrame, power_raw: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame, root: str) -> DataFrame:
    """Write the three gold tables under ``root`` from each different text once, and show what the others had added.

    Returns ``datacenter_efficiency`` with ``replayed_rows`` and ``replayed_power_kw``: the power rows
    left out of each group and the sum of their power. The raw rows stay as they are.
    """
    spark = power_raw.sparkSession
    sensor_path, power_path = (table_path(root, "silver", name) for name in ("sensor_once", "power_once"))
    silver_sensor_readings(sensor_raw.groupBy("raw_payload").agg(F.count("*")).select("raw_payload")).write.parquet(sensor_path)
    sent = typed_fields(power_raw.groupBy("raw_payload").agg((F.count("*") - 1).alias("replays")), POWER_FIELDS)
    sent.withColumn("timestamp", F.coalesce("ms_time", iso_utc_timestamp(F.col("iso_text")))).drop("ms_time", "iso_text").write.parquet(power_path)
    sensors, power = spark.read.parquet(sensor_path), spark.read.parquet(power_path)

    store(gold.rack_performance(sensors, power, dim_rack), root, "gold", "rack_performance", "time_window")
    store(gold.facility_summary(sensors, power, dim_rack, dim_facility), root, "gold", "facility_summary", "time_window")
    days = store(gold.datacenter_efficiency(power, dim_rack, dim_facility), root, "gold", "datacenter_efficiency", "time_window")
    replays = in_hierarchy(power.where("replays > 0"), dim_rack, dim_facility).groupBy(
        F.col("datacenter_id").alias("_datacenter"), utc_day("timestamp").alias("_day")).agg(
        F.sum("replays").alias("rows"), F.sum(F.col("power_kw") * F.col("replays")).alias("kw"))
    same = (F.col("datacenter_id") == F.col("_datacenter")) & F.col("time_window").eqNullSafe(F.col("_day"))
    return days.join(replays, same, "left").select(
        *days.columns, F.coalesce("rows", F.lit(0)).alias("replayed_rows"), F.coalesce("kw", F.lit(0.0)).alias("replayed_power_kw"))


# A DuckDB statement of the same result: what all rows add up to, less what the different ones do.

_ONCE = "FROM (SELECT DISTINCT raw_payload FROM power_raw)"
_SUMS = f"""SELECT datacenter_id, date_trunc('day', timestamp) AS time_window, count(*) AS n, coalesce(sum(power_kw), 0) AS kw
  FROM ({SILVER_POWER_DATA_SQL}) JOIN dim_rack USING (rack_id) JOIN dim_facility USING (facility_id) GROUP BY ALL"""
GOLD_WITHOUT_REPLAYS_SQL = f"""SELECT d.*, a.n - b.n AS replayed_rows, a.kw - b.kw AS replayed_power_kw
FROM ({gold.DATACENTER_EFFICIENCY_SQL.replace('FROM power_raw', _ONCE)}) d
JOIN ({_SUMS}) a ON a.datacenter_id = d.datacenter_id AND a.time_window IS NOT DISTINCT FROM d.time_window
JOIN ({_SUMS.replace('FROM power_raw', _ONCE)}) b ON b.datacenter_id = d.datacenter_id AND b.time_window IS NOT DISTINCT FROM d.time_window"""
