"""What becomes of every raw row on its way to the hourly rack table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dcpulse.functions.payload import iso_utc_timestamp
from dcpulse.functions.time import utc_hour
from dcpulse.operators.silver import sql_iso_time, sql_ms_time, sql_number, sql_text, typed_feeds

#: Steps that lose rows, in order, and the fate of the rows that none of them loses.
FATES = ("not_object", "status", "no_time", "unknown_rack", "unpaired", "no_value", "used")


def row_fates(raw: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Every sensor and power row, ``feed`` and ``raw_payload``, with its ``fate``.

    That is the first step that loses the row: it is no JSON object, its sensor isn't
    ``Normal``, it has no time, its rack is unknown, the other feed sent nothing for that rack and
    hour, or it has no value to average. All others are ``used``.
    """
    time = F.coalesce("timestamp_ms", F.when(F.col("feed") == "power", iso_utc_timestamp(F.col("timestamp"))))
    sensor = F.col("feed") == "sensor"
    valued = F.when(sensor, F.col("value").isNotNull() & F.coalesce(F.col("type").isin("temperature", "humidity"), F.lit(False))).otherwise(
        F.col("power_kw").isNotNull() | F.col("cooling_kw").isNotNull())
    rows = typed_feeds(raw).select("feed", "raw_payload", "reason", "status", "rack_id", utc_hour(time).alias("hour"), valued.alias("valued"))
    rows = rows.join(dim_rack.select("rack_id", F.lit(True).alias("known")), "rack_id", "left")
    lost = F.when(F.col("reason").isNotNull(), "not_object").when(sensor & ~F.col("status").eqNullSafe("Normal"), "status").when(
        F.col("hour").isNull(), "no_time").when(F.col("known").isNull(), "unknown_rack")
    rows = rows.withColumn("lost", lost)
    pairs = rows.where("lost is null").groupBy("rack_id", "hour").agg(
        F.bool_or(sensor).alias("sensors"), F.bool_or(~sensor).alias("meters")).where("sensors and meters").select("rack_id", "hour", F.lit(True).alias("paired"))
    fate = F.coalesce("lost", F.when(F.col("paired").isNull(), "unpaired").when(~F.col("valued"), "no_value").otherwise("used"))
    return rows.join(pairs, ["rack_id", "hour"], "left").select("feed", "raw_payload", fate.alias("fate"))


def trace_lost_rows(raw: DataFrame, dim_rack: DataFrame, path: str) -> DataFrame:
    """Write all lost rows with their fate to a table at ``path``, and count the rows of each feed and fate.

    The table is partitioned by feed and fate, so rows can be repaired and landed again one kind at a time.
    """
    spark = raw.sparkSession
    row_fates(raw, dim_rack).where("fate <> 'used'").write.partitionBy("feed", "fate").parquet(path)
    lost = spark.read.schema("raw_payload string, feed string, fate string").parquet(path).groupBy("feed", "fate").agg(F.count("*").alias("n"))
    used = raw.groupBy("feed").agg(F.count("*").alias("n")).unionByName(lost.select("feed", (-F.col("n")).alias("n"))).groupBy("feed").agg(F.sum("n").alias("n"))
    every = spark.createDataFrame([(feed, fate) for feed in ("sensor", "power") for fate in FATES if (feed, fate) != ("power", "status")], "feed string, fate string")
    return every.join(lost.unionByName(used.withColumn("fate", F.lit("used"))), ["feed", "fate"], "left").select(
        "feed", "fate", F.coalesce("n", F.lit(0)).alias("row_count"))


# A DuckDB statement of the same counts.

TRACE_LOST_ROWS_SQL = f"""WITH t AS (
  SELECT 'sensor' AS feed, r, {sql_text('status')} AS status, {sql_text('rack_id')} AS rack_id, {sql_ms_time()} AS time,
    {sql_number('value')} IS NOT NULL AND {sql_text('type')} IN ('temperature', 'humidity') AS valued
  FROM (SELECT CASE WHEN json_valid(raw_payload) THEN raw_payload END AS r FROM sensor_raw)
  UNION ALL SELECT 'power', r, 'Normal', {sql_text('rack_id')}, coalesce({sql_ms_time()}, {sql_iso_time()}),
    coalesce({sql_number('power_kw')}, {sql_number('cooling_kw')}) IS NOT NULL
  FROM (SELECT CASE WHEN json_valid(raw_payload) THEN raw_payload END AS r FROM power_raw)
), e AS (SELECT feed, valued, rack_id, date_trunc('hour', time) AS hour, CASE WHEN json_type(r) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
    WHEN status IS DISTINCT FROM 'Normal' THEN 'status' WHEN time IS NULL THEN 'no_time'
    WHEN rack_id IS NULL OR rack_id NOT IN (SELECT rack_id FROM dim_rack) THEN 'unknown_rack' END AS lost FROM t
), f AS (SELECT feed, CASE WHEN lost IS NOT NULL THEN lost
    WHEN count(DISTINCT CASE WHEN lost IS NULL THEN feed END) OVER (PARTITION BY rack_id, hour) < 2 THEN 'unpaired'
    WHEN valued THEN 'used' ELSE 'no_value' END AS fate FROM e
), g AS (SELECT * FROM (SELECT unnest(['sensor', 'power']) AS feed), (SELECT unnest({list(FATES)}) AS fate) WHERE feed = 'sensor' OR fate <> 'status')
SELECT g.feed, g.fate, count(f.fate) AS row_count FROM g LEFT JOIN f ON g.feed = f.feed AND g.fate = f.fate GROUP BY ALL"""
