"""Data-quality reports over the raw feeds and silver readings.

These answer what the roll-ups hide: which payload keys arrive malformed,
which texts are re-sent, which readings name racks the dimension does not
know, how much the status filter discards, and whether meters report a
current consistent with power and voltage. Every report is one scan plus a
partial-plus-final aggregate, so hot racks and hot payload texts collapse
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dcpulse.functions.payload import ISO_TIME_PATTERN, iso_utc_timestamp, json_path
from dcpulse.functions.time import utc_date, utc_hour
from dcpulse.operators.dimensions import lookup
from dcpulse.operators.gold import FACILITY_POWER_HOURLY_SQL, FACILITY_SUMMARY_SQL, RACK_PERFORMANCE_SQL
from dcpulse.operators.silver import (
    SENSOR_WITH_STATUS_SQL,
    SILVER_FACILITY_READINGS_SQL,
    SILVER_POWER_DATA_SQL,
    SILVER_SENSOR_READINGS_ALL_SQL,
    parsed_objects,
)

# Expected payload keys of each feed and the JSON type each must have.
EXPECTED_FIELDS = {
    "sensor": [
        ("sensor_id", "string"), ("rack_id", "string"), ("status", "string"), ("type", "string"),
        ("unit", "string"), ("value", "number"), ("timestamp_ms", "integer"),
    ],
    "power": [
        ("facility_id", "string"), ("rack_id", "string"), ("racks_active", "integer"),
        ("power_kw", "number"), ("voltage_v", "number"), ("current_a", "number"),
        ("cooling_kw", "number"), ("timestamp", "iso_time"),
    ],
    "facility": [
        ("facility_id", "string"), ("weather_condition", "string"), ("power_status", "string"),
        ("external_temp_c", "number"), ("external_humidity", "number"), ("timestamp_ms", "integer"),
    ],
}
# A number written without fraction or exponent parses as BIGINT, or beyond that as a long DECIMAL; ``5.0`` as a short one.
_INTEGER_TYPES = r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"

STATUSES = [("normal_rows", "Normal"), ("warning_rows", "WARNING"), ("fault_rows", "FAULT"),
            ("offline_rows", "Offline")]
CURRENT_TOLERANCE_A = 0.05


def _field_state(p: Column, key: str, kind: str) -> Column:
    """'ok', 'missing', 'null' or 'wrong' for one key of a parsed object."""
    value = F.variant_get(p, json_path(key), "variant")
    vtype = F.schema_of_variant(value)
    if kind == "string":
        ok = vtype == F.lit("STRING")
    elif kind == "number":
        ok = vtype.rlike(_NUMBER_TYPES)
    elif kind == "integer":
        ok = vtype.rlike(_INTEGER_TYPES)
    else:
        text = F.try_variant_get(p, json_path(key), "string")
        ok = (vtype == F.lit("STRING")) & text.rlike(ISO_TIME_PATTERN) & iso_utc_timestamp(text).isNotNull()
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(ok, F.lit("ok"))
        .otherwise(F.lit("wrong"))
    )


def payload_field_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and expected key: rows present with the right type, missing, null or mistyped.

    Over object rows only. One wide aggregate per feed counts every state of
    every key in a single pass; the one-row result is then unpivoted.
    """
    parts = []
    for feed, raw in feeds.items():
        fields = EXPECTED_FIELDS[feed]
        states = parsed_objects(raw).select(
            *[_field_state(F.col("payload"), k, kind).alias(k) for k, kind in fields]
        )
        counts = [F.count(F.lit(1)).alias("rows_total")]
        for k, _ in fields:
            for state in ("ok", "missing", "null", "wrong"):
                counts.append(F.count(F.when(F.col(k) == state, F.lit(1))).alias(f"{k}__{state}"))
        wide = states.agg(*counts)
        rows = F.array(*[
            F.struct(
                F.lit(k).alias("field"),
                F.col("rows_total").alias("rows_total"),
                F.col(f"{k}__ok").alias("ok_rows"),
                F.col(f"{k}__missing").alias("missing_rows"),
                F.col(f"{k}__null").alias("null_rows"),
                F.col(f"{k}__wrong").alias("wrong_type_rows"),
            )
            for k, _ in fields
        ])
        parts.append(wide.select(F.lit(feed).alias("feed"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "field", *[F.col(c).cast("bigint") for c in
                                         ("rows_total", "ok_rows", "missing_rows", "null_rows", "wrong_type_rows")])


def _tagged(feeds: dict[str, DataFrame]) -> DataFrame:
    out = None
    for feed, raw in feeds.items():
        part = raw.select(F.lit(feed).alias("feed"), "raw_payload")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_payloads(feeds: dict[str, DataFrame]) -> DataFrame:
    """Raw texts received two or more times in a feed, byte for byte, with their copies.

    One scan and one aggregate: copies are counted before the shuffle, so a text
    sent very often costs one row per task.
    """
    counted = _tagged(feeds).groupBy("feed", "raw_payload").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def unknown_rack_readings(sensors_all: DataFrame, power: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Readings whose rack id is NULL or matches no dimension rack exactly, per feed and id."""
    rows = sensors_all.select(F.lit("sensor").alias("feed"), "rack_id").unionByName(
        power.select(F.lit("power").alias("feed"), "rack_id")
    )
    unknown = lookup(rows, dim_rack.select("rack_id"), "rack_id", "left_anti")
    return unknown.groupBy("feed", "rack_id").agg(F.count(F.lit(1)).alias("readings"))


def feed_time_coverage(readings: dict[str, DataFrame]) -> DataFrame:
    """Per feed: object rows, rows without a usable time, earliest and latest event."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("object_rows"),
            F.count(F.when(F.col("timestamp").isNull(), F.lit(1))).alias("null_time_rows"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        ).select(F.lit(feed).alias("feed"), "object_rows", "null_time_rows", "first_time", "last_time")
        for feed, df in readings.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def power_reading_consistency(power: DataFrame, tolerance_a: float = CURRENT_TOLERANCE_A) -> DataFrame:
    """Per rack: readings whose current can be checked, and those off by more than the tolerance."""
    checked = (
        F.col("power_kw").isNotNull() & F.col("voltage_v").isNotNull()
        & F.col("current_a").isNotNull() & (F.col("voltage_v") != F.lit(0.0))
    )
    expected = F.col("power_kw") * F.lit(1000.0) / F.col("voltage_v")
    off = checked & (F.abs(F.col("current_a") - expected) > F.lit(float(tolerance_a)))
    return power.groupBy("rack_id").agg(
        F.count(F.when(checked, F.lit(1))).alias("checked_rows"),
        F.count(F.when(off, F.lit(1))).alias("mismatched_rows"),
    )


def sensor_status_summary(sensors_with_status: DataFrame) -> DataFrame:
    """Daily sensor readings per rack by exact status; other spellings and NULL count as other."""
    status = F.col("status")
    known = F.coalesce(status.isin([s for _, s in STATUSES]), F.lit(False))
    return sensors_with_status.groupBy("rack_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows_total"),
        *[F.count(F.when(status == F.lit(s), F.lit(1))).alias(name) for name, s in STATUSES],
        F.count(F.when(~known, F.lit(1))).alias("other_rows"),
    )


def facility_weather_hourly(facility_readings: DataFrame) -> DataFrame:
    """Hourly outside weather and grid status per facility (NULL facility or time form groups)."""
    return facility_readings.groupBy("facility_id", utc_hour("timestamp").alias("time_window")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("external_temp_c").alias("avg_external_temp_c"),
        F.avg("external_humidity").alias("avg_external_humidity"),
        F.count(F.when(F.col("weather_condition") == F.lit("Heat Alert"), F.lit(1))).alias("heat_alert_readings"),
        F.count(F.when(F.col("power_status") == F.lit("Partial Outage"), F.lit(1))).alias("outage_readings"),
    )


def heat_alert_pue_comparison(fac: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Per facility: hourly PUE in heat-alert hours against all other hours.

    ``weather_hourly`` has one row per facility and hour, so the left join
    flags summary hours without fanning them out.
    """
    alerts = weather_hourly.where(F.col("heat_alert_readings") > 0).select(
        "facility_id", "time_window", F.lit(True).alias("alert")
    )
    hours = fac.where(F.col("time_window").isNotNull()).join(alerts, ["facility_id", "time_window"], "left")
    is_alert = F.coalesce(F.col("alert"), F.lit(False))
    return hours.groupBy("facility_id").agg(
        F.count(F.when(is_alert, F.lit(1))).alias("alert_hours"),
        F.avg(F.when(is_alert, F.col("pue"))).alias("alert_avg_pue"),
        F.count(F.when(~is_alert, F.lit(1))).alias("other_hours"),
        F.avg(F.when(~is_alert, F.col("pue"))).alias("other_avg_pue"),
    )


def facility_cooling_vs_weather(power_hourly: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Each facility-hour's cooling share of power next to its outside weather.

    ``power_hourly`` is :func:`dcpulse.operators.gold.facility_power_hourly`
    and ``weather_hourly`` is :func:`facility_weather_hourly`; both hold one
    row per facility and hour, so the inner join pairs hours one to one. Only
    hours with a time present in both feeds are kept. ``cooling_share`` is
    cooling over power (NULL when power is 0 or missing) and ``heat_alert``
    is true when any weather reading of the hour says 'Heat Alert'.
    """
    power = power_hourly.where(F.col("time_window").isNotNull()).select(
        "facility_id", "time_window", "total_power_kw", "cooling_kw"
    )
    weather = weather_hourly.where(F.col("time_window").isNotNull()).select(
        "facility_id", "time_window", "avg_external_temp_c", "heat_alert_readings"
    )
    j = power.join(weather, ["facility_id", "time_window"])
    return j.select(
        "facility_id", "time_window", "total_power_kw", "cooling_kw",
        F.try_divide(F.col("cooling_kw"), F.nullif(F.col("total_power_kw"), F.lit(0.0))).alias("cooling_share"),
        "avg_external_temp_c",
        (F.col("heat_alert_readings") > 0).alias("heat_alert"),
    )


def rack_capacity_utilization(rp: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Hourly rack power as a share of the rack's rated capacity."""
    j = lookup(rp, dim_rack.select("rack_id", "capacity_kw"), "rack_id")
    return j.select(
        "facility_id", "rack_id", "time_window", "avg_power_kw", "capacity_kw",
        F.try_divide(F.col("avg_power_kw"), F.nullif(F.col("capacity_kw"), F.lit(0.0))).alias("utilization"),
    )


def facility_power_temp_correlation(fac: DataFrame) -> DataFrame:
    """Pearson correlation of hourly facility power and mean temperature, per facility.

    Over rows with time, power and temperature all present; NULL when fewer
    than two such rows or when either column has zero variance.
    """
    valid = (
        F.col("time_window").isNotNull() & F.col("total_power_kw").isNotNull() & F.col("avg_temp_c").isNotNull()
    )
    x = F.when(valid, F.col("total_power_kw"))
    y = F.when(valid, F.col("avg_temp_c"))
    agg = fac.groupBy("facility_id").agg(
        F.count(F.when(valid, F.lit(1))).alias("pairs"),
        F.covar_pop(x, y).alias("cov"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
    )
    # covariance over the product of deviations is the Pearson coefficient;
    # written out so a flat series gives NULL instead of dividing by zero.
    flat = (F.col("pairs") < 2) | (F.col("sx") == 0) | (F.col("sy") == 0)
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    return agg.select(
        "facility_id", F.col("pairs").cast("bigint"),
        F.when(flat, F.lit(None).cast("double")).otherwise(r).alias("correlation"),
    )


# Unit each reading type is expected to carry.
EXPECTED_UNITS = {"temperature": "C", "humidity": "%"}


def rack_outage_hours(sensors_with_status: DataFrame) -> DataFrame:
    """Rack-hours in which every sensor reading reports 'Offline': whole-hour outages.

    Such hours are zero-valued in the refresh-profile roll-ups and absent from
    the deploy ones; listing them separates outages from faulty sensors.
    Readings without a rack or time are left out.
    """
    rows = sensors_with_status.where(F.col("rack_id").isNotNull() & F.col("timestamp").isNotNull())
    offline = F.coalesce(F.col("status") == F.lit("Offline"), F.lit(False))
    agg = rows.groupBy("rack_id", utc_hour("timestamp").alias("time_window")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(offline, F.lit(1))).alias("offline_readings"),
        F.countDistinct("sensor_id").alias("sensors"),
    )
    return agg.where(F.col("readings") == F.col("offline_readings")).select("rack_id", "time_window", "readings", "sensors")


def sensor_unit_mismatches(sensors_all: DataFrame) -> DataFrame:
    """Readings whose unit is not the one their type carries, per type and unit as sent.

    Temperatures come in 'C' and humidity in '%'; anything else (another
    spelling such as '°C', a NULL unit) is counted, with the type as sent.
    """
    expected = F.coalesce(
        *[F.when(F.col("type") == F.lit(t), F.lit(u)) for t, u in EXPECTED_UNITS.items()]
    )
    bad = expected.isNull() | F.col("unit").isNull() | (F.col("unit") != expected)
    return sensors_all.where(bad).groupBy("type", "unit").agg(F.count(F.lit(1)).alias("readings"))


# DuckDB statements of the same reports.

def _sql_field_state(key: str, kind: str) -> str:
    t = f"json_type(r, '$.{key}')"
    ok = {
        "string": f"{t} = 'VARCHAR'",
        "number": f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
        "integer": f"{t} IN ('BIGINT', 'UBIGINT')",
        "iso_time": f"{t} = 'VARCHAR' AND regexp_full_match(json_extract_string(r, '$.{key}'), "
                    r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?') "
                    f"AND TRY_CAST(replace(rtrim(json_extract_string(r, '$.{key}'), 'Z'), "
                    f"'T', ' ') AS TIMESTAMP) IS NOT NULL",
    }[kind]
    return (f"CASE WHEN {t} IS NULL THEN 'missing' WHEN {t} = 'NULL' THEN 'null' "
            f"WHEN {ok} THEN 'ok' ELSE 'wrong' END")


def _sql_profile(feed: str, table: str) -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{k}' AS field, {_sql_field_state(k, kind)} AS state FROM o" for k, kind in EXPECTED_FIELDS[feed]
    )
    return (
        f"SELECT '{feed}' AS feed, field, count(*) AS rows_total, count(*) FILTER (WHERE state = 'ok') AS ok_rows, "
        f"count(*) FILTER (WHERE state = 'missing') AS missing_rows, count(*) FILTER (WHERE state = 'null') AS null_rows, "
        f"count(*) FILTER (WHERE state = 'wrong') AS wrong_type_rows FROM (WITH o AS (SELECT raw_payload AS r FROM {table} "
        f"WHERE CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' ELSE false END) {unions}) "
        f"GROUP BY field"
    )


_FEED_TABLES = [("sensor", "sensor_raw"), ("power", "power_raw"), ("facility", "facility_raw")]

PAYLOAD_FIELD_PROFILE_SQL = " UNION ALL ".join(_sql_profile(f, t) for f, t in _FEED_TABLES)

DUPLICATE_PAYLOADS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, raw_payload, count(*) AS copies FROM {t} GROUP BY raw_payload HAVING count(*) > 1"
    for f, t in _FEED_TABLES
)

UNKNOWN_RACK_READINGS_SQL = f"""WITH x AS (
  SELECT 'sensor' AS feed, rack_id FROM ({SILVER_SENSOR_READINGS_ALL_SQL})
  UNION ALL SELECT 'power', rack_id FROM ({SILVER_POWER_DATA_SQL}))
SELECT feed, rack_id, count(*) AS readings FROM x
WHERE rack_id IS NULL OR rack_id NOT IN (SELECT rack_id FROM dim_rack)
GROUP BY feed, rack_id"""

FEED_TIME_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, count(*) AS object_rows, count(*) FILTER (WHERE timestamp IS NULL) AS null_time_rows, "
    f"min(timestamp) AS first_time, max(timestamp) AS last_time FROM ({sql})"
    for f, sql in [("sensor", SILVER_SENSOR_READINGS_ALL_SQL), ("power", SILVER_POWER_DATA_SQL),
                   ("facility", SILVER_FACILITY_READINGS_SQL)]
)

POWER_READING_CONSISTENCY_SQL = f"""SELECT rack_id,
  count(*) FILTER (WHERE power_kw IS NOT NULL AND voltage_v IS NOT NULL AND current_a IS NOT NULL AND voltage_v <> 0) AS checked_rows,
  count(*) FILTER (WHERE power_kw IS NOT NULL AND voltage_v IS NOT NULL AND current_a IS NOT NULL AND voltage_v <> 0
                   AND abs(current_a - power_kw * 1000.0 / voltage_v) > {CURRENT_TOLERANCE_A}) AS mismatched_rows
FROM ({SILVER_POWER_DATA_SQL}) GROUP BY rack_id"""

SENSOR_STATUS_SUMMARY_SQL = f"""SELECT rack_id, CAST(timestamp AS DATE) AS day, count(*) AS rows_total,
  count(*) FILTER (WHERE status = 'Normal') AS normal_rows, count(*) FILTER (WHERE status = 'WARNING') AS warning_rows,
  count(*) FILTER (WHERE status = 'FAULT') AS fault_rows, count(*) FILTER (WHERE status = 'Offline') AS offline_rows,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Normal', 'WARNING', 'FAULT', 'Offline')) AS other_rows
FROM ({SENSOR_WITH_STATUS_SQL}) GROUP BY rack_id, CAST(timestamp AS DATE)"""

FACILITY_WEATHER_HOURLY_SQL = f"""SELECT facility_id, date_trunc('hour', timestamp) AS time_window, count(*) AS readings,
  avg(external_temp_c) AS avg_external_temp_c, avg(external_humidity) AS avg_external_humidity,
  count(*) FILTER (WHERE weather_condition = 'Heat Alert') AS heat_alert_readings,
  count(*) FILTER (WHERE power_status = 'Partial Outage') AS outage_readings
FROM ({SILVER_FACILITY_READINGS_SQL}) GROUP BY facility_id, date_trunc('hour', timestamp)"""

HEAT_ALERT_PUE_COMPARISON_SQL = f"""WITH s AS ({FACILITY_SUMMARY_SQL}), w AS ({FACILITY_WEATHER_HOURLY_SQL}),
h AS (SELECT s.facility_id, s.pue, EXISTS (SELECT 1 FROM w WHERE w.facility_id = s.facility_id
      AND w.time_window = s.time_window AND w.heat_alert_readings > 0) AS alert
      FROM s WHERE s.time_window IS NOT NULL)
SELECT facility_id, count(*) FILTER (WHERE alert) AS alert_hours, avg(pue) FILTER (WHERE alert) AS alert_avg_pue,
  count(*) FILTER (WHERE NOT alert) AS other_hours, avg(pue) FILTER (WHERE NOT alert) AS other_avg_pue
FROM h GROUP BY facility_id"""

RACK_CAPACITY_UTILIZATION_SQL = f"""SELECT p.facility_id, p.rack_id, p.time_window, p.avg_power_kw, r.capacity_kw,
  p.avg_power_kw / NULLIF(r.capacity_kw, 0) AS utilization
FROM ({RACK_PERFORMANCE_SQL}) p JOIN dim_rack r ON p.rack_id = r.rack_id"""

FACILITY_POWER_TEMP_CORRELATION_SQL = f"""SELECT facility_id, count(*) FILTER (WHERE ok) AS pairs,
  CASE WHEN count(*) FILTER (WHERE ok) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END
    AS correlation
FROM (SELECT facility_id, time_window IS NOT NULL AND total_power_kw IS NOT NULL AND avg_temp_c IS NOT NULL AS ok,
  CASE WHEN time_window IS NOT NULL AND avg_temp_c IS NOT NULL THEN total_power_kw END AS x,
  CASE WHEN time_window IS NOT NULL AND total_power_kw IS NOT NULL THEN avg_temp_c END AS y
  FROM ({FACILITY_SUMMARY_SQL})) GROUP BY facility_id"""

RACK_OUTAGE_HOURS_SQL = f"""SELECT rack_id, date_trunc('hour', timestamp) AS time_window, count(*) AS readings,
  count(DISTINCT sensor_id) AS sensors
FROM ({SENSOR_WITH_STATUS_SQL}) WHERE rack_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY rack_id, date_trunc('hour', timestamp)
HAVING count(*) = count(*) FILTER (WHERE status = 'Offline')"""

SENSOR_UNIT_MISMATCHES_SQL = f"""SELECT type, unit, count(*) AS readings FROM ({SILVER_SENSOR_READINGS_ALL_SQL})
WHERE NOT ((type = 'temperature' AND unit = 'C') OR (type = 'humidity' AND unit = '%'))
  OR type IS NULL OR unit IS NULL OR type NOT IN ('temperature', 'humidity')
GROUP BY type, unit"""

FACILITY_COOLING_VS_WEATHER_SQL = f"""SELECT p.facility_id, p.time_window, p.total_power_kw, p.cooling_kw,
  p.cooling_kw / NULLIF(p.total_power_kw, 0) AS cooling_share, w.avg_external_temp_c,
  w.heat_alert_readings > 0 AS heat_alert
FROM ({FACILITY_POWER_HOURLY_SQL}) p JOIN ({FACILITY_WEATHER_HOURLY_SQL}) w
  ON p.facility_id = w.facility_id AND p.time_window = w.time_window"""
