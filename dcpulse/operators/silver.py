"""Silver layer: typed rows from raw JSON payloads.

Each raw text is parsed once into a VARIANT. Texts that are not one JSON
object are turned away (see :func:`quarantine_bad_payloads`); every object row
becomes exactly one silver row, repeats included, with field-level faults
(wrong type, missing key) read as NULL.

Two profiles exist for sensor readings:

* ``deploy`` keeps only readings whose status is exactly ``'Normal'`` and
  outputs the status column;
* ``refresh`` keeps every reading, whatever its status, without that column,
  so faulty 0.0 readings flow into the roll-ups.

Power meters send their event time as ISO text under ``timestamp`` and
never send ``timestamp_ms``. :func:`silver_power_data` reads ``timestamp_ms`` first and falls back to
the ISO text; ``iso_fallback=False`` reads ``timestamp_ms`` only, so every
meter row has a NULL time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dcpulse.functions.payload import (
    accept_repeated_keys,
    epoch_ms_to_timestamp,
    field_string,
    is_object,
    iso_utc_timestamp,
    number_from_string,
    parse_payload,
    plain_strings,
    read_strings,
    reject_reason,
    text_from_string,
    whole_number_from_string,
)

DEPLOY = "deploy"
REFRESH = "refresh"

SENSOR_COLUMNS = ["sensor_id", "rack_id", "type", "status", "unit", "value", "timestamp"]
SENSOR_COLUMNS_ALL = ["sensor_id", "rack_id", "type", "unit", "value", "timestamp"]
POWER_COLUMNS = ["rack_id", "power_kw", "voltage_v", "current_a", "cooling_kw", "timestamp"]
FACILITY_COLUMNS = [
    "facility_id",
    "external_temp_c",
    "external_humidity",
    "weather_condition",
    "power_status",
    "timestamp",
]


def check_profile(profile: str) -> str:
    if profile not in (DEPLOY, REFRESH):
        raise ValueError(f"profile must be {DEPLOY!r} or {REFRESH!r}, not {profile!r}")
    return profile


def parsed_objects(raw: DataFrame) -> DataFrame:
    """Object rows of a raw feed, with the parsed VARIANT as ``payload``.

    The parse is the output of a one-element ``explode``, so the object check
    and every later field read use that one parse: Catalyst cannot push a
    filter on ``payload`` below the generator and re-parse the text there.
    """
    return parsed(raw).where(is_object(F.col("raw_payload"), F.col("payload")))


def parsed(raw: DataFrame) -> DataFrame:
    """All rows of a raw feed with the parsed VARIANT as ``payload``."""
    accept_repeated_keys(raw.sparkSession)
    return raw.select("*", F.explode(F.array(parse_payload("raw_payload"))).alias("payload"))


# Fields of each feed in output order: payload key, reading rule, output column.
SENSOR_FIELDS = [
    ("sensor_id", "text", "sensor_id"), ("rack_id", "text", "rack_id"), ("type", "text", "type"),
    ("status", "text", "status"), ("unit", "text", "unit"), ("value", "number", "value"),
    ("timestamp_ms", "epoch_ms", "timestamp"),
]
POWER_FIELDS = [
    ("rack_id", "text", "rack_id"), ("power_kw", "number", "power_kw"), ("voltage_v", "number", "voltage_v"),
    ("current_a", "number", "current_a"), ("cooling_kw", "number", "cooling_kw"),
    ("timestamp_ms", "epoch_ms", "ms_time"), ("timestamp", "text", "iso_text"),
]
FACILITY_FIELDS = [
    ("facility_id", "text", "facility_id"), ("external_temp_c", "number", "external_temp_c"),
    ("external_humidity", "number", "external_humidity"), ("weather_condition", "text", "weather_condition"),
    ("power_status", "text", "power_status"), ("timestamp_ms", "epoch_ms", "timestamp"),
]


def typed_feeds(raw: DataFrame) -> DataFrame:
    """All rows of several feeds, parsed once: ``feed``, ``raw_payload``, ``reason`` and every field of any feed.

    ``raw`` has ``feed`` and ``raw_payload``. ``reason`` tells why a text is turned
    away, and is NULL for objects; :func:`of_feed` takes one feed's readings.
    """
    feeds: dict[tuple, list[str]] = {}
    for feed, fields in (("sensor", SENSOR_FIELDS), ("power", POWER_FIELDS), ("facility", FACILITY_FIELDS)):
        for key, rule, _ in fields:
            feeds.setdefault((key, rule, key), []).append(feed)
    return with_fields(raw, list(feeds), [F.col("feed").isin(names) for names in feeds.values()])


def of_feed(rows: DataFrame, feed: str, profile: str = DEPLOY) -> DataFrame:
    """Silver readings of one feed among the object rows of :func:`typed_feeds`."""
    rows = rows.where(F.col("feed") == feed)
    if feed == "power":
        time = F.coalesce("timestamp_ms", iso_utc_timestamp(F.col("timestamp")))
        return rows.select(*POWER_COLUMNS[:-1], time.alias("timestamp"))
    rows = rows.withColumn("timestamp", F.col("timestamp_ms"))
    if feed == "facility":
        return rows.select(*FACILITY_COLUMNS)
    return rows.where("status = 'Normal'").select(*SENSOR_COLUMNS) if profile == DEPLOY else rows.select(*SENSOR_COLUMNS_ALL)


def typed_fields(raw: DataFrame, fields: list[tuple[str, str, str]]) -> DataFrame:
    """Object rows of a raw feed with each field read by its rule."""
    return with_fields(raw, fields).where("reason is null").drop("raw_payload", "reason")


def with_fields(raw: DataFrame, fields: list[tuple[str, str, str]], of: list[Column] | None = None) -> DataFrame:
    """Add the ``reason`` why a text is turned away, and each field read by its rule, only in the rows that ``of`` tells if given.

    One pass reads the string forms of all fields; the text, number and epoch-time rules
    then work on these. Texts for which that pass is not sure are parsed into a VARIANT, and
    their fields read from there. Both are the output of a one-element ``explode``, so that
    no later filter or field repeats them.
    """
    accept_repeated_keys(raw.sparkSession)
    text, p = F.col("raw_payload"), F.col("_payload")
    read = raw.select("*", F.explode(F.array(read_strings(text, [key for key, _, _ in fields]))).alias("_read"))
    numbers, others = ([key for key, rule, _ in fields if (rule == "number") == wanted] for wanted in (True, False))
    plain, sure = plain_strings(F.col("_read"), text, numbers, others)
    rows = read.select(*raw.columns, plain.alias("_plain"), sure.alias("_sure"))
    rows = rows.select("*", F.explode(F.array(F.when(~F.col("_sure"), parse_payload(text)))).alias("_payload"))
    found = [F.when(F.col("_sure"), F.col("_plain")[key]).otherwise(field_string(p, key)) for key, _, _ in fields]
    found = [F.when(rows_of, field) for rows_of, field in zip(of, found)] if of else found
    reason = F.when(~F.col("_sure"), reject_reason(text, p)).alias("reason")
    strings = rows.select(*raw.columns, "_payload", reason, *[field.alias(f"_s_{i}") for i, field in enumerate(found)])
    out = []
    for i, (key, rule, name) in enumerate(fields):
        s = F.col(f"_s_{i}")
        if rule == "text":
            out.append(text_from_string(s, p, key, text).alias(name))
        elif rule == "number":
            out.append(number_from_string(s).alias(name))
        else:
            out.append(epoch_ms_to_timestamp(whole_number_from_string(s)).alias(name))
    return strings.select(*raw.columns, "reason", *out)


def silver_sensor_readings(raw: DataFrame, profile: str = DEPLOY) -> DataFrame:
    """Typed sensor readings.

    ``deploy``: only status exactly 'Normal' ('normal', 'Normal ' and NULL are
    dropped), with the status column. ``refresh``: every object row, without
    the status column.
    """
    check_profile(profile)
    rows = typed_fields(raw, SENSOR_FIELDS)
    if profile == DEPLOY:
        return rows.where(F.col("status") == F.lit("Normal")).select(*SENSOR_COLUMNS)
    return rows.select(*SENSOR_COLUMNS_ALL)


def silver_sensor_readings_all(raw: DataFrame) -> DataFrame:
    """Every sensor object row, any status, without the status column."""
    return silver_sensor_readings(raw, REFRESH)


def sensor_readings_with_status(raw: DataFrame) -> DataFrame:
    """Every sensor object row with all seven fields, status included."""
    return typed_fields(raw, SENSOR_FIELDS).select(*SENSOR_COLUMNS)


def silver_power_data(raw: DataFrame, iso_fallback: bool = True) -> DataFrame:
    """Typed power readings; the payload's facility_id and racks_active are dropped.

    The time is ``timestamp_ms`` when it holds a whole number, else (with
    ``iso_fallback``) the ISO text under ``timestamp`` read as UTC.
    """
    rows = typed_fields(raw, POWER_FIELDS)
    ts = F.col("ms_time")
    if iso_fallback:
        ts = F.coalesce(ts, iso_utc_timestamp(F.col("iso_text")))
    return rows.select(*POWER_COLUMNS[:-1], ts.alias("timestamp"))


def silver_power_data_as_written(raw: DataFrame) -> DataFrame:
    """Power readings with the time taken only from ``timestamp_ms`` (NULL for meter rows)."""
    return silver_power_data(raw, iso_fallback=False)


def silver_facility_readings(raw: DataFrame) -> DataFrame:
    """Typed facility weather and grid-status readings, unfiltered."""
    return typed_fields(raw, FACILITY_FIELDS).select(*FACILITY_COLUMNS)


def quarantine_bad_payloads(feeds: dict[str, DataFrame]) -> DataFrame:
    """Raw rows that cannot become silver rows: ``feed, raw_payload, reason``.

    ``reason`` is 'not_json' (invalid, empty or truncated text) or
    'not_object' (valid JSON that is not an object). Repeated bad rows give one
    row each.
    """
    out = None
    for feed, raw in feeds.items():
        reason = reject_reason(F.col("raw_payload"), F.col("payload"))
        part = parsed(raw).select(F.lit(feed).alias("feed"), "raw_payload", reason.alias("reason")).where(F.col("reason").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


# DuckDB statements stating the same silver rows, over the raw tables
# registered as views under their own names. The gold and analysis checks
# build on these common table expressions.

def _sql_objects(table: str) -> str:
    return (
        f"SELECT raw_payload AS r FROM {table} WHERE CASE WHEN json_valid(raw_payload) "
        f"THEN json_type(raw_payload) = 'OBJECT' ELSE false END"
    )


def sql_text(key: str) -> str:
    return (
        f"CASE WHEN json_type(r, '$.{key}') IN ('OBJECT', 'ARRAY') THEN NULL "
        f"ELSE json_extract_string(r, '$.{key}') END"
    )


def sql_number(key: str) -> str:
    return (
        f"CASE WHEN json_type(r, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract(r, '$.{key}') AS DOUBLE) "
        f"WHEN json_type(r, '$.{key}') = 'VARCHAR' AND regexp_full_match("
        f"json_extract_string(r, '$.{key}'), '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?') "
        f"THEN TRY_CAST(json_extract_string(r, '$.{key}') AS DOUBLE) END"
    )


def sql_ms_time(key: str = "timestamp_ms") -> str:
    whole = (
        f"CASE WHEN json_type(r, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(r, '$.{key}') AS BIGINT) "
        f"WHEN json_type(r, '$.{key}') = 'VARCHAR' AND regexp_full_match("
        f"json_extract_string(r, '$.{key}'), '-?[0-9]+') "
        f"THEN TRY_CAST(json_extract_string(r, '$.{key}') AS BIGINT) END"
    )
    return f"make_timestamp(({whole}) * 1000)"


def sql_iso_time(key: str = "timestamp") -> str:
    s = sql_text(key)
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z?') "
        f"THEN TRY_CAST(replace(rtrim({s}, 'Z'), 'T', ' ') AS TIMESTAMP) END"
    )


SENSOR_WITH_STATUS_SQL = f"""SELECT {sql_text('sensor_id')} AS sensor_id, {sql_text('rack_id')} AS rack_id,
  {sql_text('type')} AS type, {sql_text('status')} AS status, {sql_text('unit')} AS unit,
  {sql_number('value')} AS value, {sql_ms_time()} AS timestamp
FROM ({_sql_objects('sensor_raw')})"""

SILVER_SENSOR_READINGS_SQL = f"""SELECT sensor_id, rack_id, type, status, unit, value, timestamp
FROM ({SENSOR_WITH_STATUS_SQL}) WHERE status = 'Normal'"""

SILVER_SENSOR_READINGS_ALL_SQL = f"""SELECT sensor_id, rack_id, type, unit, value, timestamp
FROM ({SENSOR_WITH_STATUS_SQL})"""

SILVER_POWER_DATA_SQL = f"""SELECT {sql_text('rack_id')} AS rack_id, {sql_number('power_kw')} AS power_kw,
  {sql_number('voltage_v')} AS voltage_v, {sql_number('current_a')} AS current_a,
  {sql_number('cooling_kw')} AS cooling_kw, COALESCE({sql_ms_time()}, {sql_iso_time()}) AS timestamp
FROM ({_sql_objects('power_raw')})"""

SILVER_POWER_DATA_AS_WRITTEN_SQL = f"""SELECT {sql_text('rack_id')} AS rack_id, {sql_number('power_kw')} AS power_kw,
  {sql_number('voltage_v')} AS voltage_v, {sql_number('current_a')} AS current_a,
  {sql_number('cooling_kw')} AS cooling_kw, {sql_ms_time()} AS timestamp
FROM ({_sql_objects('power_raw')})"""

SILVER_FACILITY_READINGS_SQL = f"""SELECT {sql_text('facility_id')} AS facility_id,
  {sql_number('external_temp_c')} AS external_temp_c, {sql_number('external_humidity')} AS external_humidity,
  {sql_text('weather_condition')} AS weather_condition, {sql_text('power_status')} AS power_status,
  {sql_ms_time()} AS timestamp
FROM ({_sql_objects('facility_raw')})"""


def _sql_rejects(feed: str, table: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, raw_payload, CASE WHEN NOT json_valid(raw_payload) THEN 'not_json' "
        f"ELSE 'not_object' END AS reason FROM {table} WHERE NOT json_valid(raw_payload) "
        f"OR CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) <> 'OBJECT' ELSE true END"
    )


QUARANTINE_BAD_PAYLOADS_SQL = " UNION ALL ".join(
    _sql_rejects(f, t) for f, t in [("sensor", "sensor_raw"), ("power", "power_raw"), ("facility", "facility_raw")]
)
