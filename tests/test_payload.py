"""Field reading rules on hand-made payloads, including malformed and odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from dcpulse.functions import payload
from dcpulse.operators import silver

# Made-up payload texts covering every field fault the feeds can carry.
ODD_TEXTS = [
    '{"rack_id":"R0001","value":23.20,"timestamp_ms":1772719706309,"status":"Normal"}',
    '{"rack_id":"r0001 ","value":"41.50","timestamp_ms":"1772719706309","status":"normal"}',
    '{"rack_id":null,"value":null,"timestamp_ms":null}',
    '{"value":true,"timestamp_ms":1772719706,"rack_id":7}',
    '{"value":"abc","timestamp_ms":"17727.5","rack_id":["R1"]}',
    '{"value":{"x":1},"timestamp_ms":1.5,"rack_id":{"id":"R1"}}',
    '{"value":-3,"timestamp_ms":"-5","rack_id":"\\u00e9t\\u00e9"}',
    '  {"value":1e2} \n',
    '{"value":1} trailing',
    "null",
    "[]",
    "",
    '"offline"',
    '{"rack_id":"R0001","val',
    "42",
]


def _fields(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "raw_payload string")
    p = payload.parse_payload("raw_payload")
    return df.select(
        "raw_payload",
        payload.reject_reason("raw_payload").alias("reason"),
        payload.field_text(p, "rack_id").alias("rack_id"),
        payload.field_number(p, "value").alias("value"),
        payload.field_whole_number(p, "timestamp_ms").alias("ms"),
    ).collect()


def test_reject_reasons(spark):
    reasons = {r.raw_payload: r.reason for r in _fields(spark)}
    assert reasons[ODD_TEXTS[0]] is None
    assert reasons[ODD_TEXTS[7]] is None
    assert reasons[ODD_TEXTS[8]] == "not_json"
    assert reasons["null"] == "not_object"
    assert reasons["[]"] == "not_object"
    assert reasons[""] == "not_json"
    assert reasons['"offline"'] == "not_object"
    assert reasons[ODD_TEXTS[13]] == "not_json"
    assert reasons["42"] == "not_object"


def test_text_number_and_whole_number_fields(spark):
    rows = {r.raw_payload: r for r in _fields(spark)}
    r = rows[ODD_TEXTS[0]]
    assert (r.rack_id, r.value, r.ms) == ("R0001", 23.2, 1772719706309)
    r = rows[ODD_TEXTS[1]]
    assert (r.rack_id, r.value, r.ms) == ("r0001 ", 41.5, 1772719706309)
    r = rows[ODD_TEXTS[2]]
    assert (r.rack_id, r.value, r.ms) == (None, None, None)
    r = rows[ODD_TEXTS[3]]
    assert (r.rack_id, r.value, r.ms) == ("7", None, 1772719706)
    r = rows[ODD_TEXTS[4]]
    assert (r.rack_id, r.value, r.ms) == (None, None, None)
    r = rows[ODD_TEXTS[5]]
    assert (r.rack_id, r.value, r.ms) == (None, None, None)
    r = rows[ODD_TEXTS[6]]
    assert (r.rack_id, r.value, r.ms) == ("été", -3.0, -5)
    assert rows[ODD_TEXTS[7]].value == 100.0


def test_iso_timestamps(spark):
    texts = ["2026-03-10T11:00:37", "2026-03-10 11:00:37.5", "2026-03-10T11:00:37.123456Z",
             "2026-03-10T11:00:37Z", "2026-02-30T11:00:00", "N/A", "2026-03-10T11:00:37.1234567", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(payload.iso_utc_timestamp(F.col("t"))).collect()]
    utc = dt.timezone.utc
    want = [dt.datetime(2026, 3, 10, 11, 0, 37, tzinfo=utc), dt.datetime(2026, 3, 10, 11, 0, 37, 500000, tzinfo=utc),
            dt.datetime(2026, 3, 10, 11, 0, 37, 123456, tzinfo=utc), dt.datetime(2026, 3, 10, 11, 0, 37, tzinfo=utc),
            None, None, None, None]
    as_utc = [None if g is None else g.astimezone(utc) if g.tzinfo else g.replace(tzinfo=utc) for g in got]
    assert as_utc == want


def test_silver_keeps_every_object_row_once(spark):
    # Made-up sensor payloads: a repeated row, a status with a trailing space, a truncated text.
    texts = [
        '{"sensor_id":"S1","rack_id":"R0001","status":"Normal","type":"temperature","unit":"C","value":20.0,"timestamp_ms":0}',
        '{"sensor_id":"S1","rack_id":"R0001","status":"Normal","type":"temperature","unit":"C","value":20.0,"timestamp_ms":0}',
        '{"sensor_id":"S2","rack_id":"R0001","status":"Normal ","type":"humidity","unit":"%","value":50,"timestamp_ms":0}',
        '{"sensor_id":"S3","rack_id":"R0001","status":"FAULT","type":"humidity","unit":"%","value":0.0}',
        '{"sensor_id":"S4","rack_',
    ]
    raw = spark.createDataFrame([(t,) for t in texts], "raw_payload string")
    assert silver.silver_sensor_readings(raw).count() == 2
    allrows = silver.silver_sensor_readings_all(raw)
    assert allrows.count() == 4
    assert "status" not in allrows.columns
    assert silver.quarantine_bad_payloads({"sensor": raw}).collect()[0].reason == "not_json"


def test_silver_parses_each_text_once(spark, sf01, capsys):
    from dcpulse.sources.tables import read_feed

    silver.silver_sensor_readings(read_feed(spark, sf01, "sensor")).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1


def test_flatten_payload_arrays(spark):
    from dcpulse.sources.tables import flatten_payloads

    # Made-up batches: two readings, an empty array, a non-array and broken text.
    df = spark.createDataFrame(
        [('[{"rack_id":"R0001","value":1.5},{"rack_id":"R0002"}]',), ("[]",), ('{"rack_id":"R0003"}',), ("[{",)],
        "payloads string",
    )
    got = [r.raw_payload for r in flatten_payloads(df).collect()]
    assert got == ['{"rack_id":"R0001","value":1.5}', '{"rack_id":"R0002"}']
    mixed = spark.createDataFrame([(' [{"a":1,"a":2}, "{\\"q\\":1}", null, [1,2], 7, {}]',)], "payloads string")
    assert [r.raw_payload for r in flatten_payloads(mixed).collect()] == ['{"a":1,"a":2}', '"{\\"q\\":1}"', "null", "[1,2]", "7", "{}"]


def test_wall_clock_and_iso_text_ignore_the_session_zone(spark):
    from dcpulse.functions.time import iso_text, utc_hour, wall_clock

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        df = spark.createDataFrame([("2026-03-10T11:00:37.5Z",)], "t string").select(
            F.col("t").cast("timestamp").alias("ts")
        )
        row = df.select(iso_text("ts").alias("iso"), wall_clock("ts").cast("string").alias("wc"),
                        iso_text(utc_hour("ts")).alias("hour")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.iso == "2026-03-10T11:00:37.500000"
    assert row.wc.startswith("2026-03-10 11:00:37.5")
    assert row.hour == "2026-03-10T11:00:00.000000"


def test_only_one_complete_value_is_accepted(spark):
    # Deliberately broken texts: more than one value, stray brackets, and values that are no object.
    bad = ['{"a":1} {"a":2}', '{"a":1}}', "42 abc", "null x", "[1] [2]", '{"a":1},{"a":2}', '{"a":1}],[2', "1,2", '{"a":01}']
    raw = spark.createDataFrame([(t,) for t in [*bad, "[1]", '{"rack_id":"R1","rack_id":"R2"}']], "raw_payload string")
    found = {r.raw_payload: r.reason for r in silver.quarantine_bad_payloads({"power": raw}).collect()}
    assert found == {**dict.fromkeys(bad, "not_json"), "[1]": "not_object"}
    assert [r.rack_id for r in silver.silver_power_data(raw).collect()] == ["R2"]


def test_numbers_keep_their_text_and_never_stop_a_job(spark):
    texts = ['{"rack_id":1.50,"x":{"rack_id":9}}', '{"rack_id":1e3,"timestamp_ms":9999999999999999999}',
             '{"rack_id":"1.50","timestamp_ms":"999999999999999999"}', '{"timestamp_ms":"5\\n"}', '{"rack_id":12,"timestamp_ms":253402300800000}']
    raw = spark.createDataFrame([(t,) for t in texts], "raw_payload string")
    rows = silver.silver_power_data(raw).collect()
    assert [r.rack_id for r in rows] == ["1.50", "1e3", "1.50", None, "12"]
    assert {r.timestamp for r in rows} == {None}


def test_an_integer_has_no_fraction(spark):
    from dcpulse.operators.quality import payload_field_profile

    raw = spark.createDataFrame([('{"racks_active":5}',), ('{"racks_active":5.0}',), ('{"racks_active":5e0}',), ('{"racks_active":12345678901234567890}',)], "raw_payload string")
    row = payload_field_profile({"power": raw}).where("field = 'racks_active'").first()
    assert (row.ok_rows, row.wrong_type_rows) == (2, 2)


def test_the_type_of_plain_text_is_not_looked_up(spark):
    # A made-up broken text in place of the payload: looking at it would raise an error.
    rows = spark.createDataFrame([("Normal", "{")], "status string, raw_payload string")
    status = payload.text_from_string(F.col("status"), F.parse_json("raw_payload"), "status", F.col("raw_payload"))
    assert rows.select(status.alias("status")).first().status == "Normal"


def test_one_pass_reads_what_a_variant_holds(spark):
    # Made-up values of every kind, some of which one pass can't tell apart.
    values = ['"R1"', '"1.50"', "1.50", "-0.0", "1e3", "12", "12.0", '"12"', "true", "null", '{"x":1}', '"{x"', "[1]", '"[1]"', "1e999", '"\\"q"', "'R1'", "NaN"]
    texts = ODD_TEXTS + [f'{{"{key}":{value}}}' for key in ("rack_id", "value", "timestamp_ms") for value in values]
    raw = spark.createDataFrame([(t,) for t in [*texts, '{},{"text hash":"1"}']], "raw_payload string")
    p = payload.parse_payload("raw_payload")
    expected = raw.select(
        payload.reject_reason("raw_payload").alias("reason"), payload.field_text(p, "rack_id").alias("rack_id"),
        payload.field_number(p, "value").alias("value"), payload.epoch_ms_to_timestamp(payload.field_whole_number(p, "timestamp_ms")).alias("timestamp"))
    fields = [("rack_id", "text", "rack_id"), ("value", "number", "value"), ("timestamp_ms", "epoch_ms", "timestamp")]
    assert list(map(repr, silver.with_fields(raw, fields).drop("raw_payload").collect())) == list(map(repr, expected.collect()))


def test_ordinary_payloads_need_no_variant(spark):
    texts = ['{"rack_id":"R0001","value":23.20,"timestamp":"2026-03-13T03:15:59.465335"}', '{"rack_id":7,"value":"1.5"}', '{"rack_id":7.5}', '{"value":-0.0}', "{} x", "null"]
    raw = spark.createDataFrame([(t,) for t in texts], "raw_payload string").withColumn("read", payload.read_strings(F.col("raw_payload"), ["rack_id", "value", "timestamp"]))
    _, sure = payload.plain_strings(F.col("read"), F.col("raw_payload"), ["value"], ["rack_id", "timestamp"])
    assert [row[0] for row in raw.select(sure).collect()] == [True, True, False, False, False, False]
