"""A root's tables equal their batch queries, however and in whatever order its rows arrive."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql, rows_of
from dcpulse import jobs
from dcpulse.operators import gold, silver
from dcpulse.plans import build, incremental
from dcpulse.sources import versions
from dcpulse.sources.tables import DIMENSION_SCHEMAS, DIMENSIONS, FEEDS, STORED_SCHEMAS, consecutive_slices, read_dimension, read_feed, with_row_position
from dcpulse.streaming.jobs import start_refresh, stop_streams


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _inputs(spark, d):
    return ({f: read_feed(spark, d, f, in_order=True) for f in FEEDS}, {n: read_dimension(spark, d, n) for n in DIMENSIONS})


def _matches(spark, root, small, profile="deploy"):
    refresh = profile == "refresh"
    assert_matches_sql(build.read_silver(spark, root, "sensor"), small, silver.SILVER_SENSOR_READINGS_ALL_SQL if refresh else silver.SILVER_SENSOR_READINGS_SQL)
    assert_matches_sql(build.read_silver(spark, root, "power"), small, silver.SILVER_POWER_DATA_SQL)
    assert_matches_sql(build.read_gold(spark, root, "rack_performance"), small, gold.RACK_PERFORMANCE_REFRESH_SQL if refresh else gold.RACK_PERFORMANCE_SQL)
    assert_matches_sql(build.read_gold(spark, root, "facility_summary"), small, gold.FACILITY_SUMMARY_SCALED_SQL if refresh else gold.FACILITY_SUMMARY_SQL)
    assert_matches_sql(build.read_gold(spark, root, "datacenter_efficiency"), small, gold.DATACENTER_EFFICIENCY_SQL)


@pytest.mark.parametrize("split", [0, 137, 400, 10**9])
def test_any_split_ends_in_the_batch_result(spark, small, split):
    assert_matches_sql(jobs.refresh_late_data(spark, small, split), small, gold.DATACENTER_EFFICIENCY_SQL)


@pytest.mark.parametrize("order", [("power", "sensor", "facility"), ("sensor", "facility", "power")])
def test_feeds_may_arrive_one_after_the_other(spark, small, order):
    feeds, dims = _inputs(spark, small)
    root = tempfile.mkdtemp(prefix="order-")
    build.load_dimensions(dims, root)
    for feed in order:
        build.land_raw_payloads(feeds[feed], root, feed)
        build.refresh(spark, root)
    _matches(spark, root, small)


def test_deploy_stream_and_late_rows_share_one_root(spark, small):
    feeds, dims = _inputs(spark, small)
    root = tempfile.mkdtemp(prefix="shared-")
    thirds = {}
    for feed, raw in feeds.items():
        first, rest = build.split_by_position(raw, 300)
        second = with_row_position(raw, "pos").where("pos >= 300 and pos < 700").drop("pos")
        thirds[feed] = first, second, build.split_by_position(raw, 700)[1]
    build.deploy_build(spark, {f: t[0] for f, t in thirds.items()}, dims, root)
    query = start_refresh(spark, root, trigger_seconds=1)
    for feed in FEEDS:
        build.land_raw_payloads(thirds[feed][1], root, feed)
    query.processAllAvailable()
    assert stop_streams(spark, root) == 1
    for feed in FEEDS:
        build.land_raw_payloads(thirds[feed][2], root, feed)
    build.refresh(spark, root)
    _matches(spark, root, small)
    assert_matches_sql(build.read_quarantine(spark, root), small, silver.QUARANTINE_BAD_PAYLOADS_SQL)
    assert_matches_sql(build.read_silver(spark, root, "facility"), small, silver.SILVER_FACILITY_READINGS_SQL)
    assert_matches_sql(build.read_bronze(spark, root, "sensor"), small, "SELECT raw_payload FROM sensor_raw")


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


# Made-up readings: two racks on two days, and one without a time.
POWER = [
    ("R1", "2026-03-04T10:00:00", 10.0), ("R1", "2026-03-05T10:00:00", 20.0), ("R2", "2026-03-05T10:30:00", 40.0), ("R3", "2026-03-05T11:00:00", 5.0),
    ("R2", "", 7.0),
]


def _power(spark, rows, feed="power"):
    texts = [f'{{"rack_id":"{rack}","power_kw":{kw},"cooling_kw":1.0,"timestamp":"{time}"}}' for rack, time, kw in rows]
    return spark.createDataFrame([(feed, text) for text in texts], "feed string, raw_payload string").coalesce(1)


def _places(spark, racks, facilities="F1 DC1,F2 DC2"):
    rows = {"dim_rack": [(rack, facility, None, None) for rack, facility in racks],
            "dim_facility": [(*names.split(), None, None) for names in facilities.split(",")]}
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in DIMENSION_SCHEMAS.items()}


def _gold_follows(spark, root, rows, dims):
    """All three gold tables equal their batch queries over the given power readings."""
    power = silver.silver_power_data(_power(spark, rows))
    sensors = silver.silver_sensor_readings(_power(spark, rows[:1]).limit(0))
    assert rows_of(build.read_gold(spark, root, "rack_performance")) == rows_of(gold.rack_performance(sensors, power, dims["dim_rack"]))
    assert rows_of(build.read_gold(spark, root, "facility_summary")) == rows_of(
        gold.facility_summary(sensors, power, dims["dim_rack"], dims["dim_facility"]))
    assert rows_of(build.read_gold(spark, root, "datacenter_efficiency")) == rows_of(
        gold.datacenter_efficiency(power, dims["dim_rack"], dims["dim_facility"]))


def test_gold_follows_moved_new_and_removed_racks(spark):
    root = tempfile.mkdtemp(prefix="moved-")
    build.deploy_build(spark, {"power": _power(spark, POWER)}, _places(spark, [("R1", "F1"), ("R2", "F1")]), root)
    files = _files(f"{root}/g0")
    dims = _places(spark, [("R1", "F1"), ("R2", "F2"), ("R3", "F2")])
    out = {(r.facility_id, r.time_window and r.time_window.hour): r for r in build.refresh_after_dimension_change(spark, dims, root).collect()}
    _gold_follows(spark, root, POWER, dims)
    assert out["F1", 10].previous_racks_active in (1, 2) and out["F2", 11].previous_racks_active is None and out["F2", None].total_power_kw == 7
    changed = _files(f"{root}/g0") - files
    assert not any("/silver/" in f or "/bronze/" in f or "event_date=2026-03-04" in f for f in changed)  # R1 alone sent anything that day
    later = [("R3", "2026-03-06T01:00:00", 3.0)]
    build.refresh_after_dimension_change(spark, _places(spark, [("R3", "F1")], "F1 DC2"), root)
    build.land_raw_payloads(_power(spark, later), root, "power")
    build.refresh(spark, root)
    _gold_follows(spark, root, POWER + later, _places(spark, [("R3", "F1")], "F1 DC2"))


def test_a_root_started_without_gold_gets_it_later(spark):
    root, dims = tempfile.mkdtemp(prefix="silver-"), _places(spark, [("R1", "F1"), ("R2", "F2")])
    build.land_raw_payloads(_power(spark, POWER[:2]), root, "power")
    start_refresh(spark, root, available_now=True, gold=False).awaitTermination()
    build.load_dimensions(dims, root)
    build.land_raw_payloads(_power(spark, POWER[2:]), root, "power")
    build.refresh(spark, root)
    _gold_follows(spark, root, POWER, dims)


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_new_rows_rewrite_only_their_day_and_a_repeated_batch_changes_nothing(spark):
    base, dims = tempfile.mkdtemp(prefix="days-"), _places(spark, [("R1", "F1"), ("R2", "F2")])
    incremental.fold_raw(base, 0, _power(spark, POWER), dims)
    first, files = versions.latest(spark, base), _files(base)
    late = _power(spark, [("R1", "2026-03-05T23:59:59", 5.0)])
    incremental.fold_raw(base, 1, late, dims)
    second, changed = versions.latest(spark, base), _files(base) - files
    assert files < _files(base) and all("event_date=2026-03-05" in f or "manifests" in f for f in changed)
    incremental.fold_raw(base, 1, late, dims)
    assert versions.latest(spark, base) == second and _files(base) == files | changed
    efficiency = lambda state: rows_of(versions.read(spark, base, state.of("datacenter_efficiency"), STORED_SCHEMAS["datacenter_efficiency"]))
    assert sum(r[2] for r in efficiency(second)) == sum(r[2] for r in efficiency(first)) + 5  # the earlier state can still be read


def test_versions_of_a_day_are_merged_and_a_crash_meanwhile_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(versions, "MERGED_AT", 3)
    base, schemas = tempfile.mkdtemp(prefix="merge-"), incremental.silver_schemas("deploy")
    read = lambda: rows_of(versions.read(spark, base, versions.latest(spark, base).of("power_data"), schemas["power_data"]))
    publish, calls = versions.publish, []

    def crashing(spark, base, state):
        calls.append(state)
        if len(calls) == 4:  # three batches, then the first merge
            raise RuntimeError("made-up crash")
        publish(spark, base, state)

    monkeypatch.setattr(versions, "publish", crashing)
    for batch in range(2):
        incremental.fold_raw(base, batch, _power(spark, POWER), None)
    with pytest.raises(RuntimeError):
        incremental.fold_raw(base, 2, _power(spark, POWER), None)
    state, rows = versions.latest(spark, base), read()
    assert len(rows) == 15 and state.batch_id == 2 and len(state.of("power_data")) == 9
    merged = versions.compact(spark, base, schemas)
    assert read() == rows and sorted(p.merged for p in merged.of("power_data")) == [3, 3, 3]
    assert versions.compact(spark, base, schemas) == merged == versions.latest(spark, base)


def test_only_the_fields_of_accepted_texts_are_cached(spark, monkeypatch):
    # Made-up sensor readings with a long note that no table reads.
    note = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.hex(F.xxhash64("id", i))), "")
    texts = spark.range(200).select(F.lit("sensor").alias("feed"), F.concat(F.lit('{"status":"Normal","note":"'), note, F.lit('"}')).alias("raw_payload"))
    publish, cached = versions.publish, []

    def measuring(spark, base, state):
        cached.append(sum(rdd.memSize() + rdd.diskSize() for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        publish(spark, base, state)

    monkeypatch.setattr(versions, "publish", measuring)
    incremental.fold_raw(tempfile.mkdtemp(prefix="cached-"), 0, texts, None)
    assert 0 < cached[0] < 200 * 500 * 16 / 4


def test_deploy_twice_then_rebuild(spark, small):
    feeds, dims = _inputs(spark, small)
    root = tempfile.mkdtemp(prefix="deploy-")
    first = {r.table_name: r.row_count for r in build.deploy_build(spark, feeds, dims, root).collect()}
    assert len(first) == 13
    again = {r.table_name: r.row_count for r in build.deploy_build(spark, feeds, dims, root).collect()}
    assert again["sensor_raw"] == 2 * first["sensor_raw"] and again["sensor_readings"] == 2 * first["sensor_readings"]
    start_refresh(spark, root, trigger_seconds=1)
    rebuilt = {r.table_name: r.row_count for r in build.refresh_rebuild(spark, feeds, root).collect()}
    assert stop_streams(spark, root) == 1
    assert len(rebuilt) == 9 and rebuilt["sensor_raw"] == first["sensor_raw"]
    _matches(spark, root, small, "refresh")
    assert build.read_dimensions(spark, root)["dim_rack"].count() == 243
    nothing = {r.table_name: r.row_count for r in build.refresh_rebuild(spark, {"power": feeds["power"].limit(0)}, root).collect()}
    assert len(nothing) == 9 and set(nothing.values()) == {0}


def test_deploy_without_normal_readings(spark, small):
    # A made-up reading of a faulty sensor, and no power.
    raw = spark.createDataFrame([('{"rack_id":"R0001","status":"FAULT","value":1}',)], "raw_payload string")
    _, dims = _inputs(spark, small)
    counts = build.deploy_build(spark, {"sensor": raw}, dims, tempfile.mkdtemp(prefix="faulty-")).collect()
    assert len(counts) == 13 and {r.row_count for r in counts if r.table_name in ("sensor_readings", "rack_performance", "facility_summary")} == {0}


def test_load_dimensions_keeps_types_and_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="dims-")
    dims = {n: spark.createDataFrame([], s) for n, s in DIMENSION_SCHEMAS.items()}
    assert {r.table_name: r.row_count for r in build.load_dimensions(dims, root).collect()} == {n: 0 for n in DIMENSIONS}
    assert dict(build.read_dimensions(spark, root)["dim_facility"].dtypes)["floors"] == "int"


def test_rows_are_numbered_by_file_and_place(spark, tmp_path):
    for name, rows in (("a", range(3)), ("b", range(3, 5000))):
        spark.createDataFrame([(i,) for i in rows], "n int").coalesce(1).sortWithinPartitions("n").write.parquet(f"{tmp_path}/{name}")
    found = with_row_position(spark.read.parquet(f"{tmp_path}/a", f"{tmp_path}/b"), "pos")
    assert found.where("pos <> n").count() == 0 and found.count() == 5000


def test_rows_are_numbered_where_they_are_read(spark, sf01, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the feed were large
        with_row_position(read_feed(spark, sf01, "power", in_order=True), "pos").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_landed_rows_show_what_changed(spark, small):
    landed = os.path.join(small, "landing_log.parquet")
    out = jobs.refresh_existing_root(spark, small)
    old = {(r[0], r[1]): r[2] for r in rows_of(jobs.facility_summary(spark, small))}
    rows = rows_of(out)
    assert {(r[0], r[1]): r[6] for r in rows if r[6] is not None} == {k: v for k, v in old.items() if v is not None}
    power = gold.FACILITY_SUMMARY_SQL.replace("FROM power_raw", f"FROM (FROM power_raw UNION ALL SELECT raw_payload FROM '{landed}' WHERE feed = 'power')")
    both = power.replace("FROM sensor_raw", f"FROM (FROM sensor_raw UNION ALL SELECT raw_payload FROM '{landed}' WHERE feed = 'sensor')")
    assert_matches_sql(out.drop("previous_total_power_kw", "previous_pue"), small, both)


def test_json_arrays_land_by_element_and_other_deliveries_are_quarantined(spark):
    root = tempfile.mkdtemp(prefix="arrays-")
    # Made-up deliveries: two readings and a number, one reading on its own, broken text.
    texts = ['[{"rack_id":"R1","status":"Normal"},{"rack_id":"R2","status":"FAULT"},5]', '{"rack_id":"R3"}', "[{", None]
    landed = build.land_json_batches(spark.createDataFrame([(t,) for t in texts], "payloads string"), root, "sensor")
    assert landed.count() == 3
    start_refresh(spark, root, available_now=True, gold=False).awaitTermination()
    assert [r.rack_id for r in build.read_silver(spark, root, "sensor").collect()] == ["R1"]
    rejected = {(r.raw_payload, r.reason) for r in build.read_quarantine(spark, root).collect()}
    assert rejected == {(t, "not_array") for t in texts[1:]} | {("5", "not_object")}


def test_a_stream_goes_on_after_a_rebuild(spark, small):
    """The restarted stream itself folds in what lands later, under the profile of the rebuild."""
    landed = os.path.join(small, "landing_log.parquet")
    both = gold.RACK_PERFORMANCE_REFRESH_SQL
    for feed in ("sensor", "power"):
        both = both.replace(f"FROM {FEEDS[feed]}", f"FROM (FROM {FEEDS[feed]} UNION ALL SELECT raw_payload FROM '{landed}' WHERE feed = '{feed}')")
    assert_matches_sql(jobs.resume_after_rebuild(spark, small), small, both)


def test_slices_follow_the_stored_order(spark, tmp_path):
    spark.range(0, 10, 1, 4).selectExpr("cast(id as string) raw_payload").write.parquet(f"{tmp_path}/feed")
    feed = spark.read.parquet(f"{tmp_path}/feed")
    stored = [r.raw_payload for r in with_row_position(feed, "pos").orderBy("pos").collect()]
    for slices in (1, 3, 4, 12):
        found = [sorted(r.raw_payload for r in part.collect()) for part in consecutive_slices(feed, slices)]
        assert found == [sorted(stored[10 * i // slices:10 * (i + 1) // slices]) for i in range(slices)]
    assert [part.count() for part in consecutive_slices(feed.where("false"), 2)] == [0, 0]


def test_landed_files_hold_few_rows_each(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(build, "FILE_ROWS", 4)
    landed = build.land_raw_payloads(spark.range(0, 10, 1, 1).selectExpr("'{}' raw_payload"), str(tmp_path), "power")
    rows = landed.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in rows) == [2, 4, 4]
