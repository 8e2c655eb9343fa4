"""Folding newly landed rows into the silver, quarantine and gold tables of a root.

A batch of raw rows is parsed once. Its typed rows go to silver, texts that are
no object to the quarantine, and its readings are summed up by rack and hour.
These sums are added to those stored for the days that the batch touches, and only
those days of the gold tables are computed again, the NULL time like any day.

The stored sums know racks only. Which facility and datacenter a rack is in is looked
up when they are rolled up, and the hierarchy then used is stored beside them. Once
racks or facilities have changed, the days on which the racks concerned sent anything
are rolled up again from the sums, so gold follows the dimension tables without
reading a feed.

All of a batch's changes become one new state of the tables (see
:mod:`dcpulse.sources.versions`). A batch that runs again after a crash starts from
the state before it, or finds that it is already in.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcpulse.functions.time import utc_date
from dcpulse.operators import gold, silver
from dcpulse.operators.silver import DEPLOY, REFRESH
from dcpulse.sources import versions
from dcpulse.sources.tables import PARTITION_COLUMN, STORED_SCHEMAS
from dcpulse.sources.versions import Day, State

HOURS = ("sensor_hours", "power_hours")
GOLD_TABLES = ("rack_performance", "facility_summary", "datacenter_efficiency")
SILVER_TABLES = {"sensor": "sensor_readings", "power": "power_data", "facility": "facility_readings"}
QUARANTINE = "bad_payloads"
QUARANTINE_SCHEMA = "feed STRING, raw_payload STRING, reason STRING"
HIERARCHY = "hierarchy"
HIERARCHY_SCHEMA = "rack_id STRING, facility_id STRING, known BOOLEAN, datacenter_id STRING"


def silver_schemas(profile: str) -> dict[str, str]:
    """Columns of the silver tables by name; the sensor table has a status in the deploy profile only."""
    return {name: STORED_SCHEMAS["sensor_readings_all" if feed == "sensor" and profile == REFRESH else name] for feed, name in SILVER_TABLES.items()}


def _hierarchy(dims: dict[str, DataFrame]) -> DataFrame:
    """All that gold takes from the dimension tables: each rack's facility, whether that exists, and its datacenter."""
    facilities = dims["dim_facility"].select("facility_id", F.lit(True).alias("known"), "datacenter_id")
    return dims["dim_rack"].select("rack_id", "facility_id").join(facilities, "facility_id", "left").select("rack_id", "facility_id", "known", "datacenter_id")


def _fingerprint(hierarchy: DataFrame) -> str:
    """The same for the same rows in any order."""
    return str(tuple(hierarchy.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38)"))).first()))


def _days_of_moved(spark: SparkSession, base: str, state: State, hierarchy: DataFrame) -> set[Day]:
    """Days with readings of racks that the hierarchy places elsewhere than the stored one does."""
    old = versions.read(spark, base, state.of(HIERARCHY), HIERARCHY_SCHEMA)
    moved = old.exceptAll(hierarchy).unionByName(hierarchy.exceptAll(old)).select("rack_id").distinct()
    hours = [versions.read(spark, base, state.of(name), STORED_SCHEMAS[name], dated=True).select("rack_id", PARTITION_COLUMN) for name in HOURS]
    return {row[0] for row in reduce(DataFrame.unionByName, hours).join(moved, "rack_id", "left_semi").select(PARTITION_COLUMN).distinct().collect()}


def fold_readings(
    base: str, state: State, readings: dict[str, DataFrame], dims: dict[str, DataFrame], profile: str = DEPLOY,
) -> State:
    """Add silver ``readings`` (of 'sensor' and 'power', or neither) to the stored sums and bring gold up to date.

    ``state`` is the one being made; returns it with what changed.
    """
    spark, hierarchy = dims["dim_rack"].sparkSession, _hierarchy(dims)
    fingerprint, days = _fingerprint(hierarchy), set()
    if readings:
        new = {"sensor_hours": gold.sensor_hours(readings["sensor"]).persist(), "power_hours": gold.power_hours(readings["power"]).persist()}
        touched = reduce(DataFrame.unionByName, (hours.select(utc_date("time_window").alias("day")) for hours in new.values()))
        days = {row[0] for row in touched.distinct().collect()}
        for name, hours in new.items():
            old = state.of(name, days)
            merged = gold.merge_hours(versions.read(spark, base, old, STORED_SCHEMAS[name]).unionByName(hours))
            state = state.without(old).adding(versions.write(merged, base, "partials", name, state.version, "time_window"))
            hours.unpersist()
    if fingerprint != state.hierarchy:
        days |= _days_of_moved(spark, base, state, hierarchy) if state.hierarchy else set()
        state = replace(state, hierarchy=fingerprint).without(state.of(HIERARCHY))
        state = state.adding(versions.write(hierarchy, base, "partials", HIERARCHY, state.version))
    if not days:
        return state
    sensor, power = (gold.placed(versions.read(spark, base, state.of(name, days), STORED_SCHEMAS[name]), dims["dim_rack"]) for name in HOURS)
    tables = {
        "rack_performance": gold.rack_performance_from_partials(sensor, power),
        "facility_summary": gold.facility_summary_from_partials(sensor, power, dims["dim_facility"], profile),
        "datacenter_efficiency": gold.datacenter_efficiency_from_partials(power, dims["dim_facility"]),
    }
    for name, table in tables.items():
        state = state.without(state.of(name, days)).adding(versions.write(table, base, "gold", name, state.version, "time_window"))
    return state


def _all_readings(spark: SparkSession, base: str, state: State, profile: str) -> dict[str, DataFrame]:
    schemas = silver_schemas(profile)
    return {feed: versions.read(spark, base, state.of(SILVER_TABLES[feed]), schemas[SILVER_TABLES[feed]]) for feed in ("sensor", "power")}


def follow_dimensions(spark: SparkSession, base: str, dims: dict[str, DataFrame], profile: str = DEPLOY) -> None:
    """Bring gold up to date with the dimension tables, and with silver rows that were folded in without gold."""
    state = versions.latest(spark, base)
    if state.hierarchy != _fingerprint(_hierarchy(dims)):
        readings = {} if state.hierarchy else _all_readings(spark, base, state, profile)
        versions.publish(spark, base, fold_readings(base, replace(state, version=state.version + 1), readings, dims, profile))


def fold_raw(
    base: str, batch_id: int, batch: DataFrame, dims: dict[str, DataFrame] | None, profile: str = DEPLOY,
) -> None:
    """Bring silver, quarantine and, if dimensions are given, gold under ``base`` up to date with raw rows.

    ``batch`` has ``feed`` ('sensor', 'power' or 'facility') and ``raw_payload``. Batches
    are numbered upwards; one that is already in changes nothing.
    """
    spark = batch.sparkSession
    before = versions.latest(spark, base)
    if batch_id <= before.batch_id:
        return
    text = F.when(F.col("reason").isNotNull(), F.col("raw_payload"))  # of the others, only the fields are kept
    rows = silver.typed_feeds(batch).withColumn("raw_payload", text).persist()
    found = {tuple(row) for row in rows.select("feed", F.isnull("reason")).distinct().collect()}
    state = replace(before, version=before.version + 1, batch_id=batch_id)
    accepted = {feed: silver.of_feed(rows.where("reason is null"), feed, profile) for feed in SILVER_TABLES}
    for feed, name in SILVER_TABLES.items():
        if (feed, True) in found:
            state = state.adding(versions.write(accepted[feed], base, "silver", name, state.version, "timestamp"))
    if any(not valid for _, valid in found):
        rejected = rows.where("reason is not null").select("feed", "raw_payload", "reason")
        state = state.adding(versions.write(rejected, base, "quarantine", QUARANTINE, state.version))
    if dims:
        state = fold_readings(base, state, accepted if before.hierarchy else _all_readings(spark, base, state, profile), dims, profile)
    versions.publish(spark, base, state)
    rows.unpersist()
    versions.compact(spark, base, silver_schemas(profile) | {QUARANTINE: QUARANTINE_SCHEMA})
