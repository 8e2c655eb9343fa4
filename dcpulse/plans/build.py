"""Batch jobs that build the bronze, silver and gold tables under a root folder.

* :func:`land_raw_payloads` appends raw texts, unchanged, to a bronze table;
* :func:`load_dimensions` replaces the four dimension tables;
* :func:`refresh` brings all derived tables up to date with what has landed;
* :func:`deploy_build` is the first deployment: all of these;
* :func:`refresh_rebuild` starts over with the refresh profile.

A root has one set of tables, whoever keeps it current. Scheduled jobs and
running streams fold rows in by the same query with the same checkpoint (see
:mod:`dcpulse.streaming.jobs`), so every landed row counts once.

Bronze and derived tables lie in a numbered *generation* of the root. A rebuild
starts the next one, on fresh checkpoints; nothing of the old one is read again.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcpulse.functions.payload import NOT_OBJECT, reject_reason
from dcpulse.operators import gold, silver, views
from dcpulse.operators.silver import DEPLOY, REFRESH, check_profile
from dcpulse.plans import incremental
from dcpulse.plans.incremental import GOLD_TABLES, QUARANTINE, QUARANTINE_SCHEMA, SILVER_TABLES
from dcpulse.sources import versions
from dcpulse.sources.tables import (
    DIMENSION_SCHEMAS,
    DIMENSIONS,
    FEEDS,
    STORED_SCHEMAS,
    count_rows,
    flatten_payloads,
    read_stored,
    table_path,
    with_row_position,
)

CONTROL_SCHEMA = "generation INT, profile STRING"
#: Rows of a bronze file. Payloads pack so well that files of equal size would give a few tasks most rows to parse.
FILE_ROWS = 100_000


def _control(spark: SparkSession, root: str) -> tuple[int, str] | None:
    row = read_stored(spark, table_path(root, "control", "generations"), CONTROL_SCHEMA, "").orderBy(F.desc("generation")).first()
    return (row[0], row[1]) if row else None


def start_generation(spark: SparkSession, root: str, profile: str = DEPLOY) -> str:
    """Give the root a new set of tables, empty at first and kept with ``profile``; returns their folder."""
    check_profile(profile)
    known = _control(spark, root)
    number = known[0] + 1 if known else 0
    base = f"{root.rstrip('/')}/g{number}"
    for table in FEEDS.values():
        spark.sql("SELECT '' AS raw_payload LIMIT 0").write.mode("append").parquet(table_path(base, "bronze", table))
    spark.sql(f"SELECT {number} AS generation, '{profile}' AS profile").write.mode("append").parquet(table_path(root, "control", "generations"))
    return base


def current(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder of the root's current tables and the profile they are kept with; a new root gets its first ones."""
    known = _control(spark, root)
    return (f"{root.rstrip('/')}/g{known[0]}", known[1]) if known else (start_generation(spark, root), DEPLOY)


def land_raw_payloads(raw: DataFrame, root: str, feed: str) -> DataFrame:
    """Append every received text of one feed, unchanged, to its bronze table.

    The layer and table are created when missing. Nothing is parsed, trimmed,
    deduplicated or dropped; landing the same input twice stores it twice.
    Returns the bronze table.
    """
    base, _ = current(raw.sparkSession, root)
    rows = raw.select(F.col("raw_payload").cast("string")).write.mode("append").option("maxRecordsPerFile", FILE_ROWS)
    rows.parquet(table_path(base, "bronze", FEEDS[feed]))
    return read_bronze(raw.sparkSession, root, feed)


def land_json_batches(deliveries: DataFrame, root: str, feed: str) -> DataFrame:
    """Land deliveries (``payloads``) that each hold a JSON array of readings, one bronze row per element.

    Elements of any kind land as they are, repeats included. A delivery that is no JSON
    array goes to the quarantine whole. Not to be called while a stream runs on the root.
    Returns the bronze table.
    """
    spark = deliveries.sparkSession
    checked = silver.parsed(deliveries.select(F.col("payloads").alias("raw_payload")))
    reason = reject_reason(F.col("raw_payload"), F.col("payload"))
    array = (reason == NOT_OBJECT) & F.ltrim("raw_payload").startswith("[")
    checked = checked.select(F.col("raw_payload"), F.coalesce(array, F.lit(False)).alias("array"))
    base, _ = current(spark, root)
    state = versions.latest(spark, base)
    rejected = checked.where("not array").select(F.lit(feed).alias("feed"), "raw_payload", F.lit("not_array").alias("reason"))
    parts = versions.write(rejected, base, "quarantine", QUARANTINE, state.version + 1)
    bronze = land_raw_payloads(flatten_payloads(checked.where("array"), "raw_payload"), root, feed)
    if parts:
        versions.publish(spark, base, replace(state, version=state.version + 1).adding(parts))
    return bronze


def read_bronze(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """All rows landed so far in a bronze table."""
    return read_stored(spark, table_path(current(spark, root)[0], "bronze", FEEDS[feed]), "raw_payload STRING", "")


@dataclass(frozen=True)
class Snapshot:
    """The derived tables of a root as they stood at one moment, whatever is folded in since."""

    spark: SparkSession
    base: str
    profile: str
    state: versions.State

    def silver(self, feed: str) -> DataFrame:
        """The silver table of a feed, in the profile of the root."""
        name = SILVER_TABLES[feed]
        return versions.read(self.spark, self.base, self.state.of(name), incremental.silver_schemas(self.profile)[name])

    def quarantine(self) -> DataFrame:
        """Landed texts that are no JSON object: ``feed, raw_payload, reason``."""
        return versions.read(self.spark, self.base, self.state.of(QUARANTINE), QUARANTINE_SCHEMA)

    def gold(self, name: str, dated: bool = False) -> DataFrame:
        """A gold table; ``dated`` keeps the event date, by which date filters prune what is read."""
        return versions.read(self.spark, self.base, self.state.of(name), STORED_SCHEMAS[name], dated)


def snapshot(spark: SparkSession, root: str) -> Snapshot:
    """A handle on all derived tables of a root, consistent with each other."""
    base, profile = current(spark, root)
    return Snapshot(spark, base, profile, versions.latest(spark, base))


def read_silver(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The silver table of a feed as it stands, in the profile of the root."""
    return snapshot(spark, root).silver(feed)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed texts that are no JSON object: ``feed, raw_payload, reason``."""
    return snapshot(spark, root).quarantine()


def read_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A gold table of the root as it stands."""
    return snapshot(spark, root).gold(name)


def load_dimensions(dims: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the four dimension tables with exactly the given rows and declared types.

    An empty input gives an empty table that still exists. Returns one row
    per table: ``table_name, row_count``.
    """
    for name in DIMENSIONS:
        cols = [c.strip().split(" ") for c in DIMENSION_SCHEMAS[name].split(",")]
        dims[name].select(*[F.col(c).cast(t).alias(c) for c, t in cols]).write.mode("overwrite").parquet(table_path(root, "dimensions", name))
    spark = dims[DIMENSIONS[0]].sparkSession
    return count_rows(spark, list(read_dimensions(spark, root).items()))


def read_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_stored(spark, table_path(root, "dimensions", name), DIMENSION_SCHEMAS[name], "") for name in DIMENSIONS}


def refresh(spark: SparkSession, root: str) -> None:
    """Bring silver, quarantine and gold up to date with all rows that have landed, and gold with the dimension tables.

    Rows that were folded in before aren't read again, and only the days that new
    rows fall on, or on which racks sent readings that have moved since, are rewritten.
    """
    from dcpulse.streaming.jobs import start_refresh

    start_refresh(spark, root, available_now=True).awaitTermination()
    base, profile = current(spark, root)
    incremental.follow_dimensions(spark, base, read_dimensions(spark, root), profile)


def _table_counts(spark: SparkSession, root: str, dimensions: bool) -> DataFrame:
    tables = [(FEEDS[f], read_bronze(spark, root, f)) for f in FEEDS]
    now = snapshot(spark, root)
    tables += [(SILVER_TABLES[f], now.silver(f)) for f in FEEDS]
    tables += list(read_dimensions(spark, root).items()) if dimensions else []
    return count_rows(spark, tables + [(name, now.gold(name)) for name in GOLD_TABLES])


def deploy_build(spark: SparkSession, feeds: dict[str, DataFrame], dims: dict[str, DataFrame], root: str) -> DataFrame:
    """First deployment end to end, under ``root``.

    Lands the three feeds (appending), loads the dimensions, and brings silver
    (deploy profile), quarantine and gold up to date. Running it again lands the
    feeds again, and every table then reflects all bronze rows. Returns the 13
    written tables with their row counts.
    """
    for feed, raw in feeds.items():
        land_raw_payloads(raw, root, feed)
    load_dimensions(dims, root)
    refresh(spark, root)
    return _table_counts(spark, root, dimensions=True)


def refresh_rebuild(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Reset and reload an existing root with the refresh profile.

    Stops the streams running on this root, starts with empty tables on fresh
    checkpoints, reloads bronze with ``feeds`` and fills silver and gold again
    (all sensor statuses, facility power as mean times racks). Dimension tables
    are kept, and streams that were running run again. Returns the 9 bronze,
    silver and gold tables with their row counts.
    """
    from dcpulse.streaming.jobs import start_refresh, stop_streams

    running = stop_streams(spark, root)
    start_generation(spark, root, REFRESH)
    for feed, raw in feeds.items():
        land_raw_payloads(raw, root, feed)
    refresh(spark, root)
    if running:
        start_refresh(spark, root)
    return _table_counts(spark, root, dimensions=False)


def refresh_existing_root(spark: SparkSession, landed: DataFrame, root: str) -> DataFrame:
    """Land new rows (``feed``, ``raw_payload``) in a built root and bring all its tables up to date.

    Rows of unknown feeds are left out. Returns the facility summary with each
    hour's total power and PUE as they were before, NULL for new hours.
    """
    before = snapshot(spark, root)
    for feed in FEEDS:
        land_raw_payloads(landed.where(F.col("feed") == feed), root, feed)
    refresh(spark, root)
    return _beside_previous(before, snapshot(spark, root), "total_power_kw", "pue")


def refresh_after_dimension_change(spark: SparkSession, dims: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the dimension tables of a built root and bring its gold tables up to date with them.

    Nothing needs to land: days on which moved, new or removed racks sent readings are
    rolled up again from stored sums. Returns the facility summary with each hour's total
    power and active racks as they were before, NULL for hours that are new.
    """
    before = snapshot(spark, root)
    load_dimensions(dims, root)
    refresh(spark, root)
    return _beside_previous(before, snapshot(spark, root), "total_power_kw", "racks_active")


def dashboard_headlines(spark: SparkSession, root: str) -> DataFrame:
    """The opening numbers of all dashboard views, from one state of the stored gold tables of a built root."""
    now = snapshot(spark, root)
    facilities = views.facility_with_datacenter(now.gold("facility_summary", dated=True), read_dimensions(spark, root)["dim_facility"])
    return views.dashboard_headlines(now.gold("datacenter_efficiency", dated=True), facilities, now.gold("rack_performance", dated=True))


def _beside_previous(before: Snapshot, after: Snapshot, *measures: str) -> DataFrame:
    """The facility summary with some measures of an earlier state."""
    then = before.gold("facility_summary").select("facility_id", "time_window", *[F.col(c).alias(f"previous_{c}") for c in measures])
    now = after.gold("facility_summary")
    same = now["facility_id"].eqNullSafe(then["facility_id"]) & now["time_window"].eqNullSafe(then["time_window"])
    return now.join(then, same, "left").select(now["*"], *[f"previous_{c}" for c in measures])


def split_by_position(raw: DataFrame, split: int) -> tuple[DataFrame, DataFrame]:
    """Rows before position ``split`` (in stored order) and the rows from it on; ``raw`` must be a plain file scan."""
    numbered = with_row_position(raw, "row_position")
    return numbered.where(F.col("row_position") < split).drop("row_position"), numbered.where(F.col("row_position") >= split).drop("row_position")


# DuckDB statements of the jobs' outputs over the input tables.

def _sql_counts(tables: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in tables
    )


LAND_RAW_PAYLOADS_SQL = "SELECT raw_payload FROM sensor_raw"

LOAD_DIMENSIONS_SQL = _sql_counts([(d, f"SELECT * FROM {d}") for d in DIMENSIONS])

DEPLOY_BUILD_SQL = _sql_counts(
    [(FEEDS[f], f"SELECT * FROM {FEEDS[f]}") for f in FEEDS]
    + [("sensor_readings", silver.SILVER_SENSOR_READINGS_SQL), ("power_data", silver.SILVER_POWER_DATA_SQL),
       ("facility_readings", silver.SILVER_FACILITY_READINGS_SQL)]
    + [(d, f"SELECT * FROM {d}") for d in DIMENSIONS]
    + [("rack_performance", gold.RACK_PERFORMANCE_SQL), ("facility_summary", gold.FACILITY_SUMMARY_SQL),
       ("datacenter_efficiency", gold.DATACENTER_EFFICIENCY_SQL)]
)

REFRESH_REBUILD_SQL = _sql_counts(
    [(FEEDS[f], f"SELECT * FROM {FEEDS[f]}") for f in FEEDS]
    + [("sensor_readings", silver.SILVER_SENSOR_READINGS_ALL_SQL), ("power_data", silver.SILVER_POWER_DATA_SQL),
       ("facility_readings", silver.SILVER_FACILITY_READINGS_SQL)]
    + [("rack_performance", gold.RACK_PERFORMANCE_REFRESH_SQL),
       ("facility_summary", gold.FACILITY_SUMMARY_SCALED_SQL),
       ("datacenter_efficiency", gold.DATACENTER_EFFICIENCY_SQL)]
)

REFRESH_LATE_DATA_SQL = gold.DATACENTER_EFFICIENCY_SQL
