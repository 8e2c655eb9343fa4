"""Where tables live and how they are read and written.

Input tables (raw feeds and dimensions) are single Parquet datasets named
``<dir>/<name>.parquet``. Tables this library writes live under a root
folder, one directory per layer: ``<root>/bronze/<name>``,
``<root>/silver/<name>``, ``<root>/gold/<name>`` and ``<root>/quarantine``.
Derived tables are partitioned by ``event_date``, a storage-only column
holding the UTC date of ``timestamp`` or ``time_window``. Tables read with it
let date filters prune whole folders, and late rows rewrite only the days they
touch.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dcpulse.functions.payload import accept_repeated_keys
from dcpulse.functions.time import utc_date

FEEDS = {"sensor": "sensor_raw", "power": "power_raw", "facility": "facility_raw"}
DIMENSIONS = ("dim_datacenter", "dim_facility", "dim_rack", "dim_sensor")
PARTITION_COLUMN = "event_date"

DIMENSION_SCHEMAS = {
    "dim_datacenter": "datacenter_id STRING, name STRING, location STRING",
    "dim_facility": "facility_id STRING, datacenter_id STRING, name STRING, floors INT",
    "dim_rack": "rack_id STRING, facility_id STRING, position STRING, capacity_kw DOUBLE",
    "dim_sensor": "sensor_id STRING, rack_id STRING, type STRING, unit STRING, calibration_date DATE",
}

# Column types of the tables this library writes, so they read back (even
# empty) without schema inference.
STORED_SCHEMAS = {
    "sensor_readings": "sensor_id STRING, rack_id STRING, type STRING, status STRING, unit STRING, "
                       "value DOUBLE, timestamp TIMESTAMP",
    "sensor_readings_all": "sensor_id STRING, rack_id STRING, type STRING, unit STRING, value DOUBLE, "
                           "timestamp TIMESTAMP",
    "power_data": "rack_id STRING, power_kw DOUBLE, voltage_v DOUBLE, current_a DOUBLE, cooling_kw DOUBLE, "
                  "timestamp TIMESTAMP",
    "facility_readings": "facility_id STRING, external_temp_c DOUBLE, external_humidity DOUBLE, "
                         "weather_condition STRING, power_status STRING, timestamp TIMESTAMP",
    "rack_performance": "facility_id STRING, rack_id STRING, time_window TIMESTAMP, avg_temp_c DOUBLE, "
                        "avg_humidity DOUBLE, avg_power_kw DOUBLE, avg_cooling_kw DOUBLE, pue DOUBLE, "
                        "efficiency DOUBLE",
    "facility_summary": "facility_id STRING, time_window TIMESTAMP, total_power_kw DOUBLE, avg_temp_c DOUBLE, "
                        "racks_active BIGINT, pue DOUBLE",
    "datacenter_efficiency": "datacenter_id STRING, time_window TIMESTAMP, total_power_kw DOUBLE, "
                             "it_load_kw DOUBLE, cooling_kw DOUBLE, pue DOUBLE, efficiency DOUBLE",
    "sensor_hours": "rack_id STRING, time_window TIMESTAMP, sensor_rows BIGINT, "
                       "temp_sum DOUBLE, temp_count BIGINT, humidity_sum DOUBLE, humidity_count BIGINT",
    "power_hours": "rack_id STRING, time_window TIMESTAMP, power_rows BIGINT, "
                      "power_sum DOUBLE, power_count BIGINT, cooling_sum DOUBLE, cooling_count BIGINT",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str, in_order: bool = False) -> DataFrame:
    """Read a raw feed ('sensor', 'power' or 'facility') as ``raw_payload``.

    With ``in_order`` the rows keep the stored order and partitioning (for
    row positions); otherwise a feed in too few splits is spread first.
    """
    raw = read_input(spark, data_dir, FEEDS[feed]).select("raw_payload")
    return raw if in_order else spread(raw)


def spread(raw: DataFrame) -> DataFrame:
    """Spread input that arrives in fewer splits than the cluster has cores.

    Parsing JSON is the CPU-heavy step; a feed stored as a few large row
    groups would otherwise be parsed by a few tasks. Large inputs already
    come in many splits and pass through unchanged, without a shuffle.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() >= cores:
        return raw
    return raw.repartition(cores)


def read_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dimension table with its declared column types."""
    schema = DIMENSION_SCHEMAS[name]
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    types = [c.strip().split(" ")[1] for c in schema.split(",")]
    df = read_input(spark, data_dir, name)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in zip(cols, types)])


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_stored(spark: SparkSession, path: str, schema: str, partitions: str = f"{PARTITION_COLUMN} DATE") -> DataFrame:
    """Read a table this library writes, with its known column types; empty while nothing has been written.

    Partition columns are read from the folder names and dropped.
    """
    full = f"{schema}, {partitions}" if partitions else schema
    try:
        return spark.read.schema(full).parquet(path).drop(*[c.split()[0] for c in partitions.split(", ") if c])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add the event date and bring each day's rows together, so that the files of a day follow its size.

    Large days are spread over several tasks and small ones share one.
    """
    return df.withColumn(PARTITION_COLUMN, utc_date(time_col)).hint("rebalance", F.col(PARTITION_COLUMN))


def store(df: DataFrame, root: str, layer: str, name: str, time_col: str, dated: bool = False) -> DataFrame:
    """Write a derived table, partitioned by event date, and return it as stored; ``dated`` keeps that date for date filters."""
    path, schema = table_path(root, layer, name), ", ".join(f"`{c}` {t}" for c, t in df.dtypes)
    by_day(df, time_col).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)
    return read_stored(df.sparkSession, path, f"{schema}, {PARTITION_COLUMN} DATE", "") if dated else read_stored(df.sparkSession, path, schema)


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's tables, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local session
    without that setting gets a folder of its own, which is also registered
    as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="dcpulse-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/dcpulse/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reusing ``spark.checkpoint.dir`` when set."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        spark.sparkContext.setCheckpointDir(base)
    else:
        work_root(spark, "checkpoint")


def count_rows(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named table with its row count: ``table_name, row_count``."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_row_position(df: DataFrame, col: str = "row_position") -> DataFrame:
    """Number the rows of a file scan from 0 in stored order: by file name, then by place in the file.

    Only the row count of each file is summed up in one task and sent to the others;
    the rows stay where they are read.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    sizes = tagged.groupBy("_file").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_file").withColumn(col, F.col("_offset") + F.col("_index")).drop("_file", "_index", "_offset")


def consecutive_slices(raw: DataFrame, slices: int) -> list[DataFrame]:
    """Cut a file scan into slices of equal row counts in stored order; each reads only the files that hold its rows."""
    n = raw.count()
    bounds = [(n * i // slices, n * (i + 1) // slices) for i in range(slices)]
    files = raw.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
    end = F.sum("rows").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, 0))
    files = files.select("file", (end - F.col("rows")).alias("start"), end.alias("end"))
    spans = []
    for first, last in bounds:
        inside = (F.col("start") < last) & (F.col("end") > first)
        spans += [agg(F.when(inside, F.struct("file", "start"))) for agg in (F.min, F.max)]
    found = files.agg(*[span.alias(f"s{i}") for i, span in enumerate(spans)]).first()
    out = []
    for i, (first, last) in enumerate(bounds):
        low, high = found[2 * i] or ("", 0), found[2 * i + 1] or ("", 0)
        numbered = with_row_position(raw.where(F.col("_metadata.file_path").between(low[0], high[0])), "_pos")
        out.append(numbered.where((F.col("_pos") >= first - low[1]) & (F.col("_pos") < last - low[1])).drop("_pos"))
    return out


def flatten_payloads(df: DataFrame, col: str = "payloads") -> DataFrame:
    """One ``raw_payload`` row per element of a JSON array text, ready to land in bronze.

    For feeds that deliver a batch of readings as one JSON array. Each element
    becomes its JSON text, in which numbers keep their value but not trailing
    zeros; an array inside the array stays one row. A text that is not an array, or an empty array, gives
    no rows.
    """
    accept_repeated_keys(df.sparkSession)
    texts, values = F.from_json(col, "array<string>"), F.from_json(col, "array<variant>")
    items = df.where(F.ltrim(col).startswith("[")).select(F.inline(F.arrays_zip(texts.alias("text"), values.alias("value"))))
    quoted = F.schema_of_variant("value") == "STRING"  # strings come without their quotes
    return items.select(F.when(quoted, F.to_json("value")).otherwise(F.coalesce("text", F.lit("null"))).alias("raw_payload"))
