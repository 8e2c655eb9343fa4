"""The Structured Streaming query that keeps a root's tables current as its feeds grow.

The three bronze tables are read as file streams. ``foreachBatch`` folds each
micro-batch into silver, quarantine and gold with
:func:`dcpulse.plans.incremental.fold_raw`. The checkpoint records which bronze
files were read, so each lands exactly once across stops and restarts, and a
repeated micro-batch leaves the tables as they were. No watermark is used: rows
of any age revise their hour or day.

Why not a streaming aggregation: joining two windowed aggregates needs a
watermark, which drops late rows, and append mode withholds open windows;
streaming aggregates also reject exact distinct counts. Stored partials
sidestep all three and add up across batches.

The query is named after its root so :func:`stop_streams` can find it. One query
runs on a root at a time, as its checkpoint demands.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dcpulse.operators import gold as gold_sql
from dcpulse.operators import silver, views
from dcpulse.plans import incremental
from dcpulse.plans.build import current, read_dimensions
from dcpulse.sources.tables import FEEDS, table_path

DEFAULT_TRIGGER_SECONDS = 20
#: Bytes of each feed that one batch takes, so that its parsed rows fit on the executors' disks.
BATCH_BYTES = 64 << 30


def _name(root: str) -> str:
    return f"dcpulse[{root.rstrip('/')}]"


def stop_streams(spark: SparkSession, root: str, caught_up: bool = False) -> int:
    """Stop the active streaming queries of this root, with ``caught_up`` once all that has landed is in; returns how many."""
    own = [query for query in spark.streams.active if query.name == _name(root)]
    for query in own:
        if caught_up:
            query.processAllAvailable()
        query.stop()
    return len(own)


def start_refresh(
    spark: SparkSession,
    root: str,
    available_now: bool = False,
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
    gold: bool = True,
) -> StreamingQuery:
    """Fold everything that has landed under ``root``, and with ``available_now`` false also what will, into its tables.

    A large backlog is taken in several batches, each of a bounded number of files or else bytes of every feed.
    ``gold=False`` keeps silver and the quarantine only, which needs no dimension tables; gold catches up at
    the first batch or refresh without it.
    """
    base, profile = current(spark, root)
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", max_bytes_per_trigger)
    reader = spark.readStream.schema("raw_payload STRING").option(*limit)
    feeds = [
        reader.parquet(table_path(base, "bronze", table)).select(F.lit(feed).alias("feed"), "raw_payload") for feed, table in FEEDS.items()
    ]

    def fold(batch: DataFrame, batch_id: int) -> None:
        dims = read_dimensions(batch.sparkSession, root) if gold else None
        incremental.fold_raw(base, batch_id, batch, dims, profile)

    writer = (
        reduce(DataFrame.unionByName, feeds).writeStream.foreachBatch(fold).queryName(_name(root))
        .option("checkpointLocation", table_path(base, "checkpoints", "refresh"))
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**trigger).start()


# DuckDB statements of what each stream's table holds once its input is read:
# the same rows as the batch queries over the whole feeds.
STREAM_SILVER_SENSOR_SQL = silver.SILVER_SENSOR_READINGS_SQL
STREAM_SILVER_POWER_SQL = silver.SILVER_POWER_DATA_SQL
STREAM_SILVER_FACILITY_SQL = silver.SILVER_FACILITY_READINGS_SQL
STREAM_RACK_PERFORMANCE_SQL = gold_sql.RACK_PERFORMANCE_SQL
STREAM_FACILITY_SUMMARY_SQL = gold_sql.FACILITY_SUMMARY_SQL
STREAM_DATACENTER_EFFICIENCY_SQL = gold_sql.DATACENTER_EFFICIENCY_SQL
STREAM_RACK_ALERTS_SQL = views.STREAM_RACK_ALERTS_SQL
STREAM_BROKEN_SENSORS_SQL = views.STREAM_BROKEN_SENSORS_SQL
