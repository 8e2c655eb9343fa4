"""Versions of the derived tables under a folder, and the manifest that says which of them are live.

Every change writes new files, ``<layer>/<table>/version=<n>/event_date=<day>/``, and last
a manifest, ``manifests/<n>``, that names each table's live versions day by day. Files that
a manifest names are never written again. So a reader that holds one manifest sees one
consistent state of all tables while others follow, and a change that stops half-way
leaves everything as it was.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcpulse.sources.tables import PARTITION_COLUMN, by_day, table_path

Day = dt.date | None

_MANIFEST = f"layer STRING, name STRING, {PARTITION_COLUMN} DATE, version BIGINT, merged BIGINT, batch_id BIGINT, hierarchy STRING"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"
#: Live versions of similar size that a day may have before they are merged.
MERGED_AT = 8


@dataclass(frozen=True)
class Part:
    """The rows that one version holds of a table's day; ``merged`` batches went into them."""

    layer: str
    name: str
    day: Day
    version: int
    merged: int = 1


@dataclass(frozen=True)
class State:
    """One state of all tables: its number, the last batch in it, the hierarchy that gold follows, and the live parts."""

    version: int = -1
    batch_id: int = -1
    hierarchy: str | None = None
    parts: tuple[Part, ...] = ()

    def of(self, name: str, days: Iterable[Day] | None = None) -> list[Part]:
        return [p for p in self.parts if p.name == name and (days is None or p.day in days)]

    def adding(self, parts: Iterable[Part]) -> State:
        return replace(self, parts=(*self.parts, *parts))

    def without(self, parts: Iterable[Part]) -> State:
        gone = set(parts)
        return replace(self, parts=tuple(p for p in self.parts if p not in gone))


def _manifest(spark: SparkSession, base: str, version: int) -> DataFrame | None:
    try:
        return spark.read.schema(_MANIFEST).parquet(f"{base}/manifests/{version}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest(spark: SparkSession, base: str) -> State:
    """The newest complete state; an empty one while nothing has been written.

    Manifests are numbered without gaps, so the last one is found by doubling steps.
    """
    low, step = -1, 1
    while _manifest(spark, base, low + step):
        low, step = low + step, step * 2
    while step > 1:
        step //= 2
        low += step if _manifest(spark, base, low + step) else 0
    while low >= 0:
        rows = _manifest(spark, base, low).collect()
        if rows:  # a manifest that is still being written has none
            head = next(r for r in rows if r["name"] is None)
            return State(low, head["batch_id"], head["hierarchy"], tuple(Part(*r[:5]) for r in rows if r["name"] is not None))
        low -= 1
    return State()


def publish(spark: SparkSession, base: str, state: State) -> None:
    """Make a state the current one; its version must follow the newest."""
    rows = [(None, None, None, None, None, state.batch_id, state.hierarchy)]
    rows += [(p.layer, p.name, p.day, p.version, p.merged, None, None) for p in state.parts]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("overwrite").parquet(f"{base}/manifests/{state.version}")


def write(df: DataFrame, base: str, layer: str, name: str, version: int, time_col: str | None = None) -> list[Part]:
    """Write rows as a version of a table and return the days they fall on; without a time column all have none."""
    path = f"{table_path(base, layer, name)}/version={version}"
    if time_col:
        df = by_day(df, time_col)
    elif PARTITION_COLUMN not in df.columns:
        df = df.withColumn(PARTITION_COLUMN, F.lit(None).cast("date"))
    df.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)
    files = df.sparkSession.read.schema(f"{PARTITION_COLUMN} DATE").parquet(path).inputFiles()
    days = {re.search(f"{PARTITION_COLUMN}=([^/]+)/", file)[1] for file in files}
    return [Part(layer, name, None if day == _NO_DAY else dt.date.fromisoformat(day), version) for day in sorted(days)]


def read(spark: SparkSession, base: str, parts: list[Part], schema: str, dated: bool = False) -> DataFrame:
    """The rows of some parts of one table; ``dated`` keeps their event date."""
    if not parts:
        return spark.createDataFrame([], f"{schema}, {PARTITION_COLUMN} DATE" if dated else schema)
    folder = table_path(base, parts[0].layer, parts[0].name)
    paths = [f"{folder}/version={p.version}/{PARTITION_COLUMN}={p.day or _NO_DAY}" for p in parts]
    rows = spark.read.schema(f"{schema}, version BIGINT, {PARTITION_COLUMN} DATE").option("basePath", folder).parquet(*paths)
    return rows.drop("version") if dated else rows.drop("version", PARTITION_COLUMN)


def _tier(part: Part) -> int:
    return len(f"{part.merged:o}")  # parts of up to 7, 63, 511 ... batches


def compact(spark: SparkSession, base: str, schemas: dict[str, str]) -> State:
    """Merge the versions of every day that has gathered ``MERGED_AT`` of similar size; returns the state then.

    A row is written again once for each eightfold growth of its part, so a day has few
    files after any number of batches, and merging costs little. Rows stay as they are.
    """
    state = latest(spark, base)
    alike: dict[tuple, list[Part]] = {}
    for part in state.parts:
        if part.name in schemas:
            alike.setdefault((part.name, part.day, _tier(part)), []).append(part)
    full = [part for parts in alike.values() if len(parts) >= MERGED_AT for part in parts]
    if not full:
        return state
    merged = replace(state, version=state.version + 1).without(full)
    for name in {part.name for part in full}:
        old = [part for part in full if part.name == name]
        rows = read(spark, base, old, schemas[name], dated=True).hint("rebalance", F.col(PARTITION_COLUMN))
        new = write(rows, base, old[0].layer, name, merged.version)
        merged = merged.adding(replace(part, merged=sum(p.merged for p in old if p.day == part.day)) for part in new)
    publish(spark, base, merged)
    return merged
