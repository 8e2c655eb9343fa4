"""Spreading documents over shards of nearly equal bytes by sampled splitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dcpulse.sources.tables import ensure_checkpoint_dir

#: Bytes counted for each record besides its text.
RECORD_OVERHEAD = 16
#: Ranges that the keys are cut into for each shard, and keys drawn for each range.
RANGES_PER_SHARD, KEYS_PER_RANGE = 8, 32
#: Bytes of records that one range should hold at most.
RANGE_BYTES = 1 << 30


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus ``RECORD_OVERHEAD``) and ``text_crc32``.

    A null text counts as no bytes, so its size is the overhead and its CRC is 0.
    Columns of these names are replaced.
    """
    return docs.withColumns({
        "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD,
        "text_crc32": F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("long"),
    })


def _sort_key(doc_id: str) -> Column:
    """Equal texts lie side by side; within them the identifier's hash decides, so even they can be cut."""
    return F.shiftleft("text_crc32", 31).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << 31) - 1)))


def _draw(keys: DataFrame, rate: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys drawn with a chance of ``size * rate`` each, sorted, and the bytes each stands for."""
    chance = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / float(1 << 53)
    drawn = keys.where(chance < F.col("size") * rate).select("key", "size").toPandas().sort_values("key")
    return drawn["key"].to_numpy("int64"), np.maximum(drawn["size"].to_numpy("float64"), 1 / rate)


def _quantiles(key: np.ndarray, stands_for: np.ndarray, parts: int) -> np.ndarray:
    """Keys that cut what the drawn keys stand for into ``parts`` equal parts."""
    if not len(key):
        return key
    total = np.cumsum(stands_for)
    return np.unique(key[np.searchsorted(total, total[-1] * np.arange(1, parts) / parts)])


def _ranged(keys: DataFrame, cuts: np.ndarray) -> Column:
    """Number of the range that holds a key; a range starts at its cut."""
    held = keys.sparkSession.sparkContext.broadcast(cuts)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(held.value, key.to_numpy(), side="right").astype("int32"))

    return range_of("key")


def _split(keys: DataFrame, total: int, largest: int, parts: int, seed: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Cuts of the key range, and bytes and rows of each range.

    Ranges that the sample left overfull are sampled again and subdivided
    until each holds at most twice its share, a very large record or one key.
    """
    share = total / parts
    cuts = _quantiles(*_draw(keys, parts * KEYS_PER_RANGE / total, seed), parts)
    while True:
        ranged = keys.withColumn("range", _ranged(keys, cuts))
        loads = ranged.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")
        ).toPandas().set_index("range").sort_index()
        over = loads[(loads["bytes"] > 2 * share + largest) & (loads["low"] < loads["high"])]
        if over.empty:
            return cuts, loads
        seed += 1
        inside = ranged.where(F.col("range").isin([int(r) for r in over.index]))
        key, stands_for = _draw(inside, KEYS_PER_RANGE / share, seed)
        of = np.searchsorted(cuts, key, side="right")
        more = [over["low"].to_numpy("int64") + 1]
        for number, row in over.iterrows():
            more.append(_quantiles(key[of == number], stands_for[of == number], int(np.ceil(row["bytes"] / share))))
        cuts = np.unique(np.concatenate([cuts, *more]))


def place(records: DataFrame, shards: int = 40, doc_id: str = "doc_id", seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to measured records.

    The law is that shards have nearly equal bytes: taken in key order, a
    record goes where the middle of its bytes falls, so a shard differs from
    the mean by less than one record at either end. Keys are drawn with
    chances in proportion to size, their quantiles cut the records into
    ranges, and overfull ranges are cut again; each range is sorted by itself
    and starts at the bytes and rows of those before it. Copies of one text lie
    side by side but may be cut apart, so that no text overfills a shard.

    ``records`` needs ``size`` and ``text_crc32`` from ``measured``; all its
    columns are kept, and ``shard`` and ``slot`` are replaced. Repeated rows
    count one by one. With more shards than rows some shards stay empty; an
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(records.sparkSession)
    keys = records.select(_sort_key(doc_id).alias("key"), F.col(doc_id).alias("id"), "size").checkpoint()
    total, largest = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    if not total:
        return records.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    parts = max(shards * RANGES_PER_SHARD, -(-total // RANGE_BYTES))
    cuts, loads = _split(keys, total, largest, parts, seed)
    before = np.zeros((2, len(cuts) + 1), "int64")
    before[:, loads.index] = (loads[["bytes", "rows"]].cumsum() - loads[["bytes", "rows"]]).to_numpy().T
    held = keys.sparkSession.sparkContext.broadcast((cuts, before))

    @F.pandas_udf("range int, bytes long, rows long")
    def start_of(key: pd.Series) -> pd.DataFrame:
        cuts, before = held.value
        number = np.searchsorted(cuts, key.to_numpy(), side="right")
        return pd.DataFrame({"range": number.astype("int32"), "bytes": before[0, number], "rows": before[1, number]})

    def placed(rows: DataFrame, key: Column, identifier: Column, size: Column) -> DataFrame:
        rows = rows.select("*", key.alias("_key"))
        rows = rows.select("*", start_of("_key").alias("_start"))
        within = Window.partitionBy("_start.range").orderBy("_key", identifier, size)
        end = F.col("_start.bytes") + F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0))
        row = F.col("_start.rows") + F.row_number().over(within) - 1
        middle = (end - size / 2) * (shards / total)
        return rows.select("*", F.least(F.floor(middle), F.lit(shards - 1)).cast("int").alias("_shard"), row.alias("_row"))

    first = placed(keys, F.col("key"), F.col("id"), F.col("size")).groupBy("_shard").agg(F.min("_row")).collect()
    starts = F.create_map(*[F.lit(x) for pair in first for x in pair])
    whole = records.select(F.struct("*").alias("_record"))
    size, identifier = F.col("_record.size"), F.col(f"_record.`{doc_id}`")
    key = F.shiftleft("_record.text_crc32", 31).bitwiseOR(F.xxhash64(identifier).bitwiseAND(F.lit((1 << 31) - 1)))
    kept = [F.col(f"_record.`{c}`") for c in records.columns if c.lower() not in ("shard", "slot")]
    return placed(whole, key, identifier, size).select(
        *kept, F.col("_shard").alias("shard"), (F.col("_row") - starts[F.col("_shard")]).alias("slot")
    )
