"""Approximate statistics for sizes where exact answers cost a full shuffle.

* daily rack temperature percentiles with ``percentile_approx`` (a mergeable
  quantile sketch per group, rank error 1/``QUANTILE_ACCURACY`` of the rows);
* distinct payload texts (in hash buckets) and distinct reporting sensors with
  ``approx_count_distinct`` (HyperLogLog++, a few kilobytes per group).

Both sketches merge map-side, so no group's rows travel to one task and a
hot rack or feed costs no more shuffle than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dcpulse.functions.time import utc_date
from dcpulse.operators.dimensions import lookup, rack_facility

QUANTILES = [0.5, 0.95, 0.99]
QUANTILE_ACCURACY = 1000
# Distinct payloads are counted in hash buckets: texts of different buckets
# never coincide, so bucket counts add up, and each bucket's sketch merges in
# its own task instead of every map task's sketch meeting in one reducer.
PAYLOAD_BUCKETS = 256
PAYLOAD_BUCKET_RSD = 0.05
SENSOR_DISTINCT_RSD = 0.01


def approx_rack_temp_quantiles(sensors: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Approximate daily median, 95th and 99th percentile of each rack's temperatures."""
    temps = sensors.where(
        (F.col("type") == F.lit("temperature")) & F.col("value").isNotNull() & F.col("timestamp").isNotNull()
    ).select("rack_id", "value", utc_date("timestamp").alias("day"))
    known = lookup(temps, dim_rack.select("rack_id"), "rack_id", "left_semi")
    agg = known.groupBy("rack_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("value", QUANTILES, QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "rack_id", "day", "readings",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
    )


def approx_distinct_payloads(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: exact row count and estimated distinct raw texts (byte for byte).

    Texts are split into ``PAYLOAD_BUCKETS`` buckets by their hash and a small
    HyperLogLog++ sketch counts each bucket; the bucket estimates are summed.
    Bucket errors are independent, so the sum's relative error is about
    ``PAYLOAD_BUCKET_RSD / sqrt(PAYLOAD_BUCKETS)``.
    """
    parts = []
    for feed, raw in feeds.items():
        bucket = F.pmod(F.xxhash64("raw_payload"), F.lit(PAYLOAD_BUCKETS))
        per_bucket = raw.groupBy(bucket.alias("bucket")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("raw_payload", PAYLOAD_BUCKET_RSD).alias("distinct_estimate"),
        )
        parts.append(per_bucket.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("distinct_estimate"), F.lit(0)).cast("bigint").alias("distinct_estimate"),
        ).select(F.lit(feed).alias("feed"), "rows", "distinct_estimate"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_active_sensors(sensors_all: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Estimated distinct sensors reporting per facility and UTC day."""
    rows = sensors_all.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "sensor_id", "rack_id", utc_date("timestamp").alias("day")
    )
    j = lookup(rows, rack_facility(dim_rack), "rack_id")
    return j.groupBy("facility_id", "day").agg(
        F.approx_count_distinct("sensor_id", SENSOR_DISTINCT_RSD).alias("sensors_estimate")
    )
