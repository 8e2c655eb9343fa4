"""Queries behind the three dashboard views, over the gold tables.

Each view applies its filters in a fixed order, because defaults depend on
what earlier filters left:

* datacenter view: options and default dates come from the whole
  ``datacenter_efficiency`` table; then the datacenter selection AND the date
  range; then KPIs, trends and PUE bars;
* facility view: ``facility_with_datacenter``; scope (one datacenter or a list
  of facilities); default dates *of the scoped rows*; date range; then the
  summary, power-per-rack trend, PUE ranking, target flags and latest rows;
* rack view: default dates of ``rack_performance``; date range; alerts and
  broken sensors (no facility filter); facility options from the dated rows;
  facility selection; per-rack trends and axis ranges.

A date range keeps ``start 00:00 <= time_window <= end 00:00`` UTC, so on the
end day only its midnight window counts, and a NULL window is never kept.
A selection list of ``None`` keeps everything; an empty list keeps nothing.

Default date bounds are two scalars computed by a one-row aggregate; every
other step stays a lazy, distributed DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dcpulse.functions.metrics import safe_divide
from dcpulse.functions.time import between_midnights, midnight_utc, utc_date
from dcpulse.operators.dimensions import lookup
from dcpulse.operators.gold import (
    DATACENTER_EFFICIENCY_SQL,
    FACILITY_SUMMARY_SQL,
    RACK_PERFORMANCE_REFRESH_SQL,
    RACK_PERFORMANCE_SQL,
)
from dcpulse.sources.tables import PARTITION_COLUMN

DateLike = dt.date | str | None

ALERT_MAX_TEMP = 41.0
ALERT_MIN_EFFICIENCY = 0.69
PUE_TARGET = 1.5
LATEST_ROWS = 50
HOT_SPOT_Z = 2.0
HOT_SPOT_MIN_RACKS = 3

# Standard PUE bands, checked in order: label, upper limit, whether the
# limit itself belongs to the band, and description. Above 2.0 is Poor.
PUE_BANDS = [
    ("Excellent", 1.3, False, "State-of-the-art efficiency; minimal cooling overhead"),
    ("Good", 1.6, False, "Optimized operations with moderate overhead"),
    ("Moderate", 2.0, True, "Acceptable but with room for airflow and cooling improvement"),
    ("Poor", None, False, "High overhead; significant efficiency loss, requires optimization"),
]


def _as_date(d: DateLike) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


# ---------------------------------------------------------------- filters


def date_bounds(df: DataFrame, col: str = "time_window") -> tuple[dt.date | None, dt.date | None]:
    """First and last UTC date of a time column (NULLs ignored)."""
    row = df.agg(
        utc_date(F.min(col)).alias("first_date"), utc_date(F.max(col)).alias("last_date")
    ).first()
    return row["first_date"], row["last_date"]


def date_bounds_table(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, first_date, last_date`` of its time_window."""
    parts = [
        df.agg(
            utc_date(F.min("time_window")).alias("first_date"),
            utc_date(F.max("time_window")).alias("last_date"),
        ).select(F.lit(name).alias("table_name"), "first_date", "last_date")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_date_range(
    df: DataFrame, start: DateLike = None, end: DateLike = None, col: str = "time_window",
    whole_end_day: bool = False,
) -> DataFrame:
    """Keep rows with ``start 00:00 <= col <= end 00:00`` UTC.

    Missing bounds default to the first and last date of ``col`` in ``df``.
    With ``whole_end_day`` every hour of the end day is kept, not only its
    midnight. A table that comes with its event date is read for the days in
    question only; that column is dropped.
    """
    start, end = _as_date(start), _as_date(end)
    if start is None or end is None:
        first, last = date_bounds(df, col)
        start = first if start is None else start
        end = last if end is None else end
    if PARTITION_COLUMN in df.columns:
        df = df.where(F.col(PARTITION_COLUMN).between(F.lit(start), F.lit(end))).drop(PARTITION_COLUMN)
    if start is None or end is None:
        return df.where(F.lit(False))
    if whole_end_day:
        after = end + dt.timedelta(days=1)
        return df.where((F.col(col) >= midnight_utc(start)) & (F.col(col) < midnight_utc(after)))
    return df.where(between_midnights(col, start, end))


def filter_ids(df: DataFrame, col: str, ids: Sequence[str] | None) -> DataFrame:
    """Keep rows whose ``col`` is listed; ``None`` keeps all, an empty list none."""
    if ids is None:
        return df
    ids = list(ids)
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(ids))


def filter_facility_scope(
    df: DataFrame, datacenter: str | None = None, facilities: Sequence[str] | None = None
) -> DataFrame:
    """One datacenter by equality, or a list of facilities; never both."""
    if datacenter is not None and facilities is not None:
        raise ValueError("choose a datacenter or a list of facilities, not both")
    if datacenter is not None:
        return df.where(F.col("datacenter_id") == F.lit(datacenter))
    return filter_ids(df, "facility_id", facilities)


def order_by_time(df: DataFrame, descending: bool = False, *ties: str) -> DataFrame:
    """Sort on time_window (NULL last), then ascending tie-break columns."""
    t = F.desc_nulls_last("time_window") if descending else F.asc_nulls_last("time_window")
    return df.orderBy(t, *[F.asc_nulls_last(c) for c in ties])


def _per_rack_power(total: str = "total_power_kw", racks: str = "racks_active") -> Column:
    return safe_divide(F.col(total), F.col(racks).cast("double"))


# ---------------------------------------------------------- datacenter view


def datacenter_options(dc: DataFrame) -> DataFrame:
    """Distinct non-NULL datacenters on offer, whatever the time window."""
    return dc.where(F.col("datacenter_id").isNotNull()).select("datacenter_id").distinct()


def select_datacenter_days(
    dc: DataFrame,
    datacenters: Sequence[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """The datacenter view's filter: default dates from the whole table, then ids AND dates."""
    start, end = _as_date(start), _as_date(end)
    if start is None or end is None:
        first, last = date_bounds(dc)
        start, end = start or first, end or last
    return filter_date_range(filter_ids(dc, "datacenter_id", datacenters), start, end)


def datacenter_kpis(dc: DataFrame, datacenters=None, start=None, end=None) -> DataFrame:
    """One row: mean daily PUE and efficiency, total power and cooling (0 when none)."""
    kept = select_datacenter_days(dc, datacenters, start, end)
    return kept.agg(
        F.avg("pue").alias("avg_pue"),
        F.avg("efficiency").alias("avg_efficiency"),
        F.coalesce(F.sum("total_power_kw"), F.lit(0.0)).alias("total_power_kw"),
        F.coalesce(F.sum("cooling_kw"), F.lit(0.0)).alias("total_cooling_kw"),
    )


def datacenter_power_cooling_trend(dc: DataFrame, datacenters=None, start=None, end=None) -> DataFrame:
    """Daily total power and cooling per selected datacenter."""
    kept = select_datacenter_days(dc, datacenters, start, end)
    return order_by_time(kept.select("datacenter_id", "time_window", "total_power_kw", "cooling_kw"), False, "datacenter_id")


def datacenter_efficiency_trend(dc: DataFrame, datacenters=None, start=None, end=None) -> DataFrame:
    """Daily efficiency per selected datacenter."""
    kept = select_datacenter_days(dc, datacenters, start, end)
    return order_by_time(kept.select("datacenter_id", "time_window", "efficiency"), False, "datacenter_id")


def datacenter_avg_pue(dc: DataFrame, datacenters=None, start=None, end=None) -> DataFrame:
    """Mean of daily PUE per selected datacenter."""
    kept = select_datacenter_days(dc, datacenters, start, end)
    return kept.groupBy("datacenter_id").agg(F.avg("pue").alias("avg_pue"))


def _panel(df: DataFrame, panel: str, entity: str | None, metrics: Sequence[str], time: bool = True) -> DataFrame:
    """Unpivot a panel's rows into the long ``panel, entity_id, time_window, metric, value`` form."""
    ent = F.col(entity) if entity else F.lit(None).cast("string")
    tw = F.col("time_window") if time else F.lit(None).cast("timestamp")
    if not metrics:
        return df.select(
            F.lit(panel).alias("panel"), ent.alias("entity_id"), tw.alias("time_window"),
            F.lit(None).cast("string").alias("metric"), F.lit(None).cast("double").alias("value"),
        )
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(
        F.lit(panel).alias("panel"), ent.alias("entity_id"), tw.alias("time_window"), F.inline(pairs)
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bounds_panel(spark, first: dt.date | None, last: dt.date | None) -> DataFrame:
    rows = [("date_bounds", None, first, "first_date"), ("date_bounds", None, last, "last_date")]
    df = spark.createDataFrame(rows, "panel STRING, entity_id STRING, d DATE, metric STRING")
    return df.select(
        "panel", "entity_id",
        F.timestamp_micros(F.unix_date("d").cast("bigint") * F.lit(86_400_000_000)).alias("time_window"),
        "metric", F.lit(None).cast("double").alias("value"),
    )


def datacenter_tab(dc: DataFrame, datacenters=None, start=None, end=None) -> DataFrame:
    """The whole datacenter view for one selection, as long rows.

    Panels: ``options``, ``date_bounds``, ``kpis``, ``power_cooling_trend``,
    ``efficiency_trend`` and ``avg_pue``; columns ``panel, entity_id,
    time_window, metric, value``.
    """
    first, last = date_bounds(dc)
    start, end = _as_date(start) or first, _as_date(end) or last
    return _union([
        _panel(datacenter_options(dc), "options", "datacenter_id", [], time=False),
        _bounds_panel(dc.sparkSession, first, last),
        _panel(datacenter_kpis(dc, datacenters, start, end), "kpis", None,
               ["avg_pue", "avg_efficiency", "total_power_kw", "total_cooling_kw"], time=False),
        _panel(datacenter_power_cooling_trend(dc, datacenters, start, end), "power_cooling_trend",
               "datacenter_id", ["total_power_kw", "cooling_kw"]),
        _panel(datacenter_efficiency_trend(dc, datacenters, start, end), "efficiency_trend",
               "datacenter_id", ["efficiency"]),
        _panel(datacenter_avg_pue(dc, datacenters, start, end), "avg_pue", "datacenter_id",
               ["avg_pue"], time=False),
    ])


# ------------------------------------------------------------ facility view


def facility_with_datacenter(fac: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Facility summary rows with their datacenter, oldest first (NULL hour last)."""
    j = lookup(fac, dim_facility.select("facility_id", "datacenter_id"), "facility_id")
    out = j.select(
        "facility_id", "datacenter_id", "time_window", "total_power_kw", "avg_temp_c", "racks_active", "pue",
        *[c for c in fac.columns if c == PARTITION_COLUMN],
    )
    return order_by_time(out, False, "facility_id")


def facility_options(fwd: DataFrame) -> DataFrame:
    """Distinct (datacenter, facility) pairs on offer as scope choices."""
    return fwd.select("datacenter_id", "facility_id").distinct()


def select_facility_hours(
    fwd: DataFrame,
    datacenter: str | None = None,
    facilities: Sequence[str] | None = None,
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """The facility view's filter: scope first, then dates defaulting to the scoped rows."""
    return filter_date_range(filter_facility_scope(fwd, datacenter, facilities), start, end)


def facility_performance(fwd: DataFrame, datacenter=None, facilities=None, start=None, end=None) -> DataFrame:
    """Per facility in scope: summed power, mean temperature, racks and PUE, power per rack."""
    kept = select_facility_hours(fwd, datacenter, facilities, start, end)
    agg = kept.groupBy("facility_id").agg(
        F.coalesce(F.sum("total_power_kw"), F.lit(0.0)).alias("total_power_kw"),
        F.avg("avg_temp_c").alias("avg_temp_c"),
        F.avg("racks_active").alias("avg_racks_active"),
        F.avg("pue").alias("avg_pue"),
    )
    return agg.withColumn("avg_power_per_rack", _per_rack_power("total_power_kw", "avg_racks_active"))


def facility_power_per_rack(fwd: DataFrame, datacenter=None, facilities=None, start=None, end=None) -> DataFrame:
    """Hourly facility rows in scope with ``avg_power_per_rack`` added."""
    kept = select_facility_hours(fwd, datacenter, facilities, start, end)
    return kept.select(
        "facility_id", "time_window", "total_power_kw", "racks_active",
        _per_rack_power().alias("avg_power_per_rack"),
    )


def facility_rack_power_temp_trend(fwd: DataFrame, datacenter=None, facilities=None, start=None, end=None) -> DataFrame:
    """Hourly power per rack and mean temperature per facility in scope."""
    kept = select_facility_hours(fwd, datacenter, facilities, start, end)
    out = kept.select("facility_id", "time_window", _per_rack_power().alias("avg_power_per_rack"), "avg_temp_c")
    return order_by_time(out, False, "facility_id")


def facility_power_temp_trend(fac: DataFrame) -> DataFrame:
    """Hourly total power and mean temperature per facility over the whole summary."""
    out = fac.where(F.col("time_window").isNotNull()).select(
        "facility_id", "time_window", "total_power_kw", "avg_temp_c"
    )
    return order_by_time(out, False, "facility_id")


def facility_kpis(fac: DataFrame) -> DataFrame:
    """One row of plain means over the whole summary, NULL-hour rows included."""
    return fac.agg(
        F.avg("total_power_kw").alias("avg_total_power_kw"),
        F.avg("avg_temp_c").alias("avg_temp_c"),
        F.avg("pue").alias("avg_pue"),
        F.avg("racks_active").alias("avg_racks_active"),
    )


def facility_avg_pue(fwd: DataFrame, datacenter=None, facilities=None, start=None, end=None) -> DataFrame:
    """Mean hourly PUE per facility in scope."""
    kept = select_facility_hours(fwd, datacenter, facilities, start, end)
    return kept.groupBy("facility_id").agg(F.avg("pue").alias("avg_pue"))


def facility_pue_ranking(fwd: DataFrame, datacenter=None, facilities=None, start=None, end=None) -> DataFrame:
    """Facilities in scope by mean PUE, most efficient first, numbered from 1.

    The ranking window runs over one row per facility, a set bounded by the
    facility dimension, so its single partition stays small.
    """
    per = facility_avg_pue(fwd, datacenter, facilities, start, end)
    w = Window.orderBy(F.asc_nulls_last("avg_pue"), F.asc("facility_id"))
    return per.select(F.row_number().over(w).alias("position"), "facility_id", "avg_pue").orderBy("position")


def pue_vs_target(fwd: DataFrame, datacenter=None, facilities=None, start=None, end=None,
                  target: float = PUE_TARGET) -> DataFrame:
    """Flag each facility in scope as efficient when its mean PUE is below ``target``."""
    per = facility_avg_pue(fwd, datacenter, facilities, start, end)
    return per.withColumn("efficient", F.col("avg_pue") < F.lit(float(target)))


def pue_band(col: Column) -> tuple[Column, Column]:
    """Rating label and description for a PUE value; NULL stays NULL."""
    label = desc = None
    for name, limit, inclusive, text in PUE_BANDS:
        if limit is None:
            cond = col.isNotNull()
        else:
            cond = col <= F.lit(limit) if inclusive else col < F.lit(limit)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        desc = F.when(cond, F.lit(text)) if desc is None else desc.when(cond, F.lit(text))
    return label, desc


def pue_rating(fwd: DataFrame, datacenter=None, facilities=None, start=None, end=None) -> DataFrame:
    """Each facility's mean PUE with its efficiency band and description."""
    per = facility_avg_pue(fwd, datacenter, facilities, start, end)
    label, desc = pue_band(F.col("avg_pue"))
    return per.select("facility_id", "avg_pue", label.alias("rating"), desc.alias("description"))


def facility_latest(fwd: DataFrame, datacenter=None, facilities=None, start=None, end=None,
                    k: int = LATEST_ROWS) -> DataFrame:
    """The ``k`` newest facility-hours in scope across all facilities (a top-k)."""
    kept = select_facility_hours(fwd, datacenter, facilities, start, end)
    out = kept.select(
        "facility_id", "datacenter_id", "time_window", "total_power_kw", "avg_temp_c",
        "racks_active", "pue", _per_rack_power().alias("avg_power_per_rack"),
    )
    return out.orderBy(F.desc_nulls_last("time_window"), F.asc("facility_id")).limit(int(k))


def facility_chart_extents(fwd: DataFrame, datacenter=None, facilities=None, start=None, end=None) -> DataFrame:
    """Padded axis ranges of power per rack (x0.9, x1.05) and temperature (-1, +1)."""
    kept = select_facility_hours(fwd, datacenter, facilities, start, end)
    ppr = _per_rack_power()
    return kept.agg(
        (F.min(ppr) * F.lit(0.9)).alias("power_lo"),
        (F.max(ppr) * F.lit(1.05)).alias("power_hi"),
        (F.min("avg_temp_c") - F.lit(1.0)).alias("temp_lo"),
        (F.max("avg_temp_c") + F.lit(1.0)).alias("temp_hi"),
    )


def facility_tab(fwd: DataFrame, datacenter=None, facilities=None, start=None, end=None) -> DataFrame:
    """The whole facility view for one selection, as long rows.

    Panels: ``options``, ``date_bounds`` (of the scoped rows), ``performance``,
    ``power_per_rack``, ``pue_ranking``, ``pue_vs_target``, ``latest`` and
    ``chart_extents``.
    """
    scoped = filter_facility_scope(fwd, datacenter, facilities)
    first, last = date_bounds(scoped)
    start, end = _as_date(start) or first, _as_date(end) or last
    args = (datacenter, facilities, start, end)
    target = pue_vs_target(fwd, *args).withColumn("efficient", F.col("efficient").cast("double"))
    return _union([
        _panel(facility_options(fwd), "options", "facility_id", [], time=False),
        _bounds_panel(fwd.sparkSession, first, last),
        _panel(facility_performance(fwd, *args), "performance", "facility_id",
               ["total_power_kw", "avg_temp_c", "avg_racks_active", "avg_pue", "avg_power_per_rack"], time=False),
        _panel(facility_rack_power_temp_trend(fwd, *args), "power_per_rack", "facility_id",
               ["avg_power_per_rack", "avg_temp_c"]),
        _panel(facility_pue_ranking(fwd, *args), "pue_ranking", "facility_id", ["position", "avg_pue"], time=False),
        _panel(target, "pue_vs_target", "facility_id", ["avg_pue", "efficient"], time=False),
        _panel(facility_latest(fwd, *args), "latest", "facility_id",
               ["total_power_kw", "avg_temp_c", "racks_active", "pue", "avg_power_per_rack"]),
        _panel(facility_chart_extents(fwd, *args), "chart_extents", None,
               ["power_lo", "power_hi", "temp_lo", "temp_hi"], time=False),
    ])


# ---------------------------------------------------------------- rack view


def select_rack_hours(rp: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The rack view's date filter, defaulting to the table's first and last date."""
    return filter_date_range(rp, start, end)


def alert_rows(rp: DataFrame, max_temp: float = ALERT_MAX_TEMP,
               min_efficiency: float = ALERT_MIN_EFFICIENCY) -> DataFrame:
    """Rack-hours hotter than ``max_temp`` or below ``min_efficiency`` (strict), newest first."""
    hot = F.coalesce(F.col("avg_temp_c") > F.lit(float(max_temp)), F.lit(False))
    weak = F.coalesce(F.col("efficiency") < F.lit(float(min_efficiency)), F.lit(False))
    out = rp.where(hot | weak).select(
        "facility_id", "rack_id", "time_window", "avg_temp_c", "efficiency", "pue"
    )
    return order_by_time(out, True, "facility_id", "rack_id")


def rack_alerts(rp: DataFrame, start=None, end=None, max_temp: float = ALERT_MAX_TEMP,
                min_efficiency: float = ALERT_MIN_EFFICIENCY) -> DataFrame:
    """Alert rack-hours within the date range (no facility filter)."""
    return alert_rows(select_rack_hours(rp, start, end), max_temp, min_efficiency)


def broken_rows(rp: DataFrame) -> DataFrame:
    """Rack-hours whose mean temperature, mean power, efficiency or PUE is exactly 0."""
    zero = F.lit(False)
    for c in ("avg_temp_c", "avg_power_kw", "efficiency", "pue"):
        zero = zero | F.coalesce(F.col(c) == F.lit(0.0), F.lit(False))
    return rp.where(zero).select(
        "facility_id", "rack_id", "time_window", "avg_temp_c", "avg_power_kw", "efficiency", "pue"
    )


def broken_sensors(rp: DataFrame, start=None, end=None) -> DataFrame:
    """Broken-sensor rack-hours within the date range (no facility filter)."""
    return broken_rows(select_rack_hours(rp, start, end))


def rack_hot_spots(rp: DataFrame, min_z: float = HOT_SPOT_Z, min_racks: int = HOT_SPOT_MIN_RACKS) -> DataFrame:
    """Rack-hours much hotter than the other racks of their facility in the same hour.

    Over the rack-hours of one facility and hour with a mean temperature
    (at least ``min_racks`` of them), a rack is a hot spot when its
    temperature lies more than ``min_z`` population standard deviations above
    the facility-hour mean. Each window holds one facility's racks for one
    hour, so its size is bounded by the rack dimension, not by the readings.
    Newest first, then facility and rack.
    """
    measured = rp.where(F.col("avg_temp_c").isNotNull() & F.col("time_window").isNotNull())
    w = Window.partitionBy("facility_id", "time_window")
    scored = measured.select(
        "facility_id", "rack_id", "time_window", "avg_temp_c",
        F.count(F.lit(1)).over(w).alias("racks"),
        F.avg("avg_temp_c").over(w).alias("facility_mean_temp"),
        F.stddev_pop("avg_temp_c").over(w).alias("sd"),
    )
    z = F.try_divide(F.col("avg_temp_c") - F.col("facility_mean_temp"), F.nullif(F.col("sd"), F.lit(0.0)))
    hot = scored.where((F.col("racks") >= int(min_racks)) & (z > F.lit(float(min_z)))).select(
        "facility_id", "rack_id", "time_window", "avg_temp_c", "facility_mean_temp", z.alias("z_score")
    )
    return order_by_time(hot, True, "facility_id", "rack_id")


def rack_facility_options(rp: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct facilities among the rack-hours left by the date filter."""
    return select_rack_hours(rp, start, end).select("facility_id").distinct()


def select_rack_facilities(rp: DataFrame, facilities=None, start=None, end=None) -> DataFrame:
    return filter_ids(select_rack_hours(rp, start, end), "facility_id", facilities)


def rack_temperature_trend(rp: DataFrame, facilities=None, start=None, end=None) -> DataFrame:
    """Hourly mean temperature per rack for the selected facilities and dates."""
    kept = select_rack_facilities(rp, facilities, start, end)
    return order_by_time(kept.select("facility_id", "rack_id", "time_window", "avg_temp_c"), False, "rack_id")


def rack_efficiency_trend(rp: DataFrame, facilities=None, start=None, end=None) -> DataFrame:
    """Hourly efficiency per rack for the selected facilities and dates."""
    kept = select_rack_facilities(rp, facilities, start, end)
    return order_by_time(kept.select("facility_id", "rack_id", "time_window", "efficiency"), False, "rack_id")


def rack_chart_extents(rp: DataFrame, facilities=None, start=None, end=None) -> DataFrame:
    """Axis ranges of temperature (-1, +1) and efficiency (-0.05, +0.05); 0 and 1 when empty."""
    kept = select_rack_facilities(rp, facilities, start, end)
    agg = kept.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("avg_temp_c").alias("t0"), F.max("avg_temp_c").alias("t1"),
        F.min("efficiency").alias("e0"), F.max("efficiency").alias("e1"),
    )
    empty = F.col("n") == 0
    return agg.select(
        F.when(empty, F.lit(0.0)).otherwise(F.col("t0") - 1.0).alias("temp_lo"),
        F.when(empty, F.lit(1.0)).otherwise(F.col("t1") + 1.0).alias("temp_hi"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("e0") - 0.05).alias("eff_lo"),
        F.when(empty, F.lit(1.0)).otherwise(F.col("e1") + 0.05).alias("eff_hi"),
    )


def selection_counts(rp: DataFrame, rp_broken: DataFrame, fwd: DataFrame, start=None, end=None,
                     max_temp: float = ALERT_MAX_TEMP, min_efficiency: float = ALERT_MIN_EFFICIENCY,
                     datacenter=None, facilities=None, facility_start=None, facility_end=None) -> DataFrame:
    """One row: alert rows, broken-sensor rows and facilities selected in the facility view."""
    counts = [
        ("alert_rows", rack_alerts(rp, start, end, max_temp, min_efficiency).select(F.lit(1).alias("x"))),
        ("broken_rows", broken_sensors(rp_broken, start, end).select(F.lit(1).alias("x"))),
        ("facilities_selected",
         select_facility_hours(fwd, datacenter, facilities, facility_start, facility_end)
         .select("facility_id").distinct().select(F.lit(1).alias("x"))),
    ]
    tagged = _union([df.select(F.lit(name).alias("k"), "x") for name, df in counts])
    return tagged.agg(*[
        F.count(F.when(F.col("k") == name, F.lit(1))).cast("bigint").alias(name) for name, _ in counts
    ])


def rack_tab(rp: DataFrame, rp_broken: DataFrame, facilities=None, start=None, end=None) -> DataFrame:
    """The whole rack view for one selection, as long rows.

    Panels: ``date_bounds``, ``alerts``, ``broken_sensors``, ``facility_options``,
    ``temperature_trend``, ``efficiency_trend`` and ``chart_extents``.
    """
    first, last = date_bounds(rp)
    start, end = _as_date(start) or first, _as_date(end) or last
    return _union([
        _bounds_panel(rp.sparkSession, first, last),
        _panel(rack_alerts(rp, start, end), "alerts", "rack_id", ["avg_temp_c", "efficiency", "pue"]),
        _panel(broken_sensors(rp_broken, start, end), "broken_sensors", "rack_id",
               ["avg_temp_c", "avg_power_kw", "efficiency", "pue"]),
        _panel(rack_facility_options(rp, start, end), "facility_options", "facility_id", [], time=False),
        _panel(rack_temperature_trend(rp, facilities, start, end), "temperature_trend", "rack_id", ["avg_temp_c"]),
        _panel(rack_efficiency_trend(rp, facilities, start, end), "efficiency_trend", "rack_id", ["efficiency"]),
        _panel(rack_chart_extents(rp, facilities, start, end), "chart_extents", None,
               ["temp_lo", "temp_hi", "eff_lo", "eff_hi"], time=False),
    ])


# ---------------------------------------------------------------- all views


def dashboard_headlines(dc: DataFrame, fwd: DataFrame, rp: DataFrame) -> DataFrame:
    """The opening numbers of all three views at their default selection: ``view, item, measure, value``.

    The datacenter view's KPIs and each datacenter's mean PUE, each facility's
    performance, and how many alerts and broken sensors the rack view lists. A
    number that is NULL has its row too.
    """
    def long(df: DataFrame, view: str, measures: Sequence[str], item: str | None = None) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return df.select(F.lit(view).alias("view"), (F.col(item) if item else F.lit(None).cast("string")).alias("item"), F.inline(pairs))

    kpis, performance = datacenter_kpis(dc), facility_performance(fwd)
    hours = select_rack_hours(rp)
    counts = alert_rows(hours).agg(F.count("*").alias("alert_rows")), broken_rows(hours).agg(F.count("*").alias("broken_rows"))
    return _union([
        long(kpis, "datacenter", kpis.columns),
        long(datacenter_avg_pue(dc), "datacenter", ["avg_pue"], "datacenter_id"),
        long(performance, "facility", performance.columns[1:], "facility_id"),
        *[long(df, "rack", df.columns) for df in counts],
    ])


# DuckDB statements of the same view results over the raw tables. Default
# date bounds are the first and last date of the (scoped) input rows.

def _sql_dated(table_sql: str) -> str:
    return (
        f"SELECT t.* FROM ({table_sql}) t, (SELECT CAST(min(time_window) AS DATE) AS lo, "
        f"CAST(max(time_window) AS DATE) AS hi FROM ({table_sql})) b "
        f"WHERE t.time_window BETWEEN CAST(b.lo AS TIMESTAMP) AND CAST(b.hi AS TIMESTAMP)"
    )


def _sql_ppr(total: str = "total_power_kw", racks: str = "racks_active") -> str:
    return f"CAST({total} AS DOUBLE) / NULLIF(CAST({racks} AS DOUBLE), 0)"


_DC = DATACENTER_EFFICIENCY_SQL
_DC_KEPT = _sql_dated(_DC)

DATACENTER_OPTIONS_SQL = f"SELECT DISTINCT datacenter_id FROM ({_DC}) WHERE datacenter_id IS NOT NULL"

DATE_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(min(time_window) AS DATE) AS first_date, "
    f"CAST(max(time_window) AS DATE) AS last_date FROM ({sql})"
    for name, sql in [("rack_performance", RACK_PERFORMANCE_SQL), ("facility_summary", FACILITY_SUMMARY_SQL),
                      ("datacenter_efficiency", DATACENTER_EFFICIENCY_SQL)]
)

DATACENTER_KPIS_SQL = f"""SELECT avg(pue) AS avg_pue, avg(efficiency) AS avg_efficiency,
  coalesce(sum(total_power_kw), 0) AS total_power_kw, coalesce(sum(cooling_kw), 0) AS total_cooling_kw
FROM ({_DC_KEPT})"""

DATACENTER_POWER_COOLING_TREND_SQL = f"""SELECT datacenter_id, time_window, total_power_kw, cooling_kw
FROM ({_DC_KEPT}) ORDER BY time_window, datacenter_id"""

DATACENTER_EFFICIENCY_TREND_SQL = f"""SELECT datacenter_id, time_window, efficiency
FROM ({_DC_KEPT}) ORDER BY time_window, datacenter_id"""

DATACENTER_AVG_PUE_SQL = f"SELECT datacenter_id, avg(pue) AS avg_pue FROM ({_DC_KEPT}) GROUP BY datacenter_id"

_FWD = f"""SELECT s.facility_id, f.datacenter_id, s.time_window, s.total_power_kw, s.avg_temp_c, s.racks_active, s.pue
FROM ({FACILITY_SUMMARY_SQL}) s JOIN dim_facility f ON s.facility_id = f.facility_id"""
_FWD_KEPT = _sql_dated(_FWD)

FACILITY_WITH_DATACENTER_SQL = f"SELECT * FROM ({_FWD}) ORDER BY time_window NULLS LAST, facility_id"

FACILITY_OPTIONS_SQL = f"SELECT DISTINCT datacenter_id, facility_id FROM ({_FWD})"

FACILITY_PERFORMANCE_SQL = f"""SELECT facility_id, total_power_kw, avg_temp_c, avg_racks_active, avg_pue,
  total_power_kw / NULLIF(avg_racks_active, 0) AS avg_power_per_rack
FROM (SELECT facility_id, coalesce(sum(total_power_kw), 0) AS total_power_kw, avg(avg_temp_c) AS avg_temp_c,
  avg(racks_active) AS avg_racks_active, avg(pue) AS avg_pue FROM ({_FWD_KEPT}) GROUP BY facility_id)"""

FACILITY_POWER_PER_RACK_SQL = f"""SELECT facility_id, time_window, total_power_kw, racks_active,
  {_sql_ppr()} AS avg_power_per_rack FROM ({_FWD_KEPT})"""

FACILITY_RACK_POWER_TEMP_TREND_SQL = f"""SELECT facility_id, time_window, {_sql_ppr()} AS avg_power_per_rack, avg_temp_c
FROM ({_FWD_KEPT}) ORDER BY time_window, facility_id"""

FACILITY_POWER_TEMP_TREND_SQL = f"""SELECT facility_id, time_window, total_power_kw, avg_temp_c
FROM ({FACILITY_SUMMARY_SQL}) WHERE time_window IS NOT NULL ORDER BY time_window, facility_id"""

FACILITY_KPIS_SQL = f"""SELECT avg(total_power_kw) AS avg_total_power_kw, avg(avg_temp_c) AS avg_temp_c,
  avg(pue) AS avg_pue, avg(racks_active) AS avg_racks_active FROM ({FACILITY_SUMMARY_SQL})"""

FACILITY_AVG_PUE_SQL = f"SELECT facility_id, avg(pue) AS avg_pue FROM ({_FWD_KEPT}) GROUP BY facility_id"

FACILITY_PUE_RANKING_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY avg_pue ASC NULLS LAST, facility_id) AS INTEGER)
  AS position, facility_id, avg_pue FROM ({FACILITY_AVG_PUE_SQL}) ORDER BY position"""

PUE_VS_TARGET_SQL = f"SELECT facility_id, avg_pue, avg_pue < {PUE_TARGET} AS efficient FROM ({FACILITY_AVG_PUE_SQL})"

PUE_RATING_SQL = f"""SELECT facility_id, avg_pue,
  CASE WHEN avg_pue < 1.3 THEN '{PUE_BANDS[0][0]}' WHEN avg_pue < 1.6 THEN '{PUE_BANDS[1][0]}'
       WHEN avg_pue <= 2.0 THEN '{PUE_BANDS[2][0]}' WHEN avg_pue > 2.0 THEN '{PUE_BANDS[3][0]}' END AS rating,
  CASE WHEN avg_pue < 1.3 THEN '{PUE_BANDS[0][3]}' WHEN avg_pue < 1.6 THEN '{PUE_BANDS[1][3]}'
       WHEN avg_pue <= 2.0 THEN '{PUE_BANDS[2][3]}' WHEN avg_pue > 2.0 THEN '{PUE_BANDS[3][3]}' END AS description
FROM ({FACILITY_AVG_PUE_SQL})"""

FACILITY_LATEST_SQL = f"""SELECT facility_id, datacenter_id, time_window, total_power_kw, avg_temp_c, racks_active, pue,
  {_sql_ppr()} AS avg_power_per_rack FROM ({_FWD_KEPT})
ORDER BY time_window DESC, facility_id LIMIT {LATEST_ROWS}"""

FACILITY_CHART_EXTENTS_SQL = f"""SELECT min({_sql_ppr()}) * 0.9 AS power_lo, max({_sql_ppr()}) * 1.05 AS power_hi,
  min(avg_temp_c) - 1 AS temp_lo, max(avg_temp_c) + 1 AS temp_hi FROM ({_FWD_KEPT})"""

_RP_KEPT = _sql_dated(RACK_PERFORMANCE_SQL)
_RP_REFRESH_KEPT = _sql_dated(RACK_PERFORMANCE_REFRESH_SQL)

RACK_PERFORMANCE_NEWEST_FIRST_SQL = f"""SELECT * FROM ({RACK_PERFORMANCE_SQL})
ORDER BY time_window DESC NULLS LAST, facility_id, rack_id"""

RACK_ALERTS_SQL = f"""SELECT facility_id, rack_id, time_window, avg_temp_c, efficiency, pue FROM ({_RP_KEPT})
WHERE avg_temp_c > {ALERT_MAX_TEMP} OR efficiency < {ALERT_MIN_EFFICIENCY}
ORDER BY time_window DESC, facility_id, rack_id"""

_BROKEN = "avg_temp_c = 0 OR avg_power_kw = 0 OR efficiency = 0 OR pue = 0"

BROKEN_SENSORS_SQL = f"""SELECT facility_id, rack_id, time_window, avg_temp_c, avg_power_kw, efficiency, pue
FROM ({_RP_REFRESH_KEPT}) WHERE {_BROKEN}"""

RACK_FACILITY_OPTIONS_SQL = f"SELECT DISTINCT facility_id FROM ({_RP_KEPT})"

RACK_TEMPERATURE_TREND_SQL = f"""SELECT facility_id, rack_id, time_window, avg_temp_c FROM ({_RP_KEPT})
ORDER BY time_window, rack_id"""

RACK_EFFICIENCY_TREND_SQL = f"""SELECT facility_id, rack_id, time_window, efficiency FROM ({_RP_KEPT})
ORDER BY time_window, rack_id"""

RACK_CHART_EXTENTS_SQL = f"""SELECT CASE WHEN count(*) = 0 THEN 0 ELSE min(avg_temp_c) - 1 END AS temp_lo,
  CASE WHEN count(*) = 0 THEN 1 ELSE max(avg_temp_c) + 1 END AS temp_hi,
  CASE WHEN count(*) = 0 THEN 0 ELSE min(efficiency) - 0.05 END AS eff_lo,
  CASE WHEN count(*) = 0 THEN 1 ELSE max(efficiency) + 0.05 END AS eff_hi FROM ({_RP_KEPT})"""

_RP_BOUNDS = (
    f"(SELECT CAST(min(time_window) AS DATE) AS lo, CAST(max(time_window) AS DATE) AS hi "
    f"FROM ({RACK_PERFORMANCE_SQL}))"
)

SELECTION_COUNTS_SQL = f"""SELECT
  (SELECT count(*) FROM ({RACK_ALERTS_SQL})) AS alert_rows,
  (SELECT count(*) FROM ({RACK_PERFORMANCE_REFRESH_SQL}) t, {_RP_BOUNDS} b
     WHERE t.time_window BETWEEN CAST(b.lo AS TIMESTAMP) AND CAST(b.hi AS TIMESTAMP) AND ({_BROKEN})) AS broken_rows,
  (SELECT count(DISTINCT facility_id) FROM ({_FWD_KEPT})) AS facilities_selected"""

STREAM_RACK_ALERTS_SQL = f"""SELECT facility_id, rack_id, time_window, avg_temp_c, efficiency, pue
FROM ({RACK_PERFORMANCE_SQL}) WHERE avg_temp_c > {ALERT_MAX_TEMP} OR efficiency < {ALERT_MIN_EFFICIENCY}
ORDER BY time_window DESC, facility_id, rack_id"""

STREAM_BROKEN_SENSORS_SQL = f"""SELECT facility_id, rack_id, time_window, avg_temp_c, avg_power_kw, efficiency, pue
FROM ({RACK_PERFORMANCE_REFRESH_SQL}) WHERE {_BROKEN}"""

RACK_HOT_SPOTS_SQL = f"""SELECT facility_id, rack_id, time_window, avg_temp_c, m AS facility_mean_temp,
  (avg_temp_c - m) / sd AS z_score
FROM (SELECT *, count(*) OVER w AS racks, avg(avg_temp_c) OVER w AS m, stddev_pop(avg_temp_c) OVER w AS sd
      FROM ({RACK_PERFORMANCE_SQL}) WHERE avg_temp_c IS NOT NULL AND time_window IS NOT NULL
      WINDOW w AS (PARTITION BY facility_id, time_window))
WHERE racks >= {HOT_SPOT_MIN_RACKS} AND sd > 0 AND (avg_temp_c - m) / sd > {HOT_SPOT_Z}
ORDER BY time_window DESC, facility_id, rack_id"""
