"""The datacenter -> facility -> rack -> sensor hierarchy and joins against it.

Dimension tables are small and fixed in size while the feeds grow, so roll-ups
reduce the feeds first and join what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Primary keys and the foreign keys that point at them.
PRIMARY_KEYS = {
    "dim_datacenter": "datacenter_id",
    "dim_facility": "facility_id",
    "dim_rack": "rack_id",
    "dim_sensor": "sensor_id",
}
FOREIGN_KEYS = [
    ("dim_facility", "datacenter_id", "dim_datacenter"),
    ("dim_rack", "facility_id", "dim_facility"),
    ("dim_sensor", "rack_id", "dim_rack"),
]


def lookup(df: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join facts with a dimension. Spark broadcasts it if its stored size allows, and else shuffles both sides."""
    return df.join(dim, on, how)


def rack_facility(dim_rack: DataFrame) -> DataFrame:
    """Rack to facility mapping: ``rack_id, facility_id``."""
    return dim_rack.select("rack_id", "facility_id")


def in_hierarchy(df: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Facts with the ``facility_id`` and ``datacenter_id`` of their rack.

    Both hops are inner joins, so facts of an unknown rack, or of a rack naming an
    unknown facility, drop out. The facts meet one dimension after the other: Spark
    takes the size of two joined tables for the product of theirs, so it would hold the
    whole hierarchy for larger than the facts and broadcast those.
    """
    return lookup(lookup(df, rack_facility(dim_rack), "rack_id"), dim_facility.select("facility_id", "datacenter_id"), "facility_id")


def check_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Key problems in the hierarchy, one row each.

    * ``duplicate``: a primary key value held by more than one row;
    * ``null``: once per primary key column with NULL keys;
    * ``orphan``: a non-NULL foreign key value absent from the parent key.

    Columns: ``table_name, column_name, key_value, problem, row_count``.
    """
    parts = []
    for table, key in PRIMARY_KEYS.items():
        counted = dims[table].groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        dup = counted.where(F.col("key_value").isNotNull() & (F.col("row_count") > 1)).select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            "key_value",
            F.lit("duplicate").alias("problem"),
            "row_count",
        )
        nulls = counted.where(F.col("key_value").isNull()).select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.lit(None).cast("string").alias("key_value"),
            F.lit("null").alias("problem"),
            "row_count",
        )
        parts += [dup, nulls]
    for table, column, parent in FOREIGN_KEYS:
        parent_keys = dims[parent].select(F.col(PRIMARY_KEYS[parent]).alias("key_value"))
        child = dims[table].where(F.col(column).isNotNull()).groupBy(
            F.col(column).alias("key_value")
        ).agg(F.count(F.lit(1)).alias("row_count"))
        orphans = lookup(child, parent_keys.distinct(), "key_value", "left_anti").select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "key_value",
            F.lit("orphan").alias("problem"),
            "row_count",
        )
        parts.append(orphans)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("row_count", F.col("row_count").cast("bigint"))


CHECK_KEYS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{k}' AS column_name, {k} AS key_value, 'duplicate' AS problem, "
        f"count(*) AS row_count FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        f"SELECT '{t}', '{k}', NULL, 'null', count(*) FROM {t} WHERE {k} IS NULL HAVING count(*) > 0"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        f"SELECT '{t}', '{c}', {c}, 'orphan', count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
        f"(SELECT {PRIMARY_KEYS[p]} FROM {p} WHERE {PRIMARY_KEYS[p]} IS NOT NULL) GROUP BY {c}"
        for t, c, p in FOREIGN_KEYS
    ]
)
