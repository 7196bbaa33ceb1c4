"""Joins between members, their child rows and lookup tables.

Only lookup tables get a broadcast hint, and only after a size check. Tables that scale with the
member count get a shuffle hint instead. Joins that run before aggregation are structured so that
adaptive query execution (AQE) can split skewed keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, max_by, when

from rosterline.codes import MEMBER, SOURCE_VERSION_KEY, VERSION_KEY
from rosterline.functions.logic import all_of
from rosterline.functions.text import with_default

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's file-based size estimate is within the broadcast limit."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= BROADCAST_LIMIT_BYTES
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that scales with the data, so neither side is broadcast.

    Spark estimates a projection's size as a fraction of the compressed file size. Millions of keys
    can therefore be estimated at a few megabytes even though their hash table needs hundreds.
    """
    return df.hint("merge")


def hint_shuffle_hash_join(keys: DataFrame) -> DataFrame:
    """Like ``hint_shuffle_join`` for distinct numeric keys, using a hash join to avoid sorting."""
    return keys.hint("shuffle_hash")


def _mask_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a coalesce too large to move any rows."""
    return df.coalesce(1_000_000)


def join_skewed(
    df: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with arbitrarily skewed keys to one with few rows per key.

    AQE splits a hot key across tasks only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. An upstream aggregation or downstream operation on the
    same key silently disables this. Masking the partitioning prevents both cases.
    """
    sides = _mask_partitioning(df), _mask_partitioning(other)
    return _mask_partitioning(sides[0].join(sides[1], on, how))


def scope_to_version(child: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the source's child rows that belong to a member version in ``members``."""
    versions = members.select(col(VERSION_KEY).alias(SOURCE_VERSION_KEY))
    return child.join(hint_shuffle_hash_join(versions), SOURCE_VERSION_KEY, "left_semi")


def scope_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the rows whose member is in ``members``, which must have one row per member.

    The inner join is intentional. Spark would push a semi join below any aggregation in ``df``,
    sending all of a holding account's raw rows to one task.
    """
    return df.join(hint_shuffle_join(members.select(MEMBER)), MEMBER)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small and a skew join otherwise."""
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), on, how)
    return join_skewed(df, lookup, on, how)


def nullify_orphan_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Set keys to null if they are missing from ``lookup``, which must have one row per key."""
    valid_keys = lookup.select(key, col(key).alias("_known"))
    return (
        join_lookup(df, valid_keys, key)
        .withColumn(key, col("_known"))
        .select(*df.columns)
    )


def join_role(
    df: DataFrame, child: DataFrame, role_filter: Column, columns: Sequence[Column]
) -> DataFrame:
    """Left join columns from the member's child rows with a given role, such as home address.

    Members with no match get nulls; members with several matches get one row per match.
    """
    return df.join(
        hint_shuffle_join(child.filter(role_filter).select(MEMBER, *columns)),
        MEMBER,
        "left",
    )


def join_aggregates(df: DataFrame, child: DataFrame, **aggregates: Column) -> DataFrame:
    """Add named aggregates over each member's child rows, or null if there are none.

    The child is aggregated to one row per member first. This also lets Spark eliminate the join
    and its scan when the plan does not use these columns.
    """
    summary = child.groupBy(MEMBER).agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    return df.join(hint_shuffle_join(summary), MEMBER, "left")


def join_latest(
    df: DataFrame, child: DataFrame, value: str, day: str, name: str
) -> DataFrame:
    """Add ``value`` from each member's latest child row, ordered by ``day``."""
    return join_aggregates(df, child, **{name: max_by(value, day)})


def attach_child_count(df: DataFrame, child: DataFrame, name: str) -> DataFrame:
    """Add each member's child row count, defaulting to 0."""
    counted = join_aggregates(df, child, **{name: count("*")})
    return counted.withColumn(name, with_default(name, default=0))


def add_exists_flag(df: DataFrame, child: DataFrame, name: str) -> DataFrame:
    """Add a boolean column indicating whether the member has any row in ``child``."""
    flagged = join_aggregates(df, child, **{name: lit(True)})
    return flagged.withColumn(name, col(name).isNotNull())


def pivot_attributes(
    df: DataFrame, attributes: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Pivot member attributes into columns. ``column_map`` maps each new column to its attribute."""
    name = col("attribute_name")
    aggregates = {
        column: F.max(when(name == attribute, col("attribute_value")))
        for column, attribute in column_map.items()
    }
    return join_aggregates(
        df, attributes.filter(name.isin(*column_map.values())), **aggregates
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join using null-safe equality, keeping the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )
