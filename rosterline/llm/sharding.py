"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child scores ``log(u) / weight``, where ``u`` is a hash of the row's key and
the child's path. The highest score wins, so children are selected in proportion to their weights.
Scores are independent, so reweighting moves a row only into or out of a reweighted subtree.

A reserved shard keeps its position and weight in the tree, but rows that select it retry from the
root. Activating it changes no weights, so rows move only to that shard.

Based on Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement of Replicated Data",
2006.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    from_json,
    lit,
    log,
    sequence,
    struct,
    transform,
    when,
)

from rosterline.functions import ColumnOrName, as_column
from rosterline.llm.columns import (
    pack_passthrough_columns,
    evaluate_once,
    hash_uniform,
    with_struct_fields,
)
from rosterline.llm.prefix_sums import with_shuffled_rank

LEVELS = ("region", "rack", "shard")

# Placement retries on the full tree until the probability of hitting only reserved shards is below
# this. Rows that exhaust their retries fall back to a tree of only the in-service shards.
MISS_PROBABILITY = 1e-15

_PLACEMENT_SCHEMA = "struct<region:string,rack:string,shard:int>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    in_service: bool = True


def build_uniform_layout(
    in_service: int, regions: int, racks: int, shards: int
) -> list[Shard]:
    """Build a layout with ``racks`` racks per region and ``shards`` shards per rack.

    The first ``in_service`` shards are active. Shard numbers are assigned round-robin so that
    regions and racks fill evenly.
    """
    capacity = regions * racks * shards
    if in_service > capacity:
        raise ValueError(
            f"The layout has room for {capacity} shards, not {in_service}."
        )
    return [
        Shard(
            f"region-{n % regions}",
            f"rack-{n // regions % racks}",
            n,
            in_service=n < in_service,
        )
        for n in range(capacity)
    ]


def place(key: ColumnOrName, layout: Sequence[Shard]) -> Column:
    """Return a key's (region, rack, shard) struct. Null is treated like any other key."""
    if len({shard.shard for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must differ.")
    weighted_shards = [shard for shard in layout if shard.weight > 0]
    active_shards = [shard for shard in weighted_shards if shard.in_service]
    if not active_shards:
        raise ValueError("No shard with a positive weight is in service.")

    key = as_column(key)
    fallback = _select_shard(active_shards, key, lit(0))
    miss_rate = 1 - _total_weight(active_shards) / _total_weight(weighted_shards)
    if miss_rate <= 0:
        return fallback
    attempts = sequence(lit(0), lit(math.ceil(math.log(MISS_PROBABILITY, miss_rate))))
    placement = aggregate(
        attempts,
        lit(None).cast(_PLACEMENT_SCHEMA),
        lambda acc, attempt: coalesce(
            acc, _select_shard(weighted_shards, key, attempt)
        ),
    )
    return coalesce(placement, fallback)


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: ColumnOrName = "doc_id"
) -> DataFrame:
    """Add each row's region, rack and shard, and a consecutive, zero-based ``slot`` in that shard.

    Slots are ordered by a hash of the key, so slot order is pseudorandom. Placement depends only on
    the key, so long, null or duplicate texts have no effect. Rows with equal keys, including null,
    share a shard and get adjacent slots, with hot keys ranked across multiple tasks. Empty input
    produces empty output.
    """
    packed_df = pack_passthrough_columns(df, [*LEVELS, "slot"], key=key)
    sharded_df = with_struct_fields(packed_df, place("key", layout))
    return with_shuffled_rank(sharded_df, "slot", "shard", "key").select(
        "row.*", *LEVELS, "slot"
    )


def plan_moves(
    df: DataFrame,
    old_layout: Sequence[Shard],
    new_layout: Sequence[Shard],
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return the rows moved by a layout change, with their ``origin`` and ``destination``.

    ``crosses`` is the highest level that changes: region, rack or shard. Rows with equal keys,
    including null, move together. Empty input produces empty output. No shuffle is required.
    """
    output_cols = ("origin", "destination", "crosses")
    placements = struct(
        place("key", old_layout).alias("origin"),
        place("key", new_layout).alias("destination"),
    )
    changed_levels = [
        when(col("origin")[level] != col("destination")[level], level)
        for level in LEVELS
    ]
    placements_df = with_struct_fields(
        pack_passthrough_columns(df, output_cols, key=key), placements
    )
    moved_df = placements_df.withColumn("crosses", coalesce(*changed_levels)).filter(
        "crosses IS NOT NULL"
    )
    return moved_df.select("row.*", *output_cols)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as ``shard=<n>/shard_part=<m>``.

    Each part is one sorted Parquet file of consecutive slots, so large shards are written by
    multiple tasks. An existing ``shard_part`` column is overwritten.
    """
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row.")
    partition_cols = ("shard", "shard_part")
    parts_df = sharded_df.withColumn("shard_part", expr(f"slot div {rows_per_file}"))
    sorted_df = parts_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_df.write.partitionBy(*partition_cols).parquet(path)


def _select_shard(shards: Sequence[Shard], key: Column, attempt: Column) -> Column:
    """Traverse the tree once and return the placement, or null if that shard is reserved."""

    def score_child(child: Column) -> Column:
        return log(hash_uniform(child["path"], key, attempt)) / child["weight"]

    def select_subtree(children: Column) -> Column:
        best_index = evaluate_once(
            transform(children, score_child),
            lambda scores: array_position(scores, array_max(scores)),
        )
        return element_at(children, best_index.cast("int"))["below"]

    schema = _PLACEMENT_SCHEMA
    for _ in LEVELS:
        schema = f"array<struct<path:string,weight:double,below:{schema}>>"
    node = from_json(lit(json.dumps(_build_subtrees(shards))), schema)
    for _ in LEVELS:
        node = evaluate_once(node, select_subtree)
    return node


def _build_subtrees(
    shards: Sequence[Shard], path: tuple = ()
) -> list[dict] | dict | None:
    """Return the children of the node at ``path``, or a leaf's placement (None if reserved)."""
    if len(path) == len(LEVELS):
        return dict(zip(LEVELS, path)) if shards[0].in_service else None
    get_name = attrgetter(LEVELS[len(path)])
    children = [
        ((*path, name), list(group))
        for name, group in groupby(sorted(shards, key=get_name), get_name)
    ]
    return [
        {
            "path": json.dumps(child_path),
            "weight": _total_weight(group),
            "below": _build_subtrees(group, child_path),
        }
        for child_path, group in children
    ]


def _total_weight(shards: Sequence[Shard]) -> float:
    return math.fsum(shard.weight for shard in shards)
