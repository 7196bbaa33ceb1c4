"""Test that rows are distributed by shard weight and that layout changes minimize data movement."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rosterline.llm.queries import document_shards
from rosterline.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    place,
    plan_moves,
    write_shards,
)
from tests.llm import support
from tests.support import assert_same_rows, get_executed_plan, create_df

NUM_KEYS = 12_000


def collect_shard_assignments(spark, *layouts):
    return (
        spark.range(NUM_KEYS)
        .select(*[place("id", layout) for layout in layouts])
        .collect()
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_row_counts_are_proportional_to_weights_in_unbalanced_layout(spark):
    layout = [
        Shard("east", "a", 0, 1),
        Shard("east", "a", 1, 3),
        Shard("east", "b", 2, 2),
        Shard("west", "a", 3, 4),
        Shard("west", "a", 4, 0),
        Shard("west", "b", 5, 9, in_service=False),
    ]
    counts = Counter(
        assignment.shard for [assignment] in collect_shard_assignments(spark, layout)
    )
    assert counts == pytest.approx({0: 1200, 1: 3600, 2: 2400, 3: 4800}, rel=0.08)


@pytest.mark.parametrize("in_service", [1, 7, 11])
def test_adding_a_shard_moves_only_its_share_of_rows(spark, in_service):
    layouts = [
        build_uniform_layout(count, 2, 2, 3) for count in (in_service, in_service + 1)
    ]
    destinations = [
        new.shard
        for old, new in collect_shard_assignments(spark, *layouts)
        if old != new
    ]
    assert set(destinations) == {in_service}
    assert len(destinations) == pytest.approx(NUM_KEYS / (in_service + 1), rel=0.1)


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(spark):
    target, *others = layout = build_uniform_layout(12, 3, 2, 2)
    assignments = collect_shard_assignments(
        spark, layout, [replace(target, weight=3), *others]
    )
    moves = {(old, new) for old, new in assignments if old != new}
    assert moves
    for old, new in moves:
        divergence_depth = (
            next(level for level in range(3) if old[level] != new[level]) + 1
        )
        assert (
            new[:divergence_depth]
            == (target.region, target.rack, target.shard)[:divergence_depth]
        )


def test_null_and_duplicate_keys_get_same_slots_regardless_of_partitioning(spark):
    rows = [
        *enumerate(support.EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        *[(3, "one")] * 50,
    ]
    df = create_df(spark, "doc_id bigint, text string", rows)
    layout = build_uniform_layout(3, 2, 1, 2)
    sharded_rows = assign_shards(df, layout).collect()
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    assert_contiguous_slots(sharded_rows)
    assert_same_rows(assign_shards(df.repartition(5), layout), sharded_rows)
    assert assign_shards(df.limit(0), layout).isEmpty()
    conflicting_df = support.with_conflicting_columns(df)
    support.assert_conflicting_columns_preserved(assign_shards(conflicting_df, layout))


@pytest.mark.parametrize(
    "layout", [[], build_uniform_layout(0, 1, 1, 2), [Shard("a", "a", 1)] * 2]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        place("id", layout)


def test_assigns_every_document_without_python_udfs(spark, medium_extract):
    result_df = document_shards(spark, medium_extract)
    sharded_rows = result_df.collect()
    documents = support.read_rows(medium_extract, "documents")
    texts = {row["doc_id"]: row["text"].encode() for row in documents}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in sharded_rows], expected)
    assert_contiguous_slots(sharded_rows)
    assert {row.shard for row in sharded_rows} == set(range(40))
    assert {
        row.grown_shard for row in sharded_rows if row.grown_shard != row.shard
    } == {40}
    assert "Python" not in get_executed_plan(result_df)


def test_rebalancing_within_a_rack_causes_no_cross_rack_moves(spark):
    old_layout = build_uniform_layout(8, 2, 2, 2)
    new_layout = [
        replace(shard, weight={0: 1.5, 4: 0.5}.get(shard.shard, 1))
        for shard in old_layout
    ]
    df = support.with_conflicting_columns(spark.range(NUM_KEYS))
    moves_df = plan_moves(df, old_layout, new_layout, "id")
    assignments = enumerate(collect_shard_assignments(spark, old_layout, new_layout))
    expected = [
        (key, before, after, "shard")
        for key, (before, after) in assignments
        if before != after
    ]
    assert (
        moves_df.select("id", "origin", "destination", "crosses").collect()
        == expected
        != []
    )
    support.assert_conflicting_columns_preserved(moves_df)
    assert plan_moves(df, old_layout, old_layout, "id").isEmpty()


def test_writes_shards_in_slot_order_with_bounded_file_size(spark, tmp_path):
    texts = [*support.EDGE_CASE_TEXTS, *map(str, range(100))]
    sharded_df = assign_shards(
        support.create_texts_df(spark, texts), build_uniform_layout(2, 1, 1, 2)
    )
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=10)
    written_rows = []
    for file in tmp_path.glob("shards/shard=*/shard_part=*/*.parquet"):
        shard, part = (int(name.partition("=")[2]) for name in file.parts[-3:-1])
        rows = pq.ParquetFile(file).read().to_pylist()
        assert [row["slot"] for row in rows] == list(range(10 * part, 10 * part + 10))[
            : len(rows)
        ]
        written_rows += [
            (row["doc_id"], row["text"], shard, row["slot"]) for row in rows
        ]
    assert_same_rows(sharded_df.select("doc_id", "text", "shard", "slot"), written_rows)
