"""Tests for merged tables, delimited extracts and the shared scratch directory."""

from datetime import date, datetime
from pathlib import Path
from random import Random
from unittest.mock import Mock

import hypothesis
import pytest
from hypothesis import strategies
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from rosterline.audit.states import merge_run_events
from rosterline.conform.model import build_source_model
from rosterline.history.incremental import merge_members
from rosterline.operators.reshape import max_per_key
from rosterline.session import changed_settings
from rosterline.sources import scratch
from rosterline.sources.delimited import ingest_delimited, write_delimited
from rosterline.sources.merged_table import MergedTable, UpsertedTable
from rosterline.sources.schemas import SOURCE_SCHEMAS
from tests.rows import at
from tests.support import assert_same_rows, create_df

KEY_VALUE_SCHEMA = "key int, value int"


def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    rng, expected, layer_sizes = Random(4), {}, []
    table = UpsertedTable(spark, tmp_path, ["key"])
    for num_upserts, num_deletes in [
        (0, 0),
        (200, 0),
        (9, 9),
        (0, 2),
        (2, 0),
        (0, 0),
        (1, 2),
        (5, 90),
    ]:
        # Reuse the lowest keys across batches so the same keys are deleted and reinserted.
        keys = rng.sample(
            [None, *range(num_upserts + num_deletes)], num_upserts + num_deletes
        )
        rows = [(key, rng.randrange(100)) for key in keys[:num_upserts]]
        table.merge(
            create_df(spark, KEY_VALUE_SCHEMA, rows),
            create_df(spark, "key int", zip(keys[num_upserts:])),
        )
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | dict(rows)
        assert_same_rows(
            UpsertedTable(spark, tmp_path, ["key"]).read(), expected.items()
        )
        layer_sizes.append([layer.rows for layer in table.layers()])
    assert layer_sizes[3] == [200, 18, 2]
    assert layer_sizes[-1] == [len(expected)]


def test_small_merge_does_not_rewrite_base_layer(spark, tmp_path):
    table = MergedTable(spark, tmp_path, lambda df: max_per_key(df, ["key"]))
    table.merge(create_df(spark, KEY_VALUE_SCHEMA, [(key, 0) for key in range(100)]))
    [base_layer] = table.layers()
    for batch in ([(7, 2), (7, 1)], [(7, 1), (8, -1)]):
        table.merge(create_df(spark, KEY_VALUE_SCHEMA, batch))
    first_layer, latest_layer = table.layers()
    assert (first_layer, latest_layer.rows) == (base_layer, 2)
    assert_same_rows(table.read(), [(key, 2 * (key == 7)) for key in range(100)])


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    def fail_on_key_2(df):
        return df.where(assert_true(col("key") != 2, "lost").isNull())

    table = MergedTable(spark, tmp_path, fail_on_key_2)
    table.merge(create_df(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    with pytest.raises(PySparkException, match="lost"):
        table.merge(create_df(spark, KEY_VALUE_SCHEMA, [(2, 2), (3, 3)]))
    assert_same_rows(table.read(), [(1, 1)])


def test_writer_deletes_only_its_own_obsolete_layers(spark, tmp_path):
    UpsertedTable(spark, tmp_path, ["key"]).merge(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, 0)])
    )
    [existing_layer_dir] = tmp_path.glob("layer-*")
    table = UpsertedTable(spark, tmp_path, ["key"])
    for value in range(4):
        table.merge(create_df(spark, KEY_VALUE_SCHEMA, [(1, value)]))
    assert existing_layer_dir.exists()
    assert len(list(tmp_path.glob("layer-*"))) == 3


def test_merge_members_applies_new_snapshot_and_rerun_is_noop(
    spark, awkward_extract, tmp_path
):
    old_df, new_df = (
        build_source_model(spark, awkward_extract, date(2026, m, 1)).member
        for m in (8, 9)
    )
    table = UpsertedTable(spark, tmp_path, ["member_identifier"])
    table.merge(old_df)
    merge_members(table, new_df)
    assert_same_rows(table.read(), new_df)
    assert {row.action for row in merge_members(table, new_df).collect()} == {"KEEP"}
    assert table.merges() == 2


def test_merge_run_events_handles_out_of_order_events(spark, tmp_path):
    start_event = {
        "entity_name": "hcp",
        "started_at": at("2026-01-01"),
        "status_code": "RUNNING",
    }
    batches = [
        [
            {"run_identifier": 1, "status_code": "FAILED"},
            {"run_identifier": 2} | start_event,
        ],
        [{"run_identifier": 1} | start_event],
        [{"run_identifier": 1} | start_event, {"run_identifier": 2} | start_event],
    ]
    for events in batches:
        runs = merge_run_events(
            create_df(spark, SOURCE_SCHEMAS["load_run"], events), str(tmp_path)
        )
    assert_same_rows(
        runs.select("run_identifier", "entity_name", "status_code"),
        [(1, "hcp", "FAILED"), (2, "hcp", "RUNNING")],
    )


RECORD_SCHEMA = "key bigint, a string, b string, moment timestamp_ntz"

# Synthetic edge cases for delimited files: quotes, delimiters, newlines, escapes and null markers.
EDGE_CASE_TEXTS = strategies.one_of(
    strategies.sampled_from(
        [None, "", " ", "\\N", "null", '""', "#", "\r\n", "\r", "\\", '\\"']
    ),
    strategies.text("\",\n\r\t \\'aé𝔘\ufeff\u2028\x00", max_size=6),
)
TIMESTAMPS = strategies.none() | strategies.datetimes(
    datetime(1, 1, 1), datetime(9999, 12, 31)
)
RECORDS = strategies.lists(
    strategies.tuples(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS, TIMESTAMPS), min_size=60
)


@hypothesis.settings(max_examples=6, deadline=None, derandomize=True, database=None)
@hypothesis.example([('"\x00', '\x00"', None)])
@hypothesis.given(RECORDS)
def test_delimited_round_trip_preserves_values(spark, tmp_path_factory, values):
    base_dir = tmp_path_factory.mktemp("trip")
    rows = [(key, *row) for key, row in enumerate(values)]
    write_delimited(create_df(spark, RECORD_SCHEMA, rows), f"{base_dir}/files")
    result = ingest_delimited(
        spark, f"{base_dir}/files", RECORD_SCHEMA, f"{base_dir}/landed"
    )
    assert_same_rows(
        result.accepted.toArrow().to_pandas(timestamp_as_object=True).values, rows
    )


def test_malformed_records_are_quarantined_intact(spark, tmp_path):
    # Deliberately malformed records: invalid timestamp, missing field, extra field and invalid key.
    malformed = [
        f'2,"{"long," * 900}\nend",y,unknown',
        "3,x,y",
        "4,x,y,,extra",
        "five,x,y,",
    ]
    (tmp_path / "extract.csv").write_text(
        "\n".join(["key,a,b,moment", '1,,"",', *malformed, ""])
    )
    result = ingest_delimited(
        spark, f"{tmp_path}/extract.csv", RECORD_SCHEMA, f"{tmp_path}/landed"
    )
    assert_same_rows(result.accepted, [(1, None, "", None)])
    assert_same_rows(
        result.quarantined.select("key", "raw_record"), zip([2, 3, 4, None], malformed)
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with changed_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with changed_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            result = scratch.materialize(spark.range(3))
    assert result.count() == 3
    assert all(
        tmp_path in Path(uri.removeprefix("file:")).parents
        for uri in result.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_spark)
