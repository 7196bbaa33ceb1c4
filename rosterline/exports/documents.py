"""Export a snapshot as JSON Lines, with one nested document per member."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    size,
    sort_array,
    struct,
)

from rosterline.codes import MEMBER, PLAN, SPAN_END, SPAN_START
from rosterline.exports import ControlTotalError
from rosterline.functions.text import with_default
from rosterline.operators.joins import join_aggregates
from rosterline.publish.members import PROFILE_COLUMNS
from rosterline.sources.files import Location
from rosterline.sources.tables import SNAPSHOT_TABLES
from rosterline.sources.warehouse import SnapshotId, Warehouse

# Maps each array field to its published source table and the struct fields it is sorted by.
ARRAY_FIELDS = {
    "spans": ("published_span", (SPAN_START, PLAN, SPAN_END)),
    "languages": ("published_language", ("language_use_indicator", "language_code")),
    "policies": (
        "published_other_insurance",
        (
            "carrier_sequence",
            "cob_policy_identifier",
            "carrier_name",
            "cob_effective_date",
            "cob_termination_date",
        ),
    ),
}


def _build_schema_ddl(entity: str, columns: tuple[str, ...]) -> str:
    types = SNAPSHOT_TABLES[entity].types
    return ", ".join(f"{name} {types[name]}" for name in columns)


DOCUMENT_SCHEMA = ", ".join(
    [
        _build_schema_ddl("published_span", PROFILE_COLUMNS),
        *[
            f"{name} array<struct<{_build_schema_ddl(*source)}>>"
            for name, source in ARRAY_FIELDS.items()
        ],
    ]
)


def build_member_documents(
    profiles: DataFrame, child_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one document per member with a span, nesting the rows for each of ``ARRAY_FIELDS``.

    Deduplication bounds the array sizes: two languages, five policies, one span per plan and day.
    """
    documents = profiles
    for name, (_, fields) in ARRAY_FIELDS.items():
        array_agg = {name: sort_array(collect_set(struct(*fields)))}
        documents = join_aggregates(documents, child_dfs[name], **array_agg)
    return documents.filter(col("spans").isNotNull()).withColumns(
        {name: coalesce(name, array()) for name in ARRAY_FIELDS}
    )


def build_snapshot_documents(warehouse: Warehouse, snapshot: SnapshotId) -> DataFrame:
    """Build the member documents for a published snapshot."""
    warehouse.require_complete(snapshot)
    child_dfs = {
        name: warehouse.read_snapshots(entity, [snapshot])
        for name, (entity, _) in ARRAY_FIELDS.items()
    }
    return build_member_documents(
        child_dfs["spans"].select(*PROFILE_COLUMNS).distinct(), child_dfs
    )


def _control_total_columns() -> list[Column]:
    span_count = with_default(F.sum(size("spans")), default=0)
    return [count(MEMBER).alias("documents"), span_count.alias("spans")]


def write_documents(documents: DataFrame, root: str, snapshot: SnapshotId) -> str:
    """Write the documents, then the manifest, to a new folder under ``root``; return its path."""
    folder = f"{root}/{snapshot.folder}"
    observation = Observation()
    writer = documents.observe(observation, *_control_total_columns()).write
    writer.option("ignoreNullFields", False).json(f"{folder}/documents")
    manifest = snapshot._asdict() | observation.get
    Location(documents.sparkSession, f"{folder}/manifest.json").write_json(manifest)
    return folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export with the declared schema and validate it against its manifest."""
    manifest = Location(spark, f"{folder}/manifest.json").read_json()
    if manifest is None:
        raise ControlTotalError(
            f"{folder} has no manifest, so the delivery was not finished."
        )
    reader = spark.read.schema(DOCUMENT_SCHEMA).option("mode", "FAILFAST")
    documents = reader.json(f"{folder}/documents")
    actual_totals = documents.agg(*_control_total_columns()).first().asDict()
    if not actual_totals.items() <= manifest.items():
        raise ControlTotalError(
            f"{folder} holds {actual_totals}, but its manifest is {manifest}."
        )
    return documents


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document with member identifiers, array sizes and plans in span order."""
    return documents.select(
        MEMBER,
        "cin_identifier",
        "last_name",
        size("spans").alias("span_count"),
        size("languages").alias("language_count"),
        size("policies").alias("policy_count"),
        array_join(f"spans.{PLAN}", "|").alias("plans"),
    )
