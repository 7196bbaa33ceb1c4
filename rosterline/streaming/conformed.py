"""Streaming updates to conformed tables, using the same rules as the batch loads."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    trim,
    when,
)

from rosterline.codes import (
    DUPLICATE_RECORD,
    MEMBER,
    NEWBORN,
    SOURCE_VERSION_KEY,
    SPAN_KEY,
    VERSION_KEY,
)
from rosterline.conform import core
from rosterline.functions.text import clean_text, text_is_true
from rosterline.operators.filters import drop_soft_deleted, filter_required_values
from rosterline.operators.joins import scope_to_members
from rosterline.operators.reshape import max_per_key
from rosterline.streaming.live_table import (
    LiveTable,
    append_to_table,
    merge_into_table,
    upsert_into_table,
)

# Spark cannot split a skewed key in a stateful stream, so each version's rows are salted across
# this many buckets and the version is replicated to every bucket.
SALT_BUCKETS = 4


def _compute_salt(id_column: str, salts: int) -> Column:
    return pmod(F.hash(id_column), lit(salts))


def _explode_salts(salts: int) -> Column:
    return explode(sequence(lit(0), lit(salts - 1)))


def live_members(
    history: DataFrame, hcp: DataFrame, as_of: date, folder: str
) -> LiveTable:
    """Maintain the member table as of a date, keeping each member's highest-ranked version."""
    versions = core.conform_members(core.stage_members(history, as_of), hcp)
    return merge_into_table(versions, folder, core.choose_versions)


def live_spans(selections: DataFrame, members: DataFrame, folder: str) -> LiveTable:
    """Maintain the span table for known members, merging restatements however late they arrive.

    As in the batch load, each micro-batch is aggregated by span key before the join to members.
    """

    def aggregate_spans(spans: DataFrame) -> DataFrame:
        return max_per_key(spans, SPAN_KEY)

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return scope_to_members(aggregate_spans(batch_df), members)

    return merge_into_table(
        core.stage_spans(selections), folder, aggregate_spans, prepare_batch
    )


def filter_to_known_versions(
    details: DataFrame, members: DataFrame, salts: int
) -> DataFrame:
    """Filter details to the members' versions with a semi join salted across ``salts`` buckets."""
    versions = members.select(VERSION_KEY, _explode_salts(salts)).toDF(
        SOURCE_VERSION_KEY, "salt"
    )
    salted_details = details.withColumn("salt", _compute_salt("detail_oid", salts))
    return salted_details.join(versions, versions.columns, "left_semi").drop("salt")


def live_exclusion_flags(
    details: DataFrame, members: DataFrame, folder: str, salts: int = SALT_BUCKETS
) -> LiveTable:
    """Maintain each member's newborn and duplicate flags from the latest row for each attribute.

    The salted join to members is stateless, so ``salts`` may change between restarts. Deduplication
    state is partitioned by row ID, and each member's rows are partially aggregated map-side.
    """
    udt_details = filter_required_values(
        drop_soft_deleted(details).filter(col("detail_kind") == "UDT"),
        not_null=["member_hcc_id"],
        not_blank=["udt_attr_name"],
    )
    attributes = filter_to_known_versions(udt_details, members, salts).select(
        core.member_id(),
        "detail_oid",
        trim("udt_attr_name").alias("name"),
        text_is_true(trim("udt_attr_value")).alias("is_true"),
    )

    def get_latest_flag(attribute_name: str) -> Column:
        sort_key = when(col("name") == attribute_name, col("detail_oid"))
        return max_by("is_true", sort_key).eqNullSafe(True)

    flags = (
        attributes.dropDuplicates(["detail_oid"])
        .groupBy(MEMBER)
        .agg(
            get_latest_flag(NEWBORN).alias("is_newborn"),
            get_latest_flag(DUPLICATE_RECORD).alias("is_duplicate"),
            count("*").alias("attribute_rows"),
            F.max("detail_oid").alias("last_detail_oid"),
        )
    )
    return upsert_into_table(flags, folder, [MEMBER])


def live_assignment_versions(
    assignments: DataFrame, history: DataFrame, folder: str, salts: int = SALT_BUCKETS
) -> LiveTable:
    """Append each provider assignment once its matching member version has arrived.

    The stream-stream join state is keyed by salt, so ``salts`` must not change for a ``folder``.
    """
    salted_assignments = (
        drop_soft_deleted(assignments)
        .select(
            "member_provider_oid",
            SOURCE_VERSION_KEY,
            _compute_salt("member_provider_oid", salts).alias("salt"),
            trim("member_hcc_id").alias("named_member"),
            clean_text("member_provider_relationship").alias("provider_relationship"),
            clean_text("supplier_hcc_id").alias("supplier_identifier"),
        )
        .dropDuplicates(["member_provider_oid"])
    )
    versions = (
        drop_soft_deleted(history)
        .select(SOURCE_VERSION_KEY, core.member_id())
        .dropDuplicates([SOURCE_VERSION_KEY])
        .withColumn("salt", _explode_salts(salts))
    )
    matched_assignments = salted_assignments.join(
        versions, [SOURCE_VERSION_KEY, "salt"]
    ).select(
        "member_provider_oid",
        SOURCE_VERSION_KEY,
        MEMBER,
        "provider_relationship",
        "supplier_identifier",
        (col("named_member") == col(MEMBER)).eqNullSafe(True).alias("ids_agree"),
    )
    return append_to_table(matched_assignments, folder)
