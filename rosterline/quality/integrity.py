"""Key and referential integrity checks for source child rows and output tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from rosterline.codes import MEMBER, SOURCE_VERSION_KEY, VERSION_KEY
from rosterline.conform.core import member_id
from rosterline.conform.model import ConformedModel
from rosterline.functions.dates import is_plausible
from rosterline.functions.logic import any_of
from rosterline.functions.numbers import total
from rosterline.operators.filters import drop_soft_deleted, filter_required_values
from rosterline.operators.joins import join_skewed, join_lookup, hint_shuffle_join
from rosterline.operators.reshape import constant_rows, union_all
from rosterline.sources.tables import TABLES

CHILD_SOURCES = (
    "postal_address",
    "member_detail",
    "member_other_id",
    "member_provider",
    "compliance_program",
)

VIOLATION_COUNTS = (
    "total_rows",
    "duplicate_keys",
    "null_key_rows",
    "orphan_rows",
    "implausible_date_rows",
)


def count_child_links(model: ConformedModel) -> DataFrame:
    """Count each source's non-deleted child rows by the state of their member version reference."""
    child_dfs = []
    for source in CHILD_SOURCES:
        df = drop_soft_deleted(model.extract.table(source))
        if source == "postal_address":
            df = df.filter(col("supplier_loc_hist_fact_key").isNull())
        source_col = lit(source).alias("source_table")
        child_dfs.append(df.select(source_col, SOURCE_VERSION_KEY, member_id()))
    links_df = (
        union_all(child_dfs).groupBy("source_table", SOURCE_VERSION_KEY, MEMBER).count()
    )

    history_df = model.extract.table("member_history")
    owners_df = history_df.select(
        SOURCE_VERSION_KEY, member_id().alias("owner"), lit(True).alias("exists")
    )
    current_df = model.roster.select(
        col(VERSION_KEY).alias(SOURCE_VERSION_KEY), lit(True).alias("chosen")
    )
    versions_df = owners_df.distinct().join(current_df, SOURCE_VERSION_KEY, "left")
    link_state = (
        when(col(SOURCE_VERSION_KEY).isNull(), "NO_VERSION")
        .when(col("exists").isNull(), "UNKNOWN_VERSION")
        .when(col(MEMBER).isNull(), "NO_MEMBER_ID")
        .when(~col(MEMBER).eqNullSafe(col("owner")), "OTHER_MEMBER")
        .when(col("chosen"), "CURRENT")
        .otherwise("HISTORICAL")
    )
    return (
        join_skewed(links_df, versions_df, SOURCE_VERSION_KEY, "left")
        .groupBy("source_table", link_state.alias("link_state"))
        .agg(F.sum("count").alias("row_count"), count_distinct(MEMBER).alias("members"))
    )


def _count_violations_per_key(entity: str, df: DataFrame) -> DataFrame:
    """Return row and violation counts for each distinct key of a table.

    Keys are nearly unique, so a hash aggregate would hold a task's entire input in memory.
    Aggregating a string value forces a sort aggregate, which processes one key at a time.
    """
    table, row_count = TABLES[entity], count("*")
    has_null_key = any_of(col(name).isNull() for name in table.key)
    has_implausible_date = any_of(~is_plausible(name) for name in table.date_columns)
    counts_df = df.groupBy(*table.key).agg(
        F.max(lit(entity)).alias("entity_name"),
        row_count.alias("total_rows"),
        (row_count > 1).cast("long").alias("duplicate_keys"),
        when(has_null_key, row_count).alias("null_key_rows"),
        count_if(has_implausible_date).alias("implausible_date_rows"),
    )
    return counts_df.drop(*[name for name in table.key if name != MEMBER])


def count_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate keys, null keys, orphan rows and implausible dates in each table.

    Parquet enforces none of these constraints. Members must reference a row in 'hcp' and all other
    tables a row in 'member', so ``tables`` must include both.
    """
    members_df = tables["member"]
    hcp_df = tables["hcp"]
    member_ids_df = members_df.select(MEMBER, lit(True).alias("known")).distinct()
    key_counts_df = union_all(
        _count_violations_per_key(entity, df) for entity, df in tables.items()
    )
    is_orphan = col(MEMBER).isNotNull() & col("known").isNull()
    violations_df = join_skewed(
        key_counts_df, hint_shuffle_join(member_ids_df), MEMBER, "left"
    ).withColumn("orphan_rows", when(is_orphan, col("total_rows")))
    orphan_members_df = join_lookup(
        filter_required_values(members_df, ["hcp_number"]),
        hcp_df,
        "hcp_number",
        "left_anti",
    )
    count_dfs = [
        violations_df,
        orphan_members_df.selectExpr("'member' AS entity_name", "1 AS orphan_rows"),
        constant_rows(
            members_df.sparkSession, [{"entity_name": entity} for entity in tables]
        ),
    ]
    return (
        union_all(count_dfs).groupBy("entity_name").agg(*map(total, VIOLATION_COUNTS))
    )
