"""Classify the core load's input rows by outcome and quarantine invalid ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from rosterline.codes import MEMBER, SPAN_END, SPAN_KEY, SPAN_START
from rosterline.conform.core import (
    MEMBER_REQUIRED_COLUMNS,
    SPAN_REQUIRED_COLUMNS,
    member_id,
    span_bounds,
)
from rosterline.conform.model import ConformedModel
from rosterline.functions.logic import any_of
from rosterline.operators.filters import is_deleted, is_effective
from rosterline.operators.joins import join_skewed
from rosterline.operators.reshape import explode_rows, union_all
from rosterline.session import run_in_parallel

# Reject reasons that indicate invalid source data rather than normal change history.
QUARANTINED_REASONS = ("MISSING_VALUE", "UNKNOWN_MEMBER", "REVERSED")


def _any_null(columns: Sequence[str]) -> Column:
    return any_of(col(name).isNull() for name in columns)


def classify_members(model: ConformedModel) -> DataFrame:
    """Tag each member row with the first matching reject ``reason``, or null if it is staged."""
    reason = (
        when(is_deleted(), "DELETED")
        .when(~is_effective(model.as_of), "NOT_IN_FORCE")
        .when(_any_null(MEMBER_REQUIRED_COLUMNS), "MISSING_VALUE")
    )
    return model.extract.table("member_history").select(
        "*", member_id(), reason.alias("reason")
    )


def classify_selections(model: ConformedModel) -> DataFrame:
    """Tag each plan selection with the first matching reject ``reason``, or null if it is staged."""
    reason = (
        when(is_deleted(), "DELETED")
        .when(_any_null(SPAN_REQUIRED_COLUMNS), "MISSING_VALUE")
        .when(col("known").isNull(), "UNKNOWN_MEMBER")
        .when(col(SPAN_END) < col(SPAN_START), "REVERSED")
    )
    selections_df = model.extract.table("plan_selection").withColumns(span_bounds())
    member_ids_df = model.roster.select(MEMBER, lit(True).alias("known"))
    return join_skewed(selections_df, member_ids_df, MEMBER, "left").withColumn(
        "reason", reason
    )


def _count_by_reason(
    source: str,
    classified_df: DataFrame,
    key_cols: Sequence[str],
    duplicate_reason: str,
) -> DataFrame:
    """Count rows by reason. One staged row per key is loaded; the rest get ``duplicate_reason``."""
    is_staged = col("reason").isNull()
    row_count = col("count")
    counts_df = classified_df.groupBy(
        "reason", *[when(is_staged, col(name)) for name in key_cols]
    ).count()
    reason_counts = [
        {
            "reason": coalesce("reason", lit(duplicate_reason)),
            "rows": row_count - is_staged.cast("int"),
        },
        {"reason": "LOADED", "rows": is_staged.cast("int")},
    ]
    return counts_df.select(
        lit(source).alias("source_table"), explode_rows(reason_counts)
    )


def summarize_rejects(model: ConformedModel) -> DataFrame:
    """Count each source's loaded rows, and its dropped rows by reason."""
    count_dfs = [
        _count_by_reason(
            "member_history", classify_members(model), [MEMBER], "SUPERSEDED"
        ),
        _count_by_reason(
            "plan_selection", classify_selections(model), SPAN_KEY, "COLLAPSED"
        ),
    ]
    nonzero_df = union_all(count_dfs).filter(col("rows") > 0)
    return nonzero_df.groupBy("source_table", "reason").agg(
        F.sum("rows").alias("row_count")
    )


def quarantine_rejects(model: ConformedModel, path: str) -> None:
    """Write invalid rows, with all source columns and the reject reason, to ``path/<source>``."""
    classified_dfs = {
        "member_history": classify_members(model),
        "plan_selection": classify_selections(model),
    }

    def write_rejects(source: str) -> None:
        invalid_df = classified_dfs[source].filter(
            col("reason").isin(*QUARANTINED_REASONS)
        )
        columns = model.extract.table(source).columns
        invalid_df.selectExpr(*columns, "reason").write.parquet(f"{path}/{source}")

    run_in_parallel(model.extract.spark, write_rejects, classified_dfs)
