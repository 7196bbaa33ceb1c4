"""Timelines of each member's versions, ordered by effective date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, struct, when

from rosterline.codes import MEMBER, SOURCE_VERSION_KEY, VERSION_KEY
from rosterline.conform.core import member_id, stage_member_versions
from rosterline.functions.dates import cast_to_date
from rosterline.operators.filters import drop_soft_deleted, filter_required_values
from rosterline.operators.reshape import explode_variants
from rosterline.operators.sequences import OrderedRows


def _order_versions(versions: DataFrame, block_rows: int | None) -> OrderedRows:
    """Drop exact duplicates and sort each member's versions by effective date, nulls first."""
    return OrderedRows.sort(
        versions.distinct(), [MEMBER], ["version_eff_date", VERSION_KEY], block_rows
    )


def window_defects(
    member_history: DataFrame, block_rows: int | None = None
) -> DataFrame:
    """Find gaps and overlaps: versions that do not end exactly where the member's next begins."""
    versions = filter_required_values(
        drop_soft_deleted(member_history), ["member_hcc_id"]
    ).select(
        member_id(),
        col(SOURCE_VERSION_KEY).alias(VERSION_KEY),
        "version_eff_date",
        "version_exp_date",
    )
    ordered = _order_versions(versions, block_rows)
    pairs = ordered.with_previous(
        "earlier", struct(VERSION_KEY, "version_exp_date")
    ).rows
    prev_expiry = col("earlier.version_exp_date")
    start = col("version_eff_date")
    is_contiguous = (prev_expiry == start).eqNullSafe(True)
    return pairs.filter(col("earlier").isNotNull() & ~is_contiguous).select(
        col(f"earlier.{VERSION_KEY}").alias("version_key"),
        MEMBER,
        col(VERSION_KEY).alias("next_version_key"),
        when(prev_expiry < start, "GAP").otherwise("OVERLAP").alias("defect"),
        F.abs(datediff(cast_to_date(prev_expiry), cast_to_date(start))).alias("days"),
    )


def status_periods(
    member_history: DataFrame, block_rows: int | None = None
) -> DataFrame:
    """Collapse each member's versions into numbered periods of one status and county plan code."""
    versions = stage_member_versions(member_history).select(
        MEMBER, VERSION_KEY, "version_eff_date", "member_status_code", "hcp_number"
    )
    state = struct("member_status_code", "hcp_number")
    state_changed = ~state.eqNullSafe(col("earlier_state"))
    numbered = (
        _order_versions(versions, block_rows)
        .with_previous("earlier_state", state)
        .with_running_count("period", state_changed)
        .rows.withColumn("changes", state_changed)
    )

    # Each version belongs to one period. A period's first version also closes the previous period.
    period = col("period").cast("int")
    effective_date = cast_to_date("version_eff_date")
    in_period = col("belongs")
    current_period = {"period_number": period, "belongs": True}
    prev_period = {"period_number": period - 1, "belongs": False}
    exploded = explode_variants(
        numbered,
        [current_period, prev_period],
        [lit(True), col("changes") & (period > 1)],
    )
    return exploded.groupBy(MEMBER, "period_number").agg(
        F.max(when(in_period, col("member_status_code"))).alias("member_status_code"),
        F.max(when(in_period, col("hcp_number"))).alias("hcp_number"),
        F.max(when(in_period & col("changes"), effective_date)).alias("valid_from"),
        F.max(when(~in_period, effective_date)).alias("valid_to"),
        count_if(in_period).alias("versions"),
    )
