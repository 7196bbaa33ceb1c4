"""Point-in-time lookups of the versions the member load would pick, for many dates in one pass."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from rosterline.codes import MEMBER, SPAN_KEY, SPAN_START, VERSION_KEY
from rosterline.conform.core import (
    conform_members,
    stage_member_versions,
    version_precedence,
)
from rosterline.conform.model import ConformedModel
from rosterline.functions.dates import ceil_to_date
from rosterline.functions.numbers import total
from rosterline.functions.text import with_default
from rosterline.operators.intervals import lookup_interval_as_of
from rosterline.operators.ranking import keep_first_per_key

# Months per block. Each block stores its set of months as one 64-bit bitmask.
BLOCK_MONTHS = 62


def _version_intervals(member_history: DataFrame) -> DataFrame:
    """Return loadable versions with their effective date intervals. Null bounds are open-ended."""
    return stage_member_versions(member_history).select(
        MEMBER,
        VERSION_KEY,
        "enrollment_start_date",
        "member_status_code",
        "hcp_number",
        col("death_date").isNotNull().alias("is_deceased"),
        ceil_to_date("version_eff_date").alias("start"),
        ceil_to_date("version_exp_date").alias("end"),
    )


def monthly_census(
    member_history: DataFrame, hcp: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Count members by county plan code and status as of each month start in the range.

    Versions are not exploded per month. Each has a bitmask of its effective months per block, and
    is selected for those not covered by a higher-precedence version of the member. Only the top
    version per bitmask can be selected, so that window sees a bounded number of rows per member.
    """
    if months < 1:
        raise ValueError("A census covers at least one month.")
    block_offset = col("block")
    block_width = least(months - block_offset, lit(BLOCK_MONTHS))

    def mask_before(date_column: str, default_offset: int) -> Column:
        prior_month_start = trunc(date_sub(date_column, 1), "month")
        month_offset = with_default(
            months_between(prior_month_start, lit(first_month)) + 1,
            default=default_offset,
        )
        num_bits = least(greatest(month_offset - block_offset, lit(0)), block_width)
        return call_function("shiftleft", lit(1).cast("long"), num_bits.cast("int")) - 1

    effective_mask = mask_before("end", months).bitwiseAND(
        bitwise_not(mask_before("start", 0))
    )
    versions = (
        _version_intervals(member_history)
        .withColumn("block", explode(lit(list(range(0, months, BLOCK_MONTHS)))))
        .withColumn("months", effective_mask)
        .filter("months <> 0")
    )
    candidates = keep_first_per_key(
        versions, [MEMBER, "block", "months"], version_precedence()
    )

    precedence_window = Window.partitionBy(MEMBER, "block").orderBy(
        *version_precedence()
    )
    covered_mask = bit_or("months").over(
        precedence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    selected_mask = col("months").bitwiseAND(
        bitwise_not(with_default(covered_mask, default=0))
    )
    member_counts = (
        candidates.withColumn("won", selected_mask)
        .groupBy("hcp_number", "member_status_code", "block", "won")
        .agg(
            count("*").alias("members"),
            count_if("is_deceased").alias("deceased_members"),
        )
    )
    as_of_date = add_months(lit(first_month), block_offset + col("month")).alias(
        "as_of_date"
    )
    return (
        conform_members(member_counts, hcp)
        .withColumn("month", explode(sequence(lit(0), lit(BLOCK_MONTHS - 1))))
        .filter(bit_get("won", "month") == 1)
        .groupBy(as_of_date, "hcp_number", "member_status_code")
        .agg(total("members"), total("deceased_members"))
    )


def version_at_span_start(model: ConformedModel) -> DataFrame:
    """Join each span to the member version effective on its start date, if any.

    ``hcp_changed`` flags whether the member's county plan code has changed since.
    """
    spans = model.span.select(*SPAN_KEY)
    as_of_versions = lookup_interval_as_of(
        spans.select(MEMBER, col(SPAN_START).alias("day")),
        _version_intervals(model.extract.table("member_history")).drop("is_deceased"),
        MEMBER,
        version_precedence(),
    )
    current_hcp = model.member.select(MEMBER, col("hcp_number").alias("hcp_today"))
    versions = conform_members(as_of_versions, model.hcp).withColumnsRenamed(
        {"day": SPAN_START}
    )
    hcp_changed = when(
        col(VERSION_KEY).isNotNull(),
        ~col("hcp_number").eqNullSafe(current_hcp.hcp_today),
    )
    return (
        spans.join(current_hcp, MEMBER)
        .join(versions, [MEMBER, SPAN_START], "left")
        .select(
            *SPAN_KEY,
            col(VERSION_KEY).alias("version_key"),
            "member_status_code",
            "hcp_number",
            hcp_changed.alias("hcp_changed"),
        )
    )
