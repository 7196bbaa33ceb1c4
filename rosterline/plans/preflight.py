"""Preflight checks that each job must pass before modifying any data."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from rosterline.conform.model import ConformedModel
from rosterline.errors import JobRefused, RejectionReason
from rosterline.operators.joins import join_lookup
from rosterline.plans.refresh import PUBLICATION_WINDOW

# Rejection reasons for each job, in evaluation order.
JOB_CHECKS = {
    "core_load": (
        RejectionReason.UNKNOWN_FEED,
        RejectionReason.DATE_OUT_OF_RANGE,
        RejectionReason.NO_MEMBERS_STAGED,
    ),
    "satellite_load": (RejectionReason.UNKNOWN_FEED, RejectionReason.NO_MEMBERS_LOADED),
    "publish_feed": (
        RejectionReason.INACTIVE_FEED,
        RejectionReason.NO_SPANS_LOADED,
        RejectionReason.NO_PROVIDERS_LOADED,
        RejectionReason.DATE_OUT_OF_RANGE,
    ),
}


def check_inputs(
    job: str, predicates: Mapping[RejectionReason, Callable[[], bool]]
) -> None:
    """Raise ``JobRefused`` for the first rejection reason that applies, skipping the rest."""
    for reason in JOB_CHECKS[job]:
        if predicates[reason]():
            raise JobRefused(reason)


def dry_run_preflight(
    requests: DataFrame,
    model: ConformedModel,
    window: tuple[date, date] = PUBLICATION_WINDOW,
) -> DataFrame:
    """Report which job requests would be rejected, without raising or writing anything.

    ``requests`` has the columns job, feed_code and reference_date. Each row gets the
    ``error_code`` of its first failing check, or null if all pass. The run log is not checked.
    """
    feeds = model.extract.table("publication_feed").select(
        "feed_code", col("active_flag").eqNullSafe("Y").alias("is_active")
    )
    no_members = ~model.roster.exists()
    conditions = {
        RejectionReason.UNKNOWN_FEED: col("is_active").isNull(),
        RejectionReason.INACTIVE_FEED: ~col("is_active").eqNullSafe(True),
        RejectionReason.DATE_OUT_OF_RANGE: ~col("reference_date").between(*window),
        RejectionReason.NO_MEMBERS_STAGED: no_members,
        RejectionReason.NO_MEMBERS_LOADED: no_members,
        RejectionReason.NO_SPANS_LOADED: ~model.span.exists(),
        RejectionReason.NO_PROVIDERS_LOADED: ~model.assignment.exists(),
    }
    error_codes = [
        when((col("job") == job) & conditions[reason], reason.code)
        for job, reasons in JOB_CHECKS.items()
        for reason in reasons
    ]
    joined = join_lookup(requests, feeds, "feed_code")
    return joined.select(*requests.columns, coalesce(*error_codes).alias("error_code"))
