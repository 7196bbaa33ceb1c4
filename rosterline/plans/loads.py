"""Core and satellite loads that rebuild the conformed tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterline.audit.reports import summarize_runs
from rosterline.audit.run_log import Run
from rosterline.audit.states import RUN_ID
from rosterline.codes import MEMBER, SPAN_END, SPAN_START
from rosterline.conform import core
from rosterline.errors import RejectionReason
from rosterline.operators.reshape import duplicate_keys, count_table_rows
from rosterline.plans.preflight import check_inputs
from rosterline.plans.refresh import Refresh
from rosterline.plans.summaries import entity_sizes
from rosterline.session import run_in_parallel
from rosterline.sources.tables import CORE_TABLES, SATELLITE_TABLES

SATELLITE_SOURCES = (
    "postal_address",
    "member_detail",
    "member_other_id",
    "member_provider",
    "supplier_history",
    "compliance_program",
    "other_insurance",
    "code_xwalk",
)

# A second load uses the cores left idle by another load's last tasks. Higher concurrency would
# increase driver heap usage, since each scan and stage allocates several megabytes of buffers.
MAX_CONCURRENT_LOADS = 2


class CoreReport(NamedTuple):
    """Metrics for a core load as (measure, total) rows, plus its run log entries."""

    totals: DataFrame
    runs: DataFrame


def run_core_load(refresh: Refresh, row_limit: int = 0) -> CoreReport:
    """Rebuild the HCP, member and span tables and return a load report.

    All three are written before any is committed, so a failed load leaves the warehouse unchanged.
    The satellite tables and the refresh's snapshot refer to the members being replaced, so they
    are cleared at cutover. A positive ``row_limit`` caps the staged rows for a trial run.
    """
    extract = refresh.extract
    warehouse = refresh.warehouse
    staged = core.stage_members(
        extract.table("member_history"), refresh.as_of, row_limit
    )
    counties = extract.crosswalk("COUNTY")
    selections = extract.table("plan_selection")
    check_inputs(
        "core_load",
        {
            RejectionReason.UNKNOWN_FEED: lambda: refresh.feed() is None,
            RejectionReason.DATE_OUT_OF_RANGE: lambda: not refresh.accepts(
                refresh.reference_date
            ),
            RejectionReason.NO_MEMBERS_STAGED: staged.isEmpty,
        },
    )

    with refresh.batch(CORE_TABLES) as batch:
        row_counts: dict[Run, int] = {}

        def write_table(entity: str, df: DataFrame) -> DataFrame:
            run = batch.open(entity, refresh.reference_date)
            row_counts[run] = warehouse.write(entity, df, run.identifier)
            return warehouse.read(entity, run.identifier)

        hcp = write_table("hcp", core.conform_hcp(counties))
        members = write_table(
            "member", core.conform_members(core.choose_versions(staged), hcp)
        )
        spans = write_table("span", core.conform_spans(selections, members))

        for stale_target in (refresh.snapshot, *SATELLITE_TABLES):
            warehouse.clear(stale_target)
        origin = f"a trial on {refresh.origin}" if row_limit > 0 else refresh.origin
        for run_id, entity in row_counts:
            warehouse.make_live(entity, {entity: run_id}, {"origin": origin})
        batch.succeed(row_counts)

    measures = {
        "hcp": hcp,
        "member": members,
        "span": spans,
        "members_with_several_versions": duplicate_keys(staged, [MEMBER]),
        "zero_day_spans": spans.filter(col(SPAN_END) == col(SPAN_START)),
    }
    batch_runs = refresh.log.runs().filter(col(RUN_ID) >= batch.first_run)
    run_summary = summarize_runs(batch_runs, col("reference_date"))
    return CoreReport(count_table_rows(measures, "measure", "total"), run_summary)


def run_satellite_load(refresh: Refresh, resume: bool = False) -> DataFrame:
    """Rebuild the nine satellite tables for the stored members and return counts per table.

    All are cleared first so that a partial load cannot leave a mix of stale and new tables to be
    published. The tables are independent, so they are loaded two at a time.
    With ``resume``, tables already loaded from this extract and as-of date are skipped.
    """
    warehouse = refresh.warehouse
    check_inputs(
        "satellite_load",
        {
            RejectionReason.UNKNOWN_FEED: lambda: refresh.feed() is None,
            RejectionReason.NO_MEMBERS_LOADED: lambda: warehouse.read(
                "member"
            ).isEmpty(),
        },
    )
    model = refresh.model().with_stored(warehouse, "hcp", "member")
    # Fail fast on a missing source, before any table is cleared.
    for source in SATELLITE_SOURCES:
        refresh.extract.table(source)

    pending = [
        entity
        for entity in SATELLITE_TABLES
        if not (resume and refresh.has_loaded(entity))
    ]
    with refresh.batch(pending) as batch:
        for stale_table in pending:
            warehouse.clear(stale_table)
        run_in_parallel(
            warehouse.spark,
            lambda entity: refresh.store(batch, entity, model.table(entity)),
            pending,
            MAX_CONCURRENT_LOADS,
        )
    return entity_sizes({entity: warehouse.read(entity) for entity in SATELLITE_TABLES})
