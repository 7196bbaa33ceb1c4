"""Select the spans that each feed publishes.

A record needs an eligible span, an eligible date-source assignment and an eligible PCP. The rules
and deduplication for each of the three are independent of the other two. Each is therefore reduced
separately, which avoids generating combinations that are never published.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when

from rosterline.codes import MEMBER, PLAN, SNAPSHOT_KEY, SPAN_END, SPAN_START
from rosterline.conform.model import ConformedModel
from rosterline.eligibility import rules
from rosterline.eligibility.facts import build_member_facts
from rosterline.eligibility.feeds import FeedEdition, Feed, active_feeds
from rosterline.functions.logic import all_of
from rosterline.operators.joins import hint_shuffle_join
from rosterline.operators.passes import build_in_passes
from rosterline.operators.ranking import keep_first_per_key
from rosterline.operators.reshape import explode_variants
from rosterline.sources.tables import SNAPSHOT_TABLES


def build_candidate_spans(model: ConformedModel) -> DataFrame:
    """Join every span to its member's facts. This is the feed-independent part of the selection."""
    return model.span.join(hint_shuffle_join(build_member_facts(model)), MEMBER)


def select_population(
    model: ConformedModel, editions: Sequence[FeedEdition]
) -> DataFrame:
    """Return each edition's population: one row per member, plan and published start date.

    All editions share a single scan of the sources and a single join of spans to members.
    """
    return build_in_passes(
        admit_spans, editions, build_candidate_spans(model), model.assignment
    )


def admit_spans(
    editions: Sequence[FeedEdition], candidates: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Select a batch of populations in one pass, exploding each span by eligible edition."""
    table = SNAPSHOT_TABLES["population"]
    if not editions:
        return table.empty(candidates.sparkSession)
    # Identify settings by index: editions for different dates may share a code but not settings.
    settings_ids = {edition.feed: index for index, edition in enumerate(editions)}

    spans = explode_variants(
        candidates,
        [
            _edition_columns(edition) | {"settings": settings_ids[edition.feed]}
            for edition in editions
        ],
        [_is_eligible(edition) for edition in editions],
    )
    if any(feed.most_recent_only or not feed.uses_plan_dates for feed in settings_ids):
        spans = _apply_span_policy(spans)
    return _with_published_dates(spans, assignments, settings_ids).selectExpr(
        *table.columns
    )


def select_active_population(model: ConformedModel, reference_date: date) -> DataFrame:
    """Return the populations of all active feeds for one reference date."""
    editions = [
        FeedEdition(feed, reference_date) for feed in active_feeds(model.extract)
    ]
    return select_population(model, editions).drop("reference_date")


def _is_eligible(edition: FeedEdition) -> Column:
    feed = edition.feed
    return all_of(
        [
            *rules.evaluate_span_rules(feed, edition.reference_date).values(),
            *rules.evaluate_member_rules(feed).values(),
            rules.evaluate_direct_rule(feed, col("any_direct"), col("any_real_pcp")),
        ]
    )


def _edition_columns(edition: FeedEdition) -> dict[str, object]:
    feed = edition.feed
    # The flag comes from the latest eligible PCP, so it only varies by member in mode 'Y'.
    mode = feed.include_direct_members_flag
    is_direct = col("latest_direct") if mode == "Y" else lit(mode == "O")
    return {
        "reference_date": edition.reference_date,
        "feed_code": feed.feed_code,
        "direct_member_flag": rules.direct_flag(is_direct),
        "wellrec_scope": rules.wellness_scope(),
        "uses_plan_dates": feed.uses_plan_dates,
        "all_spans": not feed.most_recent_only,
        "passes_unassigned": all(
            rules.evaluate_rules_without_assignment(feed).values()
        ),
    }


def _apply_span_policy(spans: DataFrame) -> DataFrame:
    """Deduplicate spans that map to the same published record, keeping the latest.

    The most-recent policy keeps one span per member. Feeds that use provider dates keep one per
    member and plan, since the span start dates are not published.
    """
    all_spans = col("all_spans")
    dedup_keys = [
        when(all_spans, col(PLAN)),
        when(all_spans & col("uses_plan_dates"), col(SPAN_START)),
    ]
    return keep_first_per_key(
        spans, [MEMBER, *SNAPSHOT_KEY, *dedup_keys], [desc(SPAN_START), PLAN]
    )


def _with_published_dates(
    spans: DataFrame, assignments: DataFrame, settings_ids: Mapping[Feed, int]
) -> DataFrame:
    """Apply the date-source assignment rules and add the published start and end dates."""
    start, end = col(SPAN_START), col(SPAN_END)
    if assignment_feeds := {
        feed: settings_id
        for feed, settings_id in settings_ids.items()
        if feed.reads_assignments
    }:
        source_assignments = hint_shuffle_join(
            _select_date_source_assignments(assignments, assignment_feeds)
        )
        spans = spans.join(source_assignments, [MEMBER, "settings"], "left")
        spans = spans.filter(coalesce("passes", "passes_unassigned"))
        start = when(col("uses_plan_dates"), start).otherwise(col("effective_date"))
        end = when(col("uses_plan_dates"), end).otherwise(col("expiration_date"))
    return spans.withColumns({"pub_start_date": start, "pub_end_date": end})


def _select_date_source_assignments(
    assignments: DataFrame, settings_ids: Mapping[Feed, int]
) -> DataFrame:
    """Deduplicate date-source assignments to one per feed, member and published record.

    If a feed publishes at most one, keep the latest eligible assignment. One ineligible assignment
    may also be kept, to distinguish members whose assignments fail from members who have none.
    """
    variants = [
        {
            "settings": settings_id,
            "passes": all_of(rules.evaluate_assignment_rules(feed).values()),
            "each_published": not (feed.uses_plan_dates or feed.most_recent_only),
        }
        for feed, settings_id in settings_ids.items()
    ]
    source_assignments = explode_variants(
        assignments, variants, [rules.is_date_source(feed) for feed in settings_ids]
    )
    dedup_key = when(col("each_published") & col("passes"), col("effective_date"))
    deduplicated = keep_first_per_key(
        source_assignments,
        [MEMBER, "settings", dedup_key],
        [desc("passes"), desc("effective_date")],
    )
    return deduplicated.select(
        "settings", MEMBER, "passes", "effective_date", "expiration_date"
    )
