"""Eligibility diagnostics: per-rule results for every member, span and assignment."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from rosterline.codes import MEMBER, SPAN_KEY
from rosterline.conform.assignments import (
    is_primary_care,
    is_pseudo_location,
    is_real_location,
)
from rosterline.conform.model import ConformedModel
from rosterline.eligibility import rules
from rosterline.eligibility.facts import build_member_facts
from rosterline.eligibility.feeds import Feed
from rosterline.functions.logic import all_of
from rosterline.functions.text import with_default
from rosterline.operators.joins import join_role
from rosterline.operators.lanes import SaltPlan
from rosterline.operators.passes import build_in_passes
from rosterline.operators.reshape import explode_variants


def _explode_by_feed(
    df: DataFrame,
    feeds: Sequence[Feed],
    passthrough_columns: Sequence[str],
    build_columns: Callable[[Feed], Mapping[str, object]],
    build_filter: Callable[[Feed], Column] | None = None,
) -> DataFrame:
    """Return one row per feed and input row, with feed code, passthrough and per-feed columns."""
    if not feeds:
        return _explode_by_feed(
            df.limit(0), [Feed("")], passthrough_columns, build_columns
        )

    def explode_batch(feed_batch: Sequence[Feed], input_df: DataFrame) -> DataFrame:
        feed_columns = [build_columns(feed) for feed in feed_batch]
        variants = [
            {"feed_code": feed.feed_code, **columns}
            for feed, columns in zip(feed_batch, feed_columns)
        ]
        conditions = (
            [build_filter(feed) for feed in feed_batch] if build_filter else None
        )
        return explode_variants(input_df, variants, conditions).select(
            "feed_code", *passthrough_columns, *feed_columns[0]
        )

    return build_in_passes(explode_batch, feeds, df)


def _label_rule_results(rule_results: rules.Verdicts) -> dict[str, Column]:
    return {f"{rule}_ok": result for rule, result in rule_results.items()}


def _with_eligible_flag(rule_results: DataFrame) -> DataFrame:
    all_passed = all_of(name for name in rule_results.columns if name.endswith("_ok"))
    return rule_results.withColumn("eligible", all_passed)


def explain_members(model: ConformedModel, feeds: Sequence[Feed]) -> DataFrame:
    """Evaluate the eight member rules for every feed and member."""
    rule_results = _explode_by_feed(
        build_member_facts(model),
        feeds,
        [MEMBER],
        lambda feed: _label_rule_results(rules.evaluate_member_rules(feed)),
    )
    return _with_eligible_flag(rule_results)


def explain_spans(
    spans: DataFrame, feeds: Sequence[Feed], reference_date: date
) -> DataFrame:
    """Evaluate the six date and plan rules for every feed and span."""

    def build_columns(feed: Feed) -> dict[str, Column]:
        rule_results = _label_rule_results(
            rules.evaluate_span_rules(feed, reference_date)
        )
        return {
            "lookback_from": rules.lookback_from(feed, reference_date),
            **rule_results,
        }

    return _with_eligible_flag(_explode_by_feed(spans, feeds, SPAN_KEY, build_columns))


def explain_providers(
    members: DataFrame, assignments: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Evaluate the three provider rules for every feed, member, date-source assignment and PCP.

    If a member lacks either assignment, its columns are null. Feeds with the same date source
    share a single join to the assignments.
    """
    pcp_columns = [
        col("effective_date").alias("pcp_effective_date"),
        is_pseudo_location().alias("pseudo_pcp"),
        is_real_location().alias("real_pcp"),
    ]
    with_pcp = join_role(
        members.select(MEMBER), assignments, is_primary_care(), pcp_columns
    )
    is_direct = with_default("pseudo_pcp", default=True)
    has_real_pcp = with_default("real_pcp", default=False)

    relationship = "provider_relationship"
    date_sources = list(dict.fromkeys(feed.eligibility_date_source for feed in feeds))
    source_assignments = assignments.filter(
        col(relationship).isin(date_sources)
    ).withColumnsRenamed(
        {
            "effective_date": "source_effective_date",
            "expiration_date": "source_expiration_date",
        }
    )
    with_relationship = with_pcp.withColumn(
        relationship, explode(lit(date_sources).cast("array<string>"))
    )
    pairs = SaltPlan.of(assignments, MEMBER).join(
        with_relationship, source_assignments, how="left", also_on=[relationship]
    )
    pairs = pairs.withColumn("direct_member_flag", rules.direct_flag(is_direct))

    def build_columns(feed: Feed) -> dict[str, Column]:
        pcp_results = {
            "direct": rules.evaluate_direct_rule(feed, is_direct, has_real_pcp)
        }
        return _label_rule_results(rules.evaluate_assignment_rules(feed) | pcp_results)

    def matches_date_source(feed: Feed) -> Column:
        return col(relationship).eqNullSafe(feed.eligibility_date_source)

    date_columns = [
        "source_effective_date",
        "pcp_effective_date",
        "source_expiration_date",
    ]
    passthrough_columns = [MEMBER, *date_columns, "direct_member_flag"]
    return _with_eligible_flag(
        _explode_by_feed(
            pairs, feeds, passthrough_columns, build_columns, matches_date_source
        )
    )
