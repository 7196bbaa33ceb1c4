"""Impact of the eligibility rules on each feed, and the members excluded from all feeds.

A span's failures for a feed are encoded as a bitmask with one bit per rule. Spans are aggregated by
bitmask for a batch of feeds at once, and only the few resulting patterns are exploded by feed and
rule.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    lit,
    posexplode,
    row_number,
    when,
)

from rosterline.codes import MEMBER
from rosterline.conform.model import ConformedModel
from rosterline.coverage.periods import members_covered_on
from rosterline.eligibility import rules
from rosterline.eligibility.facts import build_member_facts
from rosterline.eligibility.feeds import Feed
from rosterline.eligibility.population import select_active_population
from rosterline.functions.numbers import total
from rosterline.functions.text import with_default
from rosterline.operators.joins import join_aggregates
from rosterline.operators.passes import build_in_passes
from rosterline.operators.reshape import constant_rows, explode_rows, union_all

RULE_BITS = {rule: 1 << index for index, rule in enumerate(rules.RULE_NAMES)}


def _failure_bitmask(rule_results: rules.Verdicts) -> Column:
    return sum(
        when(passes, 0).otherwise(RULE_BITS[rule])
        for rule, passes in rule_results.items()
    )


def _member_failures(
    facts: DataFrame, assignments: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return member failure bitmasks per feed. An assignment rule passes if any assignment does."""
    assignment_aggs = {
        f"{rule}_{feed_index}": bool_or(when(rules.is_date_source(feed), passes))
        for feed_index, feed in enumerate(feeds)
        for rule, passes in rules.evaluate_assignment_rules(feed).items()
    }
    facts = join_aggregates(facts, assignments, **assignment_aggs)

    feed_masks = []
    for feed_index, feed in enumerate(feeds):
        rule_results = rules.evaluate_member_rules(feed)
        rule_results["direct"] = rules.evaluate_direct_rule(
            feed, col("any_direct"), col("any_real_pcp")
        )
        for rule, is_disabled in rules.evaluate_rules_without_assignment(feed).items():
            if not is_disabled:
                rule_results[rule] = with_default(f"{rule}_{feed_index}", default=False)
        feed_masks.append(_failure_bitmask(rule_results))
    return facts.select(MEMBER, array(*feed_masks).alias("of_member"))


def _span_failures(
    spans: DataFrame, feeds: Sequence[Feed], reference_date: date
) -> DataFrame:
    """Count each member's spans by their pattern of per-feed failure bitmasks.

    ``members`` is 1 on exactly one row per member, and ``of_any_span`` is the bitwise OR of the
    failures across all of that member's spans.
    """
    feed_masks = [
        _failure_bitmask(rules.evaluate_span_rules(feed, reference_date))
        for feed in feeds
    ]
    patterns = spans.groupBy(MEMBER, array(*feed_masks).alias("of_span")).count()
    member_window = Window.partitionBy(MEMBER).orderBy("of_span")
    unbounded_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    combined_masks = [
        bit_or(col("of_span")[feed_index]).over(unbounded_window)
        for feed_index in range(len(feeds))
    ]
    return patterns.select(
        MEMBER,
        "of_span",
        array(*combined_masks).alias("of_any_span"),
        col("count").alias("spans"),
        (row_number().over(member_window) == 1).cast("int").alias("members"),
    )


def rule_impact(
    model: ConformedModel, feeds: Sequence[Feed], reference_date: date
) -> DataFrame:
    """Count failing spans and members per feed and rule, and the spans that fail only that rule."""
    if not feeds:
        return rule_impact(model, [Feed("")], reference_date).limit(0)
    tables = model.span, build_member_facts(model), model.assignment
    return build_in_passes(
        partial(_compute_impact_for_date, reference_date), feeds, *tables
    )


def _compute_impact_for_date(
    day: date,
    feeds: Sequence[Feed],
    spans: DataFrame,
    facts: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    patterns = (
        _span_failures(spans, feeds, day)
        .join(_member_failures(facts, assignments, feeds), MEMBER)
        .groupBy("of_member", "of_span", "of_any_span")
        .agg(total("spans"), total("members"))
    )
    padded_patterns = union_all(
        [patterns, constant_rows(spans.sparkSession, [{"spans": 0}])]
    )

    feed_index, bit = col("place"), col("bit")
    span_mask = col("of_member")[feed_index].bitwiseOR(col("of_span")[feed_index])
    member_mask = col("of_member")[feed_index].bitwiseOR(col("of_any_span")[feed_index])
    exploded_feeds = posexplode(lit([feed.feed_code for feed in feeds])).alias(
        "place", "feed_code"
    )
    exploded_rules = explode_rows(
        {"rule_name": rule, "bit": value} for rule, value in RULE_BITS.items()
    )
    return (
        padded_patterns.select("*", exploded_feeds)
        .select("*", exploded_rules)
        .groupBy("feed_code", "rule_name")
        .agg(
            total("spans", "spans_tested"),
            total(when(span_mask.bitwiseAND(bit) != 0, col("spans")), "spans_failed"),
            total(
                when(member_mask.bitwiseAND(bit) != 0, col("members")), "members_failed"
            ),
            total(when(span_mask == bit, col("spans")), "spans_failed_only_here"),
        )
    )


def find_members_without_feed(model: ConformedModel, reference_date: date) -> DataFrame:
    """Return members covered on the date but excluded from all active feeds, with their facts."""
    excluded_members = members_covered_on(model.span, reference_date).join(
        select_active_population(model, reference_date), MEMBER, "left_anti"
    )
    return excluded_members.join(build_member_facts(model), MEMBER).select(
        MEMBER,
        "member_status_code",
        "hcp_number",
        "county",
        "is_deceased",
        "is_newborn",
        "is_duplicate",
    )
