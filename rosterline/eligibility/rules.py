"""The seventeen eligibility rules, as named predicates built from a feed's settings.

Rule results are never null. A disabled rule is the literal true, and list items and dates are also
literals, so Spark can apply constant folding and push the remaining predicates down to the scans.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit, when

from rosterline.codes import (
    FULL_SCOPE_PLAN,
    PLAN,
    SPAN_END,
    SPAN_START,
    UNMET_SHARE_OF_COST_PLANS,
)
from rosterline.eligibility.feeds import Codes, Feed
from rosterline.functions.dates import lookback_start
from rosterline.functions.text import is_listed

SPAN_RULES = ("coverage", "window", "plan", "plan_exclusion", "full_scope", "soc")
MEMBER_RULES = (
    "status",
    "county",
    "hcp",
    "deceased",
    "newborn",
    "duplicate",
    "cin_extended",
    "wellrec_only",
)
PROVIDER_RULES = ("network", "supplier", "direct")
RULE_NAMES = (*SPAN_RULES, *MEMBER_RULES, *PROVIDER_RULES)

type Verdicts = dict[str, Column]


def _is_allowed(column: str, allowed: Codes) -> Column:
    return lit(True) if allowed is None else is_listed(column, allowed)


def _is_not_excluded(column: str, excluded: Codes) -> Column:
    return lit(True) if excluded is None else ~is_listed(column, excluded)


def _check_if_enabled(enabled: bool, condition: Column) -> Column:
    return condition if enabled else lit(True)


def evaluate_member_rules(feed: Feed) -> Verdicts:
    """Return the eight rule predicates for the output of ``build_member_facts``."""
    is_exempt_county = is_listed("county", feed.wellrec_county_exception or ())
    has_other_coverage = ~col("in_wellness_county_plan") | is_exempt_county
    return {
        "status": _is_allowed("member_status_code", feed.member_status_filter),
        "county": _is_allowed("county", feed.county_filter),
        "hcp": _is_not_excluded("hcp_number", feed.exclude_hcp_list),
        "deceased": _check_if_enabled(feed.exclude_deceased, ~col("is_deceased")),
        "newborn": _check_if_enabled(feed.exclude_newborn, ~col("is_newborn")),
        "duplicate": _check_if_enabled(feed.exclude_duplicate, ~col("is_duplicate")),
        "cin_extended": _check_if_enabled(
            feed.require_cin_extended, col("has_extended_id")
        ),
        "wellrec_only": _check_if_enabled(
            feed.exclude_wellrec_only, has_other_coverage
        ),
    }


def lookback_from(feed: Feed, reference_date: date) -> Column:
    """Return the start of the feed's lookback window for ended spans, or null if it has none."""
    count = feed.eligibility_timeframe_count
    unit = feed.eligibility_timeframe_qualifier
    return lookback_start(lit(reference_date), count, unit)


def evaluate_span_rules(feed: Feed, reference_date: date) -> Verdicts:
    """Return the six rule predicates for conformed spans."""
    start, end = col(SPAN_START), col(SPAN_END)
    next_day = lit(reference_date + timedelta(days=1))
    earliest_end = least(next_day, lookback_from(feed, reference_date))
    return {
        "coverage": end.isNull() | (end > start),
        "window": (start <= reference_date) & (end.isNull() | (end >= earliest_end)),
        "plan": _is_allowed(PLAN, feed.benefit_plan_filter),
        "plan_exclusion": _is_not_excluded(PLAN, feed.exclude_benefit_plan_list),
        "full_scope": _is_allowed(
            PLAN, (FULL_SCOPE_PLAN,) if feed.exclude_non_full_scope else None
        ),
        "soc": _is_not_excluded(
            PLAN, UNMET_SHARE_OF_COST_PLANS if feed.exclude_unmet_soc else None
        ),
    }


def evaluate_assignment_rules(feed: Feed) -> Verdicts:
    """Return the two rule predicates for the feed's date-source assignments."""
    return {
        "network": _is_allowed(
            "supplier_network_identifier", feed.capitation_network_scope
        ),
        "supplier": _is_allowed("supplier_identifier", feed.capitation_supplier_scope),
    }


def evaluate_rules_without_assignment(feed: Feed) -> dict[str, bool]:
    """Return ``evaluate_assignment_rules`` results for a member with no date-source assignment."""
    return {
        "network": feed.capitation_network_scope is None,
        "supplier": feed.capitation_supplier_scope is None,
    }


def is_date_source(feed: Feed) -> Column:
    """Check whether an assignment's relationship matches the feed's date source."""
    return col("provider_relationship") == lit(feed.eligibility_date_source)


def evaluate_direct_rule(feed: Feed, is_direct: Column, has_real_pcp: Column) -> Column:
    """Return the direct-member predicate: 'Y' include, 'N' exclude, 'O' only, otherwise false."""
    predicates_by_mode = {"Y": lit(True), "N": has_real_pcp, "O": is_direct}
    return predicates_by_mode.get(feed.include_direct_members_flag, lit(False))


def direct_flag(is_direct: Column) -> Column:
    """Convert direct-member status to the published 'Y'/'N' flag."""
    return when(is_direct, "Y").otherwise("N")


def wellness_scope() -> Column:
    """Classify the wellness program as all (ONLY), part (BOTH) or NONE of a member's coverage."""
    return (
        when(col("in_wellness_county_plan"), "ONLY")
        .when(col("in_wellness_program"), "BOTH")
        .otherwise("NONE")
    )
