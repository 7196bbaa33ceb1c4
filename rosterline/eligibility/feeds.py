"""Feed configuration for each recipient."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rosterline.sources.extract import Extract
from rosterline.sources.warehouse import SnapshotId

# Comma-separated lists; spaces are ignored. Null disables the rule.
LIST_SETTINGS = (
    "member_status_filter",
    "county_filter",
    "benefit_plan_filter",
    "capitation_network_scope",
    "capitation_supplier_scope",
    "wellrec_county_exception",
    "exclude_hcp_list",
    "exclude_benefit_plan_list",
)

# Boolean settings, each stored as <name>_flag. Enabled when the flag is 'Y' or null.
BOOLEAN_SETTINGS = (
    "exclude_deceased",
    "exclude_newborn",
    "exclude_non_full_scope",
    "exclude_unmet_soc",
    "exclude_wellrec_only",
    "exclude_duplicate",
    "require_cin_extended",
)

type Codes = tuple[str, ...] | None


@dataclass(frozen=True)
class Feed:
    """A parsed row of the settings table. All optional rules are disabled by default."""

    feed_code: str
    active_flag: str | None = "Y"
    file_type: str | None = "FULL"
    span_policy: str | None = None
    eligibility_date_source: str | None = "PLAN"
    eligibility_timeframe_count: int | None = None
    eligibility_timeframe_qualifier: str | None = None
    member_status_filter: Codes = None
    county_filter: Codes = None
    benefit_plan_filter: Codes = None
    capitation_network_scope: Codes = None
    capitation_supplier_scope: Codes = None
    wellrec_county_exception: Codes = None
    exclude_hcp_list: Codes = None
    exclude_benefit_plan_list: Codes = None
    include_direct_members_flag: str | None = "Y"
    exclude_deceased: bool = False
    exclude_newborn: bool = False
    exclude_non_full_scope: bool = False
    exclude_unmet_soc: bool = False
    exclude_wellrec_only: bool = False
    exclude_duplicate: bool = False
    require_cin_extended: bool = False

    @classmethod
    def parse(cls, row: Mapping[str, object]) -> Self:
        """Parse a row of the settings table."""
        settings = dict(row)
        for name in LIST_SETTINGS:
            if settings[name] is not None:
                settings[name] = tuple(settings[name].replace(" ", "").split(","))
        for name in BOOLEAN_SETTINGS:
            settings[name] = settings.pop(f"{name}_flag") in ("Y", None)
        return cls(**settings)

    @property
    def is_active(self) -> bool:
        return self.active_flag == "Y"

    @property
    def uses_plan_dates(self) -> bool:
        """Whether records use the span's dates rather than a provider assignment's."""
        return self.eligibility_date_source == "PLAN"

    @property
    def reads_assignments(self) -> bool:
        """Whether date-source assignments can affect the feed's output."""
        scopes = (self.capitation_network_scope, self.capitation_supplier_scope)
        return not self.uses_plan_dates or scopes != (None, None)

    @property
    def most_recent_only(self) -> bool:
        return self.span_policy == "MOST_RECENT_SPAN"


class FeedEdition(NamedTuple):
    """A feed and the reference date to publish it for."""

    feed: Feed
    reference_date: date

    @property
    def snapshot(self) -> SnapshotId:
        return SnapshotId(self.reference_date, self.feed.feed_code)


def read_feeds(settings: DataFrame, condition: Column) -> list[Feed]:
    """Return matching feeds sorted by feed code. Collects only one small row per recipient."""
    rows = settings.filter(condition).collect()
    return sorted(
        (Feed.parse(row.asDict()) for row in rows), key=lambda feed: feed.feed_code
    )


def active_feeds(extract: Extract) -> list[Feed]:
    """Return all active feeds."""
    return read_feeds(extract.table("publication_feed"), col("active_flag") == "Y")


def find_feed(extract: Extract, feed_code: str) -> Feed | None:
    """Return the feed with this exact code, active or not, or None if there is no match."""
    matches = read_feeds(
        extract.table("publication_feed"), col("feed_code") == feed_code
    )
    return matches[0] if matches else None
