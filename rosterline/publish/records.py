"""Build the three published tables from a population and the conformed model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, when

from rosterline import codes
from rosterline.codes import MEMBER, SPAN_END, SPAN_START
from rosterline.conform.model import ConformedModel
from rosterline.eligibility.feeds import FeedEdition
from rosterline.eligibility.population import build_candidate_spans
from rosterline.functions.dates import inclusive_end
from rosterline.functions.logic import any_of
from rosterline.functions.text import with_default
from rosterline.operators.joins import join_skewed, hint_shuffle_join
from rosterline.operators.lanes import SaltPlan
from rosterline.publish import members
from rosterline.sources.scratch import Store
from rosterline.sources.tables import SNAPSHOT_TABLES

# Foreign key from language and insurance rows to their span record.
RECORD_KEY = SNAPSHOT_TABLES["published_span"].key

# Fields of the outbound record for which the source has no value.
UNSOURCED_FIELDS = ("aid_code", "afs_format_code", "ccs_start_date", "ccs_end_date")


@dataclass
class MemberDimensions:
    """Member-level DataFrames shared by the outbound records of all feeds.

    Each DataFrame is passed to ``keep`` on first access, which can materialize it for reuse across
    passes. All three tables read the counts, so ``keep_counts`` can materialize them even for a
    single pass.
    """

    model: ConformedModel
    keep: Store = lambda df: df
    keep_counts: Store | None = None

    @cached_property
    def candidates(self) -> DataFrame:
        return self.keep(build_candidate_spans(self.model))

    @cached_property
    def profiles(self) -> DataFrame:
        return self.keep(
            members.with_member_details(
                members.outbound_members(self.model), self.model
            )
        )

    @cached_property
    def counts(self) -> DataFrame:
        fan_out_tables = members.fan_out_child_tables(self.model)
        store = self.keep_counts or self.keep
        return store(
            members.child_counts(**fan_out_tables, policies=self.model.other_insurance)
        )

    @cached_property
    def languages(self) -> DataFrame:
        return self.keep(members.outbound_languages(self.model))

    @cached_property
    def policies(self) -> DataFrame:
        return self.keep(members.outbound_policies(self.model))


def _records_per_span() -> Column:
    return members.fan_out_factor("ethnicities") * members.fan_out_factor("pcps")


@dataclass
class OutboundTables:
    """Builder of the published tables for a materialized population of the given feed editions.

    A span record fans out to one row per combination of its member's ethnicities and PCPs, each
    with its own language and insurance rows. The fan-out is salted for skewed members with very
    many spans, ethnicities or PCPs, such as a holding account.
    """

    parts: MemberDimensions
    population: DataFrame
    editions: Sequence[FeedEdition]

    @property
    def model(self) -> ConformedModel:
        return self.parts.model

    @cached_property
    def _lanes(self) -> SaltPlan:
        return SaltPlan.of(
            self.population, MEMBER, *members.fan_out_child_tables(self.model).values()
        )

    def dated_spans(self) -> DataFrame:
        """Return the population with its span dates set to the published start and inclusive end."""
        span_dates = {
            SPAN_START: col("pub_start_date"),
            SPAN_END: inclusive_end("pub_end_date"),
        }
        return self.population.withColumns(span_dates)

    def spans(self) -> DataFrame:
        """Build the denormalized span records.

        Narrow tables are joined before wide ones, and fan-out joins come last.
        ``cob_carrier_count``, the number of insurance rows per record key, is derived from three
        per-member counts to avoid building those rows just to count them.
        """
        dimensions = self.parts
        table = SNAPSHOT_TABLES["published_span"]
        df = self.dated_spans().join(
            hint_shuffle_join(dimensions.counts), MEMBER, "left"
        )
        df = df.join(hint_shuffle_join(dimensions.profiles), MEMBER)
        child_dfs = members.outbound_ethnicities(self.model), members.outbound_pcps(
            self.model
        )
        df = self._lanes.join(df, *child_dfs, how="left")

        insurance_count = _records_per_span() * least(
            "policies", lit(codes.POLICIES_PER_RECORD)
        )
        has_insurance_rows = (col("policies") > 0) & col(SPAN_START).isNotNull()
        full_files = [
            edition
            for edition in self.editions
            if edition.feed.file_type == codes.FULL_FILE
        ]
        in_full_file = any_of(edition.snapshot.matches() for edition in full_files)
        fields = {
            "member_status_code": lit(codes.ACTIVE_STATUS),
            "maintenance_type_code": when(in_full_file, codes.FULL_FILE_MAINTENANCE),
            "share_of_cost_flag": with_default("share_of_cost_flag", default="N"),
            "cob_carrier_count": when(has_insurance_rows, insurance_count).cast("int"),
            **{name: lit(None).cast(table.types[name]) for name in UNSOURCED_FIELDS},
        }
        return df.withColumns(fields).selectExpr(*table.columns)

    def languages(self) -> DataFrame:
        """Return the member's languages for each span record."""
        return self._per_record("published_language", self.parts.languages)

    def other_insurance(self) -> DataFrame:
        """Return the member's other insurance for each span record, regardless of policy dates."""
        return self._per_record("published_other_insurance", self.parts.policies)

    def _per_record(self, entity: str, child_df: DataFrame) -> DataFrame:
        """Replicate child rows for each of the member's span records.

        Fanned-out records share a key, so a repeat count avoids reading the records themselves.
        """
        with_counts_df = child_df.join(
            hint_shuffle_join(self.parts.counts), MEMBER, "left"
        )
        joined_df = join_skewed(
            self.dated_spans().select(*RECORD_KEY),
            hint_shuffle_join(with_counts_df),
            MEMBER,
        )
        df = joined_df.select(
            *SNAPSHOT_TABLES[entity].columns, _records_per_span().alias("repeats")
        )
        return self._lanes.repeat(df, "repeats").drop("repeats")
