"""Access to the twelve conformed tables, derived from an extract or read from a warehouse."""

from datetime import date, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rosterline.codes import BATCH_ID
from rosterline.conform import core, directories, satellites
from rosterline.defaults import REPORT_DAY
from rosterline.functions.dates import midnight
from rosterline.session import run_in_parallel
from rosterline.sources.extract import Extract
from rosterline.sources.scratch import materialize
from rosterline.sources.tables import CONFORMED_TABLES
from rosterline.sources.warehouse import Warehouse

# Maps a table to its cheaper upstream intermediate, which the final table can always replace.
UPSTREAM_ENTITIES = {"member": "roster", "provider": "assignment"}


class ConformedModel:
    """The conformed tables as of a date. Each is a lazy DataFrame, built on first access.

    ``now`` is the time at which crosswalk rows must be unexpired. It defaults to the start of
    ``as_of``.
    """

    def __init__(self, extract: Extract, as_of: date, now: datetime | None = None):
        self.extract = extract
        self.as_of = as_of
        self.now = now or midnight(as_of)

    def with_stored(self, warehouse: Warehouse, *entities: str) -> Self:
        """Read the given tables (all by default) from a warehouse instead of deriving them."""
        entities = entities or tuple(CONFORMED_TABLES)
        warehouse.require_complete(*entities)
        for entity in entities:
            self._use(entity, warehouse.read(entity).drop(BATCH_ID))
        return self

    def with_shared(self, *names: str) -> Self:
        """Materialize the given tables so that a job can reuse them without recomputation."""
        materialized = run_in_parallel(
            self.extract.spark, materialize, map(self.table, names)
        )
        for name, df in zip(names, materialized):
            self._use(name, df)
        return self

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def _use(self, name: str, df: DataFrame) -> None:
        setattr(self, name, df)
        if name in UPSTREAM_ENTITIES:
            setattr(self, UPSTREAM_ENTITIES[name], df)

    @cached_property
    def hcp(self) -> DataFrame:
        return core.conform_hcp(self.extract.crosswalk("COUNTY"))

    def chosen_versions(self) -> DataFrame:
        """Select each member's version from the extract, keeping the source county plan code."""
        staged = core.stage_members(self.extract.table("member_history"), self.as_of)
        return core.choose_versions(staged)

    @cached_property
    def roster(self) -> DataFrame:
        """The member table, for callers that do not need validated county plan codes."""
        return self.chosen_versions()

    @cached_property
    def member(self) -> DataFrame:
        return core.conform_members(self.roster, self.hcp)

    @cached_property
    def span(self) -> DataFrame:
        return core.conform_spans(self.extract.table("plan_selection"), self.roster)

    @cached_property
    def address(self) -> DataFrame:
        source = self.extract.table("postal_address")
        return satellites.conform_addresses(source, self.roster, self.hcp)

    @cached_property
    def language(self) -> DataFrame:
        source = self.extract.details("LANGUAGE")
        crosswalk = self.extract.crosswalk("LANGUAGE")
        return satellites.conform_languages(source, self.roster, crosswalk, self.now)

    @cached_property
    def ethnicity(self) -> DataFrame:
        return satellites.conform_ethnicities(
            self.extract.details("ETHNICITY"), self.roster
        )

    @cached_property
    def identifier(self) -> DataFrame:
        return satellites.conform_identifiers(
            self.extract.table("member_other_id"), self.roster
        )

    @cached_property
    def contact(self) -> DataFrame:
        return satellites.conform_contacts(self.extract.details("CONTACT"), self.roster)

    @cached_property
    def assignment(self) -> DataFrame:
        """The provider table before supplier details and practice addresses are added."""
        return satellites.conform_assignments(
            self.extract.table("member_provider"), self.roster
        )

    @cached_property
    def provider(self) -> DataFrame:
        history = self.extract.table("supplier_history")
        return satellites.conform_providers(
            self.assignment,
            directories.build_supplier_directory(history, self.as_of),
            directories.build_practice_directory(
                history, self.extract.table("postal_address"), self.as_of
            ),
        )

    @cached_property
    def attribute(self) -> DataFrame:
        return satellites.conform_attributes(self.extract.details("UDT"), self.roster)

    @cached_property
    def compliance_program(self) -> DataFrame:
        return satellites.conform_programs(
            self.extract.table("compliance_program"), self.roster
        )

    @cached_property
    def other_insurance(self) -> DataFrame:
        source = self.extract.table("other_insurance")
        return satellites.conform_policies(source, self.roster, self.as_of)


def build_source_model(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> ConformedModel:
    """Build a lazy conformed model over the source files in ``sf_dir``."""
    return ConformedModel(Extract(spark, sf_dir), as_of)
