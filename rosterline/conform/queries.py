"""Entry points for loading individual conformed tables and building their reference directories.

Each load writes its table to a new warehouse in a logged run and returns the stored rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.codes import BATCH_ID
from rosterline.conform import directories
from rosterline.defaults import REPORT_DAY
from rosterline.plans.refresh import create_report_refresh
from rosterline.sources.extract import Extract


def _load(spark: SparkSession, sf_dir: str, as_of: date, entity: str) -> DataFrame:
    refresh = create_report_refresh(spark, sf_dir, as_of)
    with refresh.batch([entity]) as batch:
        return refresh.store(batch, entity, refresh.model().table(entity)).drop(
            BATCH_ID
        )


def load_hcp(spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Load the county crosswalk, deduplicated by county plan code."""
    return _load(spark, sf_dir, as_of, "hcp")


def load_member(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load one cleaned row per member, using the version in effect on ``as_of``."""
    return _load(spark, sf_dir, as_of, "member")


def load_span(spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Load one coverage span per member, plan and start date, with an exclusive end date."""
    return _load(spark, sf_dir, as_of, "span")


def load_address(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load each member's preferred address per type, with the county of the member's plan code."""
    return _load(spark, sf_dir, as_of, "address")


def load_language(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load members' spoken and written languages, with names standardized by the crosswalk."""
    return _load(spark, sf_dir, as_of, "language")


def load_ethnicity(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load one row per member and ethnicity code."""
    return _load(spark, sf_dir, as_of, "ethnicity")


def load_identifier(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load each member's latest identifier per type and start date."""
    return _load(spark, sf_dir, as_of, "identifier")


def load_contact(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load each member's latest phone number per type."""
    return _load(spark, sf_dir, as_of, "contact")


def load_provider(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load members' current provider assignments, with supplier details and practice address."""
    return _load(spark, sf_dir, as_of, "provider")


def load_attribute(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load the latest value per member and attribute name."""
    return _load(spark, sf_dir, as_of, "attribute")


def load_compliance_program(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load members' current compliance program enrollments."""
    return _load(spark, sf_dir, as_of, "compliance_program")


def load_other_insurance(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load one current row per member and other-insurance policy."""
    return _load(spark, sf_dir, as_of, "other_insurance")


def supplier_directory(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return each supplier's current name, National Provider Identifier and contact."""
    return directories.build_supplier_directory(
        Extract(spark, sf_dir).table("supplier_history"), as_of
    )


def practice_address(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return each supplier location's current practice address."""
    read_table = Extract(spark, sf_dir).table
    return directories.build_practice_directory(
        read_table("supplier_history"), read_table("postal_address"), as_of
    )


def carrier_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each composite carrier name, parsed into carrier, code and coverage scope."""
    return directories.build_carrier_directory(
        Extract(spark, sf_dir).table("other_insurance")
    )
