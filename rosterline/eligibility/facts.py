"""Member attributes used by the eligibility rules, denormalized to one row per member."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, max_by, when

from rosterline import codes
from rosterline.codes import MEMBER
from rosterline.conform.addresses import is_home_address
from rosterline.conform.assignments import (
    is_primary_care,
    is_pseudo_location,
    is_real_location,
)
from rosterline.conform.model import ConformedModel
from rosterline.functions.text import text_is_true, with_default
from rosterline.operators.joins import (
    join_aggregates,
    join_lookup,
    add_exists_flag,
    pivot_attributes,
)


def _contains_wellness_program(column: str) -> Column:
    return col(column).contains(codes.WELLNESS_PROGRAM).eqNullSafe(True)


def build_member_facts(model: ConformedModel) -> DataFrame:
    """Return one row per member with the facts that the member rules test.

    Each child table is reduced to one row per member before the join. This avoids fan-out and
    lets Spark prune the joins that only disabled rules would need.

    A direct member is one without a real PCP. A member can have several PCPs, so there are three
    flags: any PCP is missing or a placeholder, any PCP is real, and the latest PCP's direct status.
    """
    counties = model.hcp.select("hcp_number", "county_code", "county_program_name")
    facts = join_lookup(model.member, counties, "hcp_number")
    facts = add_exists_flag(facts, model.address.filter(is_home_address()), "has_home")
    flag_attributes = {"newborn": codes.NEWBORN, "duplicate": codes.DUPLICATE_RECORD}
    facts = pivot_attributes(
        facts, model.attribute.filter(text_is_true("attribute_value")), flag_attributes
    )
    extended_ids = model.identifier.filter(
        col("id_type_code") == codes.EXTENDED_CLIENT_NUMBER
    )
    facts = add_exists_flag(facts, extended_ids, "has_extended_id")
    wellness = model.compliance_program.filter(
        _contains_wellness_program("compliance_program_name")
    )
    facts = add_exists_flag(facts, wellness, "in_wellness_program")
    facts = join_aggregates(
        facts,
        model.assignment.filter(is_primary_care()),
        any_direct=bool_or(is_pseudo_location()),
        any_real_pcp=bool_or(is_real_location()),
        latest_direct=max_by(is_pseudo_location(), "effective_date"),
    )
    return facts.select(
        MEMBER,
        "member_status_code",
        "hcp_number",
        # An address takes its county from the member's plan code, so an existence check is enough.
        when(col("has_home"), col("county_code")).alias("county"),
        col("death_date").isNotNull().alias("is_deceased"),
        col("newborn").isNotNull().alias("is_newborn"),
        col("duplicate").isNotNull().alias("is_duplicate"),
        "has_extended_id",
        _contains_wellness_program("county_program_name").alias(
            "in_wellness_county_plan"
        ),
        "in_wellness_program",
        with_default("any_direct", default=True).alias("any_direct"),
        with_default("any_real_pcp", default=False).alias("any_real_pcp"),
        with_default("latest_direct", default=True).alias("latest_direct"),
    )
