"""Member attributes common to all feeds and spans, truncated to the outbound field widths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_first,
    greatest,
    lit,
    trim,
)

from rosterline import codes
from rosterline.codes import MEMBER, OUTBOUND_WIDTHS, VERSION_KEY
from rosterline.conform.addresses import (
    POSTAL_COLUMNS,
    is_home_address,
    is_mailing_address,
)
from rosterline.conform.assignments import is_primary_care
from rosterline.conform.core import NAME_PARTS
from rosterline.conform.crosswalks import outbound_language_codes
from rosterline.conform.model import ConformedModel
from rosterline.functions.text import truncate_text, format_phone, map_codes
from rosterline.operators.joins import (
    join_latest,
    join_role,
    join_lookup,
    hint_shuffle_join,
)
from rosterline.operators.ranking import (
    keep_first_per_key,
    deduplicate_by_preference,
    top_k_per_key,
)
from rosterline.operators.reshape import union_all

PROFILE_COLUMNS = (
    MEMBER,
    "cin_identifier",
    *NAME_PARTS,
    "birth_date",
    "death_date",
    "gender_code",
    "native_american_alaskan_flag",
    *POSTAL_COLUMNS,
    "county_code",
    *[f"mailing_{name}" for name in POSTAL_COLUMNS],
    "phone_number",
    "hcp_number",
    "employment_status_code",
)


def _truncate_outbound(entity: str, column: str, source_prefix: str = "") -> Column:
    """Truncate a conformed column to its outbound field width, if one is defined."""
    source = col(source_prefix + column)
    width = OUTBOUND_WIDTHS[entity].get(column)
    return truncate_text(source, width) if width else source


def _outbound_address(prefix: str, source_prefix: str = "") -> list[Column]:
    return [
        _truncate_outbound("address", name, source_prefix).alias(prefix + name)
        for name in POSTAL_COLUMNS
    ]


def outbound_members(model: ConformedModel) -> DataFrame:
    """Return the member table with its name columns truncated."""
    truncated_names = {name: _truncate_outbound("member", name) for name in NAME_PARTS}
    return model.member.drop(VERSION_KEY).withColumns(truncated_names)


def best_phones(model: ConformedModel) -> DataFrame:
    """Return each member's preferred ``phone_number``, or null if it has no area code."""
    phones = deduplicate_by_preference(
        model.contact, [MEMBER], "phone_type_name", codes.PHONE_PREFERENCE
    )
    phone_number = format_phone("phone_area_code", "phone_number")
    return phones.select(MEMBER, phone_number.alias("phone_number"))


def with_member_details(df: DataFrame, model: ConformedModel) -> DataFrame:
    """Add the member's latest client number, preferred phone, and mailing and home addresses."""
    client_ids = model.identifier.filter(col("id_type_code") == codes.CLIENT_NUMBER)
    df = join_latest(
        df,
        client_ids,
        "identification_number",
        "effective_start_date",
        "cin_identifier",
    )
    df = df.join(hint_shuffle_join(best_phones(model)), MEMBER, "left")
    df = join_role(
        df, model.address, is_mailing_address(), _outbound_address("mailing_")
    )
    home_columns = [
        *_outbound_address(""),
        col("county_2char_code").alias("county_code"),
    ]
    return join_role(df, model.address, is_home_address(), home_columns)


def outbound_profiles(model: ConformedModel) -> DataFrame:
    """Return each member's demographics, client number, addresses and preferred phone."""
    return with_member_details(outbound_members(model), model).selectExpr(
        *PROFILE_COLUMNS
    )


def child_counts(**child_tables: DataFrame) -> DataFrame:
    """Count each table's rows per member in one shuffle, omitting members with no rows in any."""
    tagged_dfs = [
        df.select(MEMBER, lit(True).alias(name)) for name, df in child_tables.items()
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(MEMBER)
        .agg(*[count(name).alias(name) for name in child_tables])
    )


def fan_out_child_tables(model: ConformedModel) -> dict[str, DataFrame]:
    """Return the child tables that fan out a member's spans to one record per row combination."""
    return {
        "ethnicities": model.ethnicity,
        "pcps": model.assignment.filter(is_primary_care()),
    }


def fan_out_factor(count_column: str) -> Column:
    """Return the child row count, floored at 1 since a record without child rows still appears."""
    return greatest(count_column, lit(1))


def outbound_ethnicities(model: ConformedModel) -> DataFrame:
    """Return one row per member and ethnicity."""
    code = _truncate_outbound("ethnicity", "ethnicity_code")
    return model.ethnicity.select(
        MEMBER, "ethnicity_code", code.alias("primary_ethnicity_code")
    )


def outbound_pcps(model: ConformedModel) -> DataFrame:
    """Return one row per member and primary care assignment, with provider name and address."""
    return model.provider.filter(is_primary_care()).select(
        MEMBER,
        col("effective_date").alias("pcp_effective_date"),
        _truncate_outbound("provider", "provider_organisation_name").alias(
            "pcp_organisation_name"
        ),
        col("provider_npi").alias("pcp_npi"),
        *_outbound_address("pcp_", source_prefix="provider_"),
        _truncate_outbound("provider", "provider_phone_number").alias(
            "pcp_phone_number"
        ),
    )


def outbound_languages(model: ConformedModel) -> DataFrame:
    """Return each member's primary spoken and written languages, mapped to outbound codes."""
    primary_languages = keep_first_per_key(
        model.language, [MEMBER, "language_use"], ["priority", "language_code"]
    )
    outbound_codes = outbound_language_codes(
        model.extract.crosswalk("LANGUAGE"), model.now
    )
    with_join_key = primary_languages.withColumn("description", trim("language_code"))
    return join_lookup(with_join_key, outbound_codes, "description").select(
        MEMBER,
        map_codes("language_use", codes.LANGUAGE_USE_INDICATORS).alias(
            "language_use_indicator"
        ),
        col("outbound_code").alias("language_code"),
        VERSION_KEY,
    )


def outbound_policies(model: ConformedModel) -> DataFrame:
    """Return other-insurance policies up to the per-record limit: open first, then latest ended."""
    order = [desc_nulls_first("termination_date"), desc("cob_policy_identifier")]
    ranked_policies = top_k_per_key(
        model.other_insurance,
        [MEMBER],
        order,
        codes.POLICIES_PER_RECORD,
        "carrier_sequence",
    )
    return ranked_policies.select(
        MEMBER,
        col("carrier_sequence").cast("smallint"),
        lit(codes.PRIMARY_PAYER).alias("payer_responsibility_code"),
        col("cob_policy_identifier").cast("string"),
        lit(codes.BENEFITS_COORDINATED).alias("coordination_of_benefits_code"),
        "coverage_scope_code",
        col("effective_date").alias("cob_effective_date"),
        col("termination_date").alias("cob_termination_date"),
        _truncate_outbound("other_insurance", "carrier_name").alias("carrier_name"),
        VERSION_KEY,
    )
