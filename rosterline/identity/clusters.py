"""Cluster members by shared identifiers and resolve manual merge chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from rosterline.codes import CLIENT_NUMBER, MEMBER, MERGED_INTO
from rosterline.conform.addresses import is_home_address
from rosterline.conform.model import ConformedModel
from rosterline.functions.text import truncate_text, fold_ascii_case, with_default
from rosterline.operators.filters import filter_required_values
from rosterline.operators.graph import (
    resolve_pointer_chains,
    label_connected_components,
)
from rosterline.operators.joins import join_skewed, scope_to_members
from rosterline.operators.ranking import top_k_per_key
from rosterline.operators.reshape import union_all

# Values shared by more members than this are placeholders or belong to shelters, so are ignored.
MAX_MEMBERS_PER_CLIENT_NUMBER = 10
MAX_MEMBERS_PER_HOUSEHOLD_KEY = 12


def get_client_numbers(model: ConformedModel) -> DataFrame:
    """Return a (member, value) row for each client number, regardless of effective dates."""
    client_numbers = model.identifier.filter(col("id_type_code") == CLIENT_NUMBER)
    return client_numbers.select(MEMBER, col("identification_number").alias("value"))


def home_key() -> Column:
    """Build a key from both address lines and the 5-digit ZIP. Null if line 1 or ZIP is missing."""
    line_1 = col("address_line_1_text")
    zip_code = truncate_text("zip_code", 5)
    parts = (line_1, with_default("address_line_2_text", default=""), zip_code)
    return when(
        line_1.isNotNull() & zip_code.isNotNull(), array(*map(fold_ascii_case, parts))
    )


def get_home_keys(model: ConformedModel) -> DataFrame:
    """Return a (member, value) row for each home address with a non-null ``home_key``."""
    home_keys = model.address.filter(is_home_address()).select(
        MEMBER, home_key().alias("value")
    )
    return filter_required_values(home_keys, ["value"])


def get_phone_numbers(model: ConformedModel) -> DataFrame:
    """Return (member, value) rows where the value is a phone's area code and number."""
    phones = filter_required_values(model.contact, ["phone_area_code"])
    return phones.select(
        MEMBER, array("phone_area_code", "phone_number").alias("value")
    )


def group_by_shared_value(
    member_values: DataFrame, members: DataFrame, max_members: int
) -> DataFrame:
    """Collect the sorted member ids (``holders``) of each value shared by 2 to ``max_members``.

    Groups are truncated to ``max_members + 1`` rows before collection. That is enough to detect
    values over the limit, and bounds the group size even for very common placeholders.
    """
    distinct_values = scope_to_members(member_values, members).distinct()
    return (
        top_k_per_key(distinct_values, ["value"], [MEMBER], max_members + 1, "place")
        .groupBy("value")
        .agg(sort_array(collect_list(MEMBER)).alias("holders"))
        .filter(size("holders").between(2, max_members))
    )


def _cluster_by_shared_values(
    member_values: DataFrame, members: DataFrame, max_members: int
) -> DataFrame:
    groups = group_by_shared_value(member_values, members, max_members)
    edges = groups.select(col("holders")[0].alias("a"), explode("holders").alias("b"))
    return label_connected_components(members.select(MEMBER), edges)


def cluster_by_client_number(model: ConformedModel) -> DataFrame:
    """Assign each member to a cluster of records connected by shared client numbers."""
    return _cluster_by_shared_values(
        get_client_numbers(model), model.roster, MAX_MEMBERS_PER_CLIENT_NUMBER
    )


def cluster_households(model: ConformedModel) -> DataFrame:
    """Assign each member to a household connected by shared home addresses and phone numbers."""
    household_keys = union_all([get_home_keys(model), get_phone_numbers(model)])
    return _cluster_by_shared_values(
        household_keys, model.roster, MAX_MEMBERS_PER_HOUSEHOLD_KEY
    ).withColumnsRenamed(
        {"cluster_id": "household_id", "cluster_size": "household_size"}
    )


def resolve_merge_survivors(model: ConformedModel) -> DataFrame:
    """Resolve each merged record to a surviving member, a dangling id, or a cycle."""
    merges = model.attribute.filter(col("attribute_name") == MERGED_INTO)
    pointers = scope_to_members(
        filter_required_values(merges, ["attribute_value"]), model.roster
    )
    paths = resolve_pointer_chains(
        pointers.select(MEMBER, "attribute_value").toDF("node", "target")
    )
    survivors = model.roster.select(
        col(MEMBER).alias("target"), lit(True).alias("is_member")
    )
    outcome = (
        when(col("hops").isNull(), "LOOP")
        .when(col("is_member"), "RESOLVED")
        .otherwise("DANGLING")
    )
    return join_skewed(paths, survivors, "target", "left").select(
        col("node").alias(MEMBER),
        outcome.alias("outcome"),
        col("target").alias("final_identifier"),
        col("hops").cast("int"),
    )
