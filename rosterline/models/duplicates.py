"""Training examples for detecting duplicate registrations, labelled with clerks' flags."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, xxhash64

from rosterline.codes import DUPLICATE_RECORD, MEMBER
from rosterline.conform.model import ConformedModel
from rosterline.functions.logic import all_of
from rosterline.functions.text import fold_ascii_case, map_codes, with_default
from rosterline.identity.clusters import (
    MAX_MEMBERS_PER_CLIENT_NUMBER,
    get_client_numbers,
    get_home_keys,
)
from rosterline.operators.joins import join_skewed, join_aggregates, pivot_attributes
from rosterline.operators.reshape import explode_variants, union_all
from rosterline.sources.scratch import materialize

# Keys on which two records can match. Each omits fields that a data entry error could have changed.
MATCH_KEYS = {
    "name_and_birth": ("first_name", "last_name", "birth_date"),
    "first_name_and_birth": ("first_name", "birth_date"),
    "last_name_and_birth": ("last_name", "birth_date"),
    "name_and_home": ("first_name", "last_name", "home"),
    "birth_and_home": ("birth_date", "home"),
}
CLIENT_NUMBER_MATCH_KEY = "client_number"


def _build_match_keys(model: ConformedModel) -> DataFrame:
    """Return each member's match keys as (likeness, value) rows with the ``registered`` date."""
    registration_date = with_default("enrollment_start_date", default=date.max).alias(
        "registered"
    )
    members = model.roster.select(
        MEMBER,
        registration_date,
        "birth_date",
        *[fold_ascii_case(name).alias(name) for name in ("first_name", "last_name")],
    )
    demographics = members.join(
        get_home_keys(model).withColumnRenamed("value", "home"), MEMBER, "left"
    )
    demographic_keys = explode_variants(
        demographics,
        [
            {"likeness": name, "value": xxhash64(*columns)}
            for name, columns in MATCH_KEYS.items()
        ],
        [
            all_of(col(column).isNotNull() for column in columns)
            for columns in MATCH_KEYS.values()
        ],
    )
    client_number_keys = members.join(
        get_client_numbers(model).distinct(), MEMBER
    ).withColumns(
        {"likeness": lit(CLIENT_NUMBER_MATCH_KEY), "value": xxhash64("value")}
    )
    return union_all(
        match_keys.select(MEMBER, "registered", "likeness", "value")
        for match_keys in (demographic_keys, client_number_keys)
    )


def duplicate_examples(model: ConformedModel) -> DataFrame:
    """Return one row per member, with match features and the clerks' duplicate flag as ``label``.

    For each match key, the features indicate whether another member shares it and whether one
    registered earlier. Both come from a count and a minimum per value, avoiding pairwise comparison.
    """
    match_keys = materialize(_build_match_keys(model))
    registration = struct("registered", MEMBER)
    is_placeholder = (col("likeness") == CLIENT_NUMBER_MATCH_KEY) & (
        col("holders") > MAX_MEMBERS_PER_CLIENT_NUMBER
    )
    shared_keys = (
        match_keys.groupBy("likeness", "value")
        .agg(count("*").alias("holders"), F.min(registration).alias("earliest"))
        .filter((col("holders") > 1) & ~is_placeholder)
    )
    registered_later = registration > col("earliest")
    features = {"is_alike": lit(True), "is_later": registered_later}
    for name in (*MATCH_KEYS, CLIENT_NUMBER_MATCH_KEY):
        features[f"shares_{name}"] = col("likeness") == name
        features[f"repeats_{name}"] = features[f"shares_{name}"] & registered_later

    examples = join_aggregates(
        pivot_attributes(
            model.roster.select(MEMBER), model.attribute, {"flag": DUPLICATE_RECORD}
        ),
        join_skewed(match_keys, shared_keys, ["likeness", "value"]),
        **{name: bool_or(feature) for name, feature in features.items()},
    )
    return examples.select(
        MEMBER,
        map_codes(fold_ascii_case("flag"), {"true": 1, "false": 0}).alias("label"),
        *[col(name).eqNullSafe(True).cast("double").alias(name) for name in features],
    )
