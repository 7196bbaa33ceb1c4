"""Unsupervised record linkage of members into persons, without enumerating record pairs.

Two records agree on a field when a comparison key is equal, so the pairs that agree on a set of
keys can be counted from group sizes. This gives exact agreement pattern counts over all pairs, with
none lost to blocking. The fitted model then selects the patterns sufficient for a match, and each
is also evaluated as a group-by. Missing values are not evidence for or against a match.
"""

from collections.abc import Sequence
from math import prod
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    soundex,
    struct,
    to_json,
    when,
    xxhash64,
)

from rosterline import codes
from rosterline.codes import MEMBER, VERSION_KEY
from rosterline.conform.addresses import POSTAL_COLUMNS, is_home_address
from rosterline.conform.model import ConformedModel
from rosterline.functions.logic import all_of
from rosterline.functions.numbers import widen_integer
from rosterline.functions.text import fold_ascii_case
from rosterline.identity.clusters import (
    MAX_MEMBERS_PER_CLIENT_NUMBER,
    MAX_MEMBERS_PER_HOUSEHOLD_KEY,
    home_key,
)
from rosterline.identity.match_weights import (
    AGREES,
    DIFFERS,
    MISSING,
    MatchModel,
    Pattern,
    cumulative_to_exact_counts,
    fit_match_model,
)
from rosterline.identity.near_names import is_valid_birth_date
from rosterline.operators.graph import label_connected_components
from rosterline.operators.joins import (
    join_role,
    join_skewed,
    join_aggregates,
    join_lookup,
    hint_shuffle_join,
    hint_shuffle_hash_join,
)
from rosterline.operators.lanes import find_hot_keys
from rosterline.operators.reshape import explode_variants, union_all
from rosterline.publish.members import best_phones
from rosterline.session import changed_settings
from rosterline.sources.files import Location
from rosterline.sources.scratch import materialize, store_table, working_tables


class ComparisonField(NamedTuple):
    """A field to compare. ``keys`` go from loosest to strictest, each implying the earlier ones."""

    scope: str
    keys: tuple[str, ...]


COMPARISON_FIELDS = {
    "first_name": ComparisonField("personal", ("first_sound", "first_key")),
    "last_name": ComparisonField("household", ("last_sound", "last_key")),
    "birth_date": ComparisonField("birth", ("birth_date",)),
    "client_number": ComparisonField("personal", ("client_key",)),
    "home": ComparisonField("household", ("home_key",)),
    "phone": ComparisonField("household", ("phone_key",)),
}
AGREEMENT_LEVEL_COUNTS = tuple(
    len(field.keys) + AGREES for field in COMPARISON_FIELDS.values()
)

# The golden record takes each of these from the latest registration where it is non-null.
SURVIVORSHIP_COLUMNS = (
    "last_name",
    "first_name",
    "birth_date",
    "gender_code",
    "client_number",
    "phone_number",
)

MATCH_THRESHOLD = 0.9

# Keys shared by more members than this are placeholders or belong to shelters, so are ignored.
MAX_MEMBERS_PER_KEY = {
    "client_key": MAX_MEMBERS_PER_CLIENT_NUMBER,
    "home_key": MAX_MEMBERS_PER_HOUSEHOLD_KEY,
    "phone_key": MAX_MEMBERS_PER_HOUSEHOLD_KEY,
}


def _nullify_frequent_keys(records: DataFrame) -> DataFrame:
    """Null out comparison keys shared by too many members, leaving the source values intact."""
    cleaned = records
    for column, max_members in MAX_MEMBERS_PER_KEY.items():
        hot_keys = find_hot_keys(records, column, max_members)
        if hot_keys is not None:
            cleaned_key = when(col("count").isNull(), col(column))
            cleaned = (
                join_lookup(cleaned, hot_keys, column)
                .withColumn(column, cleaned_key)
                .drop("count")
            )
    return cleaned


def build_linkage_records(model: ConformedModel) -> DataFrame:
    """Build one row per member with its ``SURVIVORSHIP_COLUMNS`` and ``COMPARISON_FIELDS`` keys.

    Survivorship uses the member's latest client number, as the feeds do. Matching uses the
    earliest, because a new registration carries over the previous number.
    """
    client_numbers = model.identifier.filter(col("id_type_code") == codes.CLIENT_NUMBER)
    records = join_aggregates(
        model.roster,
        client_numbers,
        client_number=max_by("identification_number", "effective_start_date"),
        client_key=min_by("identification_number", "effective_start_date"),
    )
    home_columns = [home_key().alias("home_key"), struct(*POSTAL_COLUMNS).alias("home")]
    records = join_role(records, model.address, is_home_address(), home_columns)
    records = records.join(hint_shuffle_join(best_phones(model)), MEMBER, "left")

    keys = {
        "birth_date": when(is_valid_birth_date(), col("birth_date")),
        "phone_key": col("phone_number"),
    }
    for part in ("first", "last"):
        keys[f"{part}_key"] = fold_ascii_case(f"{part}_name")
        keys[f"{part}_sound"] = soundex(keys[f"{part}_key"])
    recency = struct("enrollment_start_date", VERSION_KEY).alias("recency")
    comparison_keys = [
        key for field in COMPARISON_FIELDS.values() for key in field.keys
    ]
    output_columns = dict.fromkeys(
        [MEMBER, "home", *SURVIVORSHIP_COLUMNS, *comparison_keys]
    )
    return _nullify_frequent_keys(
        materialize(records.withColumns(keys).select(*output_columns, recency))
    )


def _non_null_fields_bitmask() -> Column:
    """Build a bitmask of the non-null comparison fields, with the first field in the lowest bit."""
    fields = enumerate(COMPARISON_FIELDS.values())
    return sum(
        col(field.keys[0]).isNotNull().cast("int") * (1 << i) for i, field in fields
    )


def _drop_singleton_groups(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Drop groups that have only one row. ``group_keys`` must be numeric columns."""
    duplicate_keys = df.groupBy(*group_keys).count().filter("count > 1").drop("count")
    return join_skewed(
        df, hint_shuffle_hash_join(duplicate_keys), group_keys, "left_semi"
    )


def count_agreement_patterns(records: DataFrame) -> np.ndarray:
    """Count all record pairs by agreement pattern, returning an array with one axis per field.

    Patterns are refined one field at a time, starting with the last, which is highly selective.
    A record that is a singleton under one pattern remains so under stricter ones and is pruned.
    """
    fields = list(COMPARISON_FIELDS.values())
    group_keys = ["pattern", "digest"]
    hashes = [
        when(col(k).isNotNull(), xxhash64(k)).alias(k) for f in fields for k in f.keys
    ]
    df = records.select(*hashes, _non_null_fields_bitmask().alias("known"))
    df = df.withColumns(dict.fromkeys(group_keys, lit(0).cast("long")))
    with working_tables(records.sparkSession) as store:
        for axis, field in reversed(list(enumerate(fields))):
            variants = [
                {
                    "finer": col("pattern")
                    + level * prod(AGREEMENT_LEVEL_COUNTS[axis + 1 :]),
                    "deeper": xxhash64("digest", key),
                }
                for level, key in enumerate(field.keys, AGREES)
            ]
            refined = explode_variants(
                df, variants, [col(key).isNotNull() for key in field.keys]
            )
            refined = refined.drop(*group_keys).withColumnsRenamed(
                dict(zip(variants[0], group_keys))
            )
            non_singletons = store(
                _drop_singleton_groups(refined, group_keys).drop(*field.keys)
            )
            df = union_all([df.drop(*field.keys), non_singletons])

        cumulative_counts = np.zeros(AGREEMENT_LEVEL_COUNTS, dtype=object)
        for pattern, non_null_mask, ordered_pairs in _count_pairs_by_non_null_fields(
            df
        ).collect():
            levels = enumerate(np.unravel_index(pattern, AGREEMENT_LEVEL_COUNTS))
            indices = [
                level or slice(1 + (non_null_mask >> axis & 1))
                for axis, level in levels
            ]
            cumulative_counts[*indices] += int(ordered_pairs) // 2
    return cumulative_to_exact_counts(cumulative_counts)


def _count_pairs_by_non_null_fields(df: DataFrame) -> DataFrame:
    """Count ordered pairs by pattern and by the set of fields that are non-null in both records.

    Each group is pre-aggregated to one count per non-null bitmask, of which there are at most 64.
    """
    mask_counts = df.groupBy("pattern", "digest", "known").count()
    mask_list = collect_list(struct("known", "count")).alias("kinds")
    groups = mask_counts.groupBy("pattern", "digest").agg(mask_list)
    groups = groups.withColumn("a", explode("kinds")).withColumn("b", explode("kinds"))
    pair_count = widen_integer(col("a.count")) * expr(
        "b.count - int(a.known = b.known)"
    )
    return groups.groupBy("pattern", expr("a.known & b.known")).agg(F.sum(pair_count))


def _required_keys(pattern: Pattern) -> list[str]:
    levels = zip(COMPARISON_FIELDS.values(), pattern)
    return [field.keys[level - AGREES] for field, level in levels if level >= AGREES]


def _missing_fields(pattern: Pattern) -> list[str]:
    return [name for name, level in zip(COMPARISON_FIELDS, pattern) if level == MISSING]


def _has_keys(keys: Sequence[str]) -> Column:
    return all_of(col(key).isNotNull() for key in keys)


def _candidates(records: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Keep records that share a hash of some pattern's keys with another. Only these can match.

    Patterns that require strictly more agreement than another are redundant and are not hashed.
    """
    levels = np.unique(np.maximum(patterns, DIFFERS), axis=0)
    rules = [
        _required_keys(pattern)
        for pattern in levels
        if (levels <= pattern).all(axis=1).sum() == 1
    ]
    variants = [{"digest": xxhash64(lit(i), *keys)} for i, keys in enumerate(rules)]
    digests = explode_variants(records, variants, [*map(_has_keys, rules)]).select(
        "digest", MEMBER
    )
    members = _drop_singleton_groups(digests, ["digest"]).select(MEMBER)
    return records.join(hint_shuffle_join(members), MEMBER, "left_semi")


def find_matching_links(records: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return edges (a, b) that put any two records matching a pattern in the same component.

    Records that agree on a pattern's keys are split into subgroups by ``kind``, a bitmask of which
    of its missing fields they populate. Each record links to the smallest id of every subgroup with
    a disjoint bitmask. Most records have no match, so full keys are compared only among candidates.
    """
    if not patterns:
        return records.select(MEMBER, MEMBER).toDF("a", "b").limit(0)
    rules = [_required_keys(pattern) for pattern in patterns]
    masks = [
        sum(1 << i for i, level in enumerate(pattern) if level == MISSING)
        for pattern in patterns
    ]
    variants = [
        {
            "match_key": to_json(struct(lit(mask).alias("missing"), *keys)),
            "kind": col("known").bitwiseAND(mask),
        }
        for keys, mask in zip(rules, masks)
    ]
    comparison_keys = dict.fromkeys(key for keys in rules for key in keys)
    projected = records.select(
        MEMBER, *comparison_keys, _non_null_fields_bitmask().alias("known")
    )
    keyed = explode_variants(
        materialize(_candidates(projected, patterns)),
        variants,
        [*map(_has_keys, rules)],
    ).select("match_key", "kind", col(MEMBER).alias("b"))
    groups = (
        keyed.groupBy("match_key", "kind")
        .agg(F.min("b").alias("a"), count("*").alias("records"))
        .groupBy("match_key")
        .agg(
            collect_list(struct("kind", "a")).alias("kinds"),
            F.sum("records").alias("size"),
        )
    )
    joined = join_skewed(
        keyed, hint_shuffle_join(groups.filter("size > 1")), "match_key"
    )
    joined = joined.withColumn("other", explode("kinds"))
    return joined.filter("(kind & other.kind) = 0").select("other.a", "b")


def build_golden_records(linked_records: DataFrame) -> DataFrame:
    """Build one golden record per ``person_id`` from the latest non-null value of each column.

    An all-zero placeholder is used only when no other value is available.
    """

    def get_latest_value(column: str) -> Column:
        is_valid = ~col(column).cast("string").rlike(r"\A0+\z")
        rank = when(col(column).isNotNull(), struct(is_valid, "recency"))
        return max_by(column, rank).alias(column)

    return (
        linked_records.groupBy("person_id")
        .agg(
            count("*").alias("member_count"),
            get_latest_value(MEMBER).alias("latest_member_identifier"),
            *map(get_latest_value, (*SURVIVORSHIP_COLUMNS, "home")),
        )
        .select("*", "home.*")
        .drop("home")
    )


def _describe_match_model(match_model: MatchModel, patterns: Sequence[Pattern]) -> dict:
    weights = {
        name: dict(
            zip(("missing", "differs", *field.keys), field_weights.round(2).tolist())
        )
        for (name, field), field_weights in zip(
            COMPARISON_FIELDS.items(), match_model.weights()
        )
    }
    rules = [
        {"agree": _required_keys(pattern), "missing": _missing_fields(pattern)}
        for pattern in patterns
    ]
    return {"weights": weights, "match_on": rules}


def link_persons(
    model: ConformedModel, path: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Link members into persons and return one golden record per person.

    Writes the learned weights to ``path/weights.json`` and the member-to-person mapping to the
    table ``path/persons``. Each ``person_id`` is the smallest member id in its cluster.
    """
    records = materialize(build_linkage_records(model))
    scopes = [field.scope for field in COMPARISON_FIELDS.values()]
    counts = count_agreement_patterns(records)
    match_model = fit_match_model(counts, scopes)
    patterns = match_model.sufficient_patterns(threshold, counts)
    model_summary = _describe_match_model(match_model, patterns)
    Location(records.sparkSession, f"{path}/weights.json").write_json(model_summary)

    # Disable auto-broadcast: edges and labels scale with member count, however well they compress.
    with changed_settings(
        records.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        clusters = label_connected_components(
            records.select(MEMBER), find_matching_links(records, patterns)
        )
        persons = materialize(clusters.withColumnRenamed("cluster_id", "person_id"))
    store_table(persons.drop("cluster_size"), f"{path}/persons")
    linked_records = records.join(hint_shuffle_join(persons), MEMBER)
    # The join already partitioned the rows by member, so singleton clusters need no extra shuffle.
    singletons = linked_records.filter("cluster_size = 1").withColumn(
        "person_id", col(MEMBER)
    )
    return union_all(
        [
            build_golden_records(singletons),
            build_golden_records(linked_records.filter("cluster_size > 1")),
        ]
    )
