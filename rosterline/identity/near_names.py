"""Find all member pairs with the same birth date and names within edit distance 1.

To avoid a cross join within each birth date, distinct names are joined on wildcard signatures that
only names one edit apart can share. The matches are then joined back to members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from rosterline.codes import (
    DUPLICATE_RECORD,
    MEMBER,
    MIN_PLAUSIBLE_DATE,
    MAX_PLAUSIBLE_DATE,
)
from rosterline.conform.model import ConformedModel
from rosterline.functions.text import fold_ascii_case, text_is_true
from rosterline.identity.clusters import get_client_numbers
from rosterline.operators.filters import filter_required_values
from rosterline.operators.joins import join_skewed
from rosterline.operators.lanes import SaltPlan
from rosterline.operators.reshape import explode_rows, union_all
from rosterline.sources.scratch import materialize


def is_valid_birth_date() -> Column:
    """Check that the birth date is in range, excluding the bounds, which are used as placeholders."""
    return (col("birth_date") > MIN_PLAUSIBLE_DATE) & (
        col("birth_date") < MAX_PLAUSIBLE_DATE
    )


def filter_matchable_members(members: DataFrame) -> DataFrame:
    """Keep members with both names and a valid birth date, packing these in a ``person`` struct."""
    names = [fold_ascii_case(f"{part}_name").alias(part) for part in ("first", "last")]
    matchable = filter_required_values(members, ["first_name", "last_name"]).filter(
        is_valid_birth_date()
    )
    return matchable.select(MEMBER, struct("birth_date", *names).alias("person"))


def _wildcard_signatures(text: Column) -> Column:
    """Hash each variant of the text that has one wildcard substituted or inserted.

    Two different strings share a signature if and only if their edit distance is 1.
    """
    length = F.length(text)

    def hash_variant(position: Column, num_skipped: int) -> Column:
        return xxhash64(
            position, left(text, position), substr(text, position + num_skipped + 1)
        )

    return concat(
        transform(
            sequence(lit(0), length - 1), lambda position: hash_variant(position, 1)
        ),
        transform(sequence(lit(0), length), lambda position: hash_variant(position, 0)),
    )


def find_single_edit_pairs(persons: DataFrame) -> DataFrame:
    """Return the (person, other) pairs of distinct ``person`` values at edit distance 1.

    A single edit affects only one name, so the other name and the birth date form a blocking key.
    Signatures are generated only for blocks with more than one person.
    """
    first = col("person.first")
    last = col("person.last")
    blocking_passes = [
        {
            "block": xxhash64(lit(i), "person.birth_date", exact_name),
            "edited": fuzzy_name,
        }
        for i, (exact_name, fuzzy_name) in enumerate([(first, last), (last, first)])
    ]
    blocked = persons.select("person", explode_rows(blocking_passes))
    candidate_blocks = blocked.groupBy("block").count().filter(col("count") > 1)
    signatures = join_skewed(blocked, candidate_blocks, "block").select(
        "block",
        "person",
        explode(_wildcard_signatures(col("edited"))).alias("signature"),
    )
    distance = levenshtein(first, "other.first") + levenshtein(last, "other.last")
    same_birth_date = col("person.birth_date") == col("other.birth_date")
    return (
        signatures.join(
            signatures.withColumnRenamed("person", "other"), ["block", "signature"]
        )
        .filter((col("person") < col("other")) & same_birth_date & (distance == 1))
        .select("person", "other")
        .distinct()
    )


def find_near_name_pairs(members: DataFrame) -> DataFrame:
    """Return unique member pairs with the same birth date and a ``name_distance`` of 0 or 1.

    The join is salted so that pairs for very common names are spread across partitions.
    """
    matchable = filter_matchable_members(members)
    persons = materialize(matchable.groupBy("person").count())
    exact_matches = persons.filter(col("count") > 1).select(
        "person", col("person").alias("other")
    )
    name_pairs = union_all([exact_matches, find_single_edit_pairs(persons)])
    candidates = materialize(join_skewed(matchable, name_pairs, "person"))
    same_name = col("person") == col("other")
    return (
        SaltPlan.of(candidates, "other")
        .join(candidates, matchable.toDF("other_member", "other"), how="inner")
        .filter(~same_name | (col(MEMBER) < col("other_member")))
        .select(
            least(MEMBER, "other_member").alias("member_a"),
            greatest(MEMBER, "other_member").alias("member_b"),
            "person.birth_date",
            when(same_name, 0).otherwise(1).alias("name_distance"),
        )
    )


def find_duplicate_candidates(model: ConformedModel) -> DataFrame:
    """Return near-name pairs, marking shared client numbers and existing duplicate flags."""
    pair_keys = ["member_a", "member_b"]
    pairs = materialize(find_near_name_pairs(model.roster))

    client_numbers = materialize(get_client_numbers(model).distinct())
    client_numbers_a = client_numbers.withColumnRenamed(MEMBER, "member_a")
    shared_number_pairs = (
        SaltPlan.of(pairs, "member_a", client_numbers_a)
        .join(pairs.select(pair_keys), client_numbers_a, how="inner")
        .join(
            client_numbers.withColumnRenamed(MEMBER, "member_b"),
            ["member_b", "value"],
            "left_semi",
        )
        .select(*pair_keys, lit(True).alias("shares_cin"))
        .distinct()
    )
    flagged = model.attribute.filter(
        (col("attribute_name") == DUPLICATE_RECORD) & text_is_true("attribute_value")
    ).select(MEMBER, lit(True))
    return (
        pairs.join(shared_number_pairs, pair_keys, "left")
        .join(flagged.toDF("member_a", "flagged_a"), "member_a", "left")
        .join(flagged.toDF("member_b", "flagged_b"), "member_b", "left")
        .select(
            *pairs.columns,
            col("shares_cin").isNotNull().alias("shares_cin"),
            coalesce("flagged_a", "flagged_b").isNotNull().alias("already_flagged"),
        )
    )
