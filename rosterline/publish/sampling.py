"""Sample members from published populations for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, xxhash64

from rosterline.codes import MEMBER
from rosterline.operators.joins import join_null_safe
from rosterline.operators.ranking import top_k_per_key
from rosterline.sources.scratch import materialize

STRATUM_COLUMNS = ("feed_code", "hcp_number")


def draw_audit_sample(
    population_df: DataFrame,
    members_df: DataFrame,
    per_stratum: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Sample members uniformly within each stratum of feed and county plan code.

    Members are ranked by a seeded hash, so the sample is deterministic regardless of partitioning
    or row order, and each task shuffles only its local top-k candidates per stratum.
    """
    published_df = population_df.select("feed_code", MEMBER).distinct()
    candidates_df = materialize(
        published_df.join(members_df.select(MEMBER, "hcp_number"), MEMBER)
    )
    sample_hash = xxhash64(lit(seed), "feed_code", MEMBER)
    top_k_df = top_k_per_key(
        candidates_df,
        STRATUM_COLUMNS,
        [sample_hash, MEMBER],
        per_stratum,
        "draw_number",
    )
    stratum_sizes_df = candidates_df.groupBy(*STRATUM_COLUMNS).agg(
        count("*").alias("stratum_members")
    )
    sample_df = join_null_safe(top_k_df, stratum_sizes_df, STRATUM_COLUMNS)
    return sample_df.select(*STRATUM_COLUMNS, "draw_number", MEMBER, "stratum_members")
