"""Detect potential overpayments to the plan: coverage after death and duplicate coverage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    when,
)

from rosterline.codes import MEMBER, MIN_PLAUSIBLE_DATE
from rosterline.coverage.periods import get_valid_spans
from rosterline.functions.dates import inclusive_end, is_plausible
from rosterline.functions.numbers import total
from rosterline.operators.intervals import clip_intervals, merge_intervals


def find_coverage_after_death(
    spans: DataFrame, members: DataFrame, cutoff: date
) -> DataFrame:
    """Find members covered after their death date and summarize those days before ``cutoff``."""
    deaths = members.filter(is_plausible("death_date")).select(MEMBER, "death_date")
    clipped_start = greatest("start", date_add("death_date", 1))
    spans_after_death = (
        get_valid_spans(spans).join(deaths, MEMBER).withColumn("start", clipped_start)
    )
    return (
        merge_intervals(
            clip_intervals(spans_after_death, MIN_PLAUSIBLE_DATE, cutoff),
            deaths.columns,
        )
        .groupBy(*deaths.columns)
        .agg(
            total(datediff("end", "start"), "covered_days"),
            F.min("start").alias("first_covered_date"),
            inclusive_end(F.max("end")).alias("last_covered_date"),
        )
    )


def find_duplicate_coverage(
    spans: DataFrame, clusters: DataFrame, cutoff: date
) -> DataFrame:
    """Find clusters of duplicate member records with overlapping coverage before ``cutoff``.

    ``member_days`` sums covered days per record and ``person_days`` counts distinct covered days
    per cluster. Their difference is the excess coverage, so no pairwise comparison is needed.
    """
    duplicates = clusters.filter(col("cluster_size") > 1).select(MEMBER, "cluster_id")
    cluster_spans = clip_intervals(
        get_valid_spans(spans), MIN_PLAUSIBLE_DATE, cutoff
    ).join(duplicates, MEMBER)
    # Emit each span twice: once at record level and once, with a null record, at person level.
    exploded_spans = cluster_spans.withColumn(
        "record", explode(array(MEMBER, lit(None)))
    )
    days = datediff("end", "start")
    is_person_level = col("record").isNull()
    return (
        merge_intervals(exploded_spans, ["cluster_id", "record"])
        .groupBy("cluster_id")
        .agg(
            count_if(~is_person_level & col("previous_end").isNull()).alias(
                "covered_records"
            ),
            total(when(~is_person_level, days), "member_days"),
            total(when(is_person_level, days), "person_days"),
        )
        .withColumn("excess_days", col("member_days") - col("person_days"))
        .filter(col("excess_days") > 0)
    )
