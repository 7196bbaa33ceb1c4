"""Mix data sources to target weights using weighted sampling without replacement.

Each source gets a size budget from its weight and contributes as many full epochs as fit in it.
To fill the remainder, its documents are sorted by the key ``-log(u) / quality`` and selected until
their cumulative size reaches it. This samples each successive document with probability
proportional to its quality.

Based on Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log10,
    nanvl,
    sequence,
    struct,
    try_divide,
    when,
)

from rosterline.functions import ColumnOrName, as_column
from rosterline.llm.columns import pack_passthrough_columns, hash_uniform
from rosterline.llm.prefix_sums import (
    get_shuffle_partitions,
    with_shuffled_rank,
    with_prefix_sum,
)
from rosterline.operators.joins import join_lookup
from rosterline.sources.scratch import materialize, materialize_counting

OUTPUT_COLUMNS = ("source_size", "target", "copies", "taken")

# Quality scores are clamped to this range so that every sampling key is positive and finite.
QUALITY_RANGE = (1e-100, 1e100)


def mix_sources(
    df: DataFrame,
    weights: DataFrame,
    fraction: float,
    max_epochs: int,
    size: ColumnOrName = "size",
    quality: ColumnOrName = "quality",
    source: ColumnOrName = "source",
    key: ColumnOrName = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and each row's ``copies`` and size ``taken``.

    ``weights`` has the columns source and weight. A budget of ``fraction`` times the total size is
    split across sources by weight. Each target is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed to the other sources. Documents are never split, so a source
    misses its target by at most half the size of the document at the cutoff.

    Null is treated as its own source. Sources without a positive weight contribute nothing. A null
    or negative size counts as 0. Rows without a positive quality are sampled last. Rows with tied
    sampling keys, such as duplicates and rows with null keys, are resampled individually. Empty
    input produces empty output.

    Only sampling keys and tied rows are shuffled. The input is read a second time and compared with
    each source's cutoff key, so ``df`` must be deterministic.
    """
    sizes = greatest(as_column(size).cast("long"), lit(0))
    uniform = hash_uniform(lit(seed), key)
    rate = _clamp_quality(quality)
    rows, key_sizes = _add_sampling_keys(
        pack_passthrough_columns(
            df,
            OUTPUT_COLUMNS,
            source=_null_safe_join_key(source),
            size=sizes,
            lot=uniform,
            rate=rate,
        )
    )
    budgets = materialize(
        _compute_source_budgets(key_sizes, weights, fraction, max_epochs)
    )
    cutoffs = materialize(
        budgets.join(_find_cutoff_keys(key_sizes, budgets), "source", "left")
    )

    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    mixed = join_lookup(rows, cutoffs, "source").withColumn(
        "copies", col("epochs") + extra_copy
    )
    return mixed.withColumn("taken", col("copies") * col("size")).select(
        "row.*", *OUTPUT_COLUMNS
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``epoch`` column."""
    rows = pack_passthrough_columns(mixed, ["epoch"], copies="copies").filter(
        "copies > 0"
    )
    return rows.select("row.*", explode(sequence(lit(1), "copies")).alias("epoch"))


def _null_safe_join_key(source: ColumnOrName) -> Column:
    """Wrap the source in a struct so that nulls match in joins."""
    return struct(as_column(source).alias("name"))


def _clamp_quality(quality: ColumnOrName) -> Column:
    low, high = map(lit, QUALITY_RANGE)
    return least(greatest(nanvl(as_column(quality).cast("double"), low), low), high)


def _add_sampling_keys(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with an exponential sampling key ``draw``, and the materialized size per key.

    Tied rows could only be selected all together or not at all, which may miss a target by any
    amount. To break ties, they are ranked and each gets a new key derived from its rank.
    """
    key_cols = ["source", "draw"]
    sampling_key = -log("lot") / col("rate")
    aggregates = F.sum("size").alias("size"), (count("*") > 1).alias("tied")

    rows = rows.withColumn("draw", sampling_key)
    key_sizes, counts = materialize_counting(
        rows.groupBy(*key_cols).agg(*aggregates), ties=col("tied")
    )
    if not counts["ties"]:
        return rows, key_sizes

    tied_keys = materialize(key_sizes.filter("tied").select(*key_cols))
    tied_rows = join_lookup(rows, tied_keys, key_cols, "left_semi").withColumn(
        "tie", struct(*key_cols)
    )
    ranked = with_shuffled_rank(materialize(tied_rows), "copy", "tie", "size")
    rekeyed = ranked.withColumn("lot", hash_uniform("lot", "copy")).withColumn(
        "draw", sampling_key
    )
    untied_rows = join_lookup(rows, tied_keys, key_cols, "left_anti")
    rows = untied_rows.unionByName(materialize(rekeyed.select(*rows.columns)))
    return rows, materialize(rows.groupBy(*key_cols).agg(*aggregates))


def _compute_source_budgets(
    key_sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, number of full epochs, and remainder to sample."""
    weights = weights.groupBy(_null_safe_join_key("source").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sizes = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(weights, "source", "left").select(
            "source",
            "source_size",
            greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
            (col("source_size") * max_epochs).alias("most"),
        )
    )
    uncapped = when(
        col("weight") > 0, col("weight") * _solve_size_per_weight(sources, fraction)
    )
    target = least(uncapped.otherwise(0.0), "most")
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * col("source_size")).alias("remainder"),
    )


def _solve_size_per_weight(sources: DataFrame, fraction: float) -> float:
    """Find the size per unit weight by water-filling, redistributing capped sources' excess."""
    size_per_weight = 0.0
    while True:
        is_capped = col("most") <= col("weight") * size_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("most")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_estimate = (fraction * total_size - capped_size) / float(uncapped_weight)
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _find_cutoff_keys(key_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's last sampling key that brings its cumulative size closer to the remainder.

    Keys are split into log-spaced blocks, which stay small at any scale of quality scores.
    """
    block = floor(log10("draw") * get_shuffle_partitions(key_sizes))
    cumulative = with_prefix_sum(
        key_sizes, "before", col("size"), "source", block, ["draw"]
    )
    within_budget = join_lookup(cumulative, budgets, "source").filter(
        "before + size / 2 < remainder"
    )
    return within_budget.groupBy("source").agg(F.max("draw").alias("last_draw"))
