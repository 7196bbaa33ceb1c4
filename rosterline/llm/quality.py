"""Score text quality with weak supervision: rules vote instead of acting as hard filters.

Each rule labels a text good or bad, or abstains. Rule accuracies are learned without labels from
their agreement across the corpus, and texts are filtered on their posterior probability of being
good. All text processing uses built-in Spark functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rosterline.functions import ColumnOrName
from rosterline.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    with_struct_fields,
    extract_words,
)
from rosterline.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from rosterline.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """A rule that votes on a SQL expression over the metrics from ``add_text_metrics``.

    It votes good within ``good`` and bad outside ``tolerated``, and abstains in between or on null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.measure)
        return (
            when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


# Short lowercase words are a proxy for stop words, which would need a list per language.
QUALITY_RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3, 7), (2, 10)),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.03), (0, 0.1)),
    QualityRule("letters", "try_divide(n_letters, word_chars)", (0.9, 1), (0.8, 1)),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.1), (0, 0.3)),
    QualityRule(
        "short_words", "try_divide(n_short_words, n_words)", (0.15, 0.7), (0.05, 0.9)
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", (0, 0.15), (0, 0.3)
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)
    ),
    QualityRule(
        "sentence_ends", "try_divide(n_ended_lines, n_lines)", (0.7, 1), (0.2, 1)
    ),
    QualityRule(
        "variety",
        "try_divide(n_distinct_words, sqrt(n_words))",
        (5.5, math.inf),
        (4, math.inf),
    ),
)


def add_text_metrics(df: DataFrame, text_col: ColumnOrName = "text") -> DataFrame:
    """Add the metrics used by the quality rules. All are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``, ``n_short_words`` (up to three lowercase letters)
    - ``word_chars`` (code points in words), ``n_letters``, ``n_capitals``, ``n_symbols``
    - ``n_lines`` (lines containing a word), ``n_dup_lines`` (duplicates of an earlier line),
      ``n_ended_lines`` (lines ending in terminal punctuation)
    - ``n_repeat_words`` (words in any trigram that occurs more than once in the text)

    Each row's text is processed in full, in O(n log n) time for n words.
    """
    text = coalesce(text_col, lit(""))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_short_words": count_matches(r"(?<!\S)\p{Ll}{1,3}+(?!\S)"),
            "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_ended_lines": count_matches(
                r"""[.!?。！？]["'”»)]?+[^\S\n]*+(?:\n|\z)"""
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return with_struct_fields(
        df,
        evaluate_once(
            extract_words(text),
            lambda words: evaluate_once(
                lines_with_words, lambda lines: build_metrics(words, lines)
            ),
        ),
    )


def score_quality(
    metrics_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``votes``, the ``quality`` probability, ``base_failed`` and ``kept`` from text metrics.

    A text fails the base check if it has fewer than 50 words (including null and empty text) or if
    more than half of its words are repeats. Otherwise it is kept if its quality is at least
    ``threshold``. Duplicate rows each count toward the fit and get the same result. Empty input
    produces empty output.

    The input is materialized because it is read twice, for fitting and for scoring. Drop the text
    column first if the result does not need it.
    """
    metrics_df = materialize(metrics_df)
    model = learn_accuracies(metrics_df, rules)
    word_count = col("n_words")
    repeat_count = col("n_repeat_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeat_count > MAX_REPEAT_PERCENT * word_count
    )
    return (
        metrics_df.withColumn("votes", _votes(rules))
        .withColumns({"quality": _posterior(model, rules), "base_failed": base_failed})
        .withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))
    )


def learn_accuracies(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> LabelModel:
    """Fit rule accuracies on all rows, collecting only a count per vote pattern to the driver."""
    pattern_counts = metrics_df.groupBy(_votes(rules)).count().collect()
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )


def _votes(rules: Sequence[QualityRule]) -> Column:
    return struct(*[rule.vote().alias(rule.name) for rule in rules])


def _posterior(model: LabelModel, rules: Sequence[QualityRule]) -> Column:
    log_odds = lit(model.prior)
    for rule, accuracy in zip(rules, model.accuracies):
        vote = col("votes")[rule.name]
        log_odds += (
            when(vote == GOOD, accuracy.evidence(GOOD))
            .when(vote == BAD, accuracy.evidence(BAD))
            .otherwise(0.0)
        )
    return 1 / (1 + exp(-log_odds))


def _count_repeated_words(words: Column) -> Column:
    """Count word positions covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def build_ngram(first: Column, start: Column) -> Column:
        rest = [words[start + offset] for offset in range(1, REPEAT_WINDOW)]
        return struct(concat_ws(" ", first, *rest).alias("words"), start.alias("start"))

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == before) | (ngram["words"] == after)

        return F.filter(sorted_ngrams, is_duplicate)

    def get_positions(ngram: Column) -> Column:
        return array(*[ngram["start"] + offset for offset in range(REPEAT_WINDOW)])

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    duplicates = evaluate_once(
        sort_array(transform(first_words, build_ngram)), find_duplicates
    )
    return size(array_distinct(flatten(transform(duplicates, get_positions))))
