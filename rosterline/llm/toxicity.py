"""Score texts for toxicity from the abusive terms they contain, down-weighting quoted terms.

The lexicon can be supplied, or learned from labelled texts, in which case it covers their
languages. The score is a logistic function of the total weight and density of a text's hits.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    lower,
    size,
)

from rosterline.llm.columns import (
    evaluate_once,
    hash_uniform,
    with_struct_fields,
    extract_words,
)
from rosterline.llm.toxic_terms import TERM_PATTERN, Lexicon, Term, evidence
from rosterline.llm.workers import Columns, make_batch_udf
from rosterline.operators.ranking import keep_first_per_key
from rosterline.sources.scratch import Store, working_tables

# Prior log-odds coefficients for (intercept, log weight, log density).
PRIOR_COEFFICIENTS = (-4.0, 2.0, 2.5)
PRIOR_STRENGTH = 0.3
CALIBRATION_SHARE = 0.25
CALIBRATION_STEPS = 500

# Expected number of abusive terms in a corpus, and the fraction of their uses in toxic texts.
EXPECTED_TERMS, TERM_PRECISION = 50, 0.98

# Minimum term probabilities for inclusion in the lexicon and for fuzzy matching, respectively.
MIN_WEIGHT, MIN_FUZZY_WEIGHT = 0.05, 0.5

_RESULT_SCHEMA = (
    "score double, evidence double, n_words bigint, "
    "hits array<struct<start:bigint,end:bigint,term:string,edits:int,weight:double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that map its hits to a probability."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def assess(self, texts: Sequence[str | None]) -> Columns:
        """Compute the ``score_toxicity`` output columns for one batch."""
        hits, n_words = self.lexicon.find(texts)
        weights = np.array([evidence(text_hits) for text_hits in hits])
        score = _logistic(_features(weights, n_words).dot(self.coefficients)).round(9)
        return {"score": score, "evidence": weights, "n_words": n_words, "hits": hits}


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1, the lexicon ``hits``, their ``evidence``, and ``n_words``.

    Texts are never truncated. Null or empty text has no hits and gets the lowest score. Rows are
    scored independently without a shuffle, so duplicate rows get identical results and empty input
    gives empty output.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    score_udf = make_batch_udf(
        df.sparkSession, lambda texts: model_bc.value.assess(texts), _RESULT_SCHEMA
    )
    return with_struct_fields(df, score_udf(text))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    max_terms: int = 2_000,
    max_allowlist_size: int = 50_000,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
) -> ToxicityModel:
    """Fit on a deterministic sample of at most ``sample_rows`` rows labelled 1 (toxic) or 0.

    The coefficients are fitted on a held-out quarter of the sample with a lexicon learned from the
    rest, since a lexicon overfits its training texts. The returned lexicon uses the full sample.
    Null keys, labels and texts are ignored. The lexicon is empty unless both classes are present.
    Labels are deduplicated, and only one text is used per key.
    """
    valid_labels = labels.select(
        col(key).alias("key"), (col(label) == 1).alias("toxic")
    ).dropna()
    texts = documents.select(col(key).alias("key"), col(text).alias("text")).dropna()

    with working_tables(documents.sparkSession) as store:
        sample = store(_sample_labelled_rows(texts, valid_labels, sample_rows))
        is_holdout = hash_uniform("text") < CALIBRATION_SHARE
        train_lexicon = _learn_lexicon(
            sample.filter(~is_holdout), max_terms, max_allowlist_size, store
        )
        scored = score_toxicity(sample.filter(is_holdout), ToxicityModel(train_lexicon))
        coefficients = _calibrate(
            sorted(scored.select("evidence", "n_words", "toxic").collect())
        )
        return ToxicityModel(
            _learn_lexicon(sample, max_terms, max_allowlist_size, store), coefficients
        )


def _sample_labelled_rows(texts: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Sample at most ``rows`` (key, text, label) rows, even if either input has duplicate keys."""
    sampled_labels = (
        labels.distinct()
        .orderBy(hash_uniform(lit("sample"), "key"), "toxic")
        .limit(rows)
    )
    return keep_first_per_key(
        texts.join(broadcast(sampled_labels), "key"), ["key", "toxic"], ["text"]
    )


def _learn_lexicon(
    sample: DataFrame, max_terms: int, max_allowlist_size: int, store: Store
) -> Lexicon:
    """Learn the most likely terms and an allowlist of words in clean texts that fuzzy-match them.

    False positives seen only once suggest that more remain unseen, so the more of them a term has,
    the lower the confidence in its fuzzy matches.
    """
    vocabulary = store(_count_document_frequencies(sample))
    weights = _term_weights(vocabulary, max_terms)
    fuzzy_lexicon = Lexicon(
        {term: Term() for term in weights if weights[term] >= MIN_FUZZY_WEIGHT}
    )

    spark = sample.sparkSession
    lexicon_bc = spark.sparkContext.broadcast(fuzzy_lexicon)
    match_udf = make_batch_udf(
        spark,
        lambda words: {"term": lexicon_bc.value.nearest_terms(words)},
        "term string",
    )
    false_positives = store(
        with_struct_fields(vocabulary.filter("clean > 0"), match_udf("word")).filter(
            "term <> word"
        )
    )
    singleton_counts = dict(
        false_positives.filter("clean = 1").groupBy("term").count().collect()
    )
    allowlist = (
        false_positives.orderBy(desc("clean"), "word")
        .select("word")
        .take(max_allowlist_size)
    )

    trust = {
        term: 1 / (1 + singleton_counts.get(term, 0)) for term in fuzzy_lexicon.terms
    }
    terms = {
        term: Term(weight, trust.get(term, 0.0)) for term, weight in weights.items()
    }
    return Lexicon(terms, frozenset(word for [word] in allowlist))


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts that contain each word.

    The toxic count is capped at the number of distinct next words. Otherwise, every rare word in a
    heavily duplicated toxic text would look like an abusive term.
    """
    words = extract_words(lower("text"), TERM_PATTERN)
    doc_counts = (
        sample.select("toxic", explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(count_if(~col("toxic")).alias("clean"), count_if("toxic").alias("texts"))
    )
    bigrams = evaluate_once(
        words, lambda arr: arrays_zip(arr, F.slice(arr, 2, size(arr)))
    )
    toxic_bigrams = (
        sample.filter("toxic").select(inline(bigrams)).toDF("word", "next").distinct()
    )
    return doc_counts.join(
        toxic_bigrams.groupBy("word").count(), "word", "left"
    ).select("word", "clean", least("texts", "count").alias("toxic"))


def _term_weights(vocabulary: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the top words' probabilities of being abusive rather than in toxic texts by chance."""
    vocab_size, toxic_total, clean_total = vocabulary.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    log_odds = (
        math.log(EXPECTED_TERMS / (vocab_size + 100 * EXPECTED_TERMS))
        + col("toxic") * math.log(TERM_PRECISION / base_rate)
        + col("clean") * math.log((1 - TERM_PRECISION) / (1 - base_rate))
    )
    recurring = vocabulary.filter("toxic > 1")
    candidates = recurring.filter(log_odds >= math.log(MIN_WEIGHT / (1 - MIN_WEIGHT)))
    ranked = candidates.select("word", log_odds.alias("odds")).orderBy(
        desc("odds"), "word"
    )
    return {word: float(_logistic(logit)) for word, logit in ranked.take(max_terms)}


def _calibrate(examples: Sequence[tuple[float, int, bool]]) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization toward the prior coefficients.

    Updates use an upper bound on the Hessian, so each step reduces the loss.
    """
    weights, n_words, labels = np.array(examples, float).reshape(-1, 3).T
    features = _features(weights, n_words)
    prior = np.array(PRIOR_COEFFICIENTS)
    inv_hessian_bound = np.linalg.inv(
        features.T.dot(features) / 4 + PRIOR_STRENGTH * np.eye(len(prior))
    )
    coefficients = prior.copy()
    for _ in range(CALIBRATION_STEPS):
        residuals = labels - _logistic(features.dot(coefficients))
        coefficients += inv_hessian_bound.dot(
            features.T.dot(residuals) - PRIOR_STRENGTH * (coefficients - prior)
        )
    return float(coefficients[0]), *coefficients[1:].clip(0).tolist()


def _features(weights: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Density is per 100 words, with 50 added to smooth short texts."""
    density = 100 * weights / (n_words + 50)
    return np.column_stack(
        [np.ones(len(weights)), np.log1p(weights), np.log1p(density)]
    )


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
