"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, prefix, suffix and lexicon entry. Learned transition
weights penalise language switches, so a word common to several languages takes the label of its
neighbours. Training labels are per document, so code-switched training text is synthesised by
splicing runs of words from different documents.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substring, when

from rosterline.llm.columns import hash_uniform, with_struct_fields
from rosterline.llm.crf import ForwardBackwardLattice, successor_indices
from rosterline.llm.words import TokenizedBatch
from rosterline.llm.workers import Columns, make_batch_udf
from rosterline.operators.joins import join_lookup
from rosterline.operators.ranking import top_k_per_key
from rosterline.sources.scratch import working_tables

UNDETERMINED = "und"

# Oversample by this factor, since sampled rows with no letters are filtered out afterwards.
OVERSAMPLING = 3

HASHED_FEATURES = 1 << 16
LEXICON_WORDS = 20_000
LEXICON_MIN_COUNT = 3

# Each step uses TEXTS_PER_STEP spliced texts of RUNS_PER_TEXT runs averaging MEAN_RUN_WORDS words.
TRAINING_STEPS = 120
TEXTS_PER_STEP = 64
RUNS_PER_TEXT = 4
MEAN_RUN_WORDS = 15
LEARNING_RATE, RIDGE = 0.3, 0.01

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>"


@dataclass(frozen=True)
class Features:
    """The per-letter and per-word feature indices of a batch."""

    per_letter: list[np.ndarray]
    per_word: list[np.ndarray]
    lengths: np.ndarray
    identities: np.ndarray

    @classmethod
    def of(cls, words: TokenizedBatch, lexicon: np.ndarray) -> Self:
        """Extract features. N-grams include word boundaries; unknown words share a lexicon entry."""
        positions = np.flatnonzero(words.codes)
        unigrams = _multiplicative_hash(words.codes[positions])
        bigrams = _multiplicative_hash(unigrams + words.codes[positions + 1])
        trigrams = _multiplicative_hash(bigrams + words.codes[positions - 1])

        lengths = words.ends - words.starts
        last = np.cumsum(lengths) - 1
        first = last - lengths + 1
        prefixes = _multiplicative_hash(trigrams[np.minimum(first + 1, last)] + 1)
        suffixes = _multiplicative_hash(trigrams[np.maximum(last - 1, first)] + 2)
        word_hashes = np.add.reduceat(trigrams, first, dtype=np.uint32)
        lexicon_ids = np.searchsorted(lexicon, word_hashes)
        lexicon_ids[np.append(lexicon, 0)[lexicon_ids] != word_hashes] = len(lexicon)

        def to_feature_ids(*hashes: np.ndarray) -> list[np.ndarray]:
            return [(values % HASHED_FEATURES).astype(np.intp) for values in hashes]

        per_word = [*to_feature_ids(prefixes, suffixes), HASHED_FEATURES + lexicon_ids]
        return cls(
            to_feature_ids(unigrams, bigrams, trigrams), per_word, lengths, word_hashes
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the summed feature weights, with one row per word and one column per language."""
        word_starts = np.cumsum(self.lengths) - self.lengths
        by_language = [
            np.add.reduceat(sum(map(lang_weights.take, self.per_letter)), word_starts)
            + sum(map(lang_weights.take, self.per_word))
            for lang_weights in weights
        ]
        return np.array(by_language).T

    def totals(self, word_values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum per-word values by language and feature. This is the transpose of ``scores``."""
        feature_ids = np.concatenate(self.per_letter + self.per_word)
        word_ids = np.arange(len(self.lengths))
        feature_words = [word_ids.repeat(self.lengths)] * len(self.per_letter) + [
            word_ids
        ] * len(self.per_word)
        by_language = word_values[np.concatenate(feature_words)].T
        return np.array(
            [np.bincount(feature_ids, values, n_features) for values in by_language]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Trained CRF weights: about 350 kB per language, regardless of corpus size."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: Sequence[str | None]) -> Columns:
        """Compute the output columns of ``identify_languages`` for one batch."""
        words = TokenizedBatch.of(texts)
        scores = Features.of(words, self.lexicon).scores(self.weights)
        marginals = ForwardBackwardLattice.run(
            scores, self.transitions, words.first
        ).marginals()

        counts = np.diff(words.first)
        has_words = counts > 0
        shares = np.zeros((len(texts), len(self.languages)))
        shares[has_words] = (
            np.add.reduceat(marginals, words.first[:-1][has_words])
            / counts[has_words, None]
        )
        languages = np.array(self.languages, object)
        return {
            "lang_pred": np.where(
                has_words, languages[shares.argmax(axis=1)], UNDETERMINED
            ),
            "score": shares.max(axis=1).round(6),
            "spans": _spans(words, marginals.argmax(axis=1), languages),
        }


def fit_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 500,
    excerpt_chars: int = 1000,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
) -> LanguageModel:
    """Train on a bounded, deterministic sample of the labelled rows that contain a letter.

    Up to ``documents_per_language`` rows are sampled per language, and up to ``excerpt_chars``
    characters per row from a pseudo-random offset. If no row qualifies, the only language is
    ``und``. Rows are sampled by a hash of the key, or of the text if the key is null.
    """
    fallback_key = when(col("key").isNull(), col("text"))
    rows = labelled_df.select(
        col(language).alias("language"), col(key).alias("key"), col(text).alias("text")
    ).withColumn("lot", hash_uniform(lit("sample"), "key", fallback_key))
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    start = (hash_uniform(lit("excerpt"), "key") * max_offset).cast("int") + 1
    excerpt = substring("text", start, excerpt_chars).alias("excerpt")

    # Downsample during the scan to bound the number of rows shuffled to each language's task.
    with working_tables(labelled_df.sparkSession) as store:
        counted = join_lookup(
            rows, store(rows.groupBy("language").count()), "language", "inner"
        )
        oversampled = counted.filter(
            col("lot") * col("count") < OVERSAMPLING * documents_per_language
        )
        usable = oversampled.filter(col("text").rlike(r"\p{L}")).select(
            "language", "lot", excerpt
        )
        top_k = top_k_per_key(
            usable, ["language"], ["lot", "excerpt"], documents_per_language, "n"
        )
        sample = sorted(top_k.collect())
    texts_by_language = defaultdict(list)
    for row in sample:
        texts_by_language[row.language].append(row.excerpt)
    return train(texts_by_language)


def identify_languages(
    df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and the character ``spans`` of each language.

    Words are runs of letters, and each text is one CRF sequence. The prediction is the language
    with the largest expected share of words, with ties broken alphabetically, and the score is
    that share. A text that is null or has no letters gets ``und``, score 0 and no spans.
    Rows are labelled independently without a shuffle, so duplicates get the same result and empty
    input produces empty output.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    label_udf = make_batch_udf(
        df.sparkSession,
        lambda texts: broadcast_model.value.label(texts),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(df, label_udf(text))


def train(
    texts_by_language: Mapping[str, Sequence[str]], seed: int = 0
) -> LanguageModel:
    """Train with AdaGrad, maximising the conditional likelihood of word labels in spliced texts."""
    batches = {
        lang: TokenizedBatch.of(texts)
        for lang, texts in sorted(texts_by_language.items())
    }
    corpora = {
        lang: batch.spellings(0, batch.first[-1])
        for lang, batch in batches.items()
        if batch.first[-1]
    }
    lexicon = _build_lexicon([word for corpus in corpora.values() for word in corpus])
    languages = tuple(corpora) or (UNDETERMINED,)
    weights = np.zeros((len(languages), HASHED_FEATURES + len(lexicon) + 1), np.float32)
    transitions = np.zeros((len(languages), len(languages)), np.float32)

    rng = np.random.default_rng(seed)
    grad_sq_sums = [np.ones_like(weights), np.ones_like(transitions)]
    for _ in range(TRAINING_STEPS if corpora else 0):
        words, labels = _spliced_texts(list(corpora.values()), rng)
        features = Features.of(words, lexicon)
        lattice = ForwardBackwardLattice.run(
            features.scores(weights), transitions, words.first
        )
        one_hot = np.eye(len(languages))[labels]
        successors = successor_indices(words.first)
        grads = [
            features.totals(one_hot - lattice.marginals(), weights.shape[1])
            - RIDGE * weights,
            one_hot[successors - 1].T.dot(one_hot[successors])
            - lattice.expected_transitions(),
        ]
        for params, grad, grad_sq_sum in zip(
            [weights, transitions], grads, grad_sq_sums
        ):
            grad_sq_sum += grad * grad
            params += LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    return LanguageModel(languages, lexicon, weights, transitions)


def _multiplicative_hash(values: np.ndarray) -> np.ndarray:
    """Apply golden-ratio multiplicative hashing, then XOR the high bits into the low bits."""
    product = values * np.uint32(0x9E3779B1)
    return product ^ (product >> 15)


def _build_lexicon(words: Sequence[str]) -> np.ndarray:
    """Return the sorted hashes of the most frequent words."""
    word_hashes = Features.of(
        TokenizedBatch.of(words), np.empty(0, np.uint32)
    ).identities
    unique_hashes, counts = np.unique(word_hashes, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return np.sort(unique_hashes[top_indices[counts[top_indices] >= LEXICON_MIN_COUNT]])


def _spliced_texts(
    corpora: list[list[str]], rng: np.random.Generator
) -> tuple[TokenizedBatch, list[int]]:
    texts, labels = [], []
    for _ in range(TEXTS_PER_STEP):
        words = []
        for label in rng.integers(len(corpora), size=RUNS_PER_TEXT).tolist():
            start = rng.integers(len(corpora[label]))
            run = corpora[label][start : start + rng.geometric(1 / MEAN_RUN_WORDS)]
            words += run
            labels += [label] * len(run)
        texts.append(" ".join(words))
    return TokenizedBatch.of(texts), labels


def _spans(
    words: TokenizedBatch, labels: np.ndarray, languages: np.ndarray
) -> pa.Array:
    """Return each text's spans of consecutive words with the same label, as character offsets."""
    is_boundary = np.diff(labels, prepend=-1, append=-1) != 0
    is_boundary[words.first] = True
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    text_offsets = words.origins[words.text_of(first)]
    fields = {
        "start": pa.array(words.starts[first] - text_offsets),
        "end": pa.array(words.ends[last] - text_offsets),
        "lang": pa.array(languages[labels[first]], pa.string()),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(np.searchsorted(first, words.first), spans)
