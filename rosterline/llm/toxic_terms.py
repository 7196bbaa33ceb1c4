"""Find exact and fuzzy matches of lexicon terms in texts and weight each match by its context."""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from rosterline.llm.fuzzy_trie import FuzzyTrie
from rosterline.llm.words import TokenizedBatch

# Digits, and these symbols inside a word, count as letters. TERM_PATTERN is the Spark equivalent.
DIGITS, MASKS = "0123456789", "@$*"
TERM_PATTERN = rf"[\p{{L}}0-9]++(?:[{MASKS}][\p{{L}}0-9]++)*+"

# Minimum term lengths for allowing an edit distance of one and two, respectively.
ONE_EDIT_LENGTH, TWO_EDITS_LENGTH = 4, 9
WEIGHT_PER_EDIT = 0.8

WINDOW_WORDS, WINDOW_CHARS = 4, 80

# Weight multipliers for hits that are quoted, in reported speech, or addressed to the reader.
QUOTED, REPORTED, ADDRESSED = 0.15, 0.4, 1.5

# Context cue words in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    """said says called calling wrote quoted word term slur insult
    sagte nannte schrieb wort begriff beleidigung
    dit traité écrit mot terme insulte
    dijo llamó escribió palabra término insulto""".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dein tu toi vous tú eres usted".split()
)

_OPEN_QUOTE = re.compile(
    r"""(?:[“„«‘]|(?<!\w)["'](?!\s))(?:[^"“”«»'’\n]|['’](?=\w))*+\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^"“”„«»\n]*?["“”»'’](?!\w)""")


class Term(NamedTuple):
    """A term's probability of being abusive, and the confidence in its fuzzy matches."""

    weight: float = 1.0
    trust: float = 1.0


class Hit(NamedTuple):
    """A character span that matches a term, with its edit distance and context-adjusted weight."""

    start: int
    end: int
    term: str
    edits: int
    weight: float


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms, plus an allowlist (``innocent``) of words excluded from fuzzy matches."""

    terms: Mapping[str, Term]
    innocent: frozenset[str] = frozenset()

    @cached_property
    def trie(self) -> FuzzyTrie:
        def get_max_edits(term: str) -> int:
            return (len(term) >= ONE_EDIT_LENGTH) + (len(term) >= TWO_EDITS_LENGTH)

        return FuzzyTrie(
            {
                term: get_max_edits(term) * (entry.trust > 0)
                for term, entry in self.terms.items()
            }
        )

    def nearest_terms(self, words: Sequence[str]) -> list[str | None]:
        """Return the matching term for each word, or None if there is no match."""
        batch = TokenizedBatch.of(words, DIGITS, MASKS)
        matches = self.trie.match(batch)
        term_ids = dict(
            zip(batch.text_of(matches.words).tolist(), matches.terms.tolist())
        )
        return [
            self.trie.terms[term_ids[i]] if i in term_ids else None
            for i in range(len(words))
        ]

    def find(self, texts: Sequence[str | None]) -> tuple[list[list[Hit]], np.ndarray]:
        """Return the hits and the word count for each text."""
        batch = TokenizedBatch.of(texts, DIGITS, MASKS)
        matches = self.trie.match(batch)
        hits: list[list[Hit]] = [[] for _ in texts]
        for text_idx, word_idx, term_id, edits in np.array(
            [batch.text_of(matches.words), *matches]
        ).T.tolist():
            term = self.trie.terms[term_id]
            weight, trust = self.terms[term]
            if edits:
                if batch.spellings(word_idx, word_idx + 1)[0] in self.innocent:
                    continue
                weight *= (trust * WEIGHT_PER_EDIT) ** edits
            start, end = (
                int(offsets[word_idx] - batch.origins[text_idx])
                for offsets in (batch.starts, batch.ends)
            )
            words_before = batch.spellings(
                max(word_idx - WINDOW_WORDS, batch.first[text_idx]), word_idx
            )
            weight *= _context_score(texts[text_idx], start, end, words_before)
            hits[text_idx].append(Hit(start, end, term, edits, weight))
        return hits, np.diff(batch.first)


def evidence(hits: Sequence[Hit]) -> float:
    """Sum a text's hit weights, scaling the n-th highest weight of each term by 1/n."""
    weights_by_term = defaultdict(list)
    for hit in hits:
        weights_by_term[hit.term].append(hit.weight)
    rankings = (
        enumerate(sorted(weights, reverse=True), 1)
        for weights in weights_by_term.values()
    )
    return math.fsum(weight / rank for ranking in rankings for rank, weight in ranking)


def _context_score(
    text: str, start: int, end: int, words_before: Sequence[str]
) -> float:
    score = 1.0
    open_quote = _OPEN_QUOTE.search(text, max(start - WINDOW_CHARS, 0), start)
    if open_quote and _CLOSE_QUOTE.match(text, end, end + WINDOW_CHARS):
        score *= QUOTED
    if not REPORTING_WORDS.isdisjoint(words_before):
        score *= REPORTED
    elif not SECOND_PERSON_WORDS.isdisjoint(words_before):
        score *= ADDRESSED
    return score
