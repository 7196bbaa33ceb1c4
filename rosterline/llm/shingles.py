"""Represent a text's set of word n-grams (shingles) as sorted 64-bit hashes."""

import numpy as np
import xxhash

# An odd multiplier derived from the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's word n-grams.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``ngram_size`` words produces a single shingle, and a text with no words produces none.
    """
    words = (text or "").encode().lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    ngram_size = min(ngram_size, len(word_hashes))
    num_ngrams = len(word_hashes) - ngram_size + 1
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        hashes = (hashes ^ (hashes >> 29)) * _MULTIPLIER + word_hashes[
            offset : offset + num_ngrams
        ]
    sorted_hashes = np.sort(hashes.view(np.int64))
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set. Equal sets have equal digests."""
    return xxhash.xxh3_128_digest(shingles.tobytes())
