"""Encode text with a byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

The merges are applied by tiktoken, which produces the same token ids about five times as fast.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level pre-tokenizer regex. Merges never cross pre-token boundaries. Whitespace is consumed in
# chunks first, which gives the same splits but keeps long runs from overflowing the regex stack.
PRE_TOKEN_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)


class Tokenizer:
    """BPE tokenizer that matches ``tokenizers`` with ``add_special_tokens=False``.

    As in that library, a special token that appears literally in the text is encoded as that token.
    """

    def __init__(self, path: str | None = None):
        """Load a file on the submitting machine (default: the 50k model in ``TOKENIZER_DIR``)."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        config = json.loads(file.read_bytes())
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
        char_to_byte = _byte_alphabet()
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.ranks = {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in self.special
        }

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text as unsigned 32-bit integers."""
        return self._encoding.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )

    @cached_property
    def characters_begun(self) -> np.ndarray:
        """Number of UTF-8 characters that start within each token, indexed by token id."""
        vocab = self.ranks | {
            token.encode(): token_id for token, token_id in self.special.items()
        }
        counts = np.zeros(max(vocab.values()) + 1, np.int64)
        continuation_bytes = bytes(range(0x80, 0xC0))
        counts[list(vocab.values())] = [
            len(t.translate(None, continuation_bytes)) for t in vocab
        ]
        return counts

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer so executors do not need the file and each worker builds it once."""
    return spark.sparkContext.broadcast(Tokenizer(path))


def _byte_alphabet() -> dict[str, int]:
    """Map BPE characters to bytes. Printable bytes keep their code point; others start at 256."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in unprintable}
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(unprintable)
    }


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE that splits unmodified text and assigns ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)
