"""Tokenize texts without truncation using a Hugging Face tokenizer file."""

import json
import os
import re
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marketmart.llm.arrays import lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

_MAX_DEFINITION_BYTES = 1 << 27

# The byte-level pre-tokenizer's split regex, and the bytes that its vocabularies map to the same
# code point. All other bytes map to consecutive code points starting at U+0100.
_PRETOKENIZER_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# tiktoken's regex engine overflows its stack on a run of about a million whitespace characters.
_LONG_TEXT_THRESHOLD = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(r"\s{1000}")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a local tokenizer file, by default `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if file.stat().st_size > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """Encodes text without truncating it or adding special tokens.

    A special token's string in the input is encoded as that token, as in the `tokenizers` library.
    With `literal_specials` it is treated as plain text, which prevents special token injection.
    """

    def __init__(self, tokenizer_json: str, literal_specials: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = literal_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of `text`."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points, widened to whole code points."""
        offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
        return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)


class ByteLevelEncoder(Encoder):
    """A tiktoken-backed `Encoder` for plain byte-level BPE: identical output, five times faster."""

    def __init__(
        self,
        tokenizer_json: str,
        ranks: dict[bytes, int],
        literal_specials: bool = False,
    ):
        super().__init__(tokenizer_json, literal_specials)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = (
            [] if literal_specials else [token.content for token in added_tokens]
        )
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of `text`."""
        if self._needs_library(text):
            return super().ids(text)
        return self._merger.encode_to_numpy(text, disallowed_special=()).astype(
            TOKEN_ID
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points, widened to whole code points."""
        if self._needs_library(text):
            return super().spans(text)
        byte_offsets = lengths_to_offsets(self._token_bytes.take(self.ids(text)))
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        char_offsets = lengths_to_offsets(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]

    def _needs_library(self, text: str) -> bool:
        has_long_whitespace = (
            len(text) > _LONG_TEXT_THRESHOLD
            and _LONG_WHITESPACE_PATTERN.search(text) is not None
        )
        return has_long_whitespace or any(special in text for special in self._specials)


def create_encoder(tokenizer_json: str, literal_specials: bool = False) -> Encoder:
    """Create the fastest encoder that exactly reproduces the given tokenizer's output."""
    if ranks := _byte_level_ranks(json.loads(tokenizer_json)):
        return ByteLevelEncoder(tokenizer_json, ranks, literal_specials)
    return Encoder(tokenizer_json, literal_specials)


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or config["post_processor"]
        or any(model.get(option) for option in unsupported_options)
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return None
    remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    unicode_to_byte = {
        **{byte: byte for byte in _VISIBLE_BYTES},
        **dict(enumerate(remapped_bytes, 0x100)),
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, unicode_to_byte), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return dict(
        zip(
            (token.translate(unicode_to_byte).encode("latin-1") for token in tokens),
            ids,
        )
    )
