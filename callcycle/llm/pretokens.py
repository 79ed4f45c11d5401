"""Split texts into pre-tokens: words, numbers and punctuation that BPE merges cannot cross."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from callcycle.llm.ragged import RaggedArray, slices_by_cost

# The regex used by the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Normalizers and regex for lowercase vocabularies that use end-of-word markers and drop whitespace.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Both patterns end a pre-token where whitespace begins, so it is safe to split text there.
_CHUNK_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)\s")

CHARS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class PreTokens:
    """A batch of text chunks, dictionary-encoded as indices into its distinct pre-tokens."""

    distinct: pa.Array
    pieces: RaggedArray
    text_of_piece: np.ndarray


class PreTokenizer:
    """Splits texts according to a tokenizer file, keeping special tokens as separate pre-tokens.

    Raises:
        ValueError: If the tokenizer is neither plain byte-level nor lowercase with end-of-word
            markers.
    """

    def __init__(self, config: dict, tokenizer: Tokenizer):
        self._folds, pattern = _detect_tokenizer_config(
            config["normalizer"], config["pre_tokenizer"]
        )
        self._pattern = regex.compile(pattern)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = [token["content"] for token in config["added_tokens"]]
        for token in config["added_tokens"]:
            has_options = any(
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            )
            content = token["content"]
            if (
                has_options
                or self._pattern.fullmatch(content)
                or _CHUNK_BOUNDARY_PATTERN.search(content)
            ):
                raise ValueError(f"unsupported added token: {content!r}")
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def batches(self, texts: Sequence[str]) -> Iterator[PreTokens]:
        """Yield pre-tokens in order, in batches of bounded size. Long texts may span batches."""
        chunks = [
            (index, chunk)
            for index, text in enumerate(texts)
            for chunk in _chunk_text(text)
        ]
        sizes = np.array([len(chunk) for _, chunk in chunks], np.int64)
        for batch_slice in slices_by_cost(sizes, CHARS_PER_BATCH):
            text_indices, batch_chunks = zip(*chunks[batch_slice])
            pre_tokens = [self._split(chunk) for chunk in batch_chunks]
            encoded = pa.array(
                list(chain.from_iterable(pre_tokens)), pa.string()
            ).dictionary_encode()
            counts = np.fromiter(map(len, pre_tokens), np.int64)
            token_indices = RaggedArray.from_lengths(encoded.indices.to_numpy(), counts)
            yield PreTokens(encoded.dictionary, token_indices, np.array(text_indices))

    def _split(self, text: str) -> list[str]:
        pre_tokens = []
        for position, part in enumerate(self._specials.split(text)):
            pre_tokens += [part] if position % 2 else self._split_ordinary(part)
        return pre_tokens

    def _split_ordinary(self, text: str) -> list[str]:
        if not text.isascii() and any(map(_is_unicode_version_sensitive, set(text))):
            return self._split_by_library(text)
        if self._folds:
            # The tokenizer lowercases per character, so bypass the final-sigma rule in str.lower().
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self._pattern.findall(text)

    def _split_by_library(self, text: str) -> list[str]:
        """Split with ``tokenizers`` to match its Unicode tables. This is several times slower."""
        if self._folds:
            text = self._normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def _detect_tokenizer_config(
    normalizer: dict | None, pre_tokenizer: dict | None
) -> tuple[bool, str]:
    """Return whether the tokenizer lowercases text, and its pre-tokenization regex."""
    match normalizer, pre_tokenizer:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return False, _BYTE_LEVEL_PATTERN
        case {"normalizers": steps}, {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (
            steps == _LOWERCASE_NORMALIZERS and pattern == _WORD_END_PATTERN
        ):
            return True, pattern
    raise ValueError(
        f"unsupported normalizer or pre-tokenizer: {normalizer}, {pre_tokenizer}"
    )


def _is_unicode_version_sensitive(character: str) -> bool:
    """Return whether a character's category, case or composition may vary by Unicode version."""
    category = unicodedata.category(character)
    is_new_mark = (
        category[0] == "M" and unicodedata.ucd_3_2_0.category(character) == "Cn"
    )
    return category == "Cn" or is_new_mark


def _chunk_text(text: str) -> Iterator[str]:
    start = 0
    while boundary := _CHUNK_BOUNDARY_PATTERN.search(text, start + CHARS_PER_BATCH):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
