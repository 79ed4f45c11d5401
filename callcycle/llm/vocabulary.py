"""A byte-level BPE vocabulary as NumPy lookup tables, loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from callcycle.llm.pretokens import PreTokenizer
from callcycle.llm.ragged import RaggedArray

NO_RANK = np.iinfo(np.int32).max

# Vocabulary files map these bytes to the same code points, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CODE_POINT_TO_BYTE = {
    0x100 + position: byte for position, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
}


class Vocabulary:
    """Lookup tables for encoding and decoding (about 2 MB), shipped to executors with each job.

    Args:
        path: The tokenizer's JSON file. It only needs to exist on the machine that builds the job.

    Raises:
        ValueError: If the file uses an unsupported feature that would lead to different token ids.
    """

    def __init__(self, path: str | Path):
        content = Path(path).read_text("utf-8")
        config = json.loads(content)
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model")
        self.splitter = PreTokenizer(config, Tokenizer.from_str(content))

        token_ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_tokens = pa.array(list(special_ids), pa.string())
        self._special_ids = pa.array(list(special_ids.values()), pa.int32())
        byte_chars = [chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)]
        self.byte_ids = np.array([token_ids[char] for char in byte_chars], np.int32)
        self.last_byte_ids = np.array(
            [token_ids[char + word_suffix] for char in byte_chars], np.int32
        )
        self.spellings = _build_token_bytes(token_ids, special_ids, word_suffix)

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        triples = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in merges
        ]
        left, right, self.merged_ids = (
            np.array(triples, np.int32).reshape(-1, 3).T.copy()
        )
        _validate_merge_order(left, right, self.merged_ids, len(self.spellings))
        keys = _pair_keys(left, right)
        # A sentinel greater than all keys avoids a bounds check after the binary search.
        self._pair_ranks = np.append(np.argsort(keys), NO_RANK).astype(np.int32)
        self._pair_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        # Entry [a, b] is true if any merge joins a token ending in byte a to one starting with b.
        self.joins_bytes = np.zeros((256, 256), bool)
        token_bytes = self.spellings.values
        offsets = self.spellings.offsets
        self.joins_bytes[
            token_bytes[offsets[left + 1] - 1], token_bytes[offsets[right]]
        ] = True

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> Vocabulary:
        """Load a vocabulary by file name from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], file_name))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each id pair's merge rank by binary search; ``NO_RANK`` if it never merges."""
        keys = _pair_keys(left, right)
        positions = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[positions] == keys, self._pair_ranks[positions], NO_RANK
        )

    def special_ids(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the id of each pre-token that is a special token, and -1 for the others."""
        positions = pc.index_in(pre_tokens, self._special_tokens)
        return self._special_ids.take(positions).fill_null(-1).to_numpy()


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _build_token_bytes(
    token_ids: dict[str, int], special_ids: dict[str, int], word_suffix: str
) -> RaggedArray:
    """Return the bytes for each token id, with the end-of-word suffix replaced by a space."""
    token_bytes = [b""] * (max([*token_ids.values(), *special_ids.values()]) + 1)
    for token, token_id in token_ids.items():
        if word_suffix and token.endswith(word_suffix):
            token = token.removesuffix(word_suffix) + " "
        token_bytes[token_id] = token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
    for token, token_id in special_ids.items():
        token_bytes[token_id] = token.encode()
    return RaggedArray.from_bytes(pa.array(token_bytes, pa.binary()))


def _validate_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
) -> None:
    """Check that no merge enables an earlier one, so a word's identical pairs can merge at once."""
    ranks = np.arange(len(merged))
    created_at_rank = np.full(vocab_size, -1)
    np.maximum.at(created_at_rank, merged, ranks)
    if np.any(np.maximum(created_at_rank[left], created_at_rank[right]) >= ranks):
        raise ValueError("a merge is listed before one that makes its parts")
