"""BPE encoding and decoding as column functions.

These run map-side and need no shuffle. Merges are applied once per distinct pre-token in a batch.
Long texts are chunked at whitespace, so working memory depends only on the longest run of
non-whitespace characters. Each row is processed independently of other rows and columns, and empty
input produces empty output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from callcycle.llm.merging import apply_merges
from callcycle.llm.ragged import RaggedArray
from callcycle.llm.text import sanitize_utf8
from callcycle.llm.vocabulary import Vocabulary

_IDS_PER_BATCH = 500_000


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. Null or empty text gives an empty array.

    No tokens are added, and there is no truncation or padding. Special token strings in the text
    are encoded as their ids.
    """

    @arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, vocabulary).to_lists()

    # Mark as nondeterministic, or Spark would re-encode for every Python UDF that reads the ids.
    return bpe_encode.asNondeterministic()(sanitize_utf8(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. A null array gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. If the vocabulary
    uses end-of-word markers, each one decodes to a space.
    """

    @arrow_udf("string")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return _decode(RaggedArray.from_lists(id_lists), vocabulary)

    return bpe_decode(ids)


def pack_token_ids(ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32, the format that training loaders memory-map."""

    @arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        return _pack(RaggedArray.from_lists(id_lists))

    return pack_ids(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the token ``ids``, their ``packed`` bytes and the ``decoded`` text.

    This uses one Python worker per task; calling the three functions separately would use two.
    """

    @arrow_udf("struct<ids: array<int>, packed: binary, decoded: string>")
    def bpe_encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary)
        fields = [ids.to_lists(), _pack(ids), _decode(ids, vocabulary)]
        return pa.StructArray.from_arrays(fields, ["ids", "packed", "decoded"])

    return bpe_encode_and_decode(sanitize_utf8(text))


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> RaggedArray:
    id_chunks = [np.empty(0, np.int32)]
    token_counts = np.zeros(len(texts), np.int64)
    for batch in vocabulary.splitter.batches(texts.to_pylist()):
        symbols, keep_mask = apply_merges(batch.distinct, vocabulary)
        ids_by_pretoken = RaggedArray.from_lengths(
            symbols[keep_mask.values], keep_mask.sums()
        )
        ordered_ids = ids_by_pretoken.take(batch.pieces.values)
        id_chunks.append(ordered_ids.values)
        np.add.at(
            token_counts,
            batch.text_of_piece,
            np.diff(ordered_ids.offsets[batch.pieces.offsets]),
        )
    return RaggedArray.from_lengths(np.concatenate(id_chunks), token_counts)


def _decode(ids: RaggedArray, vocabulary: Vocabulary) -> pa.Array:
    return pa.array(
        [_decode_sequence(row, vocabulary.spellings) for row in ids], pa.string()
    )


def _pack(ids: RaggedArray) -> pa.Array:
    return pa.array([row.astype("<u4").tobytes() for row in ids], pa.binary())


def _decode_sequence(ids: np.ndarray, token_bytes: RaggedArray) -> str:
    valid_ids = ids[(ids >= 0) & (ids < len(token_bytes))].astype(np.int64)
    batch_starts = range(0, len(valid_ids), _IDS_PER_BATCH)
    chunks = [
        token_bytes.take(valid_ids[start : start + _IDS_PER_BATCH]).values
        for start in batch_starts
    ]
    return b"".join(chunks).decode(errors="replace")
