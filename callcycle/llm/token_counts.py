"""Exact token counts, computed without materializing lists of token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from callcycle.llm.merging import apply_merges
from callcycle.llm.ragged import RaggedArray
from callcycle.llm.text import sanitize_utf8
from callcycle.llm.vocabulary import Vocabulary


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the full text, or 0 for null or empty text.

    A batch's distinct pre-tokens are stored in one ragged array. Each round merges the
    lowest-ranked pair in every pre-token, and the remaining symbols are counted. No BOS or EOS
    token is added; a special token in the text counts as one. Long texts are chunked at whitespace,
    so a run without whitespace is held in memory in full. The result does not depend on other rows
    or columns, and empty input gives an empty result.
    """

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for batch in vocabulary.splitter.batches(texts.to_pylist()):
            _, token_mask = apply_merges(batch.distinct, vocabulary)
            counts_per_pre_token = RaggedArray(
                token_mask.sums()[batch.pieces.values], batch.pieces.offsets
            )
            np.add.at(counts, batch.text_of_piece, counts_per_pre_token.sums())
        return pa.array(counts)

    return count_tokens(sanitize_utf8(text))
