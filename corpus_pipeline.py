"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
but the last return rows of their input with the columns unchanged, regardless of column names.
Every stage accepts an empty DataFrame. Texts are never truncated: very long documents are scored,
fingerprinted, resampled and encoded in full, like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callcycle.llm import mixing, quality, queries, simhash
from callcycle.storage.scratch import keep


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the labelled documents in ``sf_dir``.

    Only the text is scored, and null text is treated as empty. Without labels, all rows are kept.
    """
    model = queries.train_quality_model(spark, sf_dir)
    return quality.drop_low_quality(docs, model, queries.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per SimHash group, plus all rows with a null ID.

    Null and empty texts form a single group.
    """
    queries.configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their ``doc_id``.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    return mixing.resample_documents(docs, queries.compute_source_rates(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and of the decoded text.

    Duplicate rows are preserved. Null or empty text produces no tokens.
    """
    queries.configure_arrow_batch_size(spark)
    return queries.encode_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
