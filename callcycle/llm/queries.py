"""Predefined corpus jobs that run with production settings on a directory of Parquet tables.

Each job applies one operator to a full table and returns per-row digests that can be compared
across runs or against another tool.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from callcycle.llm import (
    bpe,
    chat,
    embedding_dedup,
    licenses,
    mixing,
    quality,
    simhash,
    spelling,
    warc,
    winnowing,
)
from callcycle.llm.archive import Archive, extract_page_id
from callcycle.llm.divergence import TermProfiles
from callcycle.llm.license_templates import BASE_TEMPLATES
from callcycle.llm.neighbours import with_next_document
from callcycle.llm.rule_ensemble import RuleEnsemble
from callcycle.llm.sharding import assign_shards
from callcycle.llm.text import null_to_empty, word_count
from callcycle.llm.token_counts import token_count
from callcycle.llm.vocabulary import Vocabulary
from callcycle.relational import named
from callcycle.storage.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPETITION_RATE = 2
ENCODING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIN_QUALITY = 0.3
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
MIN_COSINE = 0.98
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIN_WORD_LENGTH = 6
MIN_WORD_COUNT = 5
FORM_DOMINANCE = 5
MIN_TERM_DOCUMENTS = 3
TOP_TERMS = 200

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 4 MB, unless the session already sets it."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the Arrow batch size and read a Parquet table from ``data_dir``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def compute_source_rates(docs: DataFrame) -> DataFrame:
    """Compute each source's word count, target size and repetition rate for the production mix."""
    sizes = mixing.source_sizes(docs, word_count("text"))
    weighted_df = mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    return mixing.compute_repetition_rates(weighted_df, MIX_SHARE, MAX_REPETITION_RATE)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count after resampling, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    rates = compute_source_rates(docs)
    indexed_df = docs.select(
        "doc_id",
        "text",
        "source",
        *named(size=word_count("text"), row=_file_row_position()),
    )
    copy_counts = (
        mixing.resample_documents(indexed_df, rates, copy_column="copy")
        .groupBy("row", "doc_id", "source", "size")
        .agg(*named(copies="count(copy)"))
    )
    return mixing.join_source_metadata(copy_counts, rates, ["doc_id"]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _file_row_position() -> Column:
    """Return a row id that distinguishes duplicates and is stable across file scan task retries."""
    return monotonically_increasing_id()


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and decoded text."""
    tokens = bpe.round_trip("text", Vocabulary.named(ENCODING_VOCABULARY))
    return docs.select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        *named(
            n_tokens="bigint(size(tokens.ids))",
            ids_sha256="sha2(tokens.packed, 256)",
            decoded_sha256="sha2(tokens.decoded, 256)",
            token_ids="tokens.ids",
        ),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report the token count and both digests."""
    return encode_documents(read_table(spark, data_dir, "documents")).drop("token_ids")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels in ``data_dir``, holding out 20% for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return quality.with_quality_score(
        docs, train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a pseudorandom shard and slot, balancing shards by row count."""
    text = null_to_empty("text")
    record_size = octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    docs = read_table(spark, data_dir, "documents")
    metadata_df = docs.select(
        "doc_id", *named(size=record_size, text_crc32=crc32(text))
    )
    return assign_shards(metadata_df, N_SHARDS, order=metadata_df.columns).selectExpr(
        *metadata_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    count_cols = named(
        n_bytes=octet_length(null_to_empty("text")).cast("long"),
        n_tokens=token_count("text", Vocabulary.named(COUNTING_VOCABULARY)),
    )
    counts_df = read_table(spark, data_dir, "documents").select("doc_id", *count_cols)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def compute_revision_similarity(
    docs: DataFrame, revise: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute each document's fingerprint similarity to its revision and to the next document.

    See :func:`~callcycle.llm.neighbours.with_next_document` for document ordering and the handling
    of nulls, duplicates and empty input. Texts are fingerprinted without truncation, and the next
    document's fingerprint is reused rather than recomputed.

    Args:
        revise: Builds the revised text from the current and next documents' texts.
    """
    output_cols = {
        "n_chars": length("text").cast("long"),
        "edited_sha256": sha2("edited_text", 256),
        "fingerprint": winnowing.digest("own"),
        "edited_fingerprint": winnowing.digest("edited"),
        "near_edited": winnowing.jaccard_similarity("own", "edited"),
        "near_next": winnowing.jaccard_similarity("own", "next"),
        "n_marks": size("own"),
    }

    def add_fingerprints(df: DataFrame, lead: Callable[[str], Column]) -> DataFrame:
        return (
            df.withColumn("next_text", lead("text"))
            .withColumn(
                "edited_text", null_to_empty(revise(col("text"), col("next_text")))
            )
            .withColumn("own", winnowing.fingerprint("text"))
            .withColumn("edited", winnowing.fingerprint("edited_text"))
            .withColumn("next", lead("own"))
        )

    return with_next_document(docs, add_fingerprints).select(
        "doc_id", *named(**output_cols)
    )


def find_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group among vectors with the same label."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_groups(vectors, MIN_COSINE)


def chat_round_trip(messages: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text in the loss mask."""
    template = chat.DEFAULT_TEMPLATE
    loss_spans = chat.extract_masked_spans(col("formatted"), col("loss_mask"))
    parsed_df = chat.format_conversations(
        chat.messages_to_events(messages), template
    ).withColumns(
        {
            "turns": template.parse("formatted"),
            "trained": array_join(
                transform(loss_spans, lambda text: template.unescape(text)), ""
            ),
        }
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return parsed_df.select(
        "conv_id",
        *named(
            n_turns="bigint(size(turns))",
            turns_sha256=sha2(array_join(lines, ""), 256),
            loss_chars="bigint(length(trained))",
            loss_sha256="sha2(trained, 256)",
            formatted_chars="bigint(length(formatted))",
        ),
    )


def find_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and return metadata for each rebuilt record."""
    archive_path = new_scratch_path(spark, "archive")
    Archive.from_pages(read_table(spark, data_dir, "pages"), datetime.now(UTC)).write(
        archive_path
    )
    records = (
        Archive.read(spark, archive_path).records().withColumn("sha1", sha1("payload"))
    )
    record = col("record")
    return records.select(
        *named(
            page_id=extract_page_id(
                warc.extract_header_field(record, "WARC-Record-ID")
            ),
            payload_bytes="bigint(length(payload))",
            payload_digest=warc.hex_to_base32(col("sha1")),
            record_type=warc.extract_header_field(record, "WARC-Type"),
            refers_to=extract_page_id(
                warc.extract_header_field(record, "WARC-Refers-To")
            ),
        )
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, top match score and base template match positions."""
    scanned_df = licenses.with_licenses(read_table(spark, data_dir, "documents"))
    base_names = [template.name for template in BASE_TEMPLATES]
    base_matches = F.filter(
        "licenses.matches", lambda match: match.template.isin(base_names)
    )
    return scanned_df.select("doc_id", "licenses.*", base_matches.alias("base")).select(
        "doc_id",
        "n_words",
        *named(
            n_base="bigint(size(base))",
            first_word="array_min(base.start)",
            last_word="array_max(base.start)",
            base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
            labels="array_join(sort_array(array_distinct(matches.label)), ',')",
            score="coalesce(array_max(matches.score), 0D)",
        ),
    )


def find_spelling_groups(occurrences: DataFrame) -> DataFrame:
    """Find the canonical spelling and variant group of each long, frequent ``word``."""
    vocabulary = spelling.vocabulary(occurrences, MIN_WORD_LENGTH, MIN_WORD_COUNT)
    return spelling.group_spelling_variants(vocabulary, FORM_DOMINANCE)


def compute_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank other sources by divergence and list overused terms."""
    profiles = TermProfiles.of(
        read_table(spark, data_dir, "documents"), MIN_TERM_DOCUMENTS
    )

    def to_output_schema(df: DataFrame, part_name: str, item_col: str) -> DataFrame:
        return df.select(
            "lang",
            "source",
            *named(part=lit(part_name), item=item_col),
            "value",
            "rank",
        )

    pairs = to_output_schema(profiles.source_pairs(), "pair", "other")
    return pairs.union(
        to_output_schema(profiles.overused_terms(TOP_TERMS), "term", "term")
    )


# Reference implementation of compute_source_divergence in DuckDB SQL, computed term by term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), terms AS (
    SELECT lang, term,
           1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), shares AS (
    SELECT lang, source, term, q, count(doc) AS n,
           1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM docs)
    LEFT JOIN terms USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b
      ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source != b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""
