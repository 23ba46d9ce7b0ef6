"""Queries that run each operator on the full tables in a data directory, with results that are easy to compare and audit.

The tables are `documents` (doc_id, text, lang), `embeddings` (vec_id, embedding) and `labels` (doc_id, toxic).
Models are fitted on a training split, and the remaining rows are flagged as `held_out`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from marketfeed.llm import byte_bpe, pii
from marketfeed.llm.class_model import fit_class_model, score_documents
from marketfeed.llm.embedding_dedup import embedding_duplicates
from marketfeed.llm.language import fit_languages, identify_languages
from marketfeed.llm.near_duplicates import duplicate_groups
from marketfeed.llm.neighbours import build_index, nearest_neighbours
from marketfeed.llm.packing import pack_documents
from marketfeed.llm.substrings import remove_repeats
from marketfeed.llm.toxicity import fit_toxicity, score_toxicity
from marketfeed.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity of at least 0.95."""
    return embedding_duplicates(read(spark, data_dir, "embeddings"), threshold=0.95)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.where(col("vec_id") % 100 == 0), k=10
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read(spark, data_dir, "documents"),
        tokenizer_path,
        PACKING_END_ID,
        capacity=4096,
    )
    return with_checksum(pieces).drop("ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, fit_languages(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word passages, and hash the remaining words."""
    deduplicated = remove_repeats(read(spark, data_dir, "documents"), width=35)
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return hashes of the token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.load(
        resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir)
    )
    return byte_bpe.round_trip(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based trigram model trained on 90% of the documents."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    model = fit_class_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a shingle Jaccard similarity of at least 0.85."""
    return duplicate_groups(read(spark, data_dir, "documents"), threshold=0.85)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return counts and a hash of the base spans, plus all spans as a string."""
    documents = read(spark, data_dir, "documents")
    detections = pii.find_spans(documents, pii.fit_span_model(documents))
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels of 80% of the documents."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(documents, read(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
