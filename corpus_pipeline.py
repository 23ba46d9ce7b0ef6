"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from marketfeed.llm import pii, queries
from marketfeed.llm.frames import materialize_result
from marketfeed.llm.language import fit_languages, filter_known_languages
from marketfeed.llm.near_duplicates import drop_near_duplicates
from marketfeed.llm.packing import pack_documents
from marketfeed.llm.substrings import deduplicate_substrings
from marketfeed.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from `lang`."""
    return filter_known_languages(docs, fit_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated substrings of at least 35 words and drop documents left empty."""
    return _update_char_counts(deduplicate_substrings(docs, width=35))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders such as `[EMAIL]`. No rows are dropped."""
    return _update_char_counts(pii.redact(docs, pii.fit_span_model(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4096-token sequences, returning each segment's token IDs and position."""
    tokenizer_path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    return queries.with_checksum(
        pack_documents(docs, tokenizer_path, queries.PACKING_END_ID, capacity=4096)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
