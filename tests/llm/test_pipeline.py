import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from marketfeed.llm import queries
from marketfeed.llm.packing import TOKEN_DTYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    to_sorted_tuples,
)


def test_pipeline_applies_stages_in_sequence(spark, tmp_path):
    original, passage, prefix, suffix, clean_text = (
        make_random_text(seed, 60) for seed in range(5)
    )
    # The email address is synthetic.
    texts = [
        None,
        "12 34",
        original,
        original,
        f"{original} more",
        f"{prefix} {passage}",
        f"{passage}\n{suffix}",
        passage,
    ]
    texts += [
        "write to nobody@example.org today",
        clean_text,
        clean_text,
        "no id at all",
    ]
    df = documents(spark, texts, [*range(10), 9, None], ["xx"] * 11 + [None])
    df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    expected_texts = {
        None: "no id at all",
        2: original,
        5: prefix,
        6: suffix,
        8: "write to [EMAIL] today",
        9: clean_text,
    }
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    expected = [
        (doc_id, np.array([*tokenizer.encode(text).ids, 2], TOKEN_DTYPE).tobytes())
        for doc_id, text in expected_texts.items()
    ]
    assert (
        to_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids")
        == expected
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.cut_repeated_passages, corpus_pipeline.mask_personal_data]
)
def test_recomputes_n_chars_for_modified_text(spark, stage):
    # The second text deliberately ends in an invalid UTF-8 byte.
    text_col = when(col("doc_id") == 1, lit(b"broken \xff").cast("string")).otherwise(
        col("text")
    )
    df = documents(spark, ["é nobody@example.org " + "la " * 40, ""]).withColumn(
        "text", text_col
    )
    df = df.withColumn("n_chars", length("text").cast("long"))
    result_df = stage(spark, df, "")
    (_, modified_text, n_chars), (_, _, malformed_n_chars) = to_sorted_tuples(
        result_df, "doc_id", "text", "n_chars"
    )
    assert (
        result_df.dtypes == df.dtypes
        and n_chars == len(modified_text) < 141
        and malformed_n_chars == 8
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_clean_rows(spark, name, stage):
    texts = [
        make_random_text("long", 40_000),
        "tied text",
        "tied text",
        *EDGE_CASE_TEXTS * 2,
    ]
    df = documents(
        spark, texts, [0, 1, 2, *[None, 3, 4, 5, 6, 7, 8] * 2], ["xx", *[None] * 16]
    )
    result_df = stage(spark, df, "")
    if name == "packing":
        assert to_sorted_tuples(
            result_df.where("start = 0"), "doc_id"
        ) == to_sorted_tuples(df, "doc_id")
    else:
        assert result_df.dtypes == df.dtypes and to_sorted_tuples(
            result_df.where("doc_id < 2")
        ) == to_sorted_tuples(df.where("doc_id < 2"))


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
