"""Test corpus builders and reference implementations of shared steps. All texts here are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    bucket component copies count digest gram group ids kept label n node partner position remains score span spans
    start text_hash toxic verdict word
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "42 + 7",
    "one",
    "ÄÖÜ\xa0x\u2003y \x1c \x00 😀 e\u0301 \u0301İΣ",
    "\ufeffmarked  twice\n",
]


def make_random_text(
    seed: object, word_count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(word_count)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Iterable | None = None,
    langs: Sequence | None = None,
) -> DataFrame:
    """Build a three-partition documents DataFrame with `CONFLICTING_COLUMNS` added. IDs default to 0, 1, 2, etc."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
    }
    return _with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def vectors(
    spark: SparkSession, embeddings: Sequence, ids: Iterable | None = None
) -> DataFrame:
    columns = {
        "vec_id": pa.array(range(len(embeddings)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(embeddings), pa.list_(pa.float64())),
    }
    return _with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def to_sorted_tuples(rows: DataFrame | Iterable, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_connected_components(
    node_count: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(node_count))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return to_sorted_tuples(conn.sql(sql).fetchall())
