"""Check that query results are unchanged when Spark recomputes shuffle output after executor loss."""

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from marketfeed.llm import queries
from tests.llm.support import to_sorted_tuples

QUERIES = [
    queries.duplicate_embeddings,
    queries.embedding_neighbours,
    queries.packed_pieces,
    queries.document_languages,
    queries.repeated_passages,
    queries.document_perplexities,
    queries.duplicate_documents,
    queries.personal_data,
    queries.document_toxicity,
]


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister each new shuffle's map output once, as soon as any is available. Yield the affected shuffle IDs."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    lost_ids = set()
    stop_event = Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_shuffle_outputs(existing_ids: set[int]) -> None:
        while not stop_event.is_set():
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if status.isDefined() and status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnExecutor("driver")
                    tracker.incrementEpoch()
                    lost_ids.add(shuffle_id)
            time.sleep(0.005)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs, get_shuffle_ids())
        try:
            yield lost_ids
        finally:
            stop_event.set()
    future.result()


def up_to_rounding(row: tuple) -> tuple:
    """Wrap floats in pytest.approx, since floating-point sums depend on aggregation order."""
    return tuple(
        pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
        for value in row
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_corpus, query):
    expected = to_sorted_tuples(query(spark, sample_corpus))
    with losing_shuffles(spark) as lost_ids:
        actual = to_sorted_tuples(query(spark, sample_corpus))
    assert lost_ids and actual == list(map(up_to_rounding, expected))
