"""Test that results are unchanged after losing shuffle output, as happens on executor loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from tickloom.llm import queries


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once during each job, and yield the affected job IDs."""
    sc = spark.sparkContext
    affected_job_ids = set()
    stop_event = Event()
    spark_env = sc._jsc.sc().env()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.02):
            active_job_ids = set(sc.statusTracker().getActiveJobsIds())
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.document_likelihoods,
        queries.repeated_passages,
        queries.nearest_embeddings,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_corpus, query):
    expected = sorted(query(spark, sample_corpus).collect())
    with losing_shuffle_output(spark) as affected_job_ids:
        actual = sorted(query(spark, sample_corpus).collect())
    assert len(affected_job_ids) > 5
    assert actual == expected
