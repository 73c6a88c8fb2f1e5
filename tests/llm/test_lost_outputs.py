"""Losing an executor also loses its shuffle files. Recomputed outputs must be consistent with the surviving ones."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from rxspark.llm import queries
from tests.support import assert_same_rows, get_test_data_dir, rows


@contextmanager
def losing_outputs(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister every other map output of each new shuffle, once, after it completes. Yields the affected shuffle IDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().shuffleServerId()
    registered_ids = tracker.shuffleStatuses().keySet()
    affected_ids = set()
    stop_event = Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, registered_ids.mkString(" ").split()))

    def drop_map_outputs(preexisting_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - affected_ids:
                # Spark may have cleaned up the shuffle since it was listed.
                with suppress(Py4JJavaError):
                    n_outputs = tracker.getNumAvailableOutputs(shuffle_id)
                    if (
                        n_outputs
                        and tracker.findMissingPartitions(shuffle_id).get().isEmpty()
                    ):
                        for map_index in range(0, n_outputs, 2):
                            tracker.unregisterMapOutput(
                                shuffle_id, map_index, block_manager_id
                            )
                        affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("in_parts")
    for table in ("documents.parquet", "embeddings.parquet"):
        spark.read.parquet(f"{get_test_data_dir('sf0.001')}/{table}").repartition(
            4
        ).write.parquet(str(output_dir / table))
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_round_trip,
        queries.repeated_window_removal,
        queries.repeated_passage_removal,
        queries.near_duplicate_groups,
        queries.nearest_embeddings,
        queries.language_predictions,
        queries.license_scan,
        queries.source_mix,
        queries.phrase_collocations,
        queries.tokenizer_alignment,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, like_a_cluster, data_dir, query
):
    expected = rows(query(spark, data_dir))
    with losing_outputs(spark) as affected_ids:
        actual = rows(query(spark, data_dir))
    assert affected_ids and expected and actual == expected


def test_scores_match_within_tolerance_after_shuffle_output_loss(
    spark, like_a_cluster, data_dir
):
    expected = queries.language_model_scores(spark, data_dir).toArrow()
    with losing_outputs(spark) as affected_ids:
        assert_same_rows(queries.language_model_scores(spark, data_dir), expected)
    assert affected_ids
