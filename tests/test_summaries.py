"""Test the compute and storage costs of the summary tables."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from rxspark.operators.subtotals import compute_subtotals
from rxspark.plans.ingest.prescribing import prescribing_table
from rxspark.plans.spending import summaries
from tests.support import rows, table


def make_prescribing_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "DATE '2017-01-01' AS month",
        "string(id % 3) AS pct",
        "string(id % 997) AS practice",
        "lpad(id % 7, 2, '0') || '01010A0AAAAA' || id % 2 AS bnf_code",
        "id AS items",
        "CAST(id / 8 AS decimal(18,5)) AS actual_cost",
        "-id AS quantity",
    )


def test_summaries_use_single_shuffle(spark):
    totals_df = summaries.hierarchy_totals(make_prescribing_df(spark, 100))
    assert (
        totals_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    by_level_df = totals_df.groupBy("code_level", "org_level").sum(
        "row_count", "items", "actual_cost", "quantity"
    )
    assert rows(by_level_df) == [
        (*pair, 100, 4950, Decimal("618.75"), -4950)
        for pair in sorted(summaries.LEVEL_PAIRS)
    ]


def test_chunked_subtotals_match_group_by_with_null_keys_and_amounts(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    input_df = spark.range(0, 200, 1, 2).selectExpr(
        "nullif(string(id % 3), '0') AS a",
        "id % 2 AS b",
        "if(id % 3 = 1, NULL, id + 9007199254740993) AS n",
        "CAST(-id / 32 AS decimal(28,5)) AS cost",
    )
    subtotals_df = compute_subtotals(
        input_df, [["a"], ["a", "b"]], ["n", "cost"], chunk_rows=30
    )
    assert subtotals_df.count() == 2 * 4 * (3 + 6)
    for grouping_index, expected_df in enumerate(
        [input_df.selectExpr("a", "bigint(NULL) AS b", "n", "cost"), input_df]
    ):
        totals_df = (
            subtotals_df.filter(f"grouping = {grouping_index}")
            .groupBy("a", "b")
            .sum("n", "cost")
        )
        assert set(totals_df.collect()) == set(
            expected_df.groupBy("a", "b").sum("n", "cost").collect()
        )


def test_subtotal_overflow_raises(spark):
    with pytest.raises(PythonException, match="out of bounds"):
        compute_subtotals(
            spark.range(0, 2, 1, 1).selectExpr("0 AS key", f"{2**62} AS n"),
            [["key"]],
            ["n"],
        ).collect()


def get_compression_codecs(folder):
    return {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in Path(folder).rglob("part-*")
    }


def test_summaries_are_zstd_compressed_and_sorted_within_files(spark, warehouse):
    summary_table = summaries.summaries_table(warehouse)
    summary_table.replace(summaries.hierarchy_totals(make_prescribing_df(spark, 100)))
    assert get_compression_codecs(summary_table.path) == {"ZSTD"}
    for file in Path(summary_table.path).rglob("part-*"):
        records = pq.read_table(
            file, columns=["code_level", "org_level", "code", "org"]
        ).to_pylist()
        assert records == sorted(records, key=lambda row: tuple(row.values()))


def test_prescribing_table_is_zstd_compressed(spark, warehouse):
    prescribing_table(warehouse).create(table(spark, "prescribing", {}))
    assert get_compression_codecs(prescribing_table(warehouse).path) == {"ZSTD"}


def test_rollup_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(summaries, "ROWS_PER_TASK", 50)
    parallelism = spark.sparkContext.defaultParallelism
    for num_tasks in (parallelism, 3 * parallelism):
        assert (
            summaries.hierarchy_totals(
                make_prescribing_df(spark, 50 * num_tasks)
            ).rdd.getNumPartitions()
            == num_tasks
        )
