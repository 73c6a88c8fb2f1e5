"""Tests for the physical plan properties that determine whether a job scales."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxspark.cli import discover_jobs
from rxspark.plans.dimensions.geography import locate
from rxspark.plans.fetch.archives import validate_monthly_archives
from rxspark.plans.fetch.contacts import extract_contact_details
from rxspark.plans.ingest.prescribing import prescribing_table
from rxspark.plans.spending import series, summaries
from rxspark.runtime import FORCE_SKEW_JOIN_SETTING
from rxspark.sources.tables import load
from tests.support import get_test_data_dir, count_scanned_rows, table, write_tables


@pytest.fixture(autouse=True)
def whole_plans(set_conf, like_a_cluster):
    set_conf("spark.sql.maxMetadataStringLength", "10000")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_job_plan(spark, job_name):
    return get_executed_plan(
        discover_jobs()[job_name](spark, get_test_data_dir("sf0.001"))
    )


def test_series_prunes_partitions_columns_and_row_groups(spark, warehouse):
    fact_table = prescribing_table(warehouse)
    fact_table.create(table(spark, "prescribing", {}))
    plan = get_executed_plan(
        series.spending(
            fact_table.read(), series.CHECK_SERIES["bnf_section_by_one_ccg"]
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*> 2012-02-01", plan)
    assert "StringStartsWith(bnf_code,0801)" in plan and "EqualTo(pct,10Q)" in plan
    assert "bnf_name" not in plan


def test_drug_ccg_and_practice_filters_skip_most_rows_in_partition(
    spark, warehouse, set_conf
):
    synthetic_df = spark.range(1_200_000).selectExpr(
        "id",
        "'Q1' AS sha",
        "'C' || id % 200 AS pct",
        "'P' || id % 2000 AS practice",
        "lpad(id div 2000, 3, '0') || '0A0' AS bnf_code",
        "'Drug' AS bnf_name",
        *(
            f"1 AS {column}"
            for column in ("items", "net_cost", "actual_cost", "quantity")
        ),
        "DATE '2017-01-01' AS month",
    )
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    (fact_table := prescribing_table(warehouse)).create(synthetic_df)
    for selection, n_rows in [
        ({"practices": ["P77"]}, 600),
        ({"ccgs": ["C5"]}, 6000),
        ({"prefixes": ["300"]}, 2000),
    ]:
        filtered_df = fact_table.read().filter(
            series.Selection(**selection).condition()
        )
        assert (
            filtered_df.count() == n_rows
            and count_scanned_rows(filtered_df) < 1_200_000 / 4
        )


@pytest.mark.parametrize(
    "name",
    ["measure_national", "measure_by_ccg", "spending_matrix", "series_completeness"],
)
def test_multi_result_jobs_use_single_scan_without_join(spark, name):
    plan = get_job_plan(spark, name)
    assert plan.count("prescribing.parquet") == 1 and "Join" not in plan


def test_bnf_decode_does_not_shuffle_prescribing_table(spark):
    assert "Exchange hashpartitioning" not in get_job_plan(spark, "bnf_decode")


def test_summary_rollup_adds_no_extra_shuffle(spark):
    plan = get_executed_plan(
        summaries.hierarchy_totals(
            load(spark, get_test_data_dir("sf0.001"), "prescribing")
        )
    )
    assert re.search(r"Exchange (\w+)", plan)[1] == "rangepartitioning"


@pytest.mark.parametrize(
    "name",
    [
        "file_inventory",
        "pending_files",
        "spending_by_historic_postcode",
        "dispensing_fuzzy_match",
        "orphan_codes",
    ],
)
def test_no_cross_join_and_no_single_partition(spark, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", get_job_plan(spark, name)
    )


def test_skewed_join_key_is_split_without_explicit_session_config(
    spark, tmp_path, set_conf
):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        set_conf(f"spark.sql.adaptive.{setting}", "20k")
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf(FORCE_SKEW_JOIN_SETTING, "false")
    spark.conf.unset(FORCE_SKEW_JOIN_SETTING)
    data_dir = write_tables(
        tmp_path, postcodes=[{"postcode": "0", "lon": 1.0, "lat": 2.0}]
    )
    practices_df = spark.range(60_000).selectExpr(
        "md5(string(id)) AS name", "string(if(id % 3 = 0, 0, id)) AS postcode"
    )
    by_location_df = (
        locate(practices_df, load(spark, data_dir, "postcodes"))
        .groupBy("lon")
        .agg({"name": "max", "*": "count"})
    )
    assert {row.lon: row["count(1)"] for row in by_location_df.collect()} == {
        1.0: 20_000,
        None: 40_000,
    }
    assert "skew=true" in get_executed_plan(by_location_df)


def test_summaries_use_single_scan_and_support_level_filter_pushdown(spark, warehouse):
    totals_df = summaries.hierarchy_totals(
        load(spark, get_test_data_dir("sf0.001"), "prescribing")
    )
    assert get_executed_plan(totals_df).count("prescribing.parquet") == 1
    summaries.summaries_table(warehouse).replace(
        totals_df.filter("month = '2016-01-01'")
    )
    assert "EqualTo(code_level,all)" in get_executed_plan(
        summaries.summaries_table(warehouse).read().filter("code_level = 'all'")
    )
    for file in Path(warehouse.path("summaries")).rglob("part-*"):
        level_pairs = [
            tuple(row.values())
            for row in pq.read_table(
                file, columns=["code_level", "org_level"]
            ).to_pylist()
        ]
        assert level_pairs == sorted(level_pairs)


def test_archive_validation_results_exclude_payload_column(spark):
    assert (
        "payload"
        not in validate_monthly_archives(
            load(spark, get_test_data_dir("sf0.001"), "downloads")
        ).columns
    )


def test_contact_pages_are_parsed_once(spark):
    contacts_df = extract_contact_details(
        load(spark, get_test_data_dir("sf0.001"), "downloads")
    )
    assert get_executed_plan(contacts_df).count("ArrowEvalPython") == 1
