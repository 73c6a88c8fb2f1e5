import runpy
import subprocess
import sys

import pytest

from rxspark.llm import queries
from rxspark.llm.batches import share
from rxspark.sql import load_sql
from tests.llm.support import given_documents, run_corpus_sql
from tests.llm.test_repeats import assert_spans_removed, reference_removed_words
from tests.support import assert_same_rows, get_test_data_dir


@pytest.mark.parametrize(
    "name",
    [
        "repeated_window_removal",
        "nearest_embeddings",
        "near_duplicate_groups",
        "phrase_collocations",
    ],
)
def test_query_matches_reference_sql(spark, name):
    data_dir = get_test_data_dir("sf0.01")
    assert_same_rows(
        getattr(queries, name)(spark, data_dir),
        run_corpus_sql(load_sql(name), data_dir),
    )


def test_operator_runs_from_cli(spark, tmp_path, monkeypatch):
    cli_args = [
        "--data-dir",
        get_test_data_dir("sf0.001"),
        "--save",
        str(tmp_path / "result"),
    ]
    monkeypatch.setattr(sys, "argv", ["rxspark.llm", "piece_encoding", *cli_args])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("rxspark.llm", run_name="__main__")
    assert spark.read.parquet(str(tmp_path / "result")).filter(
        "round_trip"
    ).count() == len(given_documents("sf0.001"))


def test_broadcast_value_works_without_package_installed(spark):
    broadcast = share(spark, queries.standard_tokenizer_pair())
    script = f"""
import pickle, sys, pyarrow
sys.modules["rxspark"] = None
assert all(side[0].as_py() for side in pickle.load(open({broadcast._path!r}, "rb")).encode(pyarrow.array(["a word"])))
"""
    subprocess.run([sys.executable, "-c", script], check=True, timeout=120)


def test_passage_removal_matches_brute_force_reference(spark):
    texts = [doc["text"] for doc in given_documents("sf0.01")]
    expected_removed = reference_removed_words(texts, 50, keep_first=True)
    assert_spans_removed(
        queries.repeated_passage_removal(spark, get_test_data_dir("sf0.01")),
        texts,
        expected_removed,
    )
    assert any(expected_removed)
