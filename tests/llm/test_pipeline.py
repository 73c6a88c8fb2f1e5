import pytest

import corpus_pipeline
from rxspark.llm.corpus import DOCUMENT_COLUMNS
from rxspark.llm.pieces import decode_pieces
from rxspark.llm.queries import load_default_piece_model
from rxspark.sources import files
from tests.llm.support import documents, with_conflicting_columns
from tests.llm.test_language import generate_text
from tests.support import rows

PASSAGE = generate_text("ka", "passage", 60)
CLEAN_DOCS = [
    (n, generate_text(lang, n, 150), lang, "a")
    for n, lang in enumerate(["ka", "zh"] * 10)
]
DIRTY_DOCS = [
    (20, None, "ka", "a"),
    (21, "12 34", None, "a"),
    (22, CLEAN_DOCS[0][1].upper(), "ka", "a"),
    (23, CLEAN_DOCS[1][1] + " zhe vry", "zh", "a"),
    (24, f"{generate_text('ka', 24, 90)} {PASSAGE}", "ka", "a"),
    (25, f"{PASSAGE}\n{generate_text('ka', 25, 90)}", None, None),
    (26, PASSAGE, "ka", "a"),
    (None, generate_text("zh", "long", 50_000), "zh", "a"),
    CLEAN_DOCS[2],
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs = documents(spark, CLEAN_DOCS + DIRTY_DOCS)
    stage_outputs = {}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        conflicting_df = with_conflicting_columns(
            docs, "rejected position n_removed copies piece_ids"
        )
        stage(spark, conflicting_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = stage_outputs[name] = spark.read.parquet(str(tmp_path / name))
    *cleaned_dfs, encoded_df = stage_outputs.values()
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in cleaned_dfs)

    clean_ids = list(range(20))
    assert rows(stage_outputs["language_id"], "doc_id") == [
        None,
        *sorted([*clean_ids, 2]),
        22,
        23,
        24,
        25,
        26,
    ]
    assert rows(stage_outputs["near_dedup"], "doc_id") == [None, *clean_ids, 24, 25, 26]
    deduped_by_id = {
        row.doc_id: row for row in stage_outputs["suffix_array_dedup"].collect()
    }
    assert {doc_id: row.text for doc_id, row in deduped_by_id.items()} == {
        **{
            record[0]: record[1]
            for record in (*CLEAN_DOCS, DIRTY_DOCS[4], DIRTY_DOCS[7])
        },
        25: generate_text("ka", 25, 90),
    }
    assert (deduped_by_id[25].lang, deduped_by_id[25].n_chars) == (
        "ka",
        len(deduped_by_id[25].text),
    )

    mixed_rows = rows(stage_outputs["source_mixing"], "doc_id", "text")
    assert (
        mixed_rows.count((25, deduped_by_id[25].text)) == 2
        and max(map(mixed_rows.count, mixed_rows)) == 2
    )
    assert (
        rows(decode_pieces(encoded_df, load_default_piece_model()), "doc_id", "text")
        == mixed_rows
    )
    assert rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "corpus"))
    ) == rows(encoded_df)
    assert rows(spark.read.parquet(str(tmp_path / "corpus_dropped"))) == [
        *((doc_id, "unclear_language", "language_id") for doc_id in (20, 21)),
        *((doc_id, "near_duplicate", "near_dedup") for doc_id in (22, 23)),
        (26, "only_repeated_passages", "suffix_array_dedup"),
    ]


def test_language_ties_are_dropped_and_later_stages_handle_duplicate_rows(spark):
    tied_df = documents(spark, [(1, PASSAGE, "ka"), (2, PASSAGE, "zh")])
    assert corpus_pipeline.keep_identified_languages(spark, tied_df, "").isEmpty()
    duplicated_df = documents(spark, [(1, PASSAGE), (2, "short")] * 2)
    assert rows(
        corpus_pipeline.cut_repeated_passages(spark, duplicated_df, ""), "doc_id"
    ) == [1, 2, 2]
    assert (
        rows(
            corpus_pipeline.mix_to_target_weights(
                spark, duplicated_df.filter("doc_id = 1"), ""
            ),
            "doc_id",
        )
        == [1] * 3
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], {2}

    def make_filter_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            return docs.filter(
                "raise_error('on purpose') IS NULL"
                if doc_id in failing_stages
                else f"doc_id != {doc_id}"
            )

        return f"without_{doc_id}", stage

    def run_pipeline(input_name, output_name):
        return corpus_pipeline.run(
            spark,
            f"{tmp_path}/{input_name}",
            f"{tmp_path}/{output_name}",
            f"{tmp_path}/stages",
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(doc_id) for doc_id in range(4)]
    )
    for input_name in ("data", "other"):
        documents(spark, list("abcdef")).write.parquet(
            f"{tmp_path}/{input_name}/documents.parquet"
        )
    with pytest.raises(Exception, match="on purpose"):
        run_pipeline("data", "corpus")
    failing_stages.clear()
    assert rows(run_pipeline("data", "corpus"), "doc_id") == [4, 5]
    assert started_stages == [0, 1, 2, 2, 3] and rows(
        spark.read.parquet(f"{tmp_path}/stages/dropped"), "doc_id"
    ) == [0, 1, 2]
    with pytest.raises(FileExistsError):
        run_pipeline("data", "corpus")
    with pytest.raises(ValueError, match="holds the stages of"):
        run_pipeline("other", "second")


def test_stage_output_is_deleted_once_next_stage_completes(
    spark, tmp_path, monkeypatch
):
    input_files, existing_inputs = [], []

    def stage(spark, docs, sf_dir):
        input_files.append(docs.inputFiles()[0])
        existing_inputs.append(
            [
                index
                for index, file in enumerate(input_files)
                if files.exists(spark, file)
            ]
        )
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", stage)] * 4)
    documents(spark, list("abc")).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = stage(spark, corpus_pipeline.run(spark, str(tmp_path)), "")
    assert existing_inputs == [[0], [0, 1], [0, 2], [0, 3], [0, 4]]
    assert rows(result_df, "text") == list("abc")


@pytest.mark.parametrize(
    "stage, left", list(zip(dict(corpus_pipeline.STAGES).values(), (2, 4, 4, 3, 4)))
)
def test_stage_handles_nulls_and_empty_input(spark, stage, left):
    assert (
        stage(
            spark, documents(spark, [(None, None), (1, ""), (2, "one"), (3, "two")]), ""
        ).count()
        == left
    )
    assert stage(spark, documents(spark, []), "").collect() == []
