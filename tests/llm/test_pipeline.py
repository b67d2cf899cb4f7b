from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from meterlake.llm import queries
from meterlake.llm.secret_scan import REDACTED
from meterlake.sources.scratch import as_table
from tests.llm.corpus import (
    DOCUMENT_TYPES,
    LABEL_TYPES,
    assert_input_columns_preserved,
    make_document_rows,
    generate_labelled_corpus,
    make_edge_case_documents_df,
    generate_text,
    split_words,
)
from tests.support import sample_dir, write_table


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> tuple[str, list[tuple]]:
    data_dir, (texts, labels) = tmp_path_factory.mktemp(
        "corpus"
    ), generate_labelled_corpus(300)
    # This is a fake password used only for testing.
    text_with_secret = f"{generate_text(901, 90)} password=9f2c81d07be44a6c13"
    injected_texts = [
        generate_text(900, 2000),
        generate_text(900, 2000),
        generate_text(900, 2001),
        text_with_secret,
    ]
    write_table(
        data_dir,
        "documents",
        DOCUMENT_TYPES,
        make_document_rows(texts + injected_texts),
    )
    write_table(data_dir, "labels", LABEL_TYPES, labels[:200])
    return str(data_dir), labels


def test_each_stage_produces_expected_output(spark, corpus):
    data_dir, labels = corpus
    docs_df = queries.read_documents(spark, data_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert dict(docs_df.dtypes) == DOCUMENT_TYPES
        docs_df = as_table(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs
    id_counts = [Counter(row.doc_id for row in rows) for rows in stage_outputs]
    assert set(id_counts[0]) == {doc_id for doc_id, quality, _ in labels if quality} | {
        300,
        301,
        302,
        303,
    }
    assert (
        set(id_counts[0] - id_counts[1]) == {301, 302} and id_counts[2] == id_counts[1]
    )
    (changed_row,) = set(redacted) - set(deduplicated)
    assert changed_row.text.endswith(
        f"password={REDACTED}"
    ) and changed_row.n_chars == len(changed_row.text)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.03)
        and max(id_counts[3].values()) == 2
    )
    assert id_counts[4] == id_counts[3] and all(
        row.round_trip and row.n_tokens for row in encoded
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows(spark, corpus, stage):
    assert_input_columns_preserved(
        stage(spark, make_edge_case_documents_df(spark), corpus[0])
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_table(tmp_path, "documents", DOCUMENT_TYPES, [])
    write_table(tmp_path, "labels", LABEL_TYPES, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "verdict", "least"),
    [
        (queries.quality_scores, "quality", "kept", 0.97),
        (queries.toxicity_scores, "toxic", "predicted", 0.93),
    ],
)
def test_classifiers_meet_minimum_accuracy_on_held_out_sample(
    spark, query, label, verdict, least
):
    data_dir = sample_dir("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = query(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    assert (
        held_out_df.selectExpr(f"avg(int({label} = int({verdict})))").first()[0]
        >= least
    )


def count_python_steps_per_task(plan) -> tuple[int, int]:
    """Return the number of concurrent Python steps in the plan's root task and the maximum across its tasks."""
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "AdaptiveSparkPlan":
        return count_python_steps_per_task(plan.initialPlan())
    child_counts = [
        count_python_steps_per_task(children.apply(i)) for i in range(children.size())
    ] or [(0, 0)]
    task_steps, max_steps = map(max, zip(*child_counts))
    task_steps = (
        0
        if "Exchange" in node_name
        else task_steps + (node_name in ("ArrowEvalPython", "MapInArrow"))
    )
    return task_steps, max(task_steps, max_steps)


def test_each_task_uses_at_most_one_python_worker(spark, monkeypatch):
    """Spark reuses idle workers in rotation, so every extra worker would eventually load its own encoder."""
    original_write = DataFrameWriter.parquet
    step_counts = []

    def count_and_write(writer, *args):
        step_counts.append(
            count_python_steps_per_task(
                writer._df._jdf.queryExecution().executedPlan()
            )[1]
        )
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    corpus_pipeline.run_pipeline(spark, sample_dir("sf0.001"))
    assert max(step_counts) == 1, step_counts
