from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_passes_columns_through,
    documents,
    generate_prose,
)
from tests.llm.test_packing import assert_valid_packing
from tidegauge.scratch import stored

pytestmark = pytest.mark.usefixtures("concurrently")

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path_factory):
    original_text = generate_prose(1, 3000)
    docs = [
        (1, original_text),
        (2, f"{original_text}\n"),
        (3, f"{original_text} postscript"),
        (4, "too short"),
        (5, f"{generate_prose(5)} ann@mail.example"),  # Synthetic email address.
        (6, generate_prose(6)),
        (6, generate_prose(6)),
        (7, None),
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    df = documents(spark, docs).withColumn("n_chars", F.length("text").cast("long"))
    df.write.parquet(f"{data_dir}/documents.parquet")
    expected_docs = [
        (2, f"{original_text}\n"),
        (5, f"{generate_prose(5)} [EMAIL]"),
        (6, generate_prose(6)),
    ]
    assert_valid_packing(corpus_pipeline.run(spark, data_dir), expected_docs)

    doc_ids_by_stage, input_dtypes = [], df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = stored(stage(spark, df, data_dir))
        assert df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        )
    assert doc_ids_by_stage == [[1, 2, 3, 5, 6, 6], [2, 3, 5, 6], [2, 5, 6], [2, 5, 6]]
    assert collect_sorted_rows(df, "doc_id", "n_chars") == [
        (doc_id, len(text)) for doc_id, text in expected_docs
    ]


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 8),
        ("exact_dedup", 9),
        ("near_dedup", 9),
        ("personal_data", 15),
    ],
)
def test_each_stage_handles_edge_case_docs(spark, name, n_rows):
    result_df = STAGES[name](spark, documents(spark, EDGE_CASE_DOCS), "")
    assert result_df.count() == n_rows
    assert_passes_columns_through(result_df)


def test_run_leaves_session_config_unchanged(spark, tiny):
    session = spark.newSession()
    original_conf = session.conf.getAll
    corpus_pipeline.run(session, tiny)
    assert session.conf.getAll == original_conf


def test_empty_input_returns_no_rows(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
