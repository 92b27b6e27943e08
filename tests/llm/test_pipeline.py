"""Tests for jobs against their SQL definitions, plus end-to-end and per-stage pipeline tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coursemart.llm import jobs, pieces
from coursemart.session import create_small_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    sort_rows,
)
from tests.support import DEFINITIONS, assert_same_table, run_sql, collect_sorted_tuples

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)
JOBS_WITH_SQL = [
    jobs.near_copy_groups,
    jobs.exact_copy_groups,
    jobs.repeated_passages,
    jobs.url_verdicts,
]

# IDs of the edge case rows that each filter stage is expected to drop.
DROPPED_IDS_BY_STAGE = {
    "exact_dedup": [None, 9001, 9008],
    "near_dedup": [9005, 9008],
    "decontamination": [],
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, corpus_dir, job):
    assert_same_table(
        job(spark, corpus_dir).toArrow(),
        run_sql(DEFINITIONS.statement(job.__name__), corpus_dir),
    )


def test_pipeline_drops_injected_bad_rows_and_encodes_clean_rows(
    spark, corpus_dir, tmp_path
):
    docs_df, labels_df = (
        jobs.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND n_chars BETWEEN 2000 AND 4000"
    )
    high_quality_df = high_quality_df.join(
        jobs.repeated_passages(spark, corpus_dir).filter("n_removed = 0"), "doc_id"
    )
    contaminated_text, *texts = (
        text for (text,) in collect_sorted_tuples(high_quality_df, "text")
    )
    clean_rows = [(100 + i, text) for i, text in enumerate(texts)]
    bad_rows = [
        (1, texts[0].replace("a", "A")),
        (900, apply_random_edits(texts[1], 0, 2)),
        (901, contaminated_text),
        *(
            (910 + i, text.upper().replace(" ", "!! "))
            for i, text in enumerate(texts[2:8])
        ),
        (920, None),
    ]
    create_documents_df(spark, clean_rows + bad_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = create_small_df(
        spark, [(1, contaminated_text[500:800])], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert (
        collect_sorted_tuples(
            pieces.decode(
                corpus_pipeline.run(spark, str(tmp_path)),
                jobs.load_default_vocabulary(),
            )
        )
        == clean_rows
    )


@pytest.mark.parametrize("name", ["quality", *DROPPED_IDS_BY_STAGE])
def test_filter_stage_preserves_columns_and_drops_expected_rows(
    spark, corpus_dir, name
):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {"a.b": F.create_map(F.lit(1), F.lit(2)), "lang": F.lit(None)}
    )
    filtered_df = STAGES[name](spark, docs_df, corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    unmatched_rows = list(EDGE_CASE_ROWS)
    for row in filtered_df.collect():
        assert list(row[2:]) == [*CONFLICTING_COLUMNS, {1: 2}, None]
        unmatched_rows.remove(row[:2])
    dropped_ids = [doc_id for doc_id, _ in sort_rows(unmatched_rows)]
    assert (
        dropped_ids == DROPPED_IDS_BY_STAGE[name]
        if name in DROPPED_IDS_BY_STAGE
        else {None, 9001, 9002, 9003} <= set(dropped_ids)
    )


def test_encoding_stage_handles_edge_case_rows(spark, corpus_dir):
    encoded_df = STAGES["encoding"](
        spark, create_documents_df(spark, EDGE_CASE_ROWS), corpus_dir
    )
    assert collect_sorted_tuples(encoded_df, "doc_id", "round_trip") == sort_rows(
        (doc_id, True) for doc_id, _ in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name):
    assert (
        STAGES[name](spark, create_documents_df(spark, []), corpus_dir).collect() == []
    )
