"""Test that each corpus pipeline stage operates on its input DataFrame. All texts are synthetic."""

import pytest

import corpus_pipeline
from pulseloom.execution import materialize
from pulseloom.llm import queries
from tests.llm.support import random_text, with_clashing_columns
from tests.support import collect_sorted_rows, table, write_parquet

DOCUMENTS_SCHEMA = "text string, doc_id bigint, lang string"
BENCHMARK_ITEM = random_text(99, 25)


@pytest.fixture(scope="module")
def side_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    write_parquet(data_dir / "labels.parquet", "doc_id bigint, quality int", [(1, 1)])
    write_parquet(
        data_dir / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM)],
    )
    return str(data_dir)


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, side_tables):
    rows = [(random_text(n, 80), n, "xx") for n in (1, 2, 3, 4, 5, 5)] + [
        (random_text(6, 100_000, 10**9), 6, None)
    ]
    rows += [
        (None, 10, "xx"),
        ("", 11, None),
        (random_text(12, 80), None, "xx"),
        (" ".join(map(str, range(50))), 13, None),
    ]
    rows += [
        (random_text(1, 80), 14, "xx"),
        (random_text(2, 80) + " end", 15, "xx"),
        (f"{random_text(16, 80)} {BENCHMARK_ITEM}", 16, "xx"),
    ]
    docs_df = input_df = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    clean_ids, ids_by_stage = [1, 2, 3, 4, 5, 6], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, side_tables))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert ids_by_stage == [
        sorted([*clean_ids, 5, 13, 14, 15, 16]),
        sorted([*clean_ids, 5, 14, 15, 16]),
        [*clean_ids, 16],
        clean_ids,
    ]
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.pack_sequences(
            spark, docs_df, side_tables
        ).collect()
    } == set(clean_ids)


@pytest.mark.parametrize("position, n_left", list(enumerate([0, 0, 2, 3, 4])))
def test_each_stage_handles_empty_input_and_blank_rows(
    spark, side_tables, position, n_left
):
    _, stage = corpus_pipeline.STAGES[position]
    blank_rows = [(None, 1, None), ("", 2, "xx"), ("", 2, "xx"), (None, None, None)]
    assert (
        stage(spark, table(spark, DOCUMENTS_SCHEMA, blank_rows), side_tables).count()
        == n_left
    )
    assert stage(spark, table(spark, DOCUMENTS_SCHEMA, []), side_tables).count() == 0


def test_pipeline_packs_most_documents_and_excludes_rejected_ones(spark, small_fleet):
    packed_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, small_fleet).collect()
    }
    low_quality_df = queries.document_quality(spark, small_fleet).filter("NOT kept")
    contaminated_df = queries.benchmark_contamination(spark, small_fleet).filter(
        "contaminated"
    )
    assert not packed_ids & {
        doc_id
        for (doc_id,) in collect_sorted_rows(low_quality_df, "doc_id")
        + collect_sorted_rows(contaminated_df, "doc_id")
    }
    assert len(packed_ids) > 120
