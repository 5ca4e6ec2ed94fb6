"""Test each corpus pipeline stage, and all corpus queries on all-null rows and empty tables."""

import pytest

import corpus_pipeline
from spotbook.llm import queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_column_by_doc_id,
    documents,
    generate_text,
    write_tables,
)
from tests.support import collect_sorted_rows

PER_DOCUMENT_QUERIES = [
    queries.bpe_round_trip,
    queries.language_predictions,
    queries.packed_pieces,
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.simhash_groups,
    queries.toxicity_scores,
]


def duplicate_words(text: str) -> str:
    """Repeat every word to corrupt the text without failing any quality rule."""
    return " ".join(f"{word} {word}" for word in text.split())


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    training_rows = [
        (n, generate_text(n, 80) if n % 2 else duplicate_words(generate_text(n, 40)))
        for n in range(10, 70)
    ]
    folder = write_tables(
        tmp_path, training_rows, [(n, n % 2) for n, _ in training_rows]
    )
    long_text = generate_text(1, 20_000)
    short_text = generate_text(2, 80)
    texts = [
        long_text,
        long_text,
        long_text + " again",
        short_text,
        short_text.upper(),
        duplicate_words(short_text),
    ]
    docs_df, ids_by_stage = (
        documents(
            spark, [*EDGE_CASE_ROWS[:-4], *enumerate(texts, 100), (100, long_text)]
        ),
        [],
    )
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert ids_by_stage[:3] == [
        [100, 100, 101, 102, 103, 105],
        [100, 100, 101, 102, 103],
        [100, 103],
    ]
    assert set(ids_by_stage[3]) == {100, 103}


def test_pipeline_packs_only_deduplicated_high_quality_documents(spark, sample):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, sample), "doc_id"
        )
    }
    texts = read_column_by_doc_id(sample, "documents", "text")
    quality = read_column_by_doc_id(sample, "labels", "quality")
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    labels = [quality[doc_id] for doc_id in packed_ids & quality.keys()]
    assert all(labels) and len(labels) > 0.8 * sum(quality.values())


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.embedding_groups, corpus_pipeline.run]
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).toArrow().num_rows == 0


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_all_null_row_returns_one_row_with_only_ids_null(spark, tmp_path, query):
    [row] = query(spark, write_tables(tmp_path, [()], [()])).toArrow().to_pylist()
    id_columns = row.keys() & {"doc_id", "component_id"}
    assert {name for name, value in row.items() if value is None} == id_columns
