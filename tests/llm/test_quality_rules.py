"""Test the quality rule cascade: metric parity with SQL, rule ordering and short-circuiting."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from spotbook.llm.quality_rules import (
    build_rule_cascade,
    filter_by_rules,
    evaluate_rules,
    rank_rules,
)
from spotbook.llm.queries import quality_rule_verdicts, read_table
from spotbook.llm.queries_sql import QUALITY_RULES_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_column_by_doc_id,
    documents,
    generate_text,
    write_tables,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

# Synthetic texts that each fail exactly one rule. The text keyed by None passes all rules.
TEXT_BY_FAILED_RULE = {
    None: generate_text(1, 50),
    "too_short": generate_text(1, 49),
    "repeated_phrases": generate_text(1, 29) + " " + "buy it now " * 10,
    "repeated_lines": generate_text(1, 60) + "\nmenu" * 4,
    "many_symbols": generate_text(1, 60).replace(" ", "# ", 16),
    "mostly_capitals": generate_text(1, 60).upper(),
    "mostly_digits": " ".join(map(str, range(100, 160))),
    "short_words": " ".join(generate_text(1, 60).replace(" ", "")[:60]),
    "long_words": generate_text(1, 60).replace(" ", "x" * 12 + " "),
}


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_verdicts_match_sql_without_python_udfs_or_shuffle(
    spark, sample, tmp_path, data
):
    texts = [*TEXT_BY_FAILED_RULE.values(), "a a a", "a a a a", "a b 1 a b 12 a b 1"]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 50)]
    folder = sample if data == "sample" else write_tables(tmp_path, rows)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(QUALITY_RULES_SQL).to_arrow_table()
    verdicts_df = quality_rule_verdicts(spark, folder)
    assert_same_rows(verdicts_df, expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(verdicts_df))


def test_each_rule_rejects_its_failing_text_and_filter_preserves_columns(spark):
    source_df = documents(spark, enumerate(TEXT_BY_FAILED_RULE.values()))
    assert collect_sorted_rows(
        evaluate_rules(source_df), "doc_id", "rejected_by"
    ) == list(enumerate(TEXT_BY_FAILED_RULE))
    assert collect_sorted_rows(filter_by_rules(source_df)) == collect_sorted_rows(
        source_df.where("doc_id = 0")
    )


def test_keeps_high_quality_documents_meeting_min_word_count(spark, sample):
    high_quality_ids = {
        doc_id
        for doc_id, label in read_column_by_doc_id(sample, "labels", "quality").items()
        if label
    }
    verdicts = collect_sorted_rows(
        quality_rule_verdicts(spark, sample), "doc_id", "n_words", "kept"
    )
    assert all(
        kept
        for doc_id, n_words, kept in verdicts
        if doc_id in high_quality_ids and n_words >= 50
    )


def test_rules_are_ranked_by_rejections_per_cost(spark, sample):
    rules = {
        "never": lambda metric: metric("n_words") < 0,
        "costly": lambda metric: metric("n_repeat_words") >= 0,
        "cheap": lambda metric: metric("n_words") >= 0,
    }
    ranked = rank_rules(read_table(spark, sample, "documents"), rules)
    rejection_rates = [(estimate.rule, estimate.rejection_rate) for estimate in ranked]
    assert rejection_rates == [("cheap", 1.0), ("costly", 1.0), ("never", 0.0)]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = {
        "short": lambda metric: metric("n_words") < 3,
        "later": lambda metric: F.raise_error("reached").cast("boolean"),
    }
    rejected_by = build_rule_cascade(rules)["rejected_by"]
    assert collect_sorted_rows(
        documents(spark, [(1, "two words")]).select(rejected_by)
    ) == [("short",)]
    with pytest.raises(Exception, match="reached"):
        documents(spark, [(1, "now three words")]).select(rejected_by).collect()
