"""Four-stage pipeline that turns raw documents into packed training sequences.

Run it as ``python corpus_pipeline.py TABLES OUTPUT``, or through ``spark-submit``. ``TABLES`` is a
directory containing ``documents.parquet`` and ``labels.parquet``.

Each stage reads the previous stage's output, which is checkpointed as Parquet to the shared
directory set by ``spark.checkpoint.dir``, so losing an executor only recomputes part of one stage.
The three filter stages preserve all input columns, regardless of their names. Every stage returns
an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spotbook.llm.packing import pack_documents
from spotbook.llm.quality_classifier import filter_by_quality
from spotbook.llm.quality_rules import filter_by_rules
from spotbook.llm.queries import WORD_VOCABULARY, fit_quality_model, read_table
from spotbook.llm.simhash import drop_near_duplicates
from spotbook.llm.tokenizing import resolve_vocabulary_path
from spotbook.session import build_session
from spotbook.sources.scratch import make_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose full text fails a quality rule; null or empty text is too short."""
    return filter_by_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose full text scores below 0.3; null text is scored as an empty string.

    The model is trained on the unfiltered table, since few negative examples pass the rules.
    """
    return filter_by_quality(docs, fit_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and packed position."""
    chunks_df = pack_documents(docs, resolve_vocabulary_path(WORD_VOCABULARY))
    return chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        filtered_df = stage(spark, docs, sf_dir)
        path = make_scratch_path(spark, name)
        filtered_df.write.parquet(path)
        docs = spark.read.schema(filtered_df.schema).parquet(path)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
