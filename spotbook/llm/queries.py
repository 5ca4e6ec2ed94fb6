"""Queries that run the corpus operators with standard settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label). Long outputs are reported as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotbook.llm import bpe
from spotbook.llm.embedding_dedup import embedding_components
from spotbook.llm.language import identify_languages, train_language_model
from spotbook.llm.packing import pack_documents
from spotbook.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from spotbook.llm.quality_rules import BASE_RULES, evaluate_rules
from spotbook.llm.simhash import simhash_components
from spotbook.llm.tokenizing import resolve_vocabulary_path
from spotbook.llm.toxicity import score_toxicity, train_toxicity_model
from spotbook.llm.training import in_fold

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

# (number of folds, index of the fold held out for evaluation)
LANGUAGE_HOLD_OUT = (4, 2)
LABEL_HOLD_OUT = (5, 0)
# Language and source are deliberately excluded: scores must not depend on a text's origin.
QUALITY_METADATA = ("floor(log2(n_chars))",)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the labels table as ``label``, excluding held-out documents."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(*LABEL_HOLD_OUT))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the training labels in ``folder``."""
    documents = read_table(spark, folder, "documents")
    labels = read_training_labels(spark, folder, "quality")
    return train_quality_model(documents, labels, metadata=QUALITY_METADATA)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, its probability and a hold-out flag."""
    documents = read_table(spark, folder, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability, predicted label and hold-out flag."""
    documents = read_table(spark, folder, "documents")
    return _with_hold_out_flag(
        score_quality(documents, fit_quality_model(spark, folder))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and hold-out flag."""
    documents = read_table(spark, folder, "documents")
    model = train_toxicity_model(
        documents, read_training_labels(spark, folder, "toxic")
    )
    return _with_hold_out_flag(score_toxicity(documents, model))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics and flags for failing a base rule or passing all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = evaluate_rules(
        read_table(spark, folder, "documents"), shared=metrics
    )
    base_failed = F.greatest(*(rule(F.col) for rule in BASE_RULES.values()))
    passed = F.isnull("rejected_by")
    return evaluated_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), passed.alias("kept")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    components = simhash_components(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, its group and whether it is kept."""
    return embedding_components(read_table(spark, folder, "embeddings"))


def packed_pieces(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    vocab_path = resolve_vocabulary_path(WORD_VOCABULARY, vocabularies)
    return pack_documents(
        read_table(spark, folder, "documents"), vocab_path
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    ranks = bpe.read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY, vocabularies))
    return bpe.decode(
        bpe.encode(read_table(spark, folder, "documents"), ranks), ranks
    ).selectExpr(
        "doc_id",
        "cast(size(ids) AS long) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _with_hold_out_flag(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", in_fold(*LABEL_HOLD_OUT).alias("held_out"), "score", "predicted"
    )
