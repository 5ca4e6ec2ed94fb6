"""Quality scoring using a factorisation machine over hashed words, text structure and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.llm.arrays import (
    count_distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from spotbook.llm.factorisation import FactorisationMachine, SparseFeatures
from spotbook.llm.hashing import RangeHasher
from spotbook.llm.texts import WordIndex, flatten_text_bytes, map_texts
from spotbook.llm.training import (
    Adam,
    SampleLimits,
    sample_labelled_documents,
    minibatches,
    iter_shuffled_batches,
)

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=10_000, text_bytes=24 << 20)
QUALITY_THRESHOLD = 0.3

_WORD_HASH_BITS = 15
_METADATA_BUCKETS = 1 << 12
_METADATA_OFFSET = 1 << _WORD_HASH_BITS
_STRUCTURE_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
_RAMPS = 8
_LEARNING_RATE = 0.03
_ADAM_EPSILON = 1e-3
_WEIGHT_DECAY = FactorisationMachine(bias=0.0, weights=1e-4, factors=1e-3)
# Word shapes whose relative frequencies are used as features: all caps, contains a digit,
# contains a symbol, has no letters, ends a sentence, very short and very long.
_WORD_SHAPE_PATTERNS = (
    r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "[0-9]",
    "[#*$%&|<>]",
    r"^\P{L}+$",
    "[.!?]$",
    "^.{1,3}$",
    "^.{12}",
)


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the SQL expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[str] = ()

    def score(self) -> Column:
        """Return the probability that a row is high quality, from its full text and metadata."""
        model = self.machine

        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(extract_features(texts, metadata)))

        return map_texts(
            score_batch, "double", "text", _metadata_buckets(self.metadata)
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    sample: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    rank: int = 8,
    steps: int = 250,
) -> QualityModel:
    """Train a quality classifier on a bounded sample of labelled documents.

    ``labels`` contains ``doc_id`` and ``label`` (1 for high quality, 0 for low); see
    ``sample_labelled_documents`` for edge cases. Each ``metadata`` expression is a categorical
    feature, with null as its own category. Without training examples, every score is about 0.5,
    so nothing is rejected at the default threshold.
    """
    buckets = _metadata_buckets(metadata).alias("metadata")
    examples = sample_labelled_documents(documents, labels, sample, [buckets])
    return QualityModel(fit(examples, rank, steps), tuple(metadata))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Texts are not truncated, and null texts are scored as empty strings. Duplicate rows are
    preserved, and empty input produces an empty result.
    """
    scored_df = documents.withColumn("score", model.score())
    return scored_df.withColumn(
        "predicted", (scored_df["score"] >= threshold).cast("int")
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, with columns unchanged."""
    return documents.filter(model.score() >= threshold)


def fit(examples: pa.Table, rank: int, steps: int) -> FactorisationMachine:
    """Train by minimising cross-entropy loss on ``label``, with weight decay."""
    rng = np.random.default_rng(0)
    dummy_features = extract_features(
        pa.array([""]), pa.array([[]], pa.list_(pa.int64()))
    )
    model = FactorisationMachine.untrained(dummy_features.columns.max() + 1, rank, rng)
    optimiser = Adam(model, _LEARNING_RATE, steps, _ADAM_EPSILON)
    batches = [
        (extract_features(batch["text"], batch["metadata"]), batch["label"].to_numpy())
        for batch in minibatches(examples)
    ]
    for features, labels in iter_shuffled_batches(batches, steps, rng):
        param_groups = zip(model.gradients(features, labels), _WEIGHT_DECAY, model)
        optimiser.update(
            [gradient + decay * weights for gradient, decay, weights in param_groups]
        )
    return model


def extract_features(texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
    """Build a sparse feature vector per text from word, metadata and structural features.

    Hashed words are weighted by the square root of their relative frequency, which L2-normalises
    them. Metadata categories are one-hot encoded. Each structural statistic gets a piecewise
    linear encoding (consecutive ramps) so that the model can learn a nonlinear response to it.
    """
    words = WordIndex.of(texts)
    row_idx = np.arange(len(texts))[:, None]
    data, lengths = flatten_text_bytes(words.distinct)
    offsets = lengths_to_offsets(lengths)
    buckets = RangeHasher(data).buckets(offsets[:-1], offsets[1:], _WORD_HASH_BITS)
    text_idx, bucket_idx, counts = count_distinct(
        lengths_to_segment_ids(words.counts), buckets[words.occurrences]
    )

    ramps = (
        _structural_features(texts, words).T[:, :, None] * _RAMPS - np.arange(_RAMPS)
    ).clip(0, 1)
    ramps = ramps.reshape(len(texts), -1)
    return SparseFeatures.from_entries(
        len(texts),
        (text_idx, bucket_idx, np.sqrt(counts / words.counts[text_idx])),
        (
            row_idx,
            _METADATA_OFFSET + metadata.flatten().to_numpy().reshape(len(texts), -1),
            1.0,
        ),
        (row_idx, _STRUCTURE_OFFSET + np.arange(ramps.shape[1]), ramps),
    )


def _structural_features(texts: pa.Array, words: WordIndex) -> np.ndarray:
    """Return language-independent statistics scaled to about [0, 1], shaped (statistic, text)."""
    n_texts = len(texts)
    word_text_idx = lengths_to_segment_ids(words.counts)
    n_words = np.maximum(words.counts, 1)
    shape_masks = [
        np.asarray(pc.match_substring_regex(words.distinct, pattern))
        for pattern in _WORD_SHAPE_PATTERNS
    ]
    n_chars = words.totals(pc.utf8_length(words.distinct).to_numpy())

    def count_duplicates(
        text_idx: np.ndarray, items: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        text_idx, item_ids, counts = count_distinct(text_idx, items)
        return np.bincount(
            text_idx,
            (counts - 1) * (1 if weights is None else weights[item_ids]),
            n_texts,
        )

    is_same_text = word_text_idx[1:] == word_text_idx[:-1]
    left_ids = words.occurrences[:-1][is_same_text]
    right_ids = words.occurrences[1:][is_same_text]
    bigram_ids = (
        pa.array(left_ids.astype(np.int64) << 32 | right_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    bigram_text_idx = word_text_idx[1:][is_same_text]

    lines_by_text = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines_by_text.flatten()), "")
    lines = lines_by_text.flatten().filter(is_non_blank).dictionary_encode()
    line_text_idx = lines_by_text.value_parent_indices().filter(is_non_blank).to_numpy()
    line_ids = lines.indices.to_numpy()
    line_sizes = pc.binary_length(lines.dictionary).to_numpy()
    n_lines = np.maximum(np.bincount(line_text_idx, minlength=n_texts), 1)
    n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)

    statistics = [
        *words.totals(np.array(shape_masks, np.int32)) / n_words,
        np.log2(n_words) / 16,
        np.log2(1 + n_chars / n_words) / 5,
        np.log2(n_words / n_lines) / 10,
        count_duplicates(word_text_idx, words.occurrences) / n_words,
        count_duplicates(bigram_text_idx, bigram_ids) / n_words,
        np.bincount(bigram_text_idx, left_ids == right_ids, n_texts) / n_words,
        count_duplicates(line_text_idx, line_ids) / n_lines,
        count_duplicates(line_text_idx, line_ids, line_sizes) / n_bytes,
    ]
    return np.array(statistics)


def _metadata_buckets(expressions: Sequence[str]) -> Column:
    hashes = (F.xxhash64(F.lit(sql), F.expr(sql).cast("string")) for sql in expressions)
    buckets = (F.pmod(value, F.lit(_METADATA_BUCKETS)) for value in hashes)
    return F.array(*buckets).cast("array<long>")
