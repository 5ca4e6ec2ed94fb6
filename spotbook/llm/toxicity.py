"""Bag-of-subwords toxicity classifier, based on Joulin et al. (2017) and Bojanowski et al. (2017).

Each word is lowercased, padded with boundary markers and split into character n-grams, which are
hashed into an embedding table. A text's mean embedding feeds a linear softmax layer that is trained
jointly with the table. A misspelt insult shares most n-grams with the spelling seen in training.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from spotbook.functions import ColumnOrName
from spotbook.llm.arrays import (
    count_distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_sum,
)
from spotbook.llm.hashing import RangeHasher
from spotbook.llm.texts import WordIndex, flatten_text_bytes, map_texts
from spotbook.llm.training import (
    Adam,
    SampleLimits,
    sample_labelled_documents,
    minibatches,
    iter_shuffled_batches,
    softmax,
)

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=10_000, text_bytes=24 << 20)
NGRAM_SIZES = (4, 5, 6)
TOXICITY_THRESHOLD = 0.5

# Smooth each bag with this many neutral n-grams, so one spurious match cannot dominate a short text.
_NEUTRAL_NGRAMS = 700
# Only about 1% of a text's n-grams are informative, so embeddings must grow far larger than weights.
_EMBEDDING_LEARNING_RATE = 10.0
_SOFTMAX_LEARNING_RATE = 0.03
_ADAM_EPSILON = 1e-6
_SPARSITY_PENALTY = 1.2e-5


class Subwords(NamedTuple):
    """Hashed character n-grams of the distinct words in a batch of texts.

    ``sizes`` is the n-gram count per word. ``bag_sizes`` is the count per text, including the
    neutral n-grams.
    """

    words: WordIndex
    buckets: np.ndarray
    sizes: np.ndarray
    bag_sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bits: int) -> Self:
        """Split space-padded words into hashed n-grams. A word shorter than n is kept whole."""
        words = WordIndex.of(texts)
        space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
        padded = pc.binary_join_element_wise(
            space, pc.utf8_lower(words.distinct), space, empty
        )
        data, _ = flatten_text_bytes(padded)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        lengths = pc.utf8_length(padded).to_numpy()[:, None]
        ngram_lengths = np.minimum(NGRAM_SIZES, lengths)
        counts = lengths - ngram_lengths + 1
        char_starts = ranges(
            np.repeat(lengths_to_offsets(lengths)[:-1], len(NGRAM_SIZES)),
            counts.ravel(),
        )
        byte_ends = byte_offsets[
            char_starts + np.repeat(ngram_lengths.ravel(), counts.ravel())
        ]
        buckets = RangeHasher(data).buckets(byte_offsets[char_starts], byte_ends, bits)
        sizes = counts.sum(1)
        return cls(words, buckets, sizes, _bag_sizes(words, sizes))

    def means(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool a (value, bucket) table over each text's n-grams into shape (value, text)."""
        sums = self.words.totals(
            segment_sum(table.take(self.buckets, axis=-1), self.sizes)
        )
        return sums / self.bag_sizes

    def spread(self, text_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Distribute each text's value over its n-gram buckets (the transpose of ``means``)."""
        contributions = np.repeat(text_values / self.bag_sizes, self.words.counts)
        word_values = np.bincount(
            self.words.occurrences, contributions, len(self.sizes)
        )
        return np.bincount(
            self.buckets, np.repeat(word_values, self.sizes), num_buckets
        )


def _bag_sizes(words: WordIndex, ngram_counts: np.ndarray) -> np.ndarray:
    """Count each text's n-grams, plus neutral n-grams scaled by its average word frequency.

    Repeating a text therefore leaves its score unchanged and cannot amplify a spurious match.
    """
    text_ids, word_ids, _ = count_distinct(
        lengths_to_segment_ids(words.counts), words.occurrences
    )
    totals = words.totals(ngram_counts)
    distinct_totals = np.bincount(text_ids, ngram_counts[word_ids], len(words.counts))
    return totals + _NEUTRAL_NGRAMS * np.maximum(totals, 1) / np.maximum(
        distinct_totals, 1
    )


@dataclass(frozen=True)
class ToxicityModel:
    """``embeddings`` of shape (dimension, bucket) and a two-class (clean, toxic) softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is toxic. Null or blank texts score lowest."""
        # The output layer is linear, so apply it to the table once instead of to every mean.
        logits = (self.weights @ self.embeddings).astype(np.float32)
        bias = self.bias
        bits = logits.shape[1].bit_length() - 1

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(softmax(Subwords.of(texts, bits).means(logits) + bias)[1])

        return map_texts(score_batch, "double", text)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    bits: int = 18,
    dimensions: int = 4,
    steps: int = 200,
) -> ToxicityModel:
    """Train a model with ``2**bits`` embeddings on a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for clean). See
    ``sample_labelled_documents`` for how invalid or conflicting labels are handled. With no
    training examples, every text is classified as clean.
    """
    return fit(
        sample_labelled_documents(documents, labels, sample), bits, dimensions, steps
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if the score is at least 0.5) columns.

    Only ``text`` is read, without truncation, and null is treated as an empty string. Duplicate
    rows are preserved, and an empty input gives an empty result.
    """
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn(
        "predicted", (scored["score"] >= TOXICITY_THRESHOLD).cast("int")
    )


def fit(examples: pa.Table, bits: int, dimensions: int, steps: int) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer by minimising cross-entropy on ``label``.

    Embeddings are non-negative and regularised towards zero. An n-gram can therefore only raise a
    text's score, and n-grams that appear in toxic examples by chance end up neutral.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((dimensions, 1 << bits), np.float32)
    weights = np.abs(rng.normal(0, 1 / dimensions, (2, dimensions))) * [[-1], [1]]
    bias = np.array([[2.0], [-2.0]])
    embedding_optimiser = Adam(
        [embeddings], _EMBEDDING_LEARNING_RATE, steps, _ADAM_EPSILON
    )
    softmax_optimiser = Adam([weights, bias], _SOFTMAX_LEARNING_RATE, steps)

    batches = [
        (Subwords.of(batch["text"], bits), batch["label"])
        for batch in minibatches(examples)
    ]
    for subwords, labels in iter_shuffled_batches(batches, steps, rng):
        means = subwords.means(embeddings)
        errors = (
            softmax(weights @ means + bias) - np.eye(2)[:, labels.to_numpy()]
        ) / len(labels)
        # The two classes' errors differ only in sign, so one backward pass covers both.
        bucket_grad = (
            subwords.spread(errors[1], 1 << bits)
            + _SPARSITY_PENALTY / len(examples) ** 0.5
        )
        embedding_optimiser.update(
            [np.outer(np.float32(weights[1] - weights[0]), np.float32(bucket_grad))]
        )
        softmax_optimiser.update([errors @ means.T, errors.sum(axis=1, keepdims=True)])
        embeddings.clip(min=0, out=embeddings)
    return ToxicityModel(embeddings, weights, bias)
