"""Shared training utilities: fold assignment, bounded sampling and an optimiser.

Models are fitted in NumPy on a sample capped by both row count and bytes. They have a fixed size
and are shipped to the executors with the tasks, which then score every text in the corpus in full.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.llm.texts import sanitize_text
from spotbook.operators.checkpoints import checkpoint

_SAMPLE_HASH_RANGE = 1 << 62
_MAX_TEXT_FRACTION = 1 / 16


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample."""

    rows: int
    text_bytes: int


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``num_folds``, equals ``fold``.

    The result is false for a null id.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def sample_examples(examples: DataFrame, limits: SampleLimits) -> pa.Table:
    """Sample distinct rows with ``text`` and a non-null ``label`` by content hash.

    The sample and its order are independent of partitioning and row order. Rows are deduplicated
    so that duplicates cannot dominate. Texts are never truncated; any text larger than a sixteenth
    of the byte limit is excluded.
    """
    examples = examples.filter("label IS NOT NULL").withColumn(
        "text", sanitize_text("text")
    )
    size = F.octet_length("text")
    candidates = _sample_by_hash(examples, limits.rows).filter(
        size <= limits.text_bytes * _MAX_TEXT_FRACTION
    )
    candidates = checkpoint(candidates.distinct())
    ranked = (
        candidates.select("lot", size.alias("size"))
        .orderBy("lot")
        .limit(limits.rows)
        .toArrow()
    )
    hashes = ranked["lot"].to_numpy()[
        np.cumsum(ranked["size"].to_numpy()) <= limits.text_bytes
    ]
    sample = candidates.filter(F.col("lot") <= int(hashes.max(initial=-1))).toArrow()
    return sample.sort_by("lot").drop_columns("lot")


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    extra_cols: Sequence[Column] = (),
) -> pa.Table:
    """Sample ``text`` and ``extra_cols``, joined on ``doc_id`` to their ``label`` (0 or 1).

    Labels are sampled first, so the join broadcasts a bounded table and shuffles no text. Other
    label values, null ids and labels with no matching document are ignored. A document with both
    labels produces one example for each.
    """
    labels = labels.selectExpr("doc_id", "try_cast(label AS int) AS label").filter(
        "label IN (0, 1)"
    )
    matched_labels = checkpoint(
        labels.distinct().join(documents.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = checkpoint(
        _sample_by_hash(matched_labels, limits.rows)
        .orderBy("lot")
        .limit(limits.rows)
        .drop("lot")
    )
    examples = documents.select("doc_id", "text", *extra_cols).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sample_examples(examples.drop("doc_id"), limits)


def _sample_by_hash(df: DataFrame, target_rows: int) -> DataFrame:
    """Keep about ``target_rows`` rows with the lowest hash (``lot``), or all if there are fewer."""
    fraction = min(1.0, target_rows / max(df.count(), 1))
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    return df.withColumn("lot", row_hash).filter(
        F.col("lot") < int(fraction * _SAMPLE_HASH_RANGE)
    )


def minibatches(examples: pa.Table, batch_size: int = 128) -> Iterator[pa.RecordBatch]:
    """Yield the examples in nearly equal batches of at most ``batch_size`` rows."""
    for batch in examples.combine_chunks().to_batches():
        boundaries = np.linspace(
            0, len(batch), math.ceil(len(batch) / batch_size) + 1, dtype=int
        )
        yield from (batch[start:stop] for start, stop in itertools.pairwise(boundaries))


def iter_shuffled_batches(
    batches: Sequence, steps: int, rng: np.random.Generator
) -> Iterator:
    """Yield ``steps`` batches, reshuffling every epoch. An empty input yields nothing."""
    epochs = (rng.permutation(len(batches)) for _ in range(steps))
    return (
        batches[i]
        for i in itertools.islice(itertools.chain.from_iterable(epochs), steps)
    )


def softmax(logits: np.ndarray, axis: int = 0) -> np.ndarray:
    """Convert logits to probabilities along ``axis``."""
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    weights /= weights.sum(axis, keepdims=True)
    return weights


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates arrays in place.

    The learning rate decays linearly from ``rate`` to zero over ``steps`` updates.
    """

    def __init__(
        self, weights: Sequence[np.ndarray], rate: float, steps: int, eps: float = 1e-8
    ):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._floor = eps
        self._means = [np.zeros_like(array) for array in weights]
        self._squares = [np.zeros_like(array) for array in weights]
        self._step = 0

    def update(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step. Gradients must be in the same order as the weights."""
        rate = self._rate * (1 - self._step / self._steps)
        self._step += 1
        rate *= (1 - 0.99**self._step) ** 0.5 / (1 - 0.9**self._step)
        state = zip(self._weights, gradients, self._means, self._squares, strict=True)
        for weights, gradient, first_moment, second_moment in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weights -= rate * first_moment / (np.sqrt(second_moment) + self._floor)
