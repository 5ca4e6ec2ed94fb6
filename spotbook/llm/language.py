"""Language identification using a bidirectional GRU over UTF-8 bytes.

The network predicts language probabilities for every byte, which are averaged per document. Texts
are split into consecutive windows that are processed in batches, so inference memory is bounded
regardless of text length and short texts are not held up by long ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_sum,
)
from spotbook.llm.gru import PADDING_ID, BiGru
from spotbook.llm.texts import flatten_text_bytes, map_texts
from spotbook.llm.training import Adam, SampleLimits, sample_examples

UNDETERMINED = "und"
DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=4_000, text_bytes=16 << 20)

_WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 1000
_TRAINING_WINDOW_BYTES = 32
_TRAINING_WINDOWS = 128
_LEARNING_RATE = 0.04
_SPANS_SCHEMA = "array<struct<start long, length long, lang string, score double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its sorted language labels."""

    languages: list[str]
    network: BiGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean per-byte probabilities with shape (language, text); zero for empty texts."""
        data, lengths = flatten_text_bytes(texts)
        offsets = lengths_to_offsets(lengths)
        window_counts = -(-lengths // _WINDOW_BYTES)
        text_idx = lengths_to_segment_ids(window_counts)
        starts = offsets[text_idx] + _WINDOW_BYTES * ranges(0, window_counts)
        ends = offsets[text_idx + 1]
        window_sums = np.zeros((len(self.languages), len(starts)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _extract_windows(data, starts[batch], ends[batch], _WINDOW_BYTES)
            byte_probs = self.network.label(windows) * (windows != PADDING_ID)[:, None]
            window_sums[:, batch] = byte_probs.sum(axis=0)
        return (segment_sum(window_sums, window_counts) / np.maximum(lengths, 1)).clip(
            0, 1
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        probs = self.probabilities(texts)
        is_known = _has_letter(texts) & (self.languages != [UNDETERMINED])
        best_idx = np.where(is_known, probs.argmax(axis=0), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        scores = is_known * probs.max(axis=0)
        return pa.StructArray.from_arrays(
            [labels.take(best_idx), scores], ["lang_pred", "score"]
        )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into spans of same-language lines, scored by length-weighted probability."""
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = lines_by_text.flatten()
        text_idx = lengths_to_segment_ids(lines_by_text.value_lengths().to_numpy())
        labels, scores = self.predict(lines).flatten()
        language_ids = labels.dictionary_encode().indices.to_numpy()
        is_first_line = np.diff(text_idx, prepend=-1) != 0
        is_last_line = np.diff(text_idx, append=-1) != 0
        span_starts = np.flatnonzero(
            is_first_line | (np.diff(language_ids, prepend=-1) != 0)
        )

        line_lengths = pc.utf8_length(lines).to_numpy().astype(np.int64) + ~is_last_line
        line_offsets = lengths_to_offsets(line_lengths)[:-1]
        span_lengths = np.add.reduceat(line_lengths, span_starts)
        fields = {
            "start": (line_offsets - line_offsets[is_first_line][text_idx])[
                span_starts
            ],
            "length": span_lengths,
            "lang": labels.take(span_starts),
            "score": np.add.reduceat(line_lengths * scores.to_numpy(), span_starts)
            / np.maximum(span_lengths, 1),
        }
        spans = (
            pa.record_batch(fields).to_struct_array().filter(pa.array(span_lengths > 0))
        )
        span_counts = np.bincount(
            text_idx[span_starts[span_lengths > 0]], minlength=len(texts)
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(span_counts), spans)


def train_language_model(
    documents: DataFrame,
    *,
    sample: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    units: int = 8,
    steps: int = 200,
) -> LanguageModel:
    """Train on a bounded sample of (``text``, ``lang``) rows with a non-null language.

    Texts without letters are ignored. If no examples remain, the model always predicts ``und``.
    """
    examples = documents.select("text", F.col("lang").cast("string").alias("label"))
    return fit(sample_examples(examples, sample), units, steps)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` column and its probability, ``score``.

    Only ``text`` is read, without truncation. Null texts and texts without letters get ``und`` with
    a score of 0. Ties go to the first language in sort order. Duplicate rows are preserved, and
    empty input produces an empty result.
    """
    prediction = map_texts(model.predict, "lang_pred string, score double", "text")
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def find_language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace a ``spans`` column that segments each text by language.

    A span is a run of consecutive lines with the same predicted ``lang``. It has a ``score``, and a
    ``start`` and ``length`` in code points. Spans cover the whole text without gaps; lines without
    letters are ``und``. Null and empty texts have no spans. Ties, duplicate rows and empty input
    are handled as in ``identify_languages``.
    """
    return documents.withColumn("spans", map_texts(model.spans, _SPANS_SCHEMA, "text"))


def fit(examples: pa.Table, units: int, steps: int) -> LanguageModel:
    """Train on randomly sampled windows, using each text's ``label`` as every byte's target."""
    rng = np.random.default_rng(0)
    examples = examples.filter(_has_letter(examples["text"].combine_chunks()))
    if not len(examples):
        return LanguageModel([UNDETERMINED], BiGru.untrained(1, 1, rng))
    languages, class_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    data, lengths = flatten_text_bytes(examples["text"].combine_chunks())
    offsets = lengths_to_offsets(lengths)
    # Oversample rare languages without fully balancing the classes.
    weights = np.bincount(class_ids)[class_ids] ** -0.5

    network = BiGru.untrained(units, len(languages), rng)
    optimiser = Adam(network, _LEARNING_RATE, steps)
    for text_idx in rng.choice(
        len(class_ids), (steps, _TRAINING_WINDOWS), p=weights / weights.sum()
    ):
        max_starts = np.maximum(lengths[text_idx] - _TRAINING_WINDOW_BYTES, 0)
        starts = offsets[text_idx] + rng.integers(max_starts + 1)
        windows = _extract_windows(
            data, starts, offsets[text_idx + 1], _TRAINING_WINDOW_BYTES
        )
        optimiser.update(network.gradients(windows, class_ids[text_idx]))
    return LanguageModel(languages.tolist(), network)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return byte windows with shape (position, window), padded past the end of each text."""
    indices = starts + np.arange(size)[:, None]
    return np.where(
        indices < ends, data.take(indices, mode="clip"), np.int16(PADDING_ID)
    )
