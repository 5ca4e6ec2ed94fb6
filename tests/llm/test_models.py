"""Tests for the models: finite-difference gradient checks, held-out accuracy, and edge cases."""

import itertools
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from spotbook.llm import queries
from spotbook.llm.factorisation import FactorisationMachine, SparseFeatures
from spotbook.llm.gru import PADDING_ID, BiGru
from spotbook.llm.language import (
    find_language_spans,
    identify_languages,
    train_language_model,
)
from spotbook.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from spotbook.llm.toxicity import Subwords, score_toxicity, train_toxicity_model
from spotbook.llm.training import (
    SampleLimits,
    sample_examples,
    sample_labelled_documents,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_column_by_doc_id,
    documents,
    generate_text,
    write_tables,
)
from tests.support import make_dataframe, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"


def assert_gradients(
    weights: tuple, gradients: tuple, loss_fn: Callable[[], float]
) -> None:
    """Assert that the largest entries of each gradient match finite-difference estimates."""
    for weight, gradient in zip(weights, gradients, strict=True):
        for index in np.argsort(-np.abs(gradient), axis=None)[:40]:
            base_loss = loss_fn()
            weight.flat[index] += 1e-7
            assert (loss_fn() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], abs=1e-5
            )
            weight.flat[index] -= 1e-7


def get_held_out_pairs(
    result, column: str, true_labels: dict, num_folds: int, fold: int
) -> list[tuple]:
    """Validate the split and scores; return (true, predicted) for labelled held-out documents."""
    rows = collect_sorted_rows(result, "doc_id", "held_out", "score", column)
    for doc_id, held_out, score, _ in rows:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % num_folds == fold)
            and 0 <= score <= 1
        )
    return [
        (true_labels[row[0]], row[3])
        for row in rows
        if row[1] and row[0] in true_labels
    ]


def test_backpropagation_through_time():
    rng = np.random.default_rng(0)
    network = BiGru(*map(np.float64, BiGru.untrained(3, 2, rng)))
    input_ids = rng.integers(0, 4, (6, 3))
    labels = np.array([0, 1, 1])
    input_ids[4:, 0] = PADDING_ID

    def compute_loss() -> float:
        return -np.log(network.label(input_ids)[:, labels, range(3)])[
            input_ids != PADDING_ID
        ].mean()

    assert_gradients(network, network.gradients(input_ids, labels), compute_loss)


def test_gru_uses_bidirectional_context_and_ignores_padding():
    network = BiGru.untrained(4, 3, np.random.default_rng(0))
    windows = np.array(
        [[1, 2, 3, PADDING_ID], [9, 2, 3, PADDING_ID], [1, 2, 9, PADDING_ID]]
    ).T
    baseline, left_changed, right_changed = network.label(windows)[1].T
    assert np.allclose(baseline, network.label(windows[:3])[1, :, 0])
    assert not np.allclose(baseline, left_changed) and not np.allclose(
        baseline, right_changed
    )


def test_factorisation_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 5, (3, 5)))
    )
    values = rng.random((2, 5), np.float32)
    labels = np.array([0, 1])
    features = SparseFeatures.from_entries(
        2, (np.array([[0], [1]]), np.arange(5), values)
    )
    logits = model.bias + values @ model.weights
    for a, b in itertools.combinations(range(5), 2):
        logits += (
            model.factors[:, a] @ model.factors[:, b] * values[:, a] * values[:, b]
        )
    assert np.allclose(model.probabilities(features), 1 / (1 + np.exp(-logits)))

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(features))).mean()

    assert_gradients(model, model.gradients(features, labels), compute_loss)


def test_subword_scatter_is_transpose_of_mean_pooling():
    bags = Subwords.of(pa.array(["é a a", "", "Élan ÉLAN"]), 8)
    rng = np.random.default_rng(0)
    weights = rng.random(256)
    text_values = rng.random(3)
    assert bags.means(weights) @ text_values == pytest.approx(
        weights @ bags.spread(text_values, 256)
    )
    assert (
        bags.sizes.tolist() == [3, 3, 6, 6]
        and (bags.buckets[6:12] == bags.buckets[12:]).all()
    )


def test_subword_means_are_invariant_to_repetition():
    text = generate_text(1, 30)
    weights = np.random.default_rng(0).random(256)
    repeated_words = " ".join(word for word in text.split() for _ in range(20))
    baseline, *repeated_means = Subwords.of(
        pa.array([text, f"{text}\n" * 7, repeated_words]), 8
    ).means(weights)
    assert repeated_means == pytest.approx([baseline, baseline])


def test_held_out_language_accuracy(spark, sample):
    true_labels = read_column_by_doc_id(sample, "documents", "lang")
    pairs = get_held_out_pairs(
        queries.language_predictions(spark, sample), "lang_pred", true_labels, 4, 2
    )
    assert (
        len(pairs) > 200
        and np.mean([y_true == y_pred for y_true, y_pred in pairs]) >= 0.98
    )


@pytest.mark.parametrize(
    ("query", "column", "rare"),
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_held_out_precision_and_recall(spark, sample, query, column, rare):
    data_dir = sample.removesuffix("0.01") + "0.1"
    true_labels = read_column_by_doc_id(data_dir, "labels", column)
    y_true, y_pred = (
        np.array(
            get_held_out_pairs(query(spark, data_dir), "predicted", true_labels, 5, 0)
        ).T
        == rare
    )
    assert (
        y_true.sum() > 50
        and y_true[y_pred].mean() >= 0.9
        and y_pred[y_true].mean() >= 0.9
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = queries.read_training_labels(
        spark, write_tables(tmp_path, labels=[(n, 1, 1) for n in range(50)]), "toxic"
    )
    assert collect_sorted_rows(labels) == [
        (n, 1) for n in range(50) if zlib.crc32(str(n).encode()) % 5
    ]


def test_language_is_predicted_from_full_text_and_undetermined_without_letters(spark):
    # Two synthetic languages with disjoint alphabets.
    char_map = str.maketrans("etaoinshrdlu", "bcfgjkmpqvwz")
    train_rows = [(n, generate_text(n, 40), "first") for n in range(9)] + [
        (9, "x", None),
        (10, None, "none"),
    ]
    train_rows += [
        (n, generate_text(n, 40).translate(char_map), "second") for n in range(9)
    ]
    model = train_language_model(documents(spark, train_rows), steps=30)
    assert model.languages == ["first", "second"]

    mixed_language_row = (
        99,
        generate_text(1, 20_000) + " " + generate_text(2, 30_000).translate(char_map),
    )
    result = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, mixed_language_row]), model
    )
    actual = collect_sorted_rows(result, "doc_id", "lang_pred", "score")
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert [row for row in actual if row[1] == "und"] == [
        (n, "und", 0.0) for n in (0, 1, 2, 5)
    ]
    assert actual[-1] == (99, "second", pytest.approx(0.6, abs=0.03))


def test_spans_cover_full_text_and_split_at_language_boundaries(spark):
    # Two synthetic languages with disjoint alphabets, including some two-byte characters.
    char_map = str.maketrans("etaoinshrdlu", "éçfgjkmpqvwz")
    train_rows = [(n, generate_text(n, 40), "first") for n in range(9)]
    train_rows += [
        (n, generate_text(n, 40).translate(char_map), "second") for n in range(9)
    ]
    model = train_language_model(documents(spark, train_rows), steps=30)
    expected_segments = [
        (
            f"{generate_text(1, 9)}\n{generate_text(2, 90)}\n".translate(char_map),
            "second",
        ),
        ("12\n\n", "und"),
    ]
    expected_segments += [(generate_text(3, 9), "first")]
    rows = [*EDGE_CASE_ROWS, (99, "".join(text for text, _ in expected_segments))]

    actual = (
        find_language_spans(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    segments_per_doc = [
        [(row.text[s.start :][: s.length], s.lang) for s in row.spans] for row in actual
    ]
    assert ["".join(text for text, _ in segments) for segments in segments_per_doc] == [
        row.text or "" for row in actual
    ]
    assert len(actual) == len(rows) and segments_per_doc[-1] == expected_segments
    assert all(
        0 <= span.score <= 1 and span.length for row in actual for span in row.spans
    )
    assert find_language_spans(documents(spark, []), model).isEmpty()


def test_flags_unseen_toxic_misspellings_even_at_end_of_long_text(spark):
    # "blorgwump" is a placeholder for a toxic word.
    train_rows = [
        (n, generate_text(n, 60) + " blorgwump blorgwump" * (n % 4 == 0))
        for n in range(120)
    ]
    labels = make_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(120)]
    )
    model = train_toxicity_model(documents(spark, train_rows), labels, bits=16)
    misspelt_rows = [
        (50, generate_text(500, 40) + " BLORGWUMPS, bloorgwump! blorgwummp")
    ]
    misspelt_rows += [(51, generate_text(501, 20_000) + " blorgwumpy" * 600)]
    scored = score_toxicity(
        documents(spark, EDGE_CASE_ROWS + misspelt_rows), model
    ).toArrow()
    assert len(scored) == len(EDGE_CASE_ROWS) + 2
    assert [
        row[0] for row in collect_sorted_rows(scored, "doc_id", "predicted") if row[1]
    ] == [50, 51]


def test_quality_model_learns_word_metadata_interaction(spark):
    cases = list(itertools.product(["yes", "non"], ["here", None])) * 10
    rows = [
        (n, f"{word} {word} {n}", None, source)
        for n, (word, source) in enumerate(cases)
    ]
    labels = [
        (n, int(case in [("yes", "here"), ("non", None)]))
        for n, case in enumerate(cases)
    ]
    source = documents(spark, rows)
    model = train_quality_model(
        source, make_dataframe(spark, LABELS_SCHEMA, labels), metadata=["source"]
    )
    assert (
        collect_sorted_rows(score_quality(source, model), "doc_id", "predicted")
        == labels
    )
    expected_df = source.filter("doc_id % 4 IN (0, 3)")
    assert collect_sorted_rows(filter_by_quality(source, model)) == collect_sorted_rows(
        expected_df
    )
    scores = collect_sorted_rows(
        score_quality(documents(spark, EDGE_CASE_ROWS), model), "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_models_return_default_predictions_without_training_examples(spark, tmp_path):
    data_dir = write_tables(tmp_path, EDGE_CASE_ROWS, [(3, None, None), (77, 1, 1)])
    assert set(
        collect_sorted_rows(queries.language_predictions(spark, data_dir), "lang_pred")
    ) == {("und",)}
    assert set(
        collect_sorted_rows(queries.quality_scores(spark, data_dir), "predicted")
    ) == {(1,)}
    assert set(
        collect_sorted_rows(queries.toxicity_scores(spark, data_dir), "predicted")
    ) == {(0,)}


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    df = make_dataframe(
        spark,
        "text string, label int",
        [(generate_text(n, 20), n % 2) for n in range(500)],
    )
    row_limited = sample_examples(df, SampleLimits(rows=100, text_bytes=10**6))
    assert 70 <= len(row_limited) <= 100
    byte_limited = sample_examples(
        df.repartition(5), SampleLimits(rows=100, text_bytes=4000)
    )
    assert 3800 < len("".join(byte_limited["text"].to_pylist())) <= 4000
    assert byte_limited == row_limited[: len(byte_limited)]


def test_sampling_drops_invalid_labels_and_deduplicates(spark):
    df = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c")]
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, 7),
        (4, None),
        (None, 1),
        (9, 1),
    ]
    examples = sample_labelled_documents(
        df, make_dataframe(spark, LABELS_SCHEMA, labels), SampleLimits(100, 1000)
    )
    assert collect_sorted_rows(examples) == [("", 0), ("", 1), ("a", 1)]
