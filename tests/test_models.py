"""Test the models against single-node NumPy reference implementations and held-out quotes."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from spotbook.models.anomalies import score_quotes, suggest_repairs
from spotbook.models.factors import compute_factor_loadings
from spotbook.models.forecast import solve_min_norm
from spotbook.models.segments import segment_by_mix
from spotbook.plans import models
from spotbook.plans.market_sql import DAILY_RETURNS
from spotbook.plans.positions_sql import FX_POSITIONS_VIEW
from spotbook.sources.tables import RATES
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows, run_sql


def test_forecasts_match_least_squares_fit_on_training_period(spark, folder):
    returns_pdf = run_sql(folder, DAILY_RETURNS).to_pandas()
    lags = {
        lag: returns_pdf.groupby("symbol")["log_return"].shift(lag)
        for lag in range(1, 6)
    }
    features = pd.DataFrame({0: 1.0, **lags}).dropna()
    returns_pdf = returns_pdf.loc[features.index]
    train_mask = returns_pdf["day"] < date(2025, 2, 1)
    weights = np.linalg.lstsq(
        features[train_mask], returns_pdf["log_return"][train_mask]
    )[0]
    returns_pdf["predicted"] = returns_pdf["previous_close"] * np.exp(
        features @ weights
    )
    expected_pdf = returns_pdf.loc[
        ~train_mask, ["symbol", "day", "previous_close", "predicted", "close_rate"]
    ]
    result_df = models.forecast_daily_rates(spark, folder)
    assert_same_rows(result_df, list(expected_pdf.itertuples(index=False)))


@pytest.mark.parametrize("examples", [0, 2, 50])
def test_rank_deficient_fit_returns_minimum_norm_solution(examples):
    rng = np.random.default_rng(1)
    returns, target = rng.normal(0, 0.01, (2, examples))
    features = np.column_stack(
        [np.ones(examples), returns, 2 * returns, 0 * returns, returns + 0.01]
    )
    coefficients = solve_min_norm(features.T @ features, features.T @ target)
    assert coefficients == pytest.approx(np.linalg.lstsq(features, target)[0], abs=1e-9)


def garch_loss(returns: np.ndarray, alpha, beta) -> tuple:
    mean_square = np.mean(returns**2)
    variance, loss = mean_square, 0
    for log_return in returns:
        loss = loss + np.log(variance) + log_return**2 / variance
        variance = (
            mean_square * (1 - alpha - beta) + alpha * log_return**2 + beta * variance
        )
    return loss, np.sqrt(variance)


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, folder):
    grouped_returns = (
        run_sql(folder, DAILY_RETURNS).to_pandas().groupby("symbol")["log_return"]
    )
    returns_by_symbol = {
        name: group.to_numpy()
        for name, group in grouped_returns
        if len(group) >= 40 and group.any()
    }
    grid = np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    fits = collect_sorted_rows(models.fit_garch_volatility(spark, folder))
    assert [fit[:2] for fit in fits] == [
        (name, len(returns)) for name, returns in returns_by_symbol.items()
    ]
    for symbol, _, alpha, beta, *metrics in fits:
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.99
        assert metrics == pytest.approx(
            garch_loss(returns_by_symbol[symbol], alpha, beta)
        )
        assert (
            metrics[0] <= garch_loss(returns_by_symbol[symbol], *grid)[0].min() + 1e-6
        )


def test_factors_match_leading_covariance_eigenvectors(spark, folder):
    returns_pdf = run_sql(folder, DAILY_RETURNS).to_pandas()
    eligible_pdf = returns_pdf.groupby("symbol").filter(lambda group: len(group) >= 30)
    returns_matrix = eligible_pdf.pivot(
        index="day", columns="symbol", values="log_return"
    ).fillna(0)
    eigenvalues, eigenvectors = np.linalg.eigh(returns_matrix.cov())
    expected = []
    for factor in (1, 2, 3):
        eigenvector, variance_ratio = eigenvectors[:, -factor], float(
            eigenvalues[-factor] / eigenvalues.sum()
        )
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        expected += [
            (factor, *entry, variance_ratio)
            for entry in zip(returns_matrix.columns, loadings.tolist())
        ]
    assert_same_rows(models.pair_return_factors(spark, folder), expected)


def test_inverse_pairs_yield_one_factor_with_positive_loading_on_lowest_symbol(spark):
    daily_rates = [
        (datetime(2025, 1, 1) + timedelta(days=n), 2.0 ** (n * n % 5))
        for n in range(40)
    ]
    rates = [("A/B", day, rate) for day, rate in daily_rates] + [
        ("B/A", day, 1 / r) for day, r in daily_rates
    ]
    assert_same_rows(
        compute_factor_loadings(make_dataframe(spark, RATES, rates)),
        [(1, "A/B", math.sqrt(0.5), 1.0), (1, "B/A", -math.sqrt(0.5), 1.0)],
    )


def test_factor_loadings_scale_without_full_covariance_matrix(spark):
    num_symbols = 70_000
    rates_df = spark.range(1, num_symbols + 1).selectExpr(
        "id", "explode(sequence(0, 4)) AS day"
    )
    rates_df = rates_df.selectExpr(
        "id || '/USD' AS symbol",
        "timestamp_seconds(day * 86400) AS quoted_at",
        f"exp(id / {num_symbols} * (day * day % 3)) AS rate",
    )
    norm = math.hypot(*range(1, num_symbols + 1))
    expected = [
        (1, f"{symbol_id}/USD", symbol_id / norm, 1.0)
        for symbol_id in range(1, num_symbols + 1)
    ]
    assert_same_rows(compute_factor_loadings(rates_df, min_returns=4), expected)


def test_constant_rates_yield_no_factors(spark):
    rates = [("A/B", datetime(2025, 1, 1) + timedelta(days=n), 1.5) for n in range(40)]
    assert compute_factor_loadings(make_dataframe(spark, RATES, rates)).isEmpty()


def test_segments_converge_and_are_no_worse_than_top_currency_baseline(spark, folder):
    positions_pdf = run_sql(folder, FX_POSITIONS_VIEW).to_pandas()
    currency_shares = pd.crosstab(
        positions_pdf["investor_id"], positions_pdf["base_currency"], normalize="index"
    )
    result_pdf = (
        models.segment_investors(spark, folder)
        .toPandas()
        .set_index("investor_id")
        .sort_index()
    )

    def compute_squared_distances(labels: pd.Series) -> pd.Series:
        return (
            (currency_shares - currency_shares.groupby(labels).transform("mean"))
            .pow(2)
            .sum(axis=1)
        )

    top_currency = currency_shares.idxmax(axis=1)
    most_common = top_currency.value_counts().sort_index().nlargest(5).index
    baseline = compute_squared_distances(
        top_currency.where(top_currency.isin(most_common), "others")
    )
    centroids = currency_shares.groupby(result_pdf["segment"]).mean().to_numpy()
    min_squared_distances = (
        ((currency_shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )

    assert (
        result_pdf["position_count"].to_dict()
        == positions_pdf["investor_id"].value_counts().to_dict()
    )
    assert set(result_pdf["segment"]) <= set(range(6))
    assert result_pdf["squared_distance"].tolist() == pytest.approx(
        compute_squared_distances(result_pdf["segment"]).tolist()
    )
    assert result_pdf["squared_distance"].sum() <= baseline.sum() + 1e-9
    assert (
        result_pdf["squared_distance"] <= min_squared_distances + 1e-12
    ).mean() >= 0.95
    assert (
        result_pdf["segment"]
        .groupby(currency_shares.apply(tuple, axis=1))
        .nunique()
        .max()
        == 1
    )


def test_investors_with_same_currency_mix_share_one_segment(spark):
    rows = [
        (investor_id, currency)
        for investor_id in (1, 2, 3)
        for currency in ("AAA", "BBB", "CCC") * investor_id
    ]
    result_df = segment_by_mix(
        make_dataframe(spark, "investor_id bigint, base_currency string", rows)
    )
    assert result_df.select("segment").distinct().count() == 1
    assert_same_rows(result_df.drop("segment"), [(1, 3, 0.0), (2, 6, 0.0), (3, 9, 0.0)])


def test_detects_held_out_anomalies_relative_to_per_pair_volatility(spark):
    # Synthetic random walks: an outlier for the low-volatility pair is noise for the volatile one.
    rng, history, held_out = random.Random(1), [], []
    for symbol, volatility, error in [
        ("CALM/USD", 0.0001, 0.004),
        ("WILD/USD", 0.005, 0.2),
    ]:
        log_rate = 0.0
        for tick in range(3000):
            log_rate += rng.gauss(0, volatility)
            is_anomaly = rng.random() < 0.02
            rate = math.exp(log_rate + is_anomaly * rng.choice([-error, error]))
            quote = (
                symbol,
                datetime(2025, 1, 1) + timedelta(minutes=20 * tick),
                rate,
                is_anomaly,
            )
            (held_out if tick > 50 and rng.random() < 0.4 else history).append(quote)

    quotes_df = make_dataframe(spark, f"{RATES.schema}, wrong boolean", held_out)
    scored_pdf = score_quotes(
        quotes_df, make_dataframe(spark, RATES, history)
    ).toPandas()
    assert len(scored_pdf) == len(held_out)
    for _, group in scored_pdf.groupby("symbol"):
        assert group["anomalous"][group["wrong"]].mean() >= 0.95
        assert group["anomalous"][~group["wrong"]].mean() <= 0.005


def test_verdict_gives_reason_for_unscorable_quotes(spark):
    history = [("A/B", datetime(2025, 1, day), 1.0) for day in range(1, 30)]
    quotes = [
        ("A/B", "2025-01-30", 1.0),
        ("A/B", "2025-01-31", 0.0),
        ("C/D", "2025-01-30", 1.0),
    ]
    scored_df = score_quotes(
        make_dataframe(spark, RATES, quotes), make_dataframe(spark, RATES, history)
    )
    assert collect_sorted_rows(scored_df, "symbol", "verdict", "anomalous") == [
        ("A/B", "normal", False),
        ("A/B", "unusable_rate", True),
        ("C/D", "too_little_history", False),
    ]


def test_few_sample_quotes_are_flagged_as_outliers(spark, sample):
    verdicts = models.detect_anomalous_quotes(spark, sample).toPandas()["verdict"]
    assert 0 < (verdicts == "outlier").mean() < 0.01
    assert (verdicts == "normal").mean() > 0.97


def test_repairs_only_sign_reciprocal_and_decimal_point_errors(spark):
    rows = [(rate, 4.0, True) for rate in (-4.0, 0.0, 0.25, 5.0, 401.0)] + [
        (40.0, None, False)
    ]
    scored_df = make_dataframe(
        spark, "rate double, expected_rate double, anomalous boolean", rows
    )
    repaired_df = (
        suggest_repairs(scored_df).dropna().select("rate", "slip", "repaired_rate")
    )
    expected = [
        (-4.0, "sign", 4.0),
        (0.25, "reciprocal", 4.0),
        (401.0, "decimal_point", 4.01),
    ]
    assert_same_rows(repaired_df, expected)


def test_relay_quote_anomaly_rate_is_within_expected_range(spark, sample):
    quotes_pdf = models.repair_relay_quotes(spark, sample).toPandas()
    assert 0.04 < quotes_pdf["anomalous"].mean() < 0.09
    assert set(quotes_pdf["slip"].dropna()) >= {"reciprocal", "decimal_point"}
