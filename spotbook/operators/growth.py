"""Money-weighted growth: the daily factor that compounds a portfolio's cost to its value."""

import functools
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.days import DAY, micros
from spotbook.functions.times import micros_between
from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.pricing import in_usd
from spotbook.operators.sizes import FIELD_BYTES, Sized, estimate_or_measure_size

# The error in Newton's method is about the last step squared, so mostly rounding error remains.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def compute_money_weighted_growth(
    lines: DataFrame, min_holding_period: timedelta = DAY
) -> DataFrame:
    """Solve ``sum(cost * g ** days) = sum(value)`` for g over each investor's long positions.

    Newton's method runs for all investors at once. Each iteration is one aggregation over the
    positions of unconverged investors, so even the largest portfolio is spread across all tasks.
    """
    holding_micros = micros_between("position_date", "valuation_date")
    cash_flows = checkpoint(
        lines.filter("priced AND position_amount > 0 AND entry_rate > 0")
        .filter(holding_micros >= micros(min_holding_period))
        .select(
            "investor_id",
            "position_id",
            (holding_micros / micros(DAY)).alias("days"),
            in_usd("double(position_amount) * double(entry_rate)").alias("cost"),
            in_usd("double(position_amount) * double(current_rate)").alias("value"),
        )
    )
    # The initial guess uses the cost-weighted mean holding period. It is never below the root, and
    # the equation is convex in ln g, so the iterations converge from above without overshooting.
    guesses = cash_flows.groupBy("investor_id").agg(
        F.expr(
            "ln(sum(value) / sum(cost)) * sum(cost) / sum(cost * days) AS at_mean_age"
        ),
        F.expr("ln(sum(value)) AS log_value"),
        F.expr("ln(max_by(cost, days)) AS oldest_log_cost"),
        F.max("days").alias("oldest"),
    )
    # The oldest position alone cannot compound past the total value; this bound prevents overflow.
    initial_estimates = guesses.selectExpr(
        "investor_id",
        "log_value",
        "least(at_mean_age, (log_value - oldest_log_cost) / oldest) AS log_growth",
    )
    converged = []
    unconverged = estimate_or_measure_size(initial_estimates)
    for _ in range(_MAX_ITERATIONS):
        terms = skew_safe_lookup_join(
            cash_flows, unconverged, "investor_id", spread_by="position_id"
        )
        estimates, metrics = checkpoint_with_metrics(
            _apply_newton_step(terms), left="count_if(NOT settled)"
        )
        converged.append(estimates.filter("settled"))
        if not metrics["left"]:
            return functools.reduce(DataFrame.union, converged).selectExpr(
                "investor_id", "position_count", "exp(log_growth) AS daily_growth"
            )
        remaining = estimates.filter("NOT settled").select(initial_estimates.columns)
        unconverged = Sized(
            remaining, metrics["left"] * len(remaining.columns) * FIELD_BYTES
        )
    raise ArithmeticError(
        f"growth rates did not settle within {_MAX_ITERATIONS} passes"
    )


def _apply_newton_step(terms: DataFrame) -> DataFrame:
    value_share = "exp(ln(cost) + log_growth * days - log_value)"
    return (
        terms.withColumn("share", F.expr(value_share))
        .groupBy("investor_id", "log_value", "log_growth")
        .agg(
            F.expr("ln(sum(share)) * sum(share) / sum(share * days) AS step"),
            F.max("days").alias("oldest"),
            F.count("*").alias("position_count"),
        )
        .selectExpr(
            "investor_id",
            "log_value",
            "log_growth - step AS log_growth",
            "position_count",
            f"abs(step) * oldest < {_CONVERGENCE_TOLERANCE} AS settled",
        )
    )
