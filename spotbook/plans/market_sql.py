"""DuckDB reference SQL for the queries in ``market``."""

from spotbook.plans.shared_sql import CLOSES_CTE, ONE_DAY, RETURNS_CTE, USABLE_RATES_CTE

_CURRENCY_COLUMNS = (
    "split_part(symbol, '/', 1) AS base, split_part(symbol, '/', 2) AS quote"
)
_IS_VALID_PAIR = "symbol SIMILAR TO '[^/]+/[^/]+' AND base <> quote"

ROLLING_RATE_VOLATILITY = f"""
WITH {RETURNS_CTE}
SELECT symbol, day, close_rate, stddev_samp(log_return) OVER recent * sqrt(252) AS volatility
FROM returns WINDOW recent AS (PARTITION BY symbol ORDER BY day ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20"""

EWMA_RATE_VOLATILITY = f"""
WITH {RETURNS_CTE},
so_far AS (
    SELECT *, list(log_return * log_return) OVER (PARTITION BY symbol ORDER BY day) AS squares
    FROM returns)
SELECT symbol, day, len(squares) AS return_count,
       sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square))
       AS volatility
FROM so_far"""

PAIR_RETURN_CORRELATIONS = f"""
WITH {RETURNS_CTE}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS day_count,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM returns a JOIN returns b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 20"""

RATE_SPIKES = f"""
WITH {USABLE_RATES_CTE}
SELECT *, lag(rate) OVER series AS previous_rate, lead(rate) OVER series AS next_rate,
       CASE WHEN rate > 1.02 * previous_rate AND rate > 1.02 * next_rate THEN 'up'
            WHEN rate < 0.98 * previous_rate AND rate < 0.98 * next_rate THEN 'down'
       END AS direction
FROM usable WINDOW series AS (PARTITION BY symbol ORDER BY quoted_at)
QUALIFY direction IS NOT NULL"""

CROSS_RATE_CONSISTENCY = f"""
WITH {USABLE_RATES_CTE},
crosses AS (
    SELECT *, {_CURRENCY_COLUMNS} FROM usable
    WHERE symbol SIMILAR TO '[^/]*/[^/]*' AND 'USD' NOT IN (base, quote)),
checked AS (
    SELECT c.symbol, c.quoted_at,
           c.rate * coalesce(qd.rate, 1 / qi.rate) / coalesce(bd.rate, 1 / bi.rate) AS ratio
    FROM crosses c
    ASOF LEFT JOIN usable bd ON bd.symbol = base || '/USD' AND bd.quoted_at <= c.quoted_at
    ASOF LEFT JOIN usable bi ON bi.symbol = 'USD/' || base AND bi.quoted_at <= c.quoted_at
    ASOF LEFT JOIN usable qd ON qd.symbol = quote || '/USD' AND qd.quoted_at <= c.quoted_at
    ASOF LEFT JOIN usable qi ON qi.symbol = 'USD/' || quote AND qi.quoted_at <= c.quoted_at
    WHERE coalesce(bd.quoted_at, bi.quoted_at) >= c.quoted_at - {ONE_DAY}
      AND coalesce(qd.quoted_at, qi.quoted_at) >= c.quoted_at - {ONE_DAY})
SELECT symbol, quoted_at::DATE AS day, count(*) AS checked_count,
       count(*) FILTER (ratio < 0.995 OR ratio > 1.005) AS breach_count,
       min(ratio) AS lowest_ratio, max(ratio) AS highest_ratio
FROM checked GROUP BY ALL"""

USD_CONVERSION_MULTI_HOP = f"""
WITH RECURSIVE {CLOSES_CTE},
links AS (SELECT *, {_CURRENCY_COLUMNS} FROM closes WHERE {_IS_VALID_PAIR}),
steps AS (
    SELECT day, base AS currency, quote AS via, false AS inverted, close_rate AS price FROM links
    UNION ALL SELECT day, quote, base, true, 1 / close_rate FROM links),
reached(day, currency, hops, via, usd_rate) USING KEY (day, currency) AS (
    SELECT DISTINCT day, 'USD', 0, NULL::VARCHAR, 1::DOUBLE FROM links
    UNION ALL
    SELECT s.day, s.currency, min(r.hops) + 1, min(s.via),
           first(r.usd_rate * price ORDER BY s.via, inverted)
    FROM steps s JOIN reached r ON r.day = s.day AND r.currency = s.via
    ANTI JOIN recurring.reached known ON known.day = s.day AND known.currency = s.currency
    GROUP BY ALL)
SELECT * FROM (SELECT DISTINCT day, currency FROM steps) LEFT JOIN reached USING (day, currency)"""

# Inputs for brute-force checks of results that cannot be expressed in SQL.
DAILY_LINKS = f"WITH {CLOSES_CTE} SELECT day, {_CURRENCY_COLUMNS}, close_rate FROM closes WHERE {_IS_VALID_PAIR}"

HOURLY_LINKS = f"""
WITH {USABLE_RATES_CTE}
SELECT date_trunc('hour', quoted_at) AS hour_start, {_CURRENCY_COLUMNS}, arg_max(rate, quoted_at) AS close_rate
FROM usable WHERE {_IS_VALID_PAIR} GROUP BY ALL"""

DAILY_RETURNS = f"WITH {RETURNS_CTE} SELECT * FROM returns ORDER BY symbol, day"
