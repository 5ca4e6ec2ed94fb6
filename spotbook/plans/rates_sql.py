"""DuckDB reference SQL for the queries in ``rates``."""

from spotbook.plans.shared_sql import (
    NOW,
    ONE_DAY,
    STORED_RATES_CTE,
    USABLE_RATES_CTE,
    hours,
)

_MONDAY = "TIMESTAMP '2025-03-10 08:00:00'"

SUPPORTED_PAIRS = """
SELECT symbol, split_part(symbol, '/', 1) AS base_currency,
       split_part(symbol, '/', 2) AS quote_currency, count(*) AS rate_count
FROM fx_spot_rates GROUP BY ALL"""

LAST_PROCESSED_MARKS = f"""
WITH {STORED_RATES_CTE}
SELECT symbol, replace(symbol, '/', '_') AS symbol_key, max(quoted_at) AS last_quoted_at,
       strftime(max(quoted_at), '%Y%m%d%H%M%S%g') AS last_processed
FROM stored GROUP BY ALL"""

RECENT_RATES_PER_PAIR = f"""
WITH {STORED_RATES_CTE}
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC)::INT AS recency,
       quoted_at, rate
FROM stored QUALIFY recency <= 3"""

BUSINESS_HOURS_RATE_AGE = f"""
WITH {USABLE_RATES_CTE},
latest AS (
    SELECT symbol, max(quoted_at) AS quoted_at
    FROM usable WHERE quoted_at <= {_MONDAY} GROUP BY ALL),
days AS (
    SELECT *, unnest(generate_series(quoted_at::DATE, {_MONDAY}, {ONE_DAY})) AS day FROM latest),
ages AS (
    SELECT symbol, quoted_at, {hours("quoted_at", _MONDAY)} AS hours_old,
           sum(epoch_us(least(day + {ONE_DAY}, {_MONDAY})) - epoch_us(greatest(day, quoted_at)))
           / 3.6e9 AS business_hours_old
    FROM days WHERE isodow(day) <= 5 GROUP BY ALL)
SELECT *, hours_old > 24 AS stale, business_hours_old > 24 AS business_stale FROM ages"""

BUSINESS_DAY_RATE_GAPS = f"""
WITH {USABLE_RATES_CTE},
configured AS (
    SELECT unnest(tickers) AS symbol, timezone('UTC', since) AS since FROM feed_profiles),
calendar AS (
    SELECT DISTINCT symbol,
           unnest(generate_series(since::DATE, {NOW}::DATE, {ONE_DAY}))::DATE AS day
    FROM configured WHERE symbol IS NOT NULL)
SELECT symbol, day, day + INTERVAL 9 HOURS AS expected_at
FROM calendar c ANTI JOIN usable u ON u.symbol = c.symbol AND quoted_at::DATE = day
WHERE isodow(day) <= 5"""

DAILY_RATE_FIXINGS = f"""
WITH {USABLE_RATES_CTE},
fixings AS (
    SELECT symbol,
           unnest(generate_series(min(quoted_at)::DATE + INTERVAL 9 HOURS, {NOW}, {ONE_DAY}))
           AS fixing_at
    FROM usable GROUP BY symbol)
SELECT f.symbol, fixing_at, rate, quoted_at, quoted_at < fixing_at - {ONE_DAY} AS stale
FROM fixings f ASOF JOIN usable u ON u.symbol = f.symbol AND quoted_at <= fixing_at
WHERE isodow(fixing_at) <= 5"""

STALE_RATE_PERIODS = f"""
WITH {USABLE_RATES_CTE}
SELECT symbol, quoted_at AS last_quoted_at, quoted_at + {ONE_DAY} AS stale_from,
       lead(quoted_at) OVER (PARTITION BY symbol ORDER BY quoted_at) AS stale_until,
       {hours("stale_from", f"coalesce(stale_until, {NOW})")} AS stale_hours
FROM usable WHERE quoted_at <= {NOW} QUALIFY stale_hours > 0"""

DAILY_RATE_BARS = f"""
WITH {USABLE_RATES_CTE}
SELECT symbol, quoted_at::DATE AS day,
       arg_min(rate, quoted_at) AS open_rate, max(rate) AS high_rate,
       min(rate) AS low_rate, arg_max(rate, quoted_at) AS close_rate, count(*) AS quote_count
FROM usable GROUP BY ALL"""

TIME_WEIGHTED_RATES = f"""
WITH {USABLE_RATES_CTE},
spans AS (
    SELECT *, least(lead(quoted_at) OVER (PARTITION BY symbol ORDER BY quoted_at),
                    quoted_at + {ONE_DAY}, {NOW}) AS ends_at
    FROM usable WHERE quoted_at < {NOW}),
days AS (SELECT *, unnest([quoted_at::DATE, quoted_at::DATE + 1]) AS day FROM spans),
parts AS (
    SELECT *,
           epoch_us(least(ends_at, day + {ONE_DAY})) - epoch_us(greatest(quoted_at, day)) AS micros
    FROM days)
SELECT symbol, day, sum(micros) / 1e6 AS covered_seconds,
       sum(rate * micros) / sum(micros) AS average_rate
FROM parts WHERE micros > 0 GROUP BY ALL"""
