"""DuckDB reference SQL for the output of the ``streams`` queries after all input is processed."""

from spotbook.plans.shared_sql import (
    ONE_DAY,
    PRICING_CTE,
    QUOTES_CTE,
    RESPONSES_CTE,
    SPOT_CTE,
    STORED_RATES_CTE,
    USABLE_RATES_CTE,
    VALID_REQUESTS_CTE,
)

STREAM_LAND_FEED_QUOTES = f"""
WITH {RESPONSES_CTE}
SELECT pair, count(DISTINCT received_at) FILTER (status = 'quote') AS landed_count,
       count(*) FILTER (status <> 'quote') AS failed_count,
       max(received_at) FILTER (status = 'quote') AS last_quoted_at,
       last(rate ORDER BY received_at, response_id) FILTER (status = 'quote') AS last_rate
FROM responses GROUP BY ALL"""

STREAM_FEED_ERROR_BURSTS = f"""
WITH {RESPONSES_CTE},
errors AS (
    SELECT *, received_at - INTERVAL 10 MINUTES
              > lag(received_at) OVER (PARTITION BY profile_name ORDER BY received_at)
              AS after_pause
    FROM responses WHERE http_error OR (has_notice AND NOT has_quote)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY profile_name ORDER BY received_at)
           AS burst
    FROM errors)
SELECT profile_name, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS error_count, count(DISTINCT pair) AS pair_count
FROM numbered GROUP BY profile_name, burst"""

STREAM_INGEST_QUOTES = f"""
WITH {QUOTES_CTE}, {STORED_RATES_CTE}
SELECT symbol, quoted_at, first(rate ORDER BY landed_at, rate DESC) AS rate
FROM quotes ANTI JOIN stored USING (symbol, quoted_at) GROUP BY ALL"""

STREAM_LATEST_RATES = f"""
WITH {USABLE_RATES_CTE}
SELECT symbol, arg_max(rate, quoted_at) AS rate, max(quoted_at) AS quoted_at,
       count(*) AS quote_count
FROM usable GROUP BY ALL"""

STREAM_HOURLY_RATE_BARS = f"""
WITH {USABLE_RATES_CTE}
SELECT symbol, date_trunc('hour', quoted_at) AS hour_start, arg_min(rate, quoted_at) AS open_rate,
       max(rate) AS high_rate, min(rate) AS low_rate, arg_max(rate, quoted_at) AS close_rate,
       count(*) AS quote_count
FROM usable GROUP BY ALL"""

STREAM_STALE_RATE_ALERTS = f"""
WITH {USABLE_RATES_CTE}, {SPOT_CTE},
holders AS (SELECT symbol, count(DISTINCT investor_id) AS investor_count FROM spot GROUP BY ALL)
SELECT symbol, quoted_at + {ONE_DAY} AS alert_at,
       lead(quoted_at) OVER (PARTITION BY symbol ORDER BY quoted_at) AS cleared_at, investor_count
FROM usable JOIN holders USING (symbol)
QUALIFY coalesce(cleared_at, (SELECT max(quoted_at) FROM usable)) > alert_at"""

STREAM_PORTFOLIO_VALUES = f"""
WITH {USABLE_RATES_CTE}, {SPOT_CTE},
held AS (SELECT *, (SELECT max(quoted_at) FROM usable) AS valuation_date FROM spot),
{PRICING_CTE}
SELECT investor_id, sum(market_value_usd) AS total_value_usd,
       sum(unrealized_pnl_usd) AS total_pnl_usd,
       min(least(quoted_at, leg_quoted_at)) AS oldest_quoted_at
FROM lines JOIN investors ON id = investor_id
GROUP BY ALL HAVING count(market_value_usd) = count(*)"""

STREAM_POSITION_INTAKE = f"""
WITH {SPOT_CTE}, {VALID_REQUESTS_CTE},
booked AS (
    SELECT investor_id, symbol, position_amount, false AS added FROM spot
    UNION ALL
    SELECT id, symbol, position_amount, true
    FROM valid_requests JOIN investors ON full_name = investor_name WHERE position_id IS NULL)
SELECT investor_id, symbol, count(*) AS position_count, count(*) FILTER (added) AS added_count,
       sum(position_amount) AS total_amount
FROM booked GROUP BY ALL"""

# Deduplication may keep any one of the on-time rates for a key.
TIMELY_RATES_PER_KEY = f"""
WITH {QUOTES_CTE}
SELECT symbol, quoted_at, list(rate) AS rates
FROM quotes WHERE landed_at BETWEEN quoted_at - {ONE_DAY} AND quoted_at + {ONE_DAY} GROUP BY ALL"""
