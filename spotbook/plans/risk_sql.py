"""DuckDB reference SQL for the queries in ``risk``."""

from spotbook.plans.shared_sql import (
    CURRENT_POSITIONS_CTE,
    CURRENT_LINES_CTE,
    NOW,
    ONE_DAY,
    PRICING_CTE,
    RETURNS_CTE,
    SPOT_CTE,
    USABLE_RATES_CTE,
    hours,
    round_fraction,
    units,
)

_QUOTE_COST = round_fraction(
    f"{units('position_amount')} * {units('entry_rate')}", "100000000"
)

CURRENCY_EXPOSURE = f"""
WITH {SPOT_CTE}, {USABLE_RATES_CTE},
latest AS (
    SELECT symbol, arg_max(rate, quoted_at)::VARCHAR::DECIMAL(20,8)::DOUBLE AS rate,
           max(quoted_at) >= {NOW} - {ONE_DAY} AS fresh
    FROM usable WHERE quoted_at <= {NOW} GROUP BY ALL),
legs AS (
    SELECT investor_id, base_currency AS currency, position_amount AS amount FROM spot
    UNION ALL SELECT investor_id, quote_currency, -{_QUOTE_COST} FROM spot),
net AS (
    SELECT investor_id, currency, count(*) AS leg_count, sum(amount) AS net_amount
    FROM legs GROUP BY ALL)
SELECT net.*,
       CASE WHEN currency = 'USD' THEN net_amount::DOUBLE
            WHEN coalesce(direct.fresh, inverse.fresh)
            THEN coalesce(net_amount * direct.rate, net_amount / inverse.rate) END AS net_usd
FROM net
LEFT JOIN latest direct ON direct.symbol = currency || '/USD'
LEFT JOIN latest inverse ON inverse.symbol = 'USD/' || currency"""

BOOK_TOTALS_ROLLUP = f"""
WITH {CURRENT_LINES_CTE}
SELECT CASE WHEN quote_currency IS NOT NULL THEN 'pair'
            WHEN base_currency IS NOT NULL THEN 'base' ELSE 'all' END AS level,
       base_currency, quote_currency, count(*) AS position_count,
       count(DISTINCT investor_id) AS investor_count,
       coalesce(sum(market_value_usd), 0) AS total_value_usd,
       coalesce(sum(unrealized_pnl_usd), 0) AS total_pnl_usd
FROM lines WHERE priced GROUP BY ROLLUP (base_currency, quote_currency)"""

TOP_POSITIONS_BY_PNL = f"""
WITH {CURRENT_LINES_CTE}
SELECT investor_id, row_number() OVER by_size::INT AS place, position_id, symbol, market_value_usd,
       unrealized_pnl_usd
FROM lines WHERE priced
WINDOW by_size AS (PARTITION BY investor_id ORDER BY abs(unrealized_pnl_usd) DESC, position_id)
QUALIFY place <= 5"""

STRESS_TEST_PORTFOLIOS = f"""
WITH {CURRENT_LINES_CTE},
exposed AS (
    SELECT DISTINCT investor_id, unnest([base_currency, quote_currency]) AS currency
    FROM lines WHERE priced),
scenarios AS (SELECT *, unnest([-10, 10]) AS shock_percent FROM exposed WHERE currency <> 'USD'),
shocked AS (
    SELECT *, if(base_currency = currency, 1 + shock_percent / 100, 1) AS base_factor,
           if(quote_currency = currency, 1 + shock_percent / 100, 1) AS quote_factor,
           current_rate * base_factor / quote_factor AS rate
    FROM scenarios JOIN lines USING (investor_id) WHERE priced)
SELECT investor_id, currency, shock_percent,
       sum(position_amount * rate * to_usd * quote_factor) AS stressed_value_usd,
       sum(position_amount * (rate - entry_rate) * to_usd * quote_factor) AS stressed_pnl_usd
FROM shocked GROUP BY ALL"""

HISTORICAL_VALUE_AT_RISK = f"""
WITH {RETURNS_CTE}, {CURRENT_POSITIONS_CTE}, {PRICING_CTE},
exposed AS (
    SELECT investor_id, symbol,
           position_amount * market_rate * if(inverted, 1 / market_leg, market_leg) AS value,
           {NOW}::DATE - unnest(generate_series(1, 140))::INT AS day
    FROM lines WHERE priced),
outcomes AS (
    SELECT investor_id, day, sum(value * coalesce(close_rate / previous_close - 1, 0)) AS pnl
    FROM exposed LEFT JOIN returns USING (symbol, day) WHERE isodow(day) <= 5 GROUP BY ALL)
SELECT investor_id, 0 - list_max(min(pnl, 5)) AS value_at_risk_usd,
       0 - list_avg(min(pnl, 5)) AS expected_shortfall_usd
FROM outcomes GROUP BY ALL"""

# Inputs to each investor's money-weighted return equation, used to verify the result by bisection.
LONG_POSITION_FLOWS = f"""
WITH {CURRENT_LINES_CTE}
SELECT investor_id, {hours("position_date", NOW)} / 24 AS days,
       to_usd * position_amount * entry_rate AS cost,
       to_usd * position_amount * current_rate AS value
FROM lines WHERE priced AND position_amount > 0 AND entry_rate > 0 AND days >= 1"""
