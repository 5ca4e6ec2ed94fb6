"""DuckDB reference SQL for the queries in ``positions``."""

from spotbook.plans.shared_sql import ONE_DAY, SPOT_CTE, USABLE_RATES_CTE, units

FX_POSITIONS_VIEW = f"""
WITH {SPOT_CTE}
SELECT position_id AS id, investor_id, symbol, position_date, base_currency, quote_currency,
       position_amount, entry_rate
FROM spot"""

POSITION_SUMMARY = """
SELECT investor_id, symbol, count(*) AS position_count, sum(position_amount) AS total_amount,
       timezone('UTC', min(position_date))::DATE AS earliest_date,
       timezone('UTC', max(position_date))::DATE AS latest_date
FROM positions JOIN fx_spot_positions ON position_id = id GROUP BY ALL"""

RUNNING_NET_POSITIONS = f"""
WITH {SPOT_CTE}
SELECT position_id, investor_id, symbol, position_date,
       sum(position_amount) OVER so_far AS net_amount,
       sum({units("position_amount")} * {units("entry_rate")}) OVER so_far / 1e16
       / nullif(net_amount, 0) AS break_even_rate
FROM spot WINDOW so_far AS (PARTITION BY investor_id, symbol ORDER BY position_date, position_id)"""

CHECK_ENTRY_RATES = f"""
WITH {SPOT_CTE}, {USABLE_RATES_CTE},
market AS (
    SELECT position_id, rate AS market_rate, quoted_at
    FROM spot s ASOF JOIN usable u ON u.symbol = s.symbol AND quoted_at <= position_date
    WHERE quoted_at >= position_date - {ONE_DAY})
SELECT position_id, symbol, entry_rate, market_rate, quoted_at,
       CASE WHEN market_rate IS NULL THEN 'no_rate'
            WHEN abs(entry_rate - market_rate) > 0.01 * market_rate THEN 'off_market'
            ELSE 'ok' END AS status
FROM spot LEFT JOIN market USING (position_id)"""

AUDIT_STORED_POSITIONS = """
WITH flat AS (SELECT * FROM positions LEFT JOIN fx_spot_positions ON position_id = id),
broken AS (
    SELECT *, 'asset_type' AS rule FROM flat WHERE asset_type <> 'FX_SPOT'
    UNION ALL SELECT *, 'no_fx_row' FROM flat WHERE asset_type = 'FX_SPOT' AND position_id IS NULL
    UNION ALL SELECT *, 'symbol' FROM flat WHERE symbol <> base_currency || '/' || quote_currency
    UNION ALL SELECT *, 'currency' FROM flat
    WHERE length(base_currency) <> 3 OR base_currency <> upper(base_currency)
       OR length(quote_currency) <> 3 OR quote_currency <> upper(quote_currency))
SELECT id AS position_id, rule, investor_id, symbol FROM broken"""

AUDIT_ORPHAN_ROWS = """
SELECT 'positions' AS child_table, 'investor_id' AS child_column, id AS child_id,
       investor_id AS missing_id
FROM positions WHERE investor_id NOT IN (SELECT id FROM investors)
UNION ALL SELECT 'portfolio_valuations', 'investor_id', id, investor_id
FROM portfolio_valuations WHERE investor_id NOT IN (SELECT id FROM investors)
UNION ALL SELECT 'fx_spot_positions', 'position_id', position_id, position_id
FROM fx_spot_positions WHERE position_id NOT IN (SELECT id FROM positions)
UNION ALL SELECT 'position_valuations', 'position_id', id, position_id
FROM position_valuations WHERE position_id NOT IN (SELECT id FROM positions)
UNION ALL SELECT 'position_valuations', 'portfolio_valuation_id', id, portfolio_valuation_id
FROM position_valuations WHERE portfolio_valuation_id NOT IN (SELECT id FROM portfolio_valuations)
UNION ALL
SELECT 'fx_spot_valuation_details', 'position_valuation_id', position_valuation_id,
       position_valuation_id
FROM fx_spot_valuation_details
WHERE position_valuation_id NOT IN (SELECT id FROM position_valuations)"""

# Exact counts used to validate the approximate distinct counts.
EXACT_DISTINCT_HOLDERS = """
SELECT symbol, date_trunc('month', timezone('UTC', position_date))::DATE AS month,
       count(*) AS position_count, count(DISTINCT investor_id) AS investor_count
FROM positions WHERE asset_type = 'FX_SPOT' GROUP BY GROUPING SETS ((symbol, month), (symbol))"""
