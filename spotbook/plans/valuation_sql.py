"""DuckDB reference SQL for the queries in ``valuation``."""

from spotbook.plans.shared_sql import (
    HEADERS_CTE,
    CURRENT_POSITIONS_CTE,
    IS_USABLE,
    CURRENT_LINES_CTE,
    NOW,
    ONE_DAY,
    PRICING_CTE,
    QUOTES_CTE,
    SPOT_CTE,
    STORED_RATES_CTE,
    USABLE_RATES_CTE,
    hours,
)

_REQUESTED_VALUATIONS_CTE = """wanted AS (
    SELECT DISTINCT request_id, id AS investor_id, timezone('UTC', requested_at) AS valuation_date
    FROM investor_requests LEFT JOIN investors ON full_name = investor_name
    WHERE command = 'VALUE')"""

_BLOCKING_RATES_CTE = f"""{CURRENT_LINES_CTE},
needs AS (
    SELECT investor_id, rate_problem AS reason, symbol AS subject, quoted_at FROM lines
    UNION ALL SELECT investor_id, leg_problem, quote_currency, leg_quoted_at FROM lines),
obstacles AS (
    SELECT investor_id, reason, subject, count(*) AS position_count, quoted_at,
           {hours("quoted_at", NOW)} AS hours_old
    FROM needs JOIN investors ON id = investor_id WHERE reason IS NOT NULL GROUP BY ALL)"""

VALUE_PORTFOLIOS = f"""
WITH {CURRENT_LINES_CTE}
SELECT *, 100 * total_pnl_usd::DOUBLE / nullif(total_value_usd, 0) AS pnl_percent FROM portfolios"""

VALUE_PORTFOLIOS_AFTER_WEEKEND = f"""
WITH {USABLE_RATES_CTE}, {SPOT_CTE},
held AS (SELECT *, TIMESTAMP '2025-03-10 08:00' AS valuation_date FROM spot),
{PRICING_CTE}
SELECT investor_id, full_name, valuation_date, count(*) AS position_count,
       sum(market_value_usd) AS total_value_usd, sum(unrealized_pnl_usd) AS total_pnl_usd,
       100 * total_pnl_usd::DOUBLE / nullif(total_value_usd, 0) AS pnl_percent
FROM lines JOIN investors ON id = investor_id
GROUP BY investor_id, full_name, valuation_date
HAVING count(market_value_usd) = count(*)
   AND min(least(quoted_at, leg_quoted_at)) >= TIMESTAMP '2025-03-07 08:00'"""

INGEST_AND_VALUE_PORTFOLIOS = f"""
WITH {QUOTES_CTE}, {STORED_RATES_CTE},
updated AS (
    SELECT * FROM stored
    UNION ALL
    SELECT symbol, quoted_at, max(rate)
    FROM quotes ANTI JOIN stored USING (symbol, quoted_at) GROUP BY ALL),
usable AS (SELECT * FROM updated WHERE {IS_USABLE}),
{CURRENT_POSITIONS_CTE}, {PRICING_CTE}
SELECT investor_id, position_count, total_value_usd, total_pnl_usd FROM portfolios"""

VALUE_POSITIONS = f"""
WITH {CURRENT_LINES_CTE}
SELECT position_id, investor_id, symbol, current_rate, market_value_usd, unrealized_pnl_usd,
       100 * unrealized_pnl_usd::DOUBLE / nullif(market_value_usd, 0) AS pnl_percent
FROM lines SEMI JOIN portfolios USING (investor_id)"""

VALUE_REQUESTED_PORTFOLIOS = f"""
WITH {USABLE_RATES_CTE}, {SPOT_CTE}, {_REQUESTED_VALUATIONS_CTE},
held AS (
    SELECT * FROM spot
    JOIN (SELECT DISTINCT investor_id, valuation_date FROM wanted) USING (investor_id)),
{PRICING_CTE},
problems AS (
    SELECT investor_id, valuation_date,
           coalesce(min(rate_problem), min(leg_problem), 'valued') AS outcome
    FROM lines GROUP BY ALL)
SELECT request_id, investor_id,
       if(investor_id IS NULL, 'unknown_investor', coalesce(outcome, 'no_positions')) AS status,
       total_value_usd, total_pnl_usd
FROM wanted
LEFT JOIN problems USING (investor_id, valuation_date)
LEFT JOIN portfolios USING (investor_id, valuation_date)"""

ANSWER_NAMED_INVESTORS = f"""
WITH {_BLOCKING_RATES_CTE},
problems AS (
    SELECT investor_id, coalesce(min(rate_problem), min(leg_problem), 'total') AS outcome
    FROM lines GROUP BY ALL),
named AS (
    SELECT DISTINCT investor_name, id AS investor_id,
           if(id IS NULL, 'unknown_investor', coalesce(outcome, 'no_positions')) AS kind
    FROM investor_requests
    LEFT JOIN investors ON full_name = investor_name
    LEFT JOIN problems ON problems.investor_id = id
    WHERE command = 'VALUE' AND investor_name IS NOT NULL)
SELECT investor_name, kind, subject, NULL::BIGINT AS position_id, quoted_at,
       total_value_usd AS value_usd, total_pnl_usd AS pnl_usd
FROM named
LEFT JOIN portfolios USING (investor_id)
LEFT JOIN obstacles ON obstacles.investor_id = named.investor_id AND reason = kind
UNION ALL
SELECT investor_name, 'position', symbol, position_id, NULL, market_value_usd, unrealized_pnl_usd
FROM named JOIN lines USING (investor_id) WHERE kind = 'total'"""

BACKFILL_DAILY_VALUATIONS = f"""
WITH {USABLE_RATES_CTE}, {SPOT_CTE},
days(valuation_date) AS (
    FROM generate_series(TIMESTAMP '2024-09-02 17:00', TIMESTAMP '2025-03-13 17:00', {ONE_DAY})),
held AS (
    SELECT * FROM spot JOIN days ON position_date <= valuation_date
    WHERE isodow(valuation_date) <= 5),
{PRICING_CTE}
SELECT * EXCLUDE (full_name) FROM portfolios"""

HELD_SYMBOL_RATE_STATUS = f"""
WITH {CURRENT_LINES_CTE}
SELECT symbol, count(*) AS position_count, market_rate AS rate, quoted_at,
       {hours("quoted_at", NOW)} AS hours_old,
       coalesce(replace(rate_problem, '_rate', ''), 'fresh') AS status
FROM lines GROUP BY ALL"""

USD_CONVERSION_RATES = f"""
WITH {CURRENT_LINES_CTE}
SELECT quote_currency AS currency,
       CASE WHEN leg IS NOT NULL
            THEN if(inverted, 'USD/' || currency, currency || '/USD') END AS source_symbol,
       if(inverted, 1 / market_leg, market_leg) AS usd_rate, leg_quoted_at AS quoted_at,
       coalesce(replace(leg_problem, '_usd_rate', ''), 'fresh') AS status
FROM lines WHERE quote_currency <> 'USD'
UNION SELECT 'USD', NULL, 1, NULL, 'fresh'"""

VALUATION_REFUSALS = f"WITH {_BLOCKING_RATES_CTE} SELECT * FROM obstacles"

RATE_OUTAGE_IMPACT = f"""
WITH {CURRENT_LINES_CTE},
known AS (SELECT * FROM lines WHERE investor_id IN (SELECT id FROM investors)),
feeds AS (
    SELECT investor_id, position_id, symbol, quoted_at FROM known WHERE rate_problem IS NOT NULL
    UNION
    SELECT investor_id, position_id,
           if(inverted AND (leg IS NOT NULL OR symbol = 'USD/' || quote_currency),
              'USD/' || quote_currency, quote_currency || '/USD'),
           leg_quoted_at
    FROM known WHERE leg_problem IS NOT NULL),
lone AS (SELECT investor_id FROM feeds GROUP BY ALL HAVING count(DISTINCT symbol) = 1)
SELECT symbol, if(quoted_at IS NULL, 'missing', 'stale') AS status,
       {hours("quoted_at", NOW)} AS hours_old, count(*) AS position_count,
       count(DISTINCT feeds.investor_id) AS investor_count,
       count(DISTINCT lone.investor_id) AS only_obstacle_count
FROM feeds LEFT JOIN lone ON lone.investor_id = feeds.investor_id GROUP BY ALL"""

IMPLIED_RATES_FOR_BLOCKED_PAIRS = f"""
WITH {CURRENT_LINES_CTE},
latest AS (
    SELECT symbol, if(max(quoted_at) >= {NOW} - {ONE_DAY}, arg_max(rate, quoted_at), NULL) AS rate
    FROM usable WHERE quoted_at <= {NOW} GROUP BY symbol),
offers AS (
    SELECT 'USD' AS code, 1::DOUBLE AS price, 0 AS choice
    UNION ALL SELECT symbol[:-5], rate, 1 FROM latest WHERE ends_with(symbol, '/USD')
    UNION ALL SELECT symbol[5:], 1 / rate, 2 FROM latest WHERE starts_with(symbol, 'USD/')),
prices AS (SELECT DISTINCT ON (code) * FROM offers WHERE NOT contains(code, '/') ORDER BY choice)
SELECT symbol, replace(rate_problem, '_rate', '') AS status, count(*) AS position_count,
       market_rate AS last_rate, base.price / quote.price AS implied_rate
FROM lines
LEFT JOIN prices base ON starts_with(symbol, base.code || '/')
LEFT JOIN prices quote ON symbol = base.code || '/' || quote.code
WHERE rate_problem IS NOT NULL GROUP BY ALL"""

CHECK_VALUATION_KEY_CONFLICTS = f"""
WITH {_REQUESTED_VALUATIONS_CTE}, {HEADERS_CTE}
SELECT investor_id, valuation_date, count(*) AS request_count, min(request_id) AS first_request_id,
       id AS stored_valuation_id
FROM wanted LEFT JOIN headers USING (investor_id, valuation_date)
WHERE investor_id IS NOT NULL
GROUP BY investor_id, valuation_date, id HAVING count(*) > 1 OR id IS NOT NULL"""

# Valuation IDs are excluded because a new valuation can be assigned any unused ID.
HISTORY_AFTER_VALUATION = f"""
WITH {CURRENT_LINES_CTE}, {HEADERS_CTE}
SELECT investor_id, valuation_date, total_value_usd::DECIMAL(38,8) AS total_value_usd,
       count(l.id) AS line_count, count(position_valuation_id) AS detail_count, false AS is_new
FROM headers h
LEFT JOIN position_valuations l ON portfolio_valuation_id = h.id
LEFT JOIN fx_spot_valuation_details ON position_valuation_id = l.id
GROUP BY ALL
UNION ALL
SELECT investor_id, valuation_date, total_value_usd, position_count, position_count, true
FROM portfolios ANTI JOIN headers USING (investor_id, valuation_date)"""
