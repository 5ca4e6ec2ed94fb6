"""DuckDB reference SQL for the queries in ``history``."""

from spotbook.plans.shared_sql import (
    HEADERS_CTE,
    PRICING_CTE,
    SPOT_CTE,
    USABLE_RATES_CTE,
    units,
)


def _format_fraction(dividend: str, divisor: str, decimals: int) -> str:
    """Build SQL that formats a ratio of integers as a decimal string, rounded half to even."""
    scale = 10**decimals
    numerator = f"(abs({dividend}) * {scale})"
    denominator = f"abs({divisor})"
    round_up = f"2 * ({numerator} % {denominator}) + ({numerator} // {denominator}) % 2 > {denominator}"
    digits = f"({numerator} // {denominator} + ({round_up})::INT)"
    sign = f"if(sign({dividend}) * sign({divisor}) < 0, '-', '')"
    fraction = f"lpad(({digits} % {scale})::VARCHAR, {decimals}, '0')"
    return f"{sign} || format('{{:,}}.', ({digits} // {scale})::BIGINT) || {fraction}"


def _format_amount(value: str, decimals: int = 2) -> str:
    return _format_fraction(units(value), "100000000", decimals)


def _format_value_and_pnl(value: str, label: str, pnl: str) -> str:
    percent = _format_fraction(f"100 * {units(pnl)}", units(f"nullif({value}, 0)"), 2)
    return f"""'Value: $' || {_format_amount(value)} || ' USD {label}: $' || {_format_amount(pnl)}
               || ' USD (' || coalesce({percent} || '%', 'n/a') || ')'"""


LATEST_VALUATIONS_VIEW = f"""
WITH {SPOT_CTE}, {HEADERS_CTE}
SELECT l.id AS valuation_id, s.investor_id, symbol, valuation_date, base_currency, quote_currency,
       position_amount, current_rate, market_value_usd, unrealized_pnl_usd
FROM position_valuations l
JOIN headers h ON h.id = portfolio_valuation_id
JOIN fx_spot_valuation_details ON position_valuation_id = l.id
JOIN spot s USING (position_id)
WHERE (s.investor_id, valuation_date) IN (
    SELECT investor_id, max(valuation_date) FROM headers GROUP BY ALL)"""

KEEP_VIEWS_CURRENT = f"""
WITH {SPOT_CTE}, {HEADERS_CTE},
stages(stage) AS (VALUES (1), (2), (3)),
cleared AS (
    SELECT id FROM investors
    WHERE full_name IN (SELECT investor_name FROM investor_requests WHERE command = 'CLEAR')),
held AS (SELECT * FROM stages, spot WHERE stage < 3 OR investor_id NOT IN (FROM cleared)),
latest AS (
    SELECT stage, investor_id, max(valuation_date) AS latest_date FROM stages, headers
    WHERE stage > 1 OR valuation_date < TIMESTAMP '2025-03-01' GROUP BY ALL),
dated AS (
    SELECT l.*, valuation_date FROM position_valuations l
    JOIN headers h ON h.id = portfolio_valuation_id
    JOIN fx_spot_valuation_details ON position_valuation_id = l.id)
SELECT stage, investor_id, count(DISTINCT held.position_id) AS position_count,
       count(dated.id) AS line_count, max(valuation_date) AS valuation_date,
       coalesce(sum(market_value_usd), 0) AS total_value_usd,
       coalesce(sum(unrealized_pnl_usd), 0) AS total_pnl_usd
FROM held LEFT JOIN latest USING (stage, investor_id)
LEFT JOIN dated ON dated.position_id = held.position_id AND valuation_date = latest_date
GROUP BY stage, investor_id"""

RESTATE_VALUATIONS = f"""
WITH {USABLE_RATES_CTE}, {SPOT_CTE}, {HEADERS_CTE},
held AS (
    SELECT h.id AS valuation_id, h.investor_id, valuation_date, total_value_usd AS old_total_usd,
           current_rate AS old_rate, symbol, quote_currency, position_amount, entry_rate
    FROM headers h JOIN position_valuations l ON portfolio_valuation_id = h.id
    LEFT JOIN fx_spot_valuation_details ON position_valuation_id = l.id
    LEFT JOIN spot USING (position_id)),
{PRICING_CTE}
SELECT valuation_id, investor_id,
       if(bool_and(priced AND old_rate IS NOT NULL), 'restated', 'blocked') AS status,
       old_total_usd, if(status = 'restated', sum(market_value_usd), NULL) AS new_total_usd,
       if(status = 'restated', sum(unrealized_pnl_usd), NULL) AS new_pnl_usd
FROM lines GROUP BY valuation_id, investor_id, old_total_usd
HAVING bool_or(200 * abs(old_rate - current_rate) > current_rate)"""

SYNC_BOOK_TO_DATABASE = f"""
WITH {SPOT_CTE}, {HEADERS_CTE},
named AS (SELECT id AS investor_id, full_name FROM investors WHERE length(full_name) <= 255),
sent AS (
    SELECT * FROM spot SEMI JOIN named USING (investor_id)
    WHERE length(base_currency) <= 3 AND length(quote_currency) <= 3
      AND symbol = base_currency || '/' || quote_currency),
held AS (SELECT investor_id, count(*) AS n, sum(position_amount) AS amount FROM sent GROUP BY ALL),
whole AS (
    SELECT h.id, h.investor_id, valuation_date, count(l.id) AS lines,
           sum(market_value_usd) AS value, sum(current_rate) AS rate
    FROM headers h LEFT JOIN position_valuations l ON portfolio_valuation_id = h.id
    LEFT JOIN fx_spot_valuation_details ON position_valuation_id = l.id
    LEFT JOIN sent ON sent.position_id = l.position_id
    GROUP BY ALL HAVING count(current_rate) = lines AND count(sent.position_id) = lines)
SELECT full_name, coalesce(max(n), 0) AS position_count, coalesce(max(amount), 0) AS total_amount,
       count(id) AS valuation_count,
       count(*) FILTER (valuation_date >= TIMESTAMP '2025-03-01') AS second_sync_count,
       coalesce(sum(lines), 0)::BIGINT AS line_count, coalesce(sum(value), 0) AS lines_value_usd,
       coalesce(sum(rate), 0) AS rate_sum
FROM named LEFT JOIN held USING (investor_id) LEFT JOIN whole USING (investor_id)
GROUP BY full_name"""

PORTFOLIO_REPORT_LINES = f"""
WITH latest AS (
    SELECT DISTINCT ON (investor_id) * FROM portfolio_valuations ORDER BY valuation_date DESC),
summaries AS (
    SELECT investor_id, total_value_usd, coalesce(sum(unrealized_pnl_usd), 0) AS pnl
    FROM latest h LEFT JOIN position_valuations ON portfolio_valuation_id = h.id GROUP BY ALL)
SELECT h.investor_id, l.position_id,
       symbol || ': Amount ' || {_format_amount("position_amount")}
       || ' Entry: ' || {_format_amount("entry_rate", 4)} || ' Current: ' || {_format_amount("current_rate", 4)}
       || ' ' || {_format_value_and_pnl("market_value_usd", "P&L", "unrealized_pnl_usd")} AS line
FROM latest h
JOIN position_valuations l ON portfolio_valuation_id = h.id
JOIN fx_spot_valuation_details ON position_valuation_id = l.id
JOIN positions p ON p.id = l.position_id
JOIN fx_spot_positions f ON f.position_id = l.position_id
UNION ALL
SELECT investor_id, NULL, 'Total ' || {_format_value_and_pnl("total_value_usd", "Total Unrealized P&L", "pnl")}
FROM summaries"""

RECONCILE_VALUATION_TOTALS = """
SELECT h.id AS valuation_id, investor_id, count(l.id) AS line_count,
       count(l.id) - count(position_valuation_id) AS lines_without_detail,
       coalesce(sum(market_value_usd), 0) AS lines_total_usd,
       total_value_usd - lines_total_usd AS difference_usd
FROM portfolio_valuations h
LEFT JOIN position_valuations l ON portfolio_valuation_id = h.id
LEFT JOIN fx_spot_valuation_details ON position_valuation_id = l.id
GROUP BY h.id, investor_id, total_value_usd
HAVING line_count = 0 OR lines_without_detail > 0 OR difference_usd <> 0"""

VALUATION_CHANGES = f"""
WITH {HEADERS_CTE}
SELECT investor_id, valuation_date, total_value_usd,
       lag(valuation_date) OVER series AS previous_date,
       (total_value_usd - lag(total_value_usd) OVER series)::DECIMAL(38,8) AS change_usd,
       100 * change_usd::DOUBLE / nullif(abs(lag(total_value_usd) OVER series), 0) AS change_percent
FROM headers WINDOW series AS (PARTITION BY investor_id ORDER BY valuation_date)"""

ATTRIBUTE_VALUE_CHANGE = """
WITH steps AS (
    SELECT id AS valuation_id, investor_id,
           lag(id) OVER (PARTITION BY investor_id ORDER BY valuation_date) AS previous_id
    FROM portfolio_valuations QUALIFY previous_id IS NOT NULL),
later AS (
    SELECT valuation_id, position_id, market_value_usd AS new_value
    FROM steps JOIN position_valuations ON portfolio_valuation_id = valuation_id),
earlier AS (
    SELECT valuation_id, position_id, market_value_usd AS old_value
    FROM steps JOIN position_valuations ON portfolio_valuation_id = previous_id),
matched AS (SELECT * FROM later FULL JOIN earlier USING (valuation_id, position_id))
SELECT valuation_id, investor_id, previous_id,
       coalesce(sum(new_value - old_value), 0) AS kept_change_usd,
       count(new_value) FILTER (old_value IS NULL) AS opened_count,
       coalesce(sum(new_value) FILTER (old_value IS NULL), 0) AS opened_value_usd,
       count(old_value) FILTER (new_value IS NULL) AS closed_count,
       coalesce(sum(old_value) FILTER (new_value IS NULL), 0) AS closed_value_usd
FROM steps LEFT JOIN matched USING (valuation_id) GROUP BY ALL"""

MONTHLY_INVESTOR_STATEMENTS = f"""
WITH {HEADERS_CTE},
closing AS (
    SELECT DISTINCT ON (investor_id, month) *, date_trunc('month', valuation_date)::DATE AS month
    FROM headers ORDER BY valuation_date DESC),
openings AS (
    SELECT investor_id, date_trunc('month', timezone('UTC', position_date))::DATE AS month,
           count(*) AS opened
    FROM positions WHERE asset_type = 'FX_SPOT' GROUP BY ALL)
SELECT investor_id, month, full_name, valuation_date, total_value_usd AS closing_value_usd,
       coalesce(sum(unrealized_pnl_usd), 0) AS closing_pnl_usd, count(l.id) AS line_count,
       max(abs(market_value_usd))::DOUBLE / nullif(sum(abs(market_value_usd)), 0) AS largest_share,
       coalesce(opened, 0) AS opened_count
FROM closing c
JOIN investors i ON i.id = investor_id
LEFT JOIN openings USING (investor_id, month)
LEFT JOIN position_valuations l ON portfolio_valuation_id = c.id
GROUP BY ALL"""

PORTFOLIO_DRAWDOWNS = f"""
WITH {HEADERS_CTE},
valuations AS (
    SELECT investor_id, valuation_date, sum(unrealized_pnl_usd) AS pnl
    FROM headers h JOIN position_valuations ON portfolio_valuation_id = h.id GROUP BY ALL),
falls AS (
    SELECT low.investor_id, high.pnl - low.pnl AS depth, high.valuation_date AS peak,
           low.valuation_date AS trough
    FROM valuations low JOIN valuations high
      ON high.investor_id = low.investor_id AND high.valuation_date <= low.valuation_date)
SELECT investor_id, count(DISTINCT trough) AS valuation_count, max(depth) AS max_drawdown_usd,
       first(peak ORDER BY depth DESC, trough, peak) FILTER (depth > 0) AS peak_date,
       first(trough ORDER BY depth DESC, trough, peak) FILTER (depth > 0) AS trough_date
FROM falls GROUP BY ALL"""

AUDIT_VALUATION_RATES = f"""
WITH {HEADERS_CTE}, {USABLE_RATES_CTE}
SELECT l.id AS line_id, h.investor_id, p.symbol, current_rate, rate AS market_rate, quoted_at,
       current_rate::DOUBLE / rate - 1 AS deviation
FROM position_valuations l
JOIN headers h ON h.id = portfolio_valuation_id
JOIN fx_spot_valuation_details ON position_valuation_id = l.id
JOIN positions p ON p.id = position_id
ASOF LEFT JOIN usable u ON u.symbol = p.symbol AND quoted_at <= valuation_date
WHERE rate IS NULL OR abs(deviation) > 0.005"""

# Exact values used to validate the approximate quantiles.
SORTED_POSITION_VALUES = """
SELECT symbol, list_sort(list(abs(market_value_usd))) AS sizes
FROM position_valuations JOIN positions p ON p.id = position_id GROUP BY ALL"""
