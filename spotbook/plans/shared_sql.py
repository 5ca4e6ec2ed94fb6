"""Shared CTEs and SQL expression helpers for the DuckDB reference queries.

The queries favour readability over performance. They return timezone-naive UTC timestamps and use
fixed-point integers in units of 1e-8 for exact arithmetic.
"""

NOW = "TIMESTAMP '2025-03-14 12:00:00'"
ONE_DAY = "INTERVAL 24 HOURS"


def hours(start: str, end: str) -> str:
    """Return SQL for the fractional hours from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start})) / 3.6e9"


def number(expr: str) -> str:
    """Return SQL that casts a string to a double, yielding null if invalid or non-finite."""
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def json_object(expr: str) -> str:
    """Return SQL that parses a string as JSON, yielding null unless it is a valid object."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr}::JSON END"


def units(expr: str) -> str:
    """Return SQL that converts a decimal to a fixed-point integer in units of 1e-8."""
    return f"(({expr})::DECIMAL(38,8) * 100000000)::HUGEINT"


def round_fraction(dividend: str, divisor: str) -> str:
    """Return SQL converting a quotient in 1e-8 units to a decimal, rounding half away from zero."""
    quotient = (
        f"sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor}))"
    )
    return f"(({quotient})::DECIMAL(29,0) * 0.00000001)::DECIMAL(38,8)"


def _convert_to_usd(price: str) -> str:
    product = f"{units('position_amount')} * {units(price)}"
    inverse_usd = round_fraction(product, units("leg"))
    direct_usd = round_fraction(f"{product} * {units('leg')}", "10000000000000000")
    return f"CASE WHEN inverted THEN {inverse_usd} ELSE {direct_usd} END"


STORED_RATES_CTE = """stored AS (
    SELECT symbol, timezone('UTC', quoted_at) AS quoted_at, rate FROM fx_spot_rates)"""

# Parquet statistics exclude NaN, so DuckDB may skip the range filter that would remove it.
IS_USABLE = "isfinite(rate) AND rate >= 1e-8 AND rate < 1e12"
USABLE_RATES_CTE = (
    f"{STORED_RATES_CTE}, usable AS (SELECT * FROM stored WHERE {IS_USABLE})"
)

CLOSES_CTE = f"""{USABLE_RATES_CTE},
closes AS (
    SELECT symbol, quoted_at::DATE AS day, arg_max(rate, quoted_at) AS close_rate
    FROM usable GROUP BY ALL)"""

RETURNS_CTE = f"""{CLOSES_CTE},
returns AS (
    SELECT *, lag(close_rate) OVER (PARTITION BY symbol ORDER BY day) AS previous_close,
           ln(close_rate / previous_close) AS log_return
    FROM closes QUALIFY previous_close IS NOT NULL)"""

SPOT_CTE = """spot AS (
    SELECT f.*, investor_id, symbol, timezone('UTC', position_date) AS position_date,
           timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
    FROM positions p JOIN fx_spot_positions f ON f.position_id = p.id
    WHERE asset_type = 'FX_SPOT')"""

HEADERS_CTE = """headers AS (
    SELECT id, investor_id, timezone('UTC', valuation_date) AS valuation_date, total_value_usd
    FROM portfolio_valuations)"""

QUOTES_CTE = rf"""documents AS (
    SELECT file_name, profile_name, timezone('UTC', landed_at) AS landed_at,
           {json_object("body")} AS document
    FROM quote_files WHERE ends_with(file_name, '.json')),
typed_files AS (
    SELECT *,
        CASE WHEN json_type(document, '$.symbol') = 'VARCHAR'
              AND length(document ->> 'symbol') BETWEEN 1 AND 10
             THEN document ->> 'symbol' END AS symbol,
        CASE WHEN (document ->> 'date')
                  SIMILAR TO '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?'
             THEN try_cast(document ->> 'date' AS TIMESTAMP) END AS quoted_at,
        {number("document ->> 'rate'")} AS rate
    FROM documents),
quotes AS (
    SELECT * FROM typed_files
    WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL AND rate IS NOT NULL)"""

RESPONSES_CTE = f"""answers AS (
    SELECT DISTINCT response_id, profile_name, pair, timezone('UTC', received_at) AS received_at,
           http_status IS DISTINCT FROM 200 AS http_error, {json_object("body")} AS answer
    FROM feed_responses),
responses AS (
    SELECT *,
        json_exists(answer, '/Realtime Currency Exchange Rate') AS has_quote,
        json_exists(answer, '/Note') OR json_exists(answer, '/Information') AS has_notice,
        {number("answer ->> '/Realtime Currency Exchange Rate/5. Exchange Rate'")} AS rate,
        CASE WHEN len(string_split(pair, '/')) <> 2 THEN 'bad_pair'
             WHEN http_error THEN 'http_error'
             WHEN has_quote THEN if(rate IS NULL, 'bad_rate', 'quote')
             WHEN has_notice THEN 'api_error'
             ELSE 'unexpected' END AS status
    FROM answers)"""

VALID_REQUESTS_CTE = r"""valid_requests AS (
    SELECT DISTINCT request_id, timezone('UTC', received_at) AS received_at, position_id,
        investor_name, symbol, timezone('UTC', position_date) AS position_date,
        upper(base_currency) AS base_currency, upper(quote_currency) AS quote_currency,
        try_cast(position_amount AS DECIMAL(20,8)) AS position_amount,
        try_cast(entry_rate AS DECIMAL(20,8)) AS entry_rate
    FROM position_requests r
    WHERE investor_name IS NOT NULL AND r.position_date IS NOT NULL
      AND length(r.base_currency) = 3 AND length(r.quote_currency) = 3
      AND symbol = upper(r.base_currency) || '/' || upper(r.quote_currency)
      AND r.position_amount SIMILAR TO '[+-]?0*\d{1,12}(\.\d{1,8}0*)?'
      AND r.entry_rate SIMILAR TO '[+-]?0*\d{1,12}(\.\d{1,8}0*)?')"""

# Prices each position in ``held`` as of its ``valuation_date``, using the rates in ``usable``.
PRICING_CTE = f"""needed AS (
    SELECT DISTINCT valuation_date AS instant,
           unnest([symbol, quote_currency || '/USD', 'USD/' || quote_currency]) AS pair
    FROM held),
book AS MATERIALIZED (
    SELECT * FROM needed ASOF JOIN usable ON symbol = pair AND quoted_at <= instant),
rated AS (
    SELECT h.*, own.quoted_at, own.rate AS market_rate,
           own.rate::VARCHAR::DECIMAL(20,8) AS current_rate,
           h.quote_currency <> 'USD' AND direct.rate IS NULL AS inverted,
           if(h.quote_currency = 'USD', 1, coalesce(direct.rate, inverse.rate)) AS market_leg,
           market_leg::VARCHAR::DECIMAL(20,8) AS leg,
           if(h.quote_currency = 'USD', NULL, coalesce(direct.quoted_at, inverse.quoted_at))
               AS leg_quoted_at
    FROM held h
    LEFT JOIN book own ON own.pair = h.symbol AND own.instant = valuation_date
    LEFT JOIN book direct
        ON direct.pair = h.quote_currency || '/USD' AND direct.instant = valuation_date
    LEFT JOIN book inverse
        ON inverse.pair = 'USD/' || h.quote_currency AND inverse.instant = valuation_date),
lines AS (
    SELECT *,
        CASE WHEN current_rate IS NULL THEN 'missing_rate'
             WHEN quoted_at < valuation_date - {ONE_DAY} THEN 'stale_rate' END AS rate_problem,
        CASE WHEN leg IS NULL THEN 'missing_usd_rate'
             WHEN leg_quoted_at < valuation_date - {ONE_DAY} THEN 'stale_usd_rate'
        END AS leg_problem,
        rate_problem IS NULL AND leg_problem IS NULL AS priced,
        if(inverted, 1 / leg::DOUBLE, leg::DOUBLE) AS to_usd,
        {_convert_to_usd("current_rate")} AS market_value_usd,
        {_convert_to_usd("current_rate - entry_rate")} AS unrealized_pnl_usd
    FROM rated),
portfolios AS (
    SELECT investor_id, full_name, valuation_date, count(*) AS position_count,
           sum(market_value_usd) AS total_value_usd, sum(unrealized_pnl_usd) AS total_pnl_usd
    FROM lines JOIN investors ON id = investor_id
    GROUP BY ALL HAVING bool_and(priced))"""

CURRENT_POSITIONS_CTE = (
    f"{SPOT_CTE}, held AS (SELECT *, {NOW} AS valuation_date FROM spot)"
)
CURRENT_LINES_CTE = f"{USABLE_RATES_CTE}, {CURRENT_POSITIONS_CTE}, {PRICING_CTE}"
