"""DuckDB reference SQL for the queries in ``bookkeeping``."""

from spotbook.plans.shared_sql import SPOT_CTE, VALID_REQUESTS_CTE

_POSITION_TERM_COLUMNS = (
    "symbol, position_date, base_currency, quote_currency, position_amount, entry_rate"
)
_VERSION_WINDOW = "PARTITION BY position_id ORDER BY valid_from NULLS FIRST, request_id"
_KNOWN_INVESTORS_CTE = """known AS (
    SELECT id, full_name, timezone('UTC', created_at) AS created_at,
           timezone('UTC', updated_at) AS updated_at
    FROM investors)"""

VALIDATE_POSITION_REQUESTS = r"""
WITH numbers AS (
    SELECT request_id, unnest([position_amount, entry_rate]) AS text FROM position_requests),
broken AS (
    SELECT request_id, 'missing_field' AS rule FROM position_requests
    WHERE investor_name || symbol || position_date || base_currency || quote_currency
          || position_amount || entry_rate IS NULL
    UNION SELECT request_id, 'bad_currency' FROM position_requests
    WHERE length(base_currency) <> 3 OR length(quote_currency) <> 3
    UNION SELECT request_id, 'bad_symbol' FROM position_requests
    WHERE symbol <> upper(base_currency) || '/' || upper(quote_currency)
    UNION SELECT request_id, 'bad_number' FROM numbers
    WHERE text NOT SIMILAR TO '[+-]?\d+(\.\d+)?'
       OR length(ltrim(split_part(text, '.', 1), '+-0')) > 12
    UNION SELECT request_id, 'too_many_decimals' FROM numbers
    WHERE text SIMILAR TO '[+-]?\d+(\.\d+)?' AND length(rtrim(split_part(text, '.', 2), '0')) > 8
    UNION SELECT request_id, 'unknown_investor' FROM position_requests
    WHERE investor_name IS NOT NULL AND investor_name NOT IN (SELECT full_name FROM investors))
SELECT request_id, count(rule) = 0 AS valid, list_sort(list_distinct(list(rule))) AS violations
FROM position_requests LEFT JOIN broken USING (request_id) GROUP BY request_id"""

UNKNOWN_INVESTOR_NAMES = r"""
WITH asked AS (
    SELECT DISTINCT request_id, investor_name FROM investor_requests
    UNION ALL SELECT DISTINCT request_id, investor_name FROM position_requests),
strangers AS (
    SELECT investor_name, count(*) AS request_count
    FROM asked ANTI JOIN investors ON full_name = investor_name
    WHERE investor_name IS NOT NULL GROUP BY ALL)
SELECT investor_name, request_count, count(id) AS lookalike_count,
       if(count(id) = 1, min(id), NULL) AS suggested_id,
       if(count(id) = 1, min(full_name), NULL) AS suggested_name
FROM strangers LEFT JOIN investors
  ON lower(regexp_replace(full_name, '\s', '', 'g'))
   = lower(regexp_replace(investor_name, '\s', '', 'g'))
GROUP BY investor_name, request_count"""

LOAD_INVESTOR_POSITIONS = f"""
WITH {VALID_REQUESTS_CTE}
SELECT investor_name AS full_name, symbol, id IS NULL AS new_investor, count(*) AS position_count,
       sum(position_amount) AS total_amount, min(position_date)::DATE AS earliest_date,
       max(position_date)::DATE AS latest_date
FROM valid_requests LEFT JOIN investors ON investors.full_name = investor_name
WHERE position_id IS NULL AND length(investor_name) <= 255
  AND symbol IN (SELECT symbol FROM fx_spot_rates)
GROUP BY ALL"""

AMEND_POSITIONS = f"""
WITH {VALID_REQUESTS_CTE}, {SPOT_CTE},
latest AS (
    SELECT DISTINCT ON (position_id) * FROM valid_requests
    ORDER BY received_at DESC, request_id DESC)
SELECT position_id AS id, investor_id, {_POSITION_TERM_COLUMNS}, created_at, updated_at, false AS amended
FROM spot ANTI JOIN latest USING (position_id)
UNION ALL
SELECT position_id, investor_id, {_POSITION_TERM_COLUMNS}, created_at, received_at, true
FROM latest JOIN (SELECT position_id, investor_id, created_at FROM spot) USING (position_id)"""

POSITION_VERSION_HISTORY = f"""
WITH {VALID_REQUESTS_CTE}, {SPOT_CTE},
steps AS (
    SELECT position_id, investor_id, NULL AS request_id, {_POSITION_TERM_COLUMNS}, NULL AS valid_from FROM spot
    UNION ALL
    SELECT position_id, investor_id, request_id, {_POSITION_TERM_COLUMNS}, received_at
    FROM valid_requests JOIN (SELECT position_id, investor_id FROM spot) USING (position_id)),
changes AS (
    SELECT * FROM steps WINDOW in_order AS ({_VERSION_WINDOW})
    QUALIFY ({_POSITION_TERM_COLUMNS}) IS DISTINCT FROM lag(({_POSITION_TERM_COLUMNS})) OVER in_order)
SELECT position_id, (row_number() OVER in_order)::INT AS version, * EXCLUDE (position_id),
       lead(valid_from) OVER in_order AS valid_to
FROM changes WINDOW in_order AS ({_VERSION_WINDOW})"""

DELETE_INVESTOR_POSITIONS = """
WITH cleared AS (
    SELECT id FROM investors
    WHERE full_name IN (SELECT investor_name FROM investor_requests WHERE command = 'CLEAR'))
SELECT coalesce(id, position_id) AS position_id, investor_id, asset_type, symbol, position_amount
FROM positions p FULL JOIN fx_spot_positions f ON f.position_id = p.id
WHERE (asset_type = 'FX_SPOT' AND investor_id IN (SELECT id FROM cleared)) IS NOT TRUE"""

RENAME_INVESTORS = f"""
WITH {_KNOWN_INVESTORS_CTE},
candidates AS (
    SELECT DISTINCT ON (id) id, request_id, requested_at, new_name
    FROM investor_requests JOIN known ON full_name = investor_name
    WHERE command = 'RENAME' AND length(new_name) <= 255
      AND new_name NOT IN (SELECT full_name FROM known)
    ORDER BY requested_at DESC, request_id DESC),
applied AS (SELECT DISTINCT ON (new_name) * FROM candidates ORDER BY request_id)
SELECT id, coalesce(new_name, full_name) AS full_name, created_at,
       coalesce(timezone('UTC', requested_at), updated_at) AS updated_at,
       new_name IS NOT NULL AS renamed
FROM known LEFT JOIN applied USING (id)"""

# The next two queries omit generated IDs, since any unused ID is valid.
CREATED_POSITIONS = f"""
WITH {VALID_REQUESTS_CTE}
SELECT request_id, id AS investor_id, {_POSITION_TERM_COLUMNS}
FROM valid_requests JOIN investors ON full_name = investor_name WHERE position_id IS NULL"""

INVESTORS_AFTER_OPENING = f"""
WITH {_KNOWN_INVESTORS_CTE}
SELECT full_name, created_at, updated_at, false AS is_new FROM known
UNION ALL
SELECT investor_name, timezone('UTC', min(requested_at)), timezone('UTC', min(requested_at)), true
FROM investor_requests ANTI JOIN known ON full_name = investor_name
WHERE command = 'OPEN' AND length(investor_name) <= 255 GROUP BY investor_name"""
