"""DuckDB reference SQL for the queries in ``feeds``."""

from spotbook.plans.shared_sql import CLOSES_CTE, RESPONSES_CTE, json_object

_PROFILE_DOCUMENTS_CTE = f"""documents AS (
    SELECT *, {json_object("base_rates_json")} AS document,
           try_cast(document -> 'base_rates' AS MAP(VARCHAR, DOUBLE)) AS stated
    FROM feed_profiles WHERE document IS NOT NULL)"""

LAND_FEED_QUOTES = f"""
WITH {RESPONSES_CTE}
SELECT pair AS symbol, received_at AS quoted_at, arg_max(rate, response_id) AS rate,
       replace(pair, '/', '_') || strftime(received_at, '_%Y%m%d%H%M%S%f.json') AS file_name
FROM responses WHERE status = 'quote' GROUP BY pair, received_at"""

POLL_FEED_PROFILES = f"""
WITH {RESPONSES_CTE},
schedule AS (
    SELECT DISTINCT profile_name, unnest(tickers) AS pair,
           max(polling_interval) OVER (PARTITION BY profile_name) * 1000000::BIGINT AS micros
    FROM feed_profiles WHERE api_type = 'polled' AND polling_interval > 0),
calls AS (
    SELECT *, date_trunc('hour', received_at) AS run_start,
           coalesce(has_notice AND NOT has_quote AND NOT http_error, false) AS stops
    FROM responses JOIN schedule USING (profile_name, pair)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY profile_name, pair, run_start,
                     (epoch_us(received_at) - epoch_us(run_start)) // micros
        ORDER BY received_at, response_id)),
counted AS (
    SELECT * FROM calls QUALIFY stops::INT = sum(stops::INT) OVER (
        PARTITION BY profile_name, run_start ORDER BY received_at, response_id))
SELECT profile_name, run_start, count(*) AS call_count,
       count(*) FILTER (status = 'quote') AS quote_count,
       min(received_at) FILTER (stops) AS stopped_at
FROM counted GROUP BY ALL"""

CLASSIFY_FEED_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, pair, received_at, status, if(status = 'quote', rate, NULL) AS rate,
       CASE WHEN status = 'api_error'
            THEN answer ->> if(json_exists(answer, '/Note'), '/Note', '/Information') END AS message
FROM responses"""

FEED_HEALTH_DAILY = f"""
WITH {RESPONSES_CTE},
waits AS (
    SELECT *, received_at::DATE AS day, epoch_us(received_at) - lag(epoch_us(received_at))
           OVER (PARTITION BY profile_name, pair, day, status ORDER BY received_at) AS wait
    FROM responses)
SELECT profile_name, pair, day, count(*) AS response_count,
       count(*) FILTER (status = 'quote') AS quote_count,
       count(*) FILTER (http_error) AS http_error_count,
       max(wait) FILTER (status = 'quote') / 1e6 AS longest_wait_seconds
FROM waits GROUP BY ALL"""

PROFILE_BASE_RATES = f"""
WITH {_PROFILE_DOCUMENTS_CTE},
listed AS (
    SELECT *, unnest(coalesce((document -> 'symbols')::VARCHAR[], tickers)) AS symbol
    FROM documents)
SELECT profile_name, symbol, coalesce(max(stated[symbol]), 1) AS base_rate,
       max(stated[symbol]) IS NULL AS defaulted
FROM listed WHERE symbol IS NOT NULL GROUP BY ALL"""

COMPOUND_DAILY_RETURNS = f"""
WITH {CLOSES_CTE}, {_PROFILE_DOCUMENTS_CTE},
moves AS (
    SELECT symbol, day,
           close_rate / lag(close_rate) OVER (PARTITION BY symbol ORDER BY day) AS move,
           least(greatest(coalesce(move, 1), 0.995), 1.005) AS growth
    FROM closes WHERE isodow(day) <= 5)
SELECT symbol, day, growth,
       coalesce((SELECT max(stated[symbol]) FROM documents), 1)
       * product(growth) OVER (PARTITION BY symbol ORDER BY day) AS rate
FROM moves"""
