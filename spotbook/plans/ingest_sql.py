"""DuckDB reference SQL for the queries in ``ingest``."""

from spotbook.plans.shared_sql import QUOTES_CTE, STORED_RATES_CTE

INGEST_QUOTE_FILES = f"""
WITH {QUOTES_CTE}, {STORED_RATES_CTE}
SELECT symbol, quoted_at, max(rate) AS rate
FROM quotes ANTI JOIN stored USING (symbol, quoted_at) GROUP BY ALL"""

INGEST_QUOTES_INCREMENTAL = rf"""
WITH {QUOTES_CTE}, {STORED_RATES_CTE},
marks AS (
    SELECT replace(symbol, '/', '_') AS key, strftime(max(quoted_at), '%Y%m%d%H%M%S%f') AS mark
    FROM stored GROUP BY ALL)
SELECT symbol, quoted_at, max(rate) AS rate
FROM quotes ANTI JOIN stored USING (symbol, quoted_at)
LEFT JOIN marks ON key = file_name[:-27]
WHERE (file_name[-26:] SIMILAR TO '_\d{{20}}\.json' AND file_name[-25:-6] <= mark) IS NOT TRUE
GROUP BY ALL"""

READ_QUOTE_FILES = f"""
WITH {QUOTES_CTE}
SELECT file_name, landed_at,
       CASE WHEN document IS NULL THEN 'malformed' WHEN symbol IS NULL THEN 'bad_symbol'
            WHEN quoted_at IS NULL THEN 'bad_date' WHEN rate IS NULL THEN 'bad_rate'
            ELSE 'ok' END AS status,
       symbol, quoted_at, rate
FROM typed_files"""

DUPLICATE_QUOTE_KEYS = f"""
WITH {QUOTES_CTE}
SELECT symbol, quoted_at, count(*) AS file_count, count(DISTINCT rate) AS rate_count,
       min(rate) AS lowest_rate, max(rate) AS kept_rate
FROM quotes GROUP BY ALL HAVING count(*) > 1"""

AUDIT_QUOTE_FILE_NAMES = rf"""
WITH {QUOTES_CTE},
named AS (
    SELECT file_name, replace(symbol, '/', '_') AS key,
           key || strftime(quoted_at, '_%Y%m%d%H%M%S%f.json') AS expected_name
    FROM quotes)
SELECT file_name, expected_name,
       CASE WHEN file_name[-26:] NOT SIMILAR TO '_\d{{20}}\.json' THEN 'pattern'
            WHEN file_name[:-27] <> key THEN 'symbol' ELSE 'time' END AS problem,
       count(*) AS file_count
FROM named WHERE file_name <> expected_name GROUP BY ALL"""

RECONCILE_LANDED_WITH_STORED = f"""
WITH {QUOTES_CTE}, {STORED_RATES_CTE},
landed AS (SELECT symbol, quoted_at, max(rate) AS rate FROM quotes GROUP BY ALL)
SELECT l.symbol, l.quoted_at::DATE AS day, count(*) AS landed_count,
       count(*) - count(s.symbol) AS unloaded_count,
       count(*) FILTER (l.rate = s.rate) AS matching_count,
       count(s.symbol) FILTER (l.rate IS DISTINCT FROM s.rate) AS conflicting_count
FROM landed l LEFT JOIN stored s USING (symbol, quoted_at) GROUP BY ALL"""

ARCHIVE_LANDED_FILES = """
SELECT profile_name, timezone('UTC', landed_at)::DATE AS day, count(*) AS file_count,
       count(DISTINCT file_name) AS name_count, count(*) - count(body) AS unreadable_count,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       timezone('UTC', min(landed_at)) AS first_landed_at,
       timezone('UTC', max(landed_at)) AS last_landed_at
FROM quote_files GROUP BY ALL"""

SYNC_RATES_TO_DATABASE = f"""
WITH {STORED_RATES_CTE}
SELECT symbol, count(*) AS row_count, count(*) FILTER (isfinite(rate)) AS rated_count,
       count(*) FILTER (quoted_at >= TIMESTAMP '2025-03-01') AS second_sync_count,
       min(quoted_at) AS first_quoted_at, max(quoted_at) AS last_quoted_at
FROM stored GROUP BY ALL"""

# Exact delays used to validate the approximate quantiles.
SORTED_LANDING_DELAYS = f"""
WITH {QUOTES_CTE}
SELECT profile_name, landed_at::DATE AS day,
       list_sort(list(epoch_us(landed_at) - epoch_us(quoted_at))) AS delays
FROM quotes GROUP BY ALL"""
