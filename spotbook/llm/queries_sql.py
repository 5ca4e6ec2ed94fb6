"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

QUALITY_RULES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row, place, [word, lead(word, 1) OVER next, lead(word, 2) OVER next] AS phrase
    FROM placed WINDOW next AS (PARTITION BY row ORDER BY place)),
repeated AS (
    SELECT row, place FROM windows WHERE phrase[3] IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1),
covered AS (
    SELECT row, count(DISTINCT place + step) AS covered
    FROM repeated, range(3) steps(step) GROUP BY row)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 4 * n_symbols <= n_words
           AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
           AND 2 * len(regexp_extract_all(body, '[0-9]')) <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts LEFT JOIN covered USING (row)"""
