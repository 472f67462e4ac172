"""DuckDB SQL reference implementations of corpus queries, used in tests to verify Spark results."""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT
        doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM places
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT doc_id, place
    FROM windows
    WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM twins)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM texts)
), ruled AS (
    SELECT
        *,
        regexp_matches(line, '[^\x20\x09-\x0D]') AS worded,
        CASE
            WHEN NOT worded THEN NULL
            WHEN 1 + len([
                    x FOR x IN string_split(line, ' ')[2:] IF x IN ('|', '>', '»', '›', '·', '•')
                ]) >= greatest(3, length(line) / 25)
                OR length(line) <= 200 AND regexp_full_match(
                    lower(line),
                    '[^\pL\pN_]*(back to top|home|log in|menu|next page|previous page|read more'
                    || '|share this|sign in|skip to content)[^\pL\pN_]*'
                )
                THEN 'navigation'
            WHEN length(line) <= 200 AND regexp_matches(
                    lower(line),
                    'all rights reserved|cookie policy|enable javascript|licensed under|lorem ipsum'
                    || '|privacy policy|released under the|terms of service|terms of use'
                    || '|uses cookies|©'
                )
                THEN 'boilerplate'
            WHEN NOT regexp_matches(
                    substr(line, length(line) // 2 + 1),
                    '[.!?…؟।]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？]'
                )
                OR length(line) - length(regexp_replace(line, '[#*$%&|<>]|[!?][!?]+', '', 'g'))
                    > length(line) / 10
                THEN 'punctuation'
        END AS rule
    FROM lines
), cleaned AS (
    SELECT
        doc_id,
        count(*) FILTER (worded) - count(DISTINCT line) FILTER (worded) AS n_dup_lines,
        count(*) FILTER (rule = 'navigation') AS n_navigation_lines,
        count(*) FILTER (rule = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (rule = 'punctuation') AS n_punctuation_lines,
        sum(if(rule IS NULL, 0, length(line))) / greatest(sum(length(line)), 1) AS lost_share,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (rule IS NULL), '') AS clean_text
    FROM ruled
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND lost_share <= 0.3 AS kept,
    n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share, clean_text
FROM texts JOIN cleaned USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
