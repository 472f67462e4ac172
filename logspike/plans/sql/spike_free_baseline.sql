-- uses: archive_counts
WITH RECURSIVE trimmed AS (
    SELECT start_time, end_time, cik, list(cnt) AS kept, count(*) AS all_days, 0 AS passes
    FROM archive_counts
    GROUP BY start_time, end_time, cik
    UNION ALL
    SELECT
        start_time, end_time, cik,
        [cnt FOR cnt IN kept IF cnt * len(kept) <= 4 * list_sum(kept)], all_days, passes + 1
    FROM trimmed
    WHERE list_max(kept) * len(kept) > 4 * list_sum(kept)
)
SELECT
    start_time, end_time, cik, list_sum(kept) / len(kept) AS avg_cnt,
    len(kept) AS kept_days, all_days - len(kept) AS removed_days, passes AS rounds
FROM trimmed
WHERE list_max(kept) * len(kept) <= 4 * list_sum(kept)
