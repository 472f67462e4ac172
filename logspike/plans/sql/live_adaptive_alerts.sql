-- uses: topic_counts
WITH series AS (
    SELECT
        *,
        list(stream_count::DOUBLE) OVER (
            PARTITION BY cik ORDER BY stream_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM topic_counts
    WHERE closed
), levels AS (
    SELECT
        stream_start, cik, stream_count,
        list_reduce(earlier, lambda so_far, cnt: 0.75 * so_far + 0.25 * cnt) AS level
    FROM series
)
SELECT * FROM levels WHERE stream_count - 4 * level > 1e-9
