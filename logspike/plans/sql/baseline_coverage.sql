-- uses: judged_windows
SELECT
    hour(stream_start)::INTEGER AS hour_of_day,
    count(*) AS windows,
    count(avg_cnt) AS covered_windows,
    count(*) FILTER (avg_cnt IS NULL AND stream_count > 4) AS blind_spots,
    sum(stream_count)::BIGINT AS requests,
    coalesce(sum(stream_count) FILTER (avg_cnt IS NOT NULL), 0) / requests AS covered_share
FROM judged_windows
GROUP BY hour_of_day
