-- uses: rebuilt_baseline
SELECT
    cik,
    count(s.avg_cnt) AS stored_slots,
    count(r.avg_cnt) AS rebuilt_slots,
    count(s.avg_cnt + r.avg_cnt) AS shared_slots,
    coalesce(sum(s.avg_cnt), 0) AS stored_total,
    coalesce(sum(r.avg_cnt), 0) AS rebuilt_total,
    sum(abs(coalesce(s.avg_cnt, 0) - coalesce(r.avg_cnt, 0)))
        / nullif(stored_total + rebuilt_total, 0) AS drift
FROM stored_baseline s FULL JOIN rebuilt_baseline r USING (start_time, end_time, cik)
WHERE cik IS NOT NULL
GROUP BY cik
