-- uses: requests
SELECT
    id AS line_id, file_name, value,
    CASE
        WHEN trim(value, ' ') = '' THEN 'blank'
        WHEN field_count < 5 THEN 'short'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN length(raw_cik) > 9 THEN 'repair_failed'
        ELSE 'bad_cik'
    END AS reason
FROM requests
WHERE source = 'archive' AND (event_time IS NULL OR cik IS NULL)
