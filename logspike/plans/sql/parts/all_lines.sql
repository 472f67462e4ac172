-- Every line of the archive and both topics with its typed fields. Lists count from 1.
WITH lines AS (
    SELECT
        'archive' AS source, line_id AS id, file_name, value,
        NULL::INTEGER AS partition_id, NULL::TIMESTAMP AS arrived_at
    FROM log_archive
    UNION ALL
    SELECT
        'topic', record_id, NULL, decode(value), partition_id, make_timestamp(epoch_us(arrived_at))
    FROM log_topic
    UNION ALL
    SELECT
        'unsynced', record_id, NULL, decode(value), partition_id,
        make_timestamp(epoch_us(arrived_at))
    FROM unsynced_topic
), split AS (
    SELECT *, string_split(value, ',') AS f FROM lines
), typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
                f[2] || ' ' || f[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
            ) AND f[2] NOT LIKE '0000%'
            THEN try_strptime(f[2] || ' ' || f[3], '%Y-%m-%d %H:%M:%S')
        END AS event_time,
        [
            TRY_CAST(regexp_extract(text, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)
            FOR text IN [
                CASE WHEN length(f[5]) > 9 THEN substr(f[6], 4, 7) ELSE f[5] END,
                substr(f[6], 4, 7), f[8], f[9], f[10], f[11], f[12], f[13], f[14]
            ]
        ] AS n
    FROM split
)
SELECT
    source, id, file_name, value, partition_id, arrived_at, len(f) AS field_count,
    f[1] AS ip, f[2] AS "date", f[3] AS "time", event_time, f[5] AS raw_cik, f[6] AS accession,
    f[7] AS extention, n[3] AS code, n[4] AS size, n[5] AS idx, n[6] AS norefer, n[7] AS noagent,
    n[8] AS find, n[9] AS crawler, n[1]::BIGINT AS cik, n[2] AS accession_cik,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, event_time::DATE AS log_date
FROM typed
