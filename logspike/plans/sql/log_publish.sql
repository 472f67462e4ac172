SELECT line_id, split_part(value, ',', 1) AS key, value FROM log_archive
