SELECT dataset, file_path, file_id, landed_at, coalesce(octet_length(file_bytes), 0)::BIGINT AS held_bytes,
    first(file_id) OVER latest_first AS latest_file_id, first(landed_at) OVER latest_first AS latest_landed_at
FROM landed_files
WINDOW latest_first AS (PARTITION BY dataset, file_path ORDER BY landed_at DESC, file_id DESC)
QUALIFY row_number() OVER latest_first > 1
