SELECT
    date_trunc('month', landed_at)::DATE AS landed_month,
    count(DISTINCT file_name) AS source_files,
    count(*) AS line_count,
    count(*) - count(line) AS null_lines,
    coalesce(sum(strlen(line)), 0)::BIGINT AS text_bytes,
    1 + text_bytes // (128 << 20) AS archive_files
FROM landed_lines
GROUP BY landed_month
