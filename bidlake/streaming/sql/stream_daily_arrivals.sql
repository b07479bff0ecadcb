SELECT
    published_date, form_version, count(*) AS row_count, count(*) FILTER (delay > 7) AS late_rows,
    count(*) - count(delay) AS undated_rows, max(delay)::INT AS max_delay_days
FROM (SELECT *, published_at::DATE AS published_date, published_date - modified_date AS delay FROM records)
GROUP BY published_date, form_version
