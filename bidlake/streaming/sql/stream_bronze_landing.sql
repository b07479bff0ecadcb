SELECT
    funding_year, published_at::DATE AS published_date, count(DISTINCT row_id) AS row_count,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM filings
GROUP BY 1, 2
