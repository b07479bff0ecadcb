SELECT
    funding_year, page, (page - 1) * 2000 AS row_offset, count(*) AS row_count,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(DISTINCT [application_number]) AS applications
FROM (
    SELECT *, (row_number() OVER (PARTITION BY funding_year ORDER BY row_id) - 1) // 2000 + 1 AS page
    FROM feed WHERE year_number IS NOT NULL
)
GROUP BY funding_year, page
