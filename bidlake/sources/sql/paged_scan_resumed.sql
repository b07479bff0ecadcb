SELECT
    CASE source WHEN 'filings' THEN 'first' ELSE 'resumed' END AS scan,
    place // 2000 + 1 AS page, min(place) AS row_offset, count(*) AS row_count,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(DISTINCT [application_number]) AS applications
FROM (SELECT *, row_number() OVER (ORDER BY batch_no, row_id) - 1 AS place FROM delivered)
GROUP BY 1, 2
