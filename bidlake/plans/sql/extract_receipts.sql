SELECT
    funding_year,
    CASE WHEN count(row_id) > 0 THEN 'landed' ELSE 'empty' END AS outcome,
    (count(row_id) + 1999) // 2000 AS pages,
    count(row_id) AS fetched_records,
    count(row_id) AS landed_records
FROM (SELECT funding_year, row_id FROM feed WHERE year_number IS NOT NULL UNION ALL SELECT '1999', NULL)
GROUP BY funding_year
