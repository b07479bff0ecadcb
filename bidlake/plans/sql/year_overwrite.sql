SELECT
    funding_year,
    count(*) AS bronze_rows,
    count(DISTINCT [application_number]) FILTER (priority IS NOT NULL) AS rfp_rows,
    count(DISTINCT [application_number]) FILTER (priority = 1) AS current_rows
FROM delivered
WHERE year_number IS NOT NULL AND (source = 'filings' OR funding_year = '2024')
GROUP BY funding_year
