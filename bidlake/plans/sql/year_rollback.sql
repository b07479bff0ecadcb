SELECT
    phase,
    funding_year,
    count(*) AS bronze_rows,
    count(DISTINCT [application_number]) FILTER (priority IS NOT NULL) AS rfp_rows,
    count(DISTINCT [application_number]) FILTER (priority = 1) AS current_rows
FROM (SELECT *, unnest(['replaced', 'rolled_back']) AS phase FROM delivered WHERE year_number IS NOT NULL)
WHERE source = 'filings'
    OR funding_year = '2024' AND (phase = 'replaced' OR NOT EXISTS (FROM filings WHERE funding_year = '2024'))
GROUP BY phase, funding_year
