SELECT
    funding_year,
    count(*) AS raw_rows,
    count(DISTINCT row_id) AS distinct_rows,
    count(DISTINCT row_id) FILTER (priority IS NOT NULL) AS eligible_rows,
    count(DISTINCT [application_number]) AS applications,
    count(DISTINCT [application_number]) FILTER (priority IS NOT NULL) AS kept_applications,
    count(DISTINCT [application_number]) FILTER (priority = 1) AS current_applications,
    applications - kept_applications AS lost_applications
FROM feed
GROUP BY funding_year
