SELECT
    batch_no::INT AS batch_no,
    CASE WHEN age > 3 THEN 'expired' WHEN age = least(editions, 2) THEN 'live' ELSE 'kept' END AS state,
    CASE WHEN age <= 3 THEN applications END AS rfp_rows,
    CASE WHEN age <= 3 THEN amended END AS current_rows
FROM (
    SELECT
        e.batch_no,
        count(DISTINCT [application_number]) FILTER (priority IS NOT NULL) AS applications,
        count(DISTINCT [application_number]) FILTER (priority = 1) AS amended,
        row_number() OVER (ORDER BY e.batch_no DESC) AS age,
        count(*) OVER () AS editions
    FROM (SELECT DISTINCT batch_no FROM delivered WHERE funding_year = '2024') e
    JOIN delivered d ON d.funding_year = '2024' AND d.batch_no <= e.batch_no
    GROUP BY e.batch_no
)
