WITH marked AS (
    SELECT *, published_at > lag(published_at) OVER applicant + INTERVAL 30 MINUTE AS begins
    FROM records
    WHERE billed_entity_number IS NOT NULL
    WINDOW applicant AS (PARTITION BY billed_entity_number ORDER BY published_at)
)
SELECT
    billed_entity_number, min(published_at) AS first_published_at, max(published_at) AS last_published_at,
    count(*) AS row_count, count(*) FILTER (priority = 1) AS current_rows
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY billed_entity_number ORDER BY published_at) AS session
    FROM marked
)
GROUP BY billed_entity_number, session
