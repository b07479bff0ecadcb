WITH yearly AS (
    SELECT
        billed_entity_state, year_number AS funding_year, count(*) AS applications,
        count(DISTINCT billed_entity_number) AS applicants
    FROM kept WHERE year_number IS NOT NULL GROUP BY 1, 2
)
SELECT
    y.*,
    coalesce(p.applications, 0) AS previous_applications,
    (y.applications - p.applications) / p.applications AS growth,
    (sum(y.applications) OVER (PARTITION BY y.billed_entity_state ORDER BY y.funding_year))::BIGINT AS running_applications
FROM yearly y
LEFT JOIN yearly p ON p.billed_entity_state IS NOT DISTINCT FROM y.billed_entity_state AND p.funding_year = y.funding_year - 1
