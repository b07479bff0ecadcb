WITH active AS (
    SELECT DISTINCT billed_entity_number, year_number, min(year_number) OVER (PARTITION BY billed_entity_number) AS cohort_year
    FROM feed
    WHERE priority IS NOT NULL AND billed_entity_number IS NOT NULL AND year_number IS NOT NULL
)
SELECT cohort_year, year_number AS funding_year, count(*) AS applicants, cohort_size, count(*) / cohort_size AS retention
FROM active
JOIN (SELECT cohort_year, count(DISTINCT billed_entity_number) AS cohort_size FROM active GROUP BY 1) USING (cohort_year)
GROUP BY cohort_year, year_number, cohort_size
