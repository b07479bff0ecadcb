SELECT
    application_number, billed_entity_number, funding_year,
    lag(application_number) OVER filed AS previous_application_number,
    (certified_date - lag(certified_date) OVER filed)::INT AS days_between
FROM kept
WHERE billed_entity_number IS NOT NULL AND funding_year IS NOT NULL AND certified_date IS NOT NULL
WINDOW filed AS (PARTITION BY billed_entity_number, funding_year ORDER BY certified_date, row_id)
QUALIFY days_between <= 30
