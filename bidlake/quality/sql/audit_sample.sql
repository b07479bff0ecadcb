SELECT
    application_number, row_id, funding_year, billed_entity_state,
    count(*) OVER stratum AS stratum_size,
    stratum_size / ((stratum_size + 49) // 50) AS weight
FROM kept
WHERE application_number IS NOT NULL
WINDOW stratum AS (PARTITION BY funding_year, billed_entity_state)
QUALIFY row_number() OVER (stratum ORDER BY md5(application_number), row_id) <= (stratum_size + 49) // 50
