SELECT
    funding_year, billed_entity_state,
    (row_number() OVER (
        PARTITION BY funding_year, billed_entity_state ORDER BY sum(total) DESC, billed_entity_number
    ))::INT AS place,
    billed_entity_number, count(*) AS requests, sum(total)::DECIMAL(38, 0) AS total_services
FROM live
WHERE billed_entity_number IS NOT NULL
GROUP BY funding_year, billed_entity_state, billed_entity_number
QUALIFY place <= 10
