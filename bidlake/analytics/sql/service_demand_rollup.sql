SELECT
    depth::INT AS depth,
    CASE WHEN depth >= 1 THEN funding_year END AS funding_year,
    CASE WHEN depth >= 2 THEN billed_entity_state END AS billed_entity_state,
    CASE WHEN depth >= 3 THEN service_category END AS service_category,
    CASE WHEN depth >= 4 THEN service_type END AS service_type,
    count(*) AS requests,
    count(DISTINCT [application_number]) AS applications,
    sum(total)::DECIMAL(38, 0) AS total_services
FROM (SELECT *, unnest(range(5)) AS depth FROM live)
GROUP BY 1, 2, 3, 4, 5
