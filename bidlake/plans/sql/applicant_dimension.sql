SELECT
    billed_entity_number,
    last(billed_entity_name ORDER BY published_at, row_id) FILTER (trim(billed_entity_name, ' ') <> '') AS billed_entity_name,
    last(billed_entity_phone ORDER BY published_at, row_id) FILTER (trim(billed_entity_phone, ' ') <> '') AS billed_entity_phone,
    last(billed_entity_email ORDER BY published_at, row_id) FILTER (trim(billed_entity_email, ' ') <> '') AS billed_entity_email,
    last(billed_entity_city ORDER BY published_at, row_id) FILTER (trim(billed_entity_city, ' ') <> '') AS billed_entity_city,
    last(billed_entity_state ORDER BY published_at, row_id) FILTER (trim(billed_entity_state, ' ') <> '') AS billed_entity_state,
    last(billed_entity_zip ORDER BY published_at, row_id) FILTER (trim(billed_entity_zip, ' ') <> '') AS billed_entity_zip,
    count(DISTINCT application_number) AS applications,
    min(published_at) AS first_published_at,
    max(published_at) AS last_published_at
FROM filings
WHERE billed_entity_number IS NOT NULL
GROUP BY billed_entity_number
