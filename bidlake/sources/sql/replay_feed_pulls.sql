SELECT
    pull_id, page, record_no::INT AS record_no,
    record ->> 'application_number' AS application_number,
    record ->> 'form_version' AS form_version,
    record ->> 'funding_year' AS funding_year,
    record ->> 'service_request_id' AS service_request_id,
    record ->> 'quantity' AS quantity,
    record ->> 'entities' AS entities,
    record ->> 'certified_date_time' AS certified_date_time,
    record ->> 'billed_entity_name' AS billed_entity_name,
    record ->> 'contact_address1' AS contact_address1,
    record ->> '$.rfp_documents.url' AS rfp_url
FROM (
    SELECT p.pull_id, p.page, unnest(json_extract(p.body, '$[*]')) AS record, unnest(range(1, p.size::BIGINT + 1)) AS record_no
    FROM stop_pages s
    JOIN read_pages last ON last.pull_id = s.pull_id AND last.page = s.stop_page
    JOIN read_pages p ON p.pull_id = s.pull_id AND p.page BETWEEN 1 AND s.stop_page - 1
)
