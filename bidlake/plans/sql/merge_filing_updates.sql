SELECT DISTINCT ON (application_number)
    application_number, row_id, batch_no, form_version, funding_year, fcc_form_470_status,
    last_modified_date_time, certified_date_time, service_request_id, quantity, entities, billed_entity_number
FROM ranked
ORDER BY place
