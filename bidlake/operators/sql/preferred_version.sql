SELECT
    row_id, application_number, form_version, funding_year, quantity, entities,
    minimum_capacity, maximum_capacity, rfp_url, rfp_identifier, rfp_upload_date,
    fcc_form_470_status, allowable_contract_date, certified_date_time, last_modified_date_time,
    billed_entity_name, billed_entity_number, billed_entity_phone, billed_entity_email,
    billed_entity_city, billed_entity_state, billed_entity_zip, contact_name, contact_email,
    contact_phone, contact_phone_ext, contact_address1, contact_address2, contact_city,
    contact_state, contact_zip, service_category, service_type, service_request_id, published_at
FROM kept
