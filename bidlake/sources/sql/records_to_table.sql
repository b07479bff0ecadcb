SELECT
    line_id,
    object IS NOT NULL AS readable,
    object ->> 'application_number' AS application_number,
    object ->> 'form_version' AS form_version,
    object ->> 'funding_year' AS funding_year,
    object ->> 'quantity' AS quantity,
    object ->> 'entities' AS entities,
    object ->> 'minimum_capacity' AS minimum_capacity,
    object ->> 'maximum_capacity' AS maximum_capacity,
    object ->> '$.rfp_documents.url' AS rfp_url,
    object ->> 'rfp_identifier' AS rfp_identifier,
    object ->> 'rfp_upload_date' AS rfp_upload_date,
    object ->> 'fcc_form_470_status' AS fcc_form_470_status,
    object ->> 'allowable_contract_date' AS allowable_contract_date,
    object ->> 'certified_date_time' AS certified_date_time,
    object ->> 'last_modified_date_time' AS last_modified_date_time,
    object ->> 'billed_entity_name' AS billed_entity_name,
    object ->> 'billed_entity_number' AS billed_entity_number,
    object ->> 'billed_entity_phone' AS billed_entity_phone,
    object ->> 'billed_entity_email' AS billed_entity_email,
    object ->> 'billed_entity_city' AS billed_entity_city,
    object ->> 'billed_entity_state' AS billed_entity_state,
    object ->> 'billed_entity_zip' AS billed_entity_zip,
    object ->> 'contact_name' AS contact_name,
    object ->> 'contact_email' AS contact_email,
    object ->> 'contact_phone' AS contact_phone,
    object ->> 'contact_phone_ext' AS contact_phone_ext,
    object ->> 'contact_address1' AS contact_address1,
    object ->> 'contact_address2' AS contact_address2,
    object ->> 'contact_city' AS contact_city,
    object ->> 'contact_state' AS contact_state,
    object ->> 'contact_zip' AS contact_zip,
    object ->> 'service_category' AS service_category,
    object ->> 'service_type' AS service_type,
    object ->> 'service_request_id' AS service_request_id
FROM landed
