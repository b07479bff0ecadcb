SELECT
    application_number,
    left(sha256(concat_ws('=', 'billed_entities_table', application_number)), 32)::UUID::VARCHAR AS entity_id,
    left(sha256(concat_ws('=', 'contacts_table', application_number)), 32)::UUID::VARCHAR AS contact_id,
    left(sha256(concat_ws('=', 'services_table', application_number)), 32)::UUID::VARCHAR AS service_id,
    form_version, billed_entity_number, billed_entity_name, contact_email, service_type, service_request_id
FROM kept
