SELECT
    left(sha256(concat_ws('=', 'billed_entities_table', application_number)), 32)::UUID::VARCHAR AS unique_id,
    billed_entity_name, billed_entity_number, billed_entity_phone, billed_entity_email,
    billed_entity_city, billed_entity_state, billed_entity_zip
FROM kept
