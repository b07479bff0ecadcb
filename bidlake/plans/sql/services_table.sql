SELECT
    left(sha256(concat_ws('=', 'services_table', application_number)), 32)::UUID::VARCHAR AS unique_id,
    service_category, service_type, service_request_id
FROM kept
