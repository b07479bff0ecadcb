SELECT
    application_number, service_request_id, row_id, form_version, last_modified_date_time,
    service_category, service_type, total AS total_services_requested
FROM live
