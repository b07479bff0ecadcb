SELECT
    (row_number() OVER (ORDER BY application_number NULLS LAST))::INT AS row_no,
    application_number, form_version, certified_date_time,
    -- Patching an empty object drops the null members.
    json_merge_patch('{}', to_json({
        application_number: application_number,
        request_for_proposal_document: rfp_url,
        rfp_identifier: rfp_identifier,
        rfp_upload_date: rfp_upload_date,
        minimum_capacity_value: regexp_extract(minimum_capacity, '[0-9]+\.?[0-9]*'),
        minimum_capacity_unit: trim(regexp_extract(minimum_capacity, '[^0-9]+'), ' '),
        maximum_capacity_value: regexp_extract(maximum_capacity, '[0-9]+\.?[0-9]*'),
        maximum_capacity_unit: trim(regexp_extract(maximum_capacity, '[^0-9]+'), ' '),
        total_services_requested: total,
        form_version: form_version,
        funding_year: funding_year,
        fcc_form_470_status: fcc_form_470_status,
        allowable_contract_date: allowable_contract_date,
        certified_date_time: certified_date_time,
        last_modified_date_time: last_modified_date_time
    }))::VARCHAR AS row_json
FROM kept_in_year
WHERE funding_year = '2024'
QUALIFY row_no <= 100
