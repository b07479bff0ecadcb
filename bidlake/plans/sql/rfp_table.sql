SELECT
    application_number, rfp_url AS request_for_proposal_document, rfp_identifier, rfp_upload_date,
    regexp_extract(minimum_capacity, '[0-9]+\.?[0-9]*') AS minimum_capacity_value,
    trim(regexp_extract(minimum_capacity, '[^0-9]+'), ' ') AS minimum_capacity_unit,
    regexp_extract(maximum_capacity, '[0-9]+\.?[0-9]*') AS maximum_capacity_value,
    trim(regexp_extract(maximum_capacity, '[^0-9]+'), ' ') AS maximum_capacity_unit,
    total AS total_services_requested, form_version, funding_year, fcc_form_470_status,
    allowable_contract_date, certified_date_time, last_modified_date_time
FROM kept
