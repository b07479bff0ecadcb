WITH filled AS (
    SELECT
        count(*) AS row_count,
        count(*) AS unique_id,
        count(*) AS total_services_requested,
        count(rfp_url) AS request_for_proposal_document,
        count(minimum_capacity) AS minimum_capacity_value,
        count(minimum_capacity) AS minimum_capacity_unit,
        count(maximum_capacity) AS maximum_capacity_value,
        count(maximum_capacity) AS maximum_capacity_unit,
        count(COLUMNS('^(billed_entity|contact|service)_')),
        count(COLUMNS([
            'application_number', 'rfp_identifier', 'rfp_upload_date', 'form_version', 'funding_year',
            'fcc_form_470_status', 'allowable_contract_date', 'certified_date_time', 'last_modified_date_time'
        ]))
    FROM kept_in_year WHERE funding_year = '2024'
)
SELECT
    unnest(CASE
        WHEN column_name = 'unique_id' THEN ['billed_entities_table', 'contacts_table', 'services_table']
        WHEN starts_with(column_name, 'billed_entity_') THEN ['billed_entities_table']
        WHEN starts_with(column_name, 'contact_') THEN ['contacts_table']
        WHEN starts_with(column_name, 'service_') THEN ['services_table']
        ELSE ['rfp_table']
    END) AS table_name,
    column_name,
    row_count,
    row_count - not_null AS null_count
FROM filled UNPIVOT (not_null FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
