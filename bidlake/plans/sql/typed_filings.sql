SELECT
    row_id, application_number, year_number AS funding_year, whole_quantity AS quantity,
    whole_entities AS entities, total AS total_services_requested, certified_date, contract_date,
    modified_date, month, lower(monthname(certified_date)) AS month_name
FROM records
