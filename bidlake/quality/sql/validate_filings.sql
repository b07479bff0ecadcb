SELECT row_id, 'missing_application' AS rule_name, application_number, application_number AS bad_value
FROM records WHERE coalesce(trim(application_number, ' '), '') = ''
UNION ALL
SELECT row_id, 'unknown_version', application_number, form_version FROM records WHERE priority IS NULL
UNION ALL
SELECT row_id, 'bad_year', application_number, funding_year FROM records WHERE year_number IS NULL
UNION ALL
SELECT row_id, 'bad_certified_date', application_number, certified_date_time FROM records WHERE certified_date IS NULL
UNION ALL
SELECT row_id, 'bad_quantity', application_number, quantity
FROM records WHERE quantity IS NOT NULL AND whole_quantity IS NULL
UNION ALL
SELECT row_id, 'bad_entities', application_number, entities
FROM records WHERE entities IS NOT NULL AND whole_entities IS NULL
