SELECT
    line_id, file_name, status,
    cells[list_position(headers, 'Application Number')] AS application_number,
    cells[list_position(headers, 'Form Version')] AS form_version,
    cells[list_position(headers, 'Funding Year')] AS funding_year,
    cells[list_position(headers, 'Certified Date/Time')] AS certified_date_time,
    cells[list_position(headers, 'Quantity')] AS quantity,
    cells[list_position(headers, 'Entities')] AS entities,
    cells[list_position(headers, 'Billed Entity Name')] AS billed_entity_name,
    cells[list_position(headers, 'Contact Address 1')] AS contact_address1,
    cells[list_position(headers, 'Contact Zip')] AS contact_zip
FROM export_records
