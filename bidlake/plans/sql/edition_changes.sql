WITH chosen AS (
    SELECT DISTINCT ON (updated, application_number) *
    FROM (SELECT *, unnest([false, true]) AS updated FROM ranked WHERE funding_year = '2024')
    WHERE updated OR source = 'filings'
    ORDER BY place
),
subjects AS (
    SELECT updated, 'billed_entities_table' AS table_name, application_number, to_json(struct_pack(
        billed_entity_name, billed_entity_number, billed_entity_phone, billed_entity_email,
        billed_entity_city, billed_entity_state, billed_entity_zip
    )) AS cells FROM chosen
    UNION ALL SELECT updated, 'contacts_table', application_number, to_json(struct_pack(
        contact_name, contact_email, contact_phone, contact_phone_ext, contact_address1,
        contact_address2, contact_city, contact_state, contact_zip
    )) FROM chosen
    UNION ALL SELECT updated, 'services_table', application_number, to_json(struct_pack(
        service_category, service_type, service_request_id
    )) FROM chosen
),
months AS (
    SELECT updated, month, round(avg(total)) AS mean, regexp_replace(abs(mean)::VARCHAR, '\.|e.*', '', 'g') AS digits
    FROM chosen GROUP BY updated, month
),
published AS (
    SELECT
        updated, table_name,
        left(sha256(concat_ws('=', table_name, application_number)), 32)::UUID::VARCHAR AS row_key, cells
    FROM subjects
    UNION ALL SELECT updated, 'rfp_table', application_number, to_json(struct_pack(
        request_for_proposal_document := rfp_url, rfp_identifier, rfp_upload_date,
        minimum_capacity_value := regexp_extract(minimum_capacity, '[0-9]+\.?[0-9]*'),
        minimum_capacity_unit := trim(regexp_extract(minimum_capacity, '[^0-9]+'), ' '),
        maximum_capacity_value := regexp_extract(maximum_capacity, '[0-9]+\.?[0-9]*'),
        maximum_capacity_unit := trim(regexp_extract(maximum_capacity, '[^0-9]+'), ' '),
        total_services_requested := total, form_version, funding_year, fcc_form_470_status,
        allowable_contract_date, certified_date_time, last_modified_date_time
    )) FROM chosen
    -- As in the published file, a mean of ten million or more is written with an exponent.
    UNION ALL SELECT updated, 'monthly_summary', month::VARCHAR, to_json(struct_pack(
        month_name := lower(monthname(make_date(2000, month, 1))),
        avg_services_requested := CASE WHEN abs(mean) < 1e7 THEN mean::VARCHAR ELSE concat(
            if(mean < 0, '-', ''), digits[1], '.', digits[2], rtrim(digits[3:], '0'),
            'E', length(abs(mean)::HUGEINT::VARCHAR) - 1
        ) END
    )) FROM months
),
paired AS (
    SELECT table_name, row_key, any_value(cells) FILTER (NOT updated) AS old, any_value(cells) FILTER (updated) AS new
    FROM published GROUP BY table_name, row_key
)
SELECT table_name, row_key, 'changed' AS change, column_name, old ->> column_name AS before, new ->> column_name AS after
FROM (SELECT *, unnest(json_keys(old)) AS column_name FROM paired WHERE new IS NOT NULL)
WHERE before IS DISTINCT FROM after
UNION ALL
SELECT table_name, row_key, if(old IS NULL, 'added', 'removed'), NULL, NULL, NULL
FROM paired WHERE old IS NULL OR new IS NULL
