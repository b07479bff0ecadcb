WITH fields AS (
    SELECT
        file_name,
        cells[list_position(headers, 'Application Number')] AS application_number,
        cells[list_position(headers, 'Form Version')] AS form_version,
        cells[list_position(headers, 'Certified Date/Time')] AS certified,
        cells[list_position(headers, 'Quantity')] AS quantity,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN trim(quantity)::DECIMAL(38, 12)
        END AS valid_quantity
    FROM export_records
)
SELECT
    file_name,
    CASE WHEN certified >= '0001'
        THEN month(try_cast(regexp_extract(certified, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE))::INT
    END AS month,
    count(*) AS applications,
    -- The nudge makes an exact half, which a double may hold as just below, round away from zero.
    round(sum(valid_quantity)::DOUBLE / count(valid_quantity) + 1e-9 * sign(sum(valid_quantity)), 2) AS avg_quantity
FROM (
    SELECT DISTINCT ON (file_name, application_number) *
    FROM fields
    WHERE form_version IN ('Current', 'Original')
    ORDER BY form_version, certified DESC NULLS LAST, valid_quantity NULLS LAST
)
GROUP BY 1, 2
