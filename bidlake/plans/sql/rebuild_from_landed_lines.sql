WITH lines AS (
    SELECT
        line_id,
        object ->> 'funding_year' AS funding_year,
        object ->> 'application_number' AS application_number,
        object ->> 'form_version' AS form_version,
        object ->> 'last_modified_date_time' AS modified,
        object ->> 'service_request_id' AS request,
        regexp_extract(object ->> 'certified_date_time', '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS certified,
        list_transform([object ->> 'quantity', object ->> 'entities'], lambda t: coalesce(
            CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN try_cast(trunc(try_cast(trim(t) AS DECIMAL(38, 12))) AS INT)
            END, 1)::BIGINT) AS factors
    FROM landed
)
SELECT
    funding_year, month(try_cast(CASE WHEN certified >= '0001' THEN certified END AS DATE))::INT AS month,
    count(*) AS applications, round(avg(factors[1] * factors[2])) AS avg_services_requested
FROM (
    SELECT DISTINCT ON (funding_year, application_number) *
    FROM lines
    WHERE regexp_full_match(funding_year, '[0-9]{4}') AND form_version IN ('Current', 'Original')
    ORDER BY form_version, modified DESC NULLS LAST, request NULLS LAST, line_id
)
GROUP BY 1, 2
