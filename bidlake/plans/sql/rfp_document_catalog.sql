WITH links AS (
    SELECT
        *,
        CASE WHEN regexp_matches(rfp_url, '^https?://') THEN regexp_extract(rfp_url, '://([^?#]*)', 1) END AS address,
        split_part(address, '/', 1) AS host,
        address[length(host) + 1:] AS path
    FROM feed WHERE rfp_url IS NOT NULL
)
SELECT
    rfp_url AS url,
    nullif(translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
    nullif(lower(regexp_extract(path, '\.([A-Za-z0-9]*)$', 1)), '') AS extension,
    count(DISTINCT application_number) AS applications,
    count(DISTINCT billed_entity_number) AS applicants,
    min(upload_date) AS first_upload_date
FROM links
GROUP BY rfp_url, links.host, path
