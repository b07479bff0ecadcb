WITH sides AS (
    SELECT
        source, application_number, form_version,
        coalesce(list(DISTINCT service_request_id) FILTER (service_request_id IS NOT NULL), []) AS requests
    FROM parsed
    WHERE funding_year = '2024' AND priority IS NOT NULL
    GROUP BY source, application_number, form_version
    QUALIFY form_version = min(form_version) OVER (PARTITION BY source, application_number)
)
SELECT
    coalesce(f.application_number, e.application_number) AS application_number,
    f.form_version AS feed_version,
    e.form_version AS export_version,
    len(f.requests) AS feed_requests,
    len(e.requests) AS export_requests,
    coalesce(len(list_intersect(f.requests, e.requests)), 0) AS shared_requests,
    CASE
        WHEN e.source IS NULL THEN 'feed_only'
        WHEN f.source IS NULL THEN 'export_only'
        WHEN f.form_version <> e.form_version THEN 'version_differs'
        WHEN list_sort(f.requests) <> list_sort(e.requests) THEN 'requests_differ'
        ELSE 'match'
    END AS status
FROM (FROM sides WHERE source = 'filings') f
FULL JOIN (FROM sides WHERE source = 'export_rows') e ON f.application_number IS NOT DISTINCT FROM e.application_number
