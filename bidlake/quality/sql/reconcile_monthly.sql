WITH sides AS (
    SELECT
        source,
        month(any_format_date)::INT AS month,
        count(*) AS applications,
        -- The nudge makes an exact half, which a double may hold as just below, round away from zero.
        round(sum(valid_quantity)::DOUBLE / count(valid_quantity) + 1e-9 * sign(sum(valid_quantity)), 2) AS avg_quantity
    FROM (
        SELECT DISTINCT ON (source, application_number) * FROM parsed
        WHERE funding_year = '2024' AND priority IS NOT NULL
        ORDER BY priority, any_format_date DESC NULLS LAST, valid_quantity NULLS LAST
    )
    GROUP BY 1, 2
)
SELECT
    coalesce(f.month, e.month) AS month,
    coalesce(f.applications, 0) AS feed_applications,
    coalesce(e.applications, 0) AS export_applications,
    feed_applications - export_applications AS application_gap,
    f.avg_quantity AS feed_avg_quantity,
    e.avg_quantity AS export_avg_quantity
FROM (FROM sides WHERE source = 'filings') f
FULL JOIN (FROM sides WHERE source = 'export_rows') e ON f.month IS NOT DISTINCT FROM e.month
