WITH sizes AS (
    SELECT updated, count(application_key) AS applications, count(DISTINCT month_key) AS months
    FROM (VALUES (false), (true)) AS inputs (updated)
    LEFT JOIN (
        SELECT DISTINCT ON (updated, application_number)
            updated, [application_number] AS application_key, [month] AS month_key
        FROM (SELECT *, unnest([false, true]) AS updated FROM ranked WHERE funding_year = '2024')
        WHERE updated OR source = 'filings'
        ORDER BY place
    ) USING (updated)
    GROUP BY updated
),
listed AS (
    SELECT *, edition = 'corrected' AND table_name IN ('rfp_table', 'monthly_summary') AS updated
    FROM (
        SELECT *, unnest([
            'rfp_table', 'billed_entities_table', 'contacts_table', 'services_table', 'monthly_summary'
        ]) AS table_name
        FROM (VALUES ('first', 'kept'), ('corrected', 'live')) AS editions (edition, state)
    )
)
SELECT
    edition, state, table_name,
    edition = 'corrected' AND NOT updated AS carried_over,
    CASE WHEN table_name = 'monthly_summary' THEN months ELSE applications END AS row_count
FROM listed JOIN sizes USING (updated)
