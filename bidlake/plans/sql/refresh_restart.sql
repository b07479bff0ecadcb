SELECT
    phase,
    unnest(['rfp_table', 'billed_entities_table', 'contacts_table', 'services_table']) AS table_name,
    (
        SELECT count(DISTINCT [application_number]) FROM ranked
        WHERE funding_year = '2024' AND (source = 'filings' OR phase = 'restarted')
    ) AS row_count
FROM (VALUES ('before'), ('stopped'), ('restarted')) AS phases (phase)
