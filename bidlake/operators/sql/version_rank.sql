SELECT
    row_id, application_number, form_version, priority,
    row_number() OVER by_preference AS version_rank,
    first_value(row_id) OVER by_preference AS winner_row_id
FROM (SELECT DISTINCT ON (row_id) * FROM ranked WHERE source = 'filings')
WINDOW by_preference AS (PARTITION BY application_number ORDER BY place)
