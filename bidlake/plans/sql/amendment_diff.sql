WITH revisions AS (
    SELECT * FROM feed
    WHERE priority IS NOT NULL AND application_number IS NOT NULL
    QUALIFY count(DISTINCT priority) OVER (PARTITION BY application_number) = 2
        AND rank() OVER (PARTITION BY application_number, priority ORDER BY last_modified_date_time DESC NULLS LAST) = 1
),
requests AS (
    SELECT DISTINCT ON (application_number, priority, service_request_id)
        *, [quantity, entities, minimum_capacity, maximum_capacity, service_type] AS terms
    FROM revisions WHERE service_request_id IS NOT NULL ORDER BY row_id
)
SELECT
    application_number, service_request_id,
    CASE WHEN o.row_id IS NULL THEN 'added' WHEN c.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.row_id AS original_row_id, c.row_id AS current_row_id,
    o.quantity AS original_quantity, c.quantity AS current_quantity
FROM (FROM requests WHERE priority = 2) o
FULL JOIN (FROM requests WHERE priority = 1) c USING (application_number, service_request_id)
WHERE o.terms IS DISTINCT FROM c.terms
