WITH marked AS (
    SELECT
        *,
        [
            billed_entity_name, billed_entity_phone, billed_entity_email, billed_entity_city,
            billed_entity_state, billed_entity_zip
        ] AS details,
        details IS DISTINCT FROM lag(details) OVER (
            PARTITION BY billed_entity_number ORDER BY published_at, row_id
        ) AS begins
    FROM records WHERE billed_entity_number IS NOT NULL
),
periods AS (
    SELECT
        billed_entity_number, period_no,
        billed_entity_name, billed_entity_phone, billed_entity_email, billed_entity_city,
        billed_entity_state, billed_entity_zip,
        min(published_at) AS valid_from, count(*) AS row_count
    FROM (
        SELECT *, (sum(begins::INT) OVER (PARTITION BY billed_entity_number ORDER BY published_at, row_id))::BIGINT AS period_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT
    * EXCLUDE row_count,
    lead(valid_from) OVER (PARTITION BY billed_entity_number ORDER BY period_no) AS valid_to,
    row_count
FROM periods
