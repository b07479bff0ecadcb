SELECT DISTINCT
    u.row_id, u.batch_no, u.application_number, k.row_id AS stored_row_id,
    CASE
        WHEN u.priority IS NULL THEN 'ignored'
        WHEN k.row_id IS NULL THEN 'new'
        WHEN u.row_id = k.row_id THEN 'resent'
        WHEN r.place < k.place THEN 'newer'
        ELSE 'stale'
    END AS verdict
FROM delivered u
LEFT JOIN ranked r USING (source, row_id, batch_no)
LEFT JOIN kept k ON k.application_number IS NOT DISTINCT FROM u.application_number
WHERE u.source = 'filing_updates'
