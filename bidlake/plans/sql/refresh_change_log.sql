SELECT
    batch_no, application_number,
    CASE WHEN lag(row_id) OVER batches IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    lag(row_id) OVER batches AS old_row_id, row_id AS new_row_id,
    lag(form_version) OVER batches AS old_form_version, form_version AS new_form_version,
    lag(quantity) OVER batches AS old_quantity, quantity AS new_quantity
FROM kept_after_batch
WINDOW batches AS (PARTITION BY application_number ORDER BY after_batch)
QUALIFY batch_no = after_batch AND source = 'filing_updates'
