SELECT DISTINCT ON (as_of, r.application_number)
    as_of, r.application_number, r.row_id, r.form_version, r.last_modified_date_time,
    r.row_id <> k.row_id AS superseded_later
FROM ranked r
JOIN (SELECT make_date(range, 2, 1) AS as_of FROM range(2021, 2027)) ON r.published_at < as_of
JOIN kept k ON k.application_number IS NOT DISTINCT FROM r.application_number
WHERE r.source = 'filings'
ORDER BY r.place
