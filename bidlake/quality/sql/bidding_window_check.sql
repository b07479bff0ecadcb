SELECT
    application_number, certified_date, contract_date, (contract_date - certified_date)::INT AS window_days,
    CASE WHEN window_days < 28 THEN 'short' WHEN window_days >= 28 THEN 'ok' ELSE 'unknown' END AS verdict
FROM kept
