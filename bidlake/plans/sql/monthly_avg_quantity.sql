SELECT
    month(any_format_date)::INT AS month,
    monthname(any_format_date) AS month_name,
    count(*) AS applications,
    count(valid_quantity) AS quantities,
    -- The nudge makes an exact half, which a double may hold as just below, round away from zero.
    round(sum(valid_quantity)::DOUBLE / count(valid_quantity) + 1e-9 * sign(sum(valid_quantity)), 2) AS avg_quantity
FROM (
    SELECT DISTINCT ON (application_number) * FROM exported WHERE priority IS NOT NULL
    ORDER BY priority, any_format_date DESC NULLS LAST, valid_quantity NULLS LAST
)
GROUP BY 1, 2
