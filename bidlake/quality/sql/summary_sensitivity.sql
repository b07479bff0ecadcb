WITH chosen AS (
    SELECT DISTINCT ON (rule, application_number) rule, month, total
    FROM (SELECT *, unnest(['published', 'least', 'greatest']) AS rule FROM ranked WHERE source = 'filings')
    ORDER BY priority, CASE rule WHEN 'least' THEN total WHEN 'greatest' THEN -total END, place
)
SELECT
    month,
    round(avg(total) FILTER (rule = 'published')) AS avg_published,
    round(avg(total) FILTER (rule = 'least')) AS avg_least,
    round(avg(total) FILTER (rule = 'greatest')) AS avg_greatest
FROM chosen
GROUP BY month
