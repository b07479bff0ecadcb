SELECT
    year AS funding_year, count(*) AS amended, quantile_cont(days, 0.5) AS p50_days,
    quantile_cont(days, 0.9) AS p90_days, max(days)::DOUBLE AS max_days
FROM (
    SELECT o.year, c.published - o.published AS days
    FROM (
        SELECT application_number, min(year_number) AS year, min(published_at)::DATE AS published
        FROM feed WHERE priority = 2 GROUP BY application_number
    ) o
    JOIN (
        SELECT application_number, min(published_at)::DATE AS published
        FROM feed WHERE priority = 1 GROUP BY application_number
    ) c USING (application_number)
)
GROUP BY year
