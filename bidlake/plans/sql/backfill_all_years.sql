SELECT
    funding_year, month, lower(monthname(make_date(2000, month, 1))) AS month_name,
    count(*) AS applications, round(avg(total)) AS avg_services_requested
FROM kept_in_year
WHERE year_number IS NOT NULL
GROUP BY funding_year, month
