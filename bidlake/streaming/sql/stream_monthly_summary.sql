SELECT funding_year, month, count(*) AS applications, round(avg(total)) AS avg_services_requested
FROM kept
GROUP BY funding_year, month
