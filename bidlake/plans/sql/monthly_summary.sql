SELECT lower(monthname(make_date(2000, month, 1))) AS month_name, round(avg(total)) AS avg_services_requested, month
FROM kept
GROUP BY month
