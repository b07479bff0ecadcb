SELECT
    application_number, form_version, count(*) AS candidates, min(total) AS min_total,
    max(total) AS max_total, count(DISTINCT [month]) AS month_count
FROM (SELECT * FROM records QUALIFY priority = min(priority) OVER (PARTITION BY application_number))
GROUP BY application_number, form_version
HAVING min_total < max_total OR month_count > 1
