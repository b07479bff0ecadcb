SELECT
    billed_entity_state,
    sum(applications)::BIGINT AS rfps_analyzed,
    max(average) FILTER (month = 1) AS january,
    max(average) FILTER (month = 2) AS february,
    max(average) FILTER (month = 3) AS march,
    max(average) FILTER (month = 4) AS april,
    max(average) FILTER (month = 5) AS may,
    max(average) FILTER (month = 6) AS june,
    max(average) FILTER (month = 7) AS july,
    max(average) FILTER (month = 8) AS august,
    max(average) FILTER (month = 9) AS september,
    max(average) FILTER (month = 10) AS october,
    max(average) FILTER (month = 11) AS november,
    max(average) FILTER (month = 12) AS december,
    max(average) FILTER (month IS NULL) AS unknown_month
FROM (SELECT billed_entity_state, month, count(*) AS applications, round(avg(total)) AS average FROM kept GROUP BY 1, 2)
GROUP BY billed_entity_state
